"""Test reports on small inputs against hand-computed values, without the reference SQL."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from riskward.models.trees import Node, TreeModel, build_models_table
from riskward.plans import (
    alignment,
    audit,
    cohort,
    feed_quality,
    loading,
    recodes,
    reconciliation,
    requests,
)
from tests.support import (
    make_df,
    inputs_with,
    make_request,
    table,
    collect_sorted_tuples,
)

FIRST, SECOND = date(2024, 9, 1), date(2024, 9, 2)


def format_instant(day: int, hour: int, zone: str = "CDT") -> str:
    """Format a day and hour in September 2024 as a source system timestamp."""
    return f"{(datetime(2024, 9, day, hour) - datetime(1841, 1, 1)).total_seconds():.0f} {zone}"


def make_score_log_df(spark, *rows):
    records = (
        {"filing_id": 1, "instant_of_entry": instant, "acuity_rule_score": score}
        for instant, score in rows
    )
    return table(spark, "score_log", records)


def test_reconciliation_rounds_half_to_even_and_groups_by_local_date(spark):
    def make_result_json(*scores):
        return json.dumps(
            {"Outputs": {"Classification1": {"Scores": {"ICU": {"Values": scores}}}}}
        )

    inputs = inputs_with(
        score_log=make_score_log_df(
            spark,
            *[
                (format_instant(1, 9), "12.25"),
                (format_instant(1, 9), "12.25"),
                (format_instant(2, 4, "UTC"), "0.35"),
            ],
            *[(format_instant(1, 9), "nan"), ("soon", "5")],
        ),
        payload_log=table(
            spark,
            "payload_log",
            [(1, 1, None, format_instant(1, 23)), (2, 2, None, format_instant(3, 9))],
        ),
        replay_files=table(
            spark,
            "replay_files",
            [
                ("row_1", make_result_json("12.16", "7", "nan")),
                ("row_2", make_result_json("7")),
            ],
        ),
    )
    actual = collect_sorted_tuples(reconciliation.score_reconciliation(spark, inputs))
    assert actual == [(FIRST, 0.4, 1, 0), (FIRST, 7.0, 0, 1), (FIRST, 12.2, 2, 1)]
    active_hours = collect_sorted_tuples(
        reconciliation.hourly_score_volume(spark, inputs).filter("filed + replayed > 0")
    )
    assert active_hours == [
        (9, 2, 1, 12.25, 7.0),
        (23, 1, 2, 0.35, pytest.approx(9.58)),
    ]


def test_audit_matches_scores_and_counts_each_case_on_its_first_day(spark, out):
    # Every patient scores 50. The last payload is intentionally truncated.
    models_df = build_models_table(
        spark, {"icu": TreeModel(((Node(None, None, None, None, None, 0.0, 1.0),),))}
    )
    log_rows = [
        (
            1,
            7,
            make_request(["a", "b"], age_years=["50", "60"], an_start=["60", "60"]),
            format_instant(1, 9),
            "9/1/2024",
        ),
        (
            2,
            7,
            make_request(
                ["a", "c"], age_years=["50.0", "70"], an_start=["86460", "60"]
            ),
            format_instant(2, 9),
            "9/1/2024",
        ),
        (3, None, None, format_instant(2, 9), None),
        (4, 8, "{'Data", None, None),
    ]
    score_log_df = make_score_log_df(
        spark,
        (format_instant(1, 9), "50.04"),
        (format_instant(1, 10), "9.96"),
        (format_instant(3, 9), "x"),
        (None, "1"),
    )
    inputs = inputs_with(
        payload_log=table(spark, "payload_log", log_rows),
        score_log=score_log_df,
        model_trees=models_df,
    )
    assert collect_sorted_tuples(audit.live_audit(spark, inputs, out)) == [
        (None, 1, 1, 0, 0, 1, 0, None, 1.0),
        (FIRST, 1, 0, 2, 2, 2, 1, 50.0, 30.0),
        (SECOND, 1, 0, 2, 1, 0, 0, 50.0, None),
        (date(2024, 9, 3), 0, 0, 0, 0, 0, 0, None, None),
    ]
    expected_counts = {
        "payloads": 3,
        "quarantine": 1,
        "extract": 4,
        "scores": 4,
        "daily_scores": 5,
        "drift/report": 42,
    }
    assert {
        name: spark.read.parquet(f"{out}/{name}").count() for name in expected_counts
    } == expected_counts
    assert {("age_years", 0), ("pulse", 4)} < set(
        collect_sorted_tuples(spark.read.parquet(f"{out}/null_counts"))
    )


def test_lab_rank_alignment_is_scale_invariant_and_applies_to_new_rows(spark, out):
    def align(values, **options):
        feed_df = table(
            spark,
            "live_feed",
            [{"feed_id": n, "bun": str(value)} for n, value in enumerate(values)],
        )
        historical_rows = [
            {"caseid": n, "urea_nitrogen": value}
            for n, value in [(1, 10), (1, 10), (2, 20), (3, 60), (4, -1)]
        ]
        inputs = {
            "live_feed": feed_df,
            "preop_cases": table(spark, "preop_cases", historical_rows),
        }
        return [
            row[3:]
            for row in collect_sorted_tuples(
                alignment.lab_rank_alignment(spark, inputs, **options)
            )
        ]

    expected = [(1 / 8, 12.5), (1 / 2, 20.0), (1 / 2, 20.0), (7 / 8, 50.0)]
    assert (
        align([1, 2, 2.0, 9, -1, "high"], out_dir=out)
        == align([18, 36, 36, 162])
        == expected
    )
    assert align([0, 2, 5, 99], mapping_dir=f"{out}/mapping") == [
        (0, 10),
        (1 / 2, 20),
        (3 / 4, 40),
        (1, 60),
    ]


def test_level_map_keys_are_preserved_verbatim(spark, tmp_path):
    levels = {
        "ur_wbc": {"1.1": 2, "1.10": 3, 'é, "x"': 4, ">5": 5},
        "Other.lab": {"A": 1, "a": 2},
    }
    (tmp_path / "levels.json").write_text(
        json.dumps(levels, indent=3, ensure_ascii=False), encoding="utf-8"
    )
    texts = ["1.1", "1.1", 'É, "X"', ">5", None]
    feed_df = table(
        spark,
        "live_feed",
        [{"feed_id": n, "ur_wbc": text} for n, text in enumerate(texts)],
    )
    result_df = feed_quality.level_map_load(
        spark, inputs_with(live_feed=feed_df, level_map=str(tmp_path / "levels.json"))
    )
    assert collect_sorted_tuples(
        result_df.filter("lab IN ('Other.lab', 'hep_c', 'ur_wbc')")
    ) == [
        *[
            ("Other.lab", "A", 1, 0),
            ("Other.lab", "a", 2, 0),
            ("hep_c", None, 0, 5),
            ("ur_wbc", None, 0, 2),
        ],
        *[
            ("ur_wbc", "1.1", 2, 2),
            ("ur_wbc", "1.10", 3, 0),
            ("ur_wbc", ">5", 5, 0),
            ("ur_wbc", 'é, "x"', 4, 1),
        ],
    ]


def test_schema_inference_considers_every_value_in_every_file(spark, tmp_path, out):
    (input_dir := tmp_path / "cases").mkdir()
    (input_dir / "a.csv").write_text(
        f"id,x,code,gone\n{2**60},NaN,1,NA\n{2**60 + 1},-0.0,2,\nNA,NA,NA,NA\n"
    )
    (input_dir / "b.csv").write_text(
        'id,x,code,gone\r\n3,-Inf,"1,5",""\r\n3, 0 ,2 ,NA\r\n4,2.5e1,1,NA\r\n'
    )
    profile_df = loading.inferred_csv_load(
        spark, {"cases": str(input_dir)}, out, tables=("cases",)
    )
    assert collect_sorted_tuples(profile_df.drop("table_name")) == [
        ("code", 3, "text", 6, 1, 4, None, None),
        ("gone", 4, "empty", 6, 6, 0, None, None),
        ("id", 1, "number", 6, 1, 4, 3.0, 2.0**60),
        ("x", 2, "number", 6, 1, 2, 0.0, 25.0),
    ]
    stored_df = spark.read.parquet(str(Path(out, "cases")))
    assert dict(stored_df.dtypes) == {
        "id": "bigint",
        "x": "double",
        "code": "string",
        "gone": "string",
    }


def test_request_cells_are_cast_to_name_map_types(spark):
    name_map_rows = [
        (1, "feed", "pulse", "Heart Rate", "hr", "float", []),
        (2, "feed", "dispo", "Plan", "dispo", "str", []),
    ]
    payload = make_request(
        ["a", "b"],
        **{"Heart Rate": [" 72 ", "<4"], "Plan": ["ICU", "-1"], "New": [[], "7"]},
    )
    log_df = table(spark, "payload_log", [(1, 1, payload)])
    assert collect_sorted_tuples(
        requests.request_cells(
            spark,
            {
                "name_map": table(spark, "name_map", name_map_rows),
                "payload_log": log_df,
            },
        )
    ) == [
        (1, 0, "Heart Rate", "pulse", None, 72, False),
        (1, 0, "New", "New", None, None, False),
        (1, 0, "Plan", "dispo", "ICU", None, False),
        (1, 1, "Heart Rate", "pulse", None, None, True),
        (1, 1, "New", "New", "7", None, False),
        (1, 1, "Plan", "dispo", None, None, False),
    ]


def test_lab_text_is_normalized_before_level_lookup(spark):
    levels = [
        {"lab_text": text, "lab_level": level}
        for text, level in (("0", 1), ("1", 2), ("5", 3))
    ]
    texts = [
        "Not Detected",
        "Repeatedly REACTIVE",
        "<5",
        "Cancelled",
        "see note",
        "odd",
        "nan",
    ]
    inputs = {
        "name_map": table(
            spark, "name_map", [(1, "feed", "hep_c", "Hep C", "hep_c", "str", levels)]
        ),
        "live_feed": table(
            spark,
            "live_feed",
            [{"feed_id": n, "hep_c": text} for n, text in enumerate(texts)],
        ),
    }
    actual = [
        row[2:]
        for row in collect_sorted_tuples(
            recodes.lab_text_levels(spark, inputs).filter("lab = 'hep_c'")
        )
    ]
    assert actual == [
        ("0", 1),
        ("1", 2),
        ("5", 3),
        (None, 0),
        ("0", 1),
        ("odd", 0),
        (None, 0),
    ]


def test_replay_regression_check_compares_against_all_stored_scores(spark):
    def make_result_json(*scores: str) -> str:
        return json.dumps(
            {"Outputs": {"Classification1": {"Scores": {"ICU": {"Values": scores}}}}}
        )

    constant_models = {
        "icu": TreeModel(((Node(None, None, None, None, None, 0.0, 1.0),),))
    }
    files = [
        ("row_1", make_result_json("40", "nan")),
        ("again/1", make_result_json("54", "47", "9")),
        ("row_3", make_result_json("1")),
    ]
    inputs = inputs_with(
        model_trees=build_models_table(spark, constant_models),
        payload_log=table(
            spark,
            "payload_log",
            [(1, 1, make_request(["a", "b"])), (2, 2, make_request(["c"]))],
        ),
        replay_files=table(spark, "replay_files", files),
    )
    actual = collect_sorted_tuples(
        reconciliation.replay_regression_check(spark, inputs)
    )
    assert actual == [
        (1, 2, 5, 3, 3, 10),
        (2, 1, 0, 0, None, None),
        (3, 0, 1, 0, None, None),
    ]


def test_comorbidity_index_sums_age_points_and_weighted_flags(spark):
    default_flags = dict.fromkeys(
        "chf pad tia_stroke dementia cirrhosis dm outpatient_insulin copd ckd cancer_hx".split(),
        0,
    )
    cases = [
        {"age": 49.9},
        {"age": 70, "dm": 1, "ckd": 1},
        {"cancer_hx": 1},
        {"age": 80, "pad": float("nan")},
    ]
    cases_df = table(
        spark,
        "preop_cases",
        [default_flags | case | {"caseid": n} for n, case in enumerate(cases)] * 2,
    )
    _, indexes, survival_probs = zip(
        *collect_sorted_tuples(
            cohort.comorbidity_index(spark, {"preop_cases": cases_df})
        )
    )
    assert indexes == (0, 6, 2, None) and survival_probs == pytest.approx(
        (0.983, 0.02245, 0.90147, None), abs=1e-5
    )

"""Compare DataFrame operators with brute-force results on small, skewed inputs."""

from __future__ import annotations

import json
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from riskward.operators import columns, ranks, sampling
from riskward.operators.rules import (
    RuleSet,
    constant,
    many_to_one,
    one_to_many,
    one_to_one,
)
from riskward.plans import procedures, recodes
from riskward.sources.schemas import FEED_KEYS
from tests.support import (
    assert_tables_equal,
    brute_force_auc,
    make_df,
    inputs_with,
    collect_dicts,
    collect_sorted_tuples,
)

ROWS_PER_RANGE_VALUES = [ranks.ROWS_PER_RANGE, 25]


def test_rename_supports_swaps_and_rejects_name_collisions(spark):
    df = make_df(spark, "a int, b int, `c.d` int", [(1, 2, 3)])
    assert collect_dicts(columns.rename(df, {"a": "b", "b": "a", "absent": "x"})) == [
        {"b": 1, "a": 2, "c.d": 3}
    ]
    with pytest.raises(ValueError, match="same name"):
        columns.rename(df, {"a": "b"})


def test_column_selection_and_ordering(spark):
    df = make_df(
        spark, "id int, `Weight (oz)` string, `Start Date` string", [(1, "x", "7")]
    )
    assert columns.move_to_front(df, ["Start Date", "absent"]).columns == [
        "Start Date",
        "id",
        "Weight (oz)",
    ]
    assert columns.get_matching_columns(df, "date$") == ["Start Date"]
    conformed_df = columns.conform_to_schema(
        df, ["id"], {"absent": "int", "Start Date": "int", "Weight (oz)": "double"}
    )
    assert collect_sorted_tuples(conformed_df) == [(1, None, 7, None)]


def test_union_by_name_fills_missing_columns_unless_disabled(spark):
    dfs = [make_df(spark, "a int, b int", [(1, 2)]), make_df(spark, "b int", [(3,)])]
    assert collect_sorted_tuples(columns.union_by_name(dfs)) == [(None, 3), (1, 2)]
    with pytest.raises(AnalysisException):
        columns.union_by_name(dfs, fill=False)


def test_typed_feed_accepts_field_or_display_names(spark):
    rows = [(1, "x", "250", "-1", " 72 "), (2, None, "nan", "2880", "junk")]
    field_names_df = make_df(
        spark,
        "feed_id bigint, extra string, service string, weight_oz string, age_years string",
        rows,
    )
    display_names_df = field_names_df.toDF(
        "feed_id", "extra", "Service", "Weight (oz)", "Age Years"
    )
    for feed_df in (field_names_df, display_names_df):
        typed_df = recodes.typed_feed(spark, inputs_with(live_feed=feed_df))
        assert typed_df.columns == [
            "feed_id",
            "age_years",
            "weight_oz",
            "service",
            "extra",
        ]
        assert collect_sorted_tuples(typed_df) == [
            (1, 72.0, None, "250", "x"),
            (2, None, 2880.0, None, None),
        ]


def test_rules_skip_missing_inputs_and_preserve_replaced_columns(spark):
    rules = RuleSet(
        one_to_one("a", "a * 10"), one_to_one("absent", "absent + 1")
    ).register(
        one_to_many("b", {"b_low": "b < 5", "b_high": "b >= 5"}),
        many_to_one(["c", "d"], "c + d", into="c"),
        many_to_one(["b", "absent"], "b + absent", into="never"),
        constant("b", 0),
        constant("year", 2021),
    )
    assert collect_dicts(
        rules.apply(make_df(spark, "a int, b int, c int, d int", [(1, 2, 3, 4)]))
    ) == [
        {
            "a_old": 1,
            "b": 2,
            "c_old": 3,
            "d_old": 4,
            "a": 10,
            "b_low": True,
            "b_high": False,
            "c": 7,
            "year": 2021,
        }
    ]


def test_applying_rules_twice_preserves_previous_values(spark):
    rules = RuleSet(one_to_one("a", "a + 1"))
    assert collect_dicts(rules.apply(rules.apply(make_df(spark, "a int", [(1,)])))) == [
        {"a_old": 1, "a_old_old": 2, "a": 3}
    ]


def test_user_recode_rules_from_defaults_and_json_file(spark, awkward, tmp_path):
    default_df = recodes.user_recode_rules(spark, awkward)
    assert {"height_m", "chf", "chf_old", "any_clot", "dvt_old", *FEED_KEYS} <= set(
        default_df.columns
    )
    assert not {"dvt", "high_lactate"} & set(default_df.columns)

    path = tmp_path / "rules.json"
    path.write_text(
        json.dumps([{"inputs": ["race"], "outputs": {"race": "length(race)"}}])
    )
    custom_rows = collect_dicts(
        recodes.user_recode_rules(spark, awkward, str(path)).select("race", "race_old")
    )
    assert len(custom_rows) == len(collect_dicts(default_df))
    assert all(
        row["race"] == len(row["race_old"])
        for row in custom_rows
        if row["race_old"] is not None
    )


def test_default_value_does_not_overwrite_existing_column(spark):
    feed_df = make_df(spark, "feed_id bigint, case_year string", [(1, "2024")])
    assert collect_dicts(
        recodes.recode_measurements(spark, {"live_feed": feed_df})
    ) == [{"feed_id": 1, "case_year": 2024, "hcg_level": 0, "preop_vent": 0}]


@pytest.mark.parametrize("rows_per_range", ROWS_PER_RANGE_VALUES)
def test_quantiles_match_numpy_with_skew_and_null_group(spark, rows_per_range):
    rng = random.Random(1)
    samples = {
        "hot": [5.0] * 300 + [rng.gauss(5, 2) for _ in range(400)],
        None: [3.0, -1.0],
        "one": [7.0],
    }
    df = make_df(
        spark,
        "g string, x double",
        [(g, x) for g, sample in samples.items() for x in [*sample, None]],
    )
    actual = collect_sorted_tuples(
        ranks.quantiles(df, ["g"], "x", range(101), rows_per_range=rows_per_range)
    )
    assert len(actual) == 3 * 101
    for group, percent, quantile, size in actual:
        assert (quantile, size) == (
            pytest.approx(np.percentile(samples[group], percent)),
            len(samples[group]),
        )


@pytest.mark.parametrize("rows_per_range", ROWS_PER_RANGE_VALUES)
def test_roc_auc_matches_brute_force(spark, rows_per_range):
    rng = random.Random(2)
    cases = [
        (rng.choice(["a", None]), rng.choice([0, 0, 1, None]), round(rng.random(), 2))
        for _ in range(600)
    ]
    df = make_df(
        spark, "g string, label int, score double", [*cases, ("only zeros", 0, 0.5)]
    )
    auc_by_group = {
        row["g"]: row["auc"]
        for row in collect_dicts(ranks.roc_auc(df, ["g"], "score", rows_per_range))
    }
    assert auc_by_group.pop("only zeros") is None
    assert auc_by_group == {
        g: pytest.approx(brute_force_auc(case[1:] for case in cases if case[0] == g))
        for g in ("a", None)
    }


def test_binned_auc_is_within_reported_error_bound(spark):
    rng = random.Random(3)
    cases = [(label, rng.gauss(label, 1)) for label in [0, 1] * 300]
    (result,) = collect_dicts(
        ranks.binned_roc_auc(
            make_df(spark, "label int, m double", cases), [], "m", bins_per_unit=2
        )
    )
    assert 0 < abs(result["auc"] - brute_force_auc(cases)) <= result["max_error"] < 0.1


@pytest.mark.parametrize("rows_per_range", ROWS_PER_RANGE_VALUES)
def test_row_numbers_are_consecutive_for_keys_beyond_double_precision(
    spark, rows_per_range
):
    keys = [
        *random.Random(4).sample(range(-(10**6), 10**6), 200),
        *range(2**62, 2**62 + 50),
    ]
    numbered_df = ranks.with_row_numbers(
        make_df(spark, "k bigint", zip(keys)), "k", "place", rows_per_range
    )
    assert collect_sorted_tuples(numbered_df) == [
        (key, row_number) for row_number, key in enumerate(sorted(keys), start=1)
    ]


def test_sample_one_per_key_weights_duplicates_and_ignores_row_order(spark):
    candidates = [(0.0, None), (0.0, None), (None, 0.0), (1.0, 1.0)]
    rows = [(key, *candidate) for key in range(4000) for candidate in candidates]
    sampled = collect_sorted_tuples(
        sampling.sample_one_per_key(
            make_df(spark, "k bigint, a double, b double", rows), "k"
        )
    )
    assert [row[0] for row in sampled] == list(range(4000))
    frequencies = {
        candidate: count / 4000
        for candidate, count in Counter(row[1:] for row in sampled).items()
    }
    assert frequencies == pytest.approx(
        {(0.0, None): 0.5, (None, 0.0): 0.25, (1.0, 1.0): 0.25}, abs=0.03
    )
    shuffled_df = make_df(
        spark, "k bigint, a double, b double", rows[::-1]
    ).repartition(5)
    assert (
        collect_sorted_tuples(sampling.sample_one_per_key(shuffled_df, "k")) == sampled
    )


def test_first_and_top_n_per_group(spark):
    df = make_df(
        spark,
        "g string, n int, v string",
        [("a", 3, "z"), ("a", 1, None), ("a", 2, "y"), (None, 9, "w")],
    )
    assert collect_sorted_tuples(sampling.first_per_group(df, ["g"], "n", "size")) == [
        (1, None, "a", 3),
        (9, "w", None, 1),
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(sampling.top_n_per_group(df, "g", "n", 2))
    ] == [9, 1, 2]


def test_pruned_vocabulary_produces_same_embeddings(spark, out):
    procedures.vocabulary_usage(spark, inputs_with(), out)
    assert (
        spark.read.parquet(f"{out}/word_vectors").count()
        < spark.read.parquet(inputs_with()["word_vectors"]).count()
    )
    assert_tables_equal(
        procedures.procedure_embedding(
            spark, inputs_with(word_vectors=f"{out}/word_vectors")
        ),
        procedures.procedure_embedding(spark, inputs_with()),
    )

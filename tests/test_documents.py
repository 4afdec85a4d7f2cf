"""Round-trip tests that parse request and response documents and compare them with their source rows."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from riskward.models.spec import FeatureSpec
from riskward.models.trees import Node, TreeModel, build_models_table
from riskward.operators.requests import parse_request_json
from riskward.operators.responses import build_export_responses
from riskward.plans import cohort, explanations, requests, scoring
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import REPORT_FEATURES
from riskward.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    make_df,
    inputs_with,
    collect_dicts,
    make_request,
    table,
    collect_sorted_tuples,
)


def extract_scores(response: dict) -> list[float | None]:
    raw_scores = response["Outputs"]["Classification1"]["Scores"][
        response["ScoreDisplayed"]
    ]["Values"]
    assert all(isinstance(score, (str, type(None))) for score in raw_scores)
    return [score and float(score) for score in raw_scores]


def group_rows(rows: list[dict], group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def test_every_request_returns_ordered_scores_or_error(spark, awkward, out):
    patients_by_request = group_rows(
        collect_dicts(scoring.icu_request_scoring(spark, awkward, out)),
        "log_row",
        "pos",
    )
    statuses = {
        row["log_row"]: row["status"]
        for row in collect_dicts(requests.request_validation(spark, awkward))
    }
    results = collect_dicts(scoring.icu_response_documents(spark, awkward))
    assert sorted(result["log_row"] for result in results) == sorted(statuses)
    assert spark.read.parquet(f"{out}/responses").count() == len(statuses)
    for result in results:
        expected = patients_by_request[result["log_row"]]
        assert result["entities"] == len(expected)
        if not expected:
            assert (result["error"], result["response"]) == (
                statuses[result["log_row"]],
                None,
            )
            continue
        response = json.loads(result["response"])
        assert (result["error"], response["ScoreDisplayed"]) == (None, "ICU")
        assert extract_scores(response) == [patient["score"] for patient in expected]
        assert [csn for csn, _ in response["EntityId"]] == [
            patient["csn"] for patient in expected
        ]


@pytest.mark.parametrize(
    "job", [requests.request_validation, scoring.icu_request_scoring]
)
def test_rejected_messages_are_quarantined_unchanged(spark, out, job):
    # Synthetic data: a valid request, a truncated request, and a log row that is not a request.
    log_rows = [
        (1, 10, make_request(["5"], asa=["3"])),
        (2, 11, "{'Data': {'as"),
        (3, None, "x"),
    ]
    job(spark, inputs_with(payload_log=table(spark, "payload_log", log_rows)), out)
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (2, 11, "bad_json", "{'Data': {'as")
    ]


def test_score_is_independent_of_request_format_and_other_patients(spark):
    patient = {"age_years": "81", "asa": "4", "procedure_text": "open hip repair"}
    by_display_name = {
        name.replace("_", " ").title(): [value] for name, value in patient.items()
    }
    messages = [
        make_request(["1"], **{name: [value] for name, value in patient.items()}),
        make_request(
            ["1", "2"], **{name: [value, "20"] for name, value in patient.items()}
        ).replace("'", '"'),
        "{'modelInput': " + make_request(["1"], **by_display_name) + "}",
    ]
    log_df = table(
        spark,
        "payload_log",
        [(i, i, message, None, None) for i, message in enumerate(messages)],
    )
    request_scores_df = scoring.icu_request_scoring(
        spark, inputs_with(payload_log=log_df)
    ).filter("csn = '1'")
    feed_df = make_df(
        spark,
        "feed_id bigint, csn bigint, age_years string, asa string, procedure_text string",
        [patient],
    )
    (feed_result,) = collect_dicts(
        scoring.icu_feed_scoring(spark, inputs_with(live_feed=feed_df))
    )
    assert [row["score"] for row in collect_dicts(request_scores_df)] == [
        feed_result["score"]
    ] * 3


def test_missing_tree_inputs_are_reported_and_take_null_branch(spark, out):
    leaves = [Node(None, None, None, None, None, value, 1.0) for value in (-1.0, 2.0)]
    trees_df = build_models_table(
        spark,
        {"icu": TreeModel(((Node("retired", 0.5, 1, 2, 2, None, 2.0), *leaves),))},
    )
    scores_df = scoring.icu_feed_scoring(spark, inputs_with(model_trees=trees_df), out)
    assert {row["margin"] for row in collect_dicts(scores_df)} == {2.0}
    assert json.loads(Path(out, "missing_inputs.json").read_text()) == ["retired"]


def test_report_requests_are_explained_or_quarantined(spark, out):
    valid_request = make_request(
        ["7", "8"], age=["80", "80"], anesthesia_type=["1", "0"]
    ).replace("'", '"')
    # The second request is intentionally truncated.
    requests_df = make_df(
        spark,
        "export_id bigint, request string",
        [(1, valid_request), (2, valid_request[:9])],
    )
    scoring.score_report_requests(spark, inputs_with(), requests_df, out)
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (2, "bad_json", valid_request[:9])
    ]
    responses = [
        json.loads(row["response"])
        for row in collect_dicts(spark.read.parquet(f"{out}/responses"))
    ]
    assert sorted(response["ScoreDisplayed"] for response in responses) == [
        "AKI",
        "Death_in_30d",
    ]
    for response in responses:
        assert [score is None for score in extract_scores(response)] == [False, True]
        assert response["FeatureContributions"]["age"]["Contributions"][0] > 0


def test_feature_matrix_is_saved_with_feature_names(spark, out):
    matrix = collect_dicts(scoring.icu_feature_matrix(spark, inputs_with(), out))
    feature_names = json.loads(Path(out, "elements.json").read_text())
    assert {len(row["features"]) for row in matrix} == {len(feature_names)}
    assert (
        feature_names[-2:] == ["em_15", "bow_na"] and "race_group=nan" in feature_names
    )


def test_explained_responses_have_an_entry_for_every_row(spark, awkward, tmp_path):
    scores_df = scoring.mortality_scoring(spark, awkward, str(tmp_path / "scores"))
    rows_by_export = group_rows(collect_dicts(scores_df), "export_id", "row_id")
    assert spark.read.parquet(str(tmp_path / "scores/responses")).count() == len(
        rows_by_export
    )
    contributions = {
        row[:3]: row[-1]
        for row in collect_sorted_tuples(
            explanations.tree_contributions(spark, awkward)
        )
    }

    results = collect_dicts(
        scoring.explained_response_documents(spark, awkward, str(tmp_path / "both"))
    )
    assert len(results) == 2 * len(rows_by_export)
    assert {path.name for path in tmp_path.glob("both/responses/model*")} == {
        "model_name=aki",
        "model_name=mortality",
    }
    for result in results:
        rows, response = rows_by_export[result["export_id"]], json.loads(
            result["response"]
        )
        assert (result["entities"], result["scored"]) == (
            len(rows),
            sum(not row["excluded"] for row in rows),
        )
        assert response["EntityId"] == [[row["mrn"], "MRN"] for row in rows]
        assert (
            response["ScoreDisplayed"]
            == {"mortality": "Death_in_30d", "aki": "AKI"}[result["model_name"]]
        )
        if result["model_name"] == "mortality":
            assert extract_scores(response) == [row["score"] for row in rows]
        for feature in REPORT_FEATURES:
            expected = [
                contributions.get((result["model_name"], row["row_id"], feature))
                for row in rows
            ]
            assert response["FeatureContributions"][feature][
                "Contributions"
            ] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("spacing", [1, 10**6], ids=["dense ids", "sparse ids"])
def test_large_export_produces_single_ordered_document(spark, spacing):
    ids = range(-100_000, 100_001)
    explained_df = (
        spark.range(ids.start, ids.stop)
        .repartition(5)
        .selectExpr(
            *(
                f"id * {spacing} AS row_id",
                "1L AS export_id",
                "'aki' AS model_name",
                "string(id) AS mrn",
            ),
            *(
                "if(id % 3 = 0, NULL, id / 4) AS score",
                "if(id % 3 = 0, NULL, array(id / 2, 1D)) AS points",
            ),
        )
    )
    ((*summary, response_json),) = collect_sorted_tuples(
        build_export_responses(explained_df, ["age", 'a "b"'])
    )
    assert summary == [1, "aki", 200_001, 133_334]
    response = json.loads(response_json)
    assert response["EntityId"] == [[str(n), "MRN"] for n in ids]
    assert extract_scores(response) == [n / 4 if n % 3 else None for n in ids]
    assert response["FeatureContributions"] == {
        "age": {"Contributions": [n / 2 if n % 3 else None for n in ids]},
        'a "b"': {"Contributions": [1 if n % 3 else None for n in ids]},
    }
    with pytest.raises(SparkRuntimeException, match="export 1 would exceed 1000 bytes"):
        build_export_responses(explained_df, ["age"], max_bytes=1000).collect()


def test_oversized_request_is_still_validated(spark):
    def get_status(suffix: str) -> list[tuple]:
        prefix = """'{"Data": {"EntityId": [["1", "CSN"]], "note": ["', repeat('x', 21000000)"""
        log_df = spark.range(1).selectExpr(
            "id AS log_row", "id AS error_id", f"concat({prefix}, id, '{suffix}') AS m"
        )
        return collect_sorted_tuples(parse_request_json(log_df, "m").select("status"))

    assert get_status('"]') == [("bad_json",)]
    assert get_status('"]}}') == [("ok",)]


def test_scoring_accepts_spec_and_lab_levels_as_json_files(spark, tmp_path):
    spec_path = str(tmp_path / "spec.json")
    levels_path = tmp_path / "levels.json"
    FeatureSpec.from_inputs(spark, inputs_with()).save(spark, spec_path)
    levels_path.write_text(
        json.dumps(
            NameMap.load(spark, inputs_with(), "feed").translation(
                "field_name", "lab_levels"
            )
        )
    )
    name_map_df = read_table(spark, inputs_with(), "name_map").drop("lab_levels")
    json_inputs = inputs_with(
        feature_spec=spec_path, level_map=str(levels_path), name_map=name_map_df
    )
    assert_tables_equal(
        scoring.icu_feed_scoring(spark, json_inputs),
        scoring.icu_feed_scoring(spark, inputs_with()),
    )


def test_fitted_spec_encodes_unseen_cases_and_live_feed(spark, out):
    train_rows = [
        (1, "1", "HIP", 40, 1),
        (2, "2", "EYE", 60, 0),
        (3, "nan", None, 50, -1),
    ]
    schema = "caseid bigint, sex string, surg_type string, albumin double, htn double"
    spec_path = f"{out}/feature_spec.json"
    cohort.feature_spec_fit(
        spark, {"preop_cases": make_df(spark, schema, train_rows)}, out
    )
    unseen_df = make_df(
        spark,
        schema,
        [
            (7, "2", "EAR", 70, 1),
            (8, None, "HIP", -1, None),
            (8, None, "HIP", -1, None),
        ],
    )
    assert collect_sorted_tuples(
        cohort.saved_spec_encoding(
            spark, {"preop_cases": unseen_df}, spec_path=spec_path
        )
    ) == [
        (7, [0, 1, 0, 0, 0, 1, 2, 1]),
        (8, [0, 0, 1, 0, 1, 0, 0, 0]),
    ]
    feed_df = table(
        spark, "live_feed", [{"feed_id": 1, "sex_id": "2", "albumin": "45"}]
    )
    ((_, vector),) = collect_sorted_tuples(
        scoring.icu_feature_matrix(
            spark, inputs_with(feature_spec=spec_path, live_feed=feed_df)
        )
    )
    assert vector[:8] == [1, 0, 0, 0, 0, 1, -0.5, 0]


@pytest.mark.parametrize("size", [8, 3])
def test_sample_requests_contain_raw_values_of_first_rows(spark, awkward, out, size):
    def extract_raw_value(cell):
        return (
            cell[cell.find("{") + 1 : cell.rfind("}")]
            if cell and 0 <= cell.find("{") < cell.rfind("}")
            else None
        )

    rows_by_export = group_rows(
        collect_dicts(read_table(spark, awkward, "report_cells")), "export_id", "row_id"
    )
    actual = collect_sorted_tuples(
        requests.report_to_requests(spark, awkward, out, sample_size=size)
    )
    assert [row[0] for row in actual] == sorted(rows_by_export)
    assert list(Path(out, "requests").glob("*.json"))
    for export_id, entities, first_row_id, last_row_id, request_json in actual:
        sample = rows_by_export[export_id][:size]
        assert (entities, first_row_id, last_row_id) == (
            len(sample),
            sample[0]["row_id"],
            sample[-1]["row_id"],
        )
        data = {
            name: [extract_raw_value(row[name]) for row in sample]
            for name in REPORT_FEATURES
        }
        assert json.loads(request_json) == {
            "Data": data
            | {"EntityId": [[extract_raw_value(row["mrn"]), "MRN"] for row in sample]}
        }

"""Tests for using a site's metadata document as the feed's feature spec."""

from __future__ import annotations

import json

from riskward.models.spec import FeatureSpec
from riskward.plans.metadata import metadata_document_load
from riskward.plans.scoring import icu_feed_scoring
from tests.support import assert_tables_equal, inputs_with, table, collect_sorted_tuples

INDICATORS = [
    "race_group_-1.0",
    "race_group_1.0",
    "race_group_nan",
    "htn_False",
    "htn_True",
    "htn_nan",
]
RANGES = {"min": [30, 110], "max": [200, 170]}
METADATA_DOCUMENT = {
    "binary_var_name": ["cad"],
    "categorical_name": ["race_group", "htn"],
    "ordinal_variables": ["asa"],
    "continuous_variables": ["sodium", "pulse"],
    "norm_value_cont": {
        "cont_names": ["pulse", "sodium"],
        "mean": [70, 140],
        "std": [10, None],
        **RANGES,
    },
    "norm_value_ord": {
        "ord_names": ["asa"],
        "mean": [2],
        "std": [0.5],
        "min": [1],
        "max": [5],
    },
    "train_mean_cont": [75, 140],
    "train_median_ord": [3],
    "levels": {"race_group": [-1, 1], "htn": [False, True]},
    "encoded_var": INDICATORS,
    "column_all_names": [
        "asa",
        "pulse",
        "person_integer",
        *INDICATORS,
        "cad",
        "sodium",
        "not_described",
    ],
}


def test_metadata_defines_feature_types_order_statistics_and_levels(
    spark, tmp_path, out
):
    (path := tmp_path / "metadata.json").write_text(json.dumps(METADATA_DOCUMENT))
    rows = [
        {"feed_id": 1, "asa": "1", "pulse": "90", "race": "2", "htn": "1", "cad": "1"},
        {"feed_id": 2, "race": "1"},
    ]
    inputs = inputs_with(
        feature_spec=str(path), live_feed=table(spark, "live_feed", rows)
    )
    assert collect_sorted_tuples(metadata_document_load(spark, inputs, out)) == [
        (0, "asa", "asa", None, 0, -2, 2),
        (1, "pulse", "pulse", None, 1.25, 0.5, 2),
        (2, "race_group_-1.0", "race_group", -1, 0, 0, 0),
        (3, "race_group_1.0", "race_group", 1, 0.5, 0, 1),
        (4, "race_group_nan", "race_group", None, 0.5, 0, 1),
        (5, "htn_False", "htn", 0, 0, 0, 0),
        (6, "htn_True", "htn", 1, 0.5, 0, 1),
        (7, "htn_nan", "htn", None, 0.5, 0, 1),
        (8, "cad", "cad", None, 0.5, 0, 1),
        (9, "sodium", "sodium", None, None, None, None),
        (10, "not_described", "not_described", None, None, None, None),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/matrix"))[0] == (
        1,
        [-2, 2, 0, 1, 0, 0, 1, 0, 1, None, None],
    )


def test_scores_from_metadata_document_match_spec_table(spark, tmp_path):
    FeatureSpec.from_inputs(spark, inputs_with()).save_as_metadata(
        spark, path := str(tmp_path / "metadata.json")
    )
    assert_tables_equal(
        icu_feed_scoring(spark, inputs_with(feature_spec=path)),
        icu_feed_scoring(spark, inputs_with()),
    )

"""Tests for the node audit and learning curve, using a model and dataset small enough to verify by hand."""

from __future__ import annotations

import math

import pytest

from riskward.models.trees import Node, TreeModel, load_models, build_models_table
from riskward.plans.tree_review import tree_learning_curve, tree_node_audit
from tests.support import (
    make_df,
    inputs_with,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

LOG_ODDS = math.log(3)


def make_leaf(value: float, cover: float = 1.0) -> Node:
    return Node(None, None, None, None, None, value, cover)


# After this tree, the predicted probability is 1/4 for age < 60 and 3/4 for age >= 60 or null.
AGE_SPLIT_TREE = (
    Node("age", 60.0, 1, 2, 2, None, 10.0),
    make_leaf(-LOG_ODDS, 9.0),
    make_leaf(LOG_ODDS),
)
# No case reaches the age threshold, so this tree triples the odds for every case and increases the loss.
HARMFUL_TREE = (
    Node("age", 200.0, 1, 2, 1, None, 2.0),
    make_leaf(LOG_ODDS),
    make_leaf(0.0),
)
INTERCEPT_TREE = (make_leaf(0.0),)
AGES_AND_LABELS = [
    (30.0, 0.0),
    (40.0, 0.0),
    (60.0, 1.0),
    (None, 1.0),
    (80.0, 0.0),
    (90.0, None),
]


def make_registry(spark, cases):
    """Build test inputs with the intercept tree stored last and every case and outcome row duplicated."""
    model = TreeModel((AGE_SPLIT_TREE, HARMFUL_TREE, INTERCEPT_TREE))
    indexed_cases = list(enumerate(cases)) * 2
    return inputs_with(
        model_trees=build_models_table(spark, {"mortality": model, "aki": model}),
        preop_cases=table(
            spark,
            "preop_cases",
            [{"caseid": i, "age": age} for i, (age, _) in indexed_cases],
        ),
        case_outcomes=table(
            spark,
            "case_outcomes",
            [{"caseid": i, "aki": label} for i, (_, label) in indexed_cases],
        ),
    )


def test_node_audit_reports_case_counts_and_split_gain(spark):
    audit_rows = collect_dicts(
        tree_node_audit(spark, make_registry(spark, AGES_AND_LABELS))
    )
    metric_cols = (
        "cases",
        "events",
        "nulls",
        "gradient",
        "cover",
        "gain",
        "left_share",
        "trained_left_share",
    )
    actual = {
        (row["model_name"], row["tree_no"], row["node"]): [
            row[name] for name in metric_cols
        ]
        for row in audit_rows
    }
    assert len(audit_rows) == len(actual) == 2 * 7
    assert actual["aki", 1, 0] == pytest.approx(
        [5, 2, 1, 0.5, 1.25, 1 / 1.5 + 0.25 / 1.75 - 0.25 / 2.25, 0.4, 0.9]
    )
    assert actual["aki", 1, 2] == pytest.approx(
        [3, 2, None, -0.5, 0.75, None, None, None]
    )
    assert actual["aki", 2, 0] == pytest.approx([5, 2, 1, 0.75, 15 / 16, 0, 1, 0.5])
    assert actual["aki", 2, 2] == [0, 0, None, 0, 0, None, None, None]
    assert actual["mortality", 1, 0] == [0, 0, 0, 0, 0, 0, None, 0.9]


def test_learning_curve_prunes_harmful_tree_and_keeps_all_trees_without_labeled_cases(
    spark, out
):
    curve = collect_sorted_tuples(
        tree_learning_curve(spark, make_registry(spark, AGES_AND_LABELS), out)
    )
    assert curve[:3] == [
        pytest.approx(("aki", 0, 5, 2, 2.5, math.log(2), 0.25, True)),
        pytest.approx(
            ("aki", 1, 5, 2, 2.75, -math.log(0.75**4 * 0.25) / 5, 13 / 80, True)
        ),
        pytest.approx(
            ("aki", 2, 5, 2, 3.7, -math.log(0.5**2 * 0.9**2 * 0.1) / 5, 1.33 / 5, False)
        ),
    ]
    assert curve[3:] == [
        ("mortality", tree_no, 0, 0, 0, None, None, True) for tree_no in range(3)
    ]
    saved_models = load_models(
        spark.read.parquet(f"{out}/model_trees.parquet"), ["mortality", "aki"]
    )
    assert saved_models == {
        "mortality": TreeModel((INTERCEPT_TREE, AGE_SPLIT_TREE, HARMFUL_TREE)),
        "aki": TreeModel((INTERCEPT_TREE, AGE_SPLIT_TREE)),
    }


def test_loss_is_finite_for_confident_misprediction(spark):
    cases_df = make_df(spark, "label int", [(0,), (1,), (2,), (None,)]).repartition(3)
    (sums,) = collect_dicts(TreeModel(((make_leaf(800.0),),)).node_sums(cases_df, {}))
    assert (sums["cases"], sums["expected"], sums["loss"], sums["squared_error"]) == (
        2,
        2,
        800,
        1,
    )


def test_node_audit_rejects_unknown_dataset_split(spark):
    with pytest.raises(ValueError, match="train or test"):
        tree_node_audit(spark, inputs_with(), split="validation")

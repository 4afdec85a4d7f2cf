"""Tests for tree scores and Shapley values against a brute-force reference that enumerates all coalitions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from riskward.models.report import ReportScorer
from riskward.models.trees import (
    Node,
    TreeModel,
    load_models,
    build_models_table,
    with_margins,
)
from riskward.plans import explanations, recodes, scoring
from riskward.sources.schemas import REPORT_FEATURES
from tests.support import make_df, collect_dicts, collect_sorted_tuples

INPUTS = ["age", "asa", "bmi", "service=250", "service=10", "no_such_input"]
SCHEMA = "id int, excluded boolean, " + ", ".join(
    f"{name} {'string' if name in ('service', 'anesthesia_type') else 'double'}"
    for name in REPORT_FEATURES
)


def make_random_tree(
    rng: random.Random, max_depth: int, leaf_prob: float
) -> tuple[Node, ...]:
    nodes: list = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node_index = len(nodes)
        nodes.append(Node(None, None, None, None, None, rng.uniform(-1, 1), cover))
        if remaining_depth and (node_index == 0 or rng.random() > leaf_prob):
            left_share = rng.uniform(0.01, 0.99)
            children = build_subtree(
                remaining_depth - 1, cover * left_share
            ), build_subtree(remaining_depth - 1, cover * (1 - left_share))
            split = rng.choice(INPUTS), rng.choice([0.5, 1.0, 2.0])
            nodes[node_index] = Node(
                *split, *children, rng.choice(children), None, cover
            )
        return node_index

    build_subtree(max_depth, 1000.0)
    return tuple(nodes)


def coalition_value(tree, patient, coalition, node_index=0):
    node = tree[node_index]
    if node.input_name is None:
        return node.leaf_value
    if node.input_name not in coalition:
        children = (node.left_child, node.right_child)
        return (
            sum(
                tree[child].cover * coalition_value(tree, patient, coalition, child)
                for child in children
            )
            / node.cover
        )
    feature, is_category, level = node.input_name.partition("=")
    value = (
        float(patient.get(feature) == level) if is_category else patient.get(feature)
    )
    child = (
        node.null_child
        if value is None
        else node.left_child if value < node.threshold else node.right_child
    )
    return coalition_value(tree, patient, coalition, child)


def brute_force_shapley(model, patient):
    by_feature = dict.fromkeys(REPORT_FEATURES, 0.0)
    for tree in model.trees:
        for input_name in INPUTS:
            other_inputs = [name for name in INPUTS if name != input_name]
            for coalition in (
                subset
                for size in range(len(INPUTS))
                for subset in combinations(other_inputs, size)
            ):
                marginal_gain = coalition_value(
                    tree, patient, {input_name, *coalition}
                ) - coalition_value(tree, patient, coalition)
                if (feature := input_name.partition("=")[0]) in by_feature:
                    by_feature[feature] += (
                        marginal_gain
                        / len(INPUTS)
                        / math.comb(len(other_inputs), len(coalition))
                    )
    return list(by_feature.values())


@pytest.fixture(scope="module")
def model():
    rng = random.Random(5)
    return TreeModel(
        tuple(
            make_random_tree(rng, *params)
            for params in [(0, 0), (1, 0), (4, 0.2), (7, 0), (15, 0.45)]
        )
    )


@pytest.fixture(scope="module")
def patients():
    choice = random.Random(6).choice
    return [
        {"id": i, "excluded": False, "service": choice(["250", "10", "unseen", None])}
        | {name: choice([None, 0.0, 0.5, 1.0, 3.0]) for name in ("age", "asa", "bmi")}
        for i in range(24)
    ]


@pytest.mark.parametrize("max_compiled_nodes", [10_000, 0], ids=["expression", "arrow"])
def test_margin_equals_sum_of_reached_leaf_values(
    spark, model, patients, max_compiled_nodes
):
    input_exprs = {name: name for name in INPUTS[:3]} | {
        f"service={code}": f"double(service <=> '{code}')" for code in (250, 10)
    }
    margins_df = with_margins(
        make_df(spark, SCHEMA, patients),
        ["id"],
        {"margin": model},
        input_exprs,
        max_compiled_nodes,
    )
    expected = [
        sum(coalition_value(tree, patient, INPUTS) for tree in model.trees)
        for patient in patients
    ]
    assert [margin for _, margin in collect_sorted_tuples(margins_df)] == pytest.approx(
        expected
    )


def test_contributions_match_exact_shapley_values(spark, model, patients):
    for row in collect_dicts(
        ReportScorer({"m": model}).explain(
            make_df(spark, SCHEMA, patients).coalesce(1), ["id"]
        )
    ):
        assert row["log_odds"] == pytest.approx(
            brute_force_shapley(model, patients[row["id"]]), abs=1e-12
        )
        assert row["base"] == pytest.approx(
            sum(coalition_value(tree, {}, []) for tree in model.trees)
        )


def test_single_leaf_model_has_zero_contributions(spark, patients):
    scorer = ReportScorer(
        {"m": TreeModel(((Node(None, None, None, None, None, -2.0, 10.0),),))}
    )
    for row in collect_dicts(scorer.explain(make_df(spark, SCHEMA, patients), ["id"])):
        assert (row["margin"], set(row["points"])) == (-2.0, {0.0})


def test_models_round_trip_through_table(spark, model):
    models_df = build_models_table(spark, {"m": model})
    assert load_models(models_df, ["m"]) == {"m": model}
    with pytest.raises(ValueError, match="other"):
        load_models(models_df, ["m", "other"])


def test_load_models_rejects_model_too_large_to_broadcast(spark, model, monkeypatch):
    monkeypatch.setattr("riskward.models.trees.MAX_NODES", model.size - 1)
    with pytest.raises(ValueError, match="nodes"):
        load_models(build_models_table(spark, {"m": model}), ["m"])


@pytest.fixture(scope="module")
def contributions(spark, awkward):
    by_patient = defaultdict(list)
    for row in collect_dicts(explanations.tree_contributions(spark, awkward)):
        by_patient[row["model_name"], row["row_id"]].append(row)
    return by_patient


def test_deployed_contributions_sum_to_margin(spark, awkward, contributions):
    scores = [
        row
        for row in collect_dicts(scoring.aki_scoring(spark, awkward))
        if not row["excluded"]
    ]
    assert 2 * len(scores) == len(contributions)
    for score in scores:
        rows = contributions["aki", score["row_id"]]
        assert sorted(row["feature"] for row in rows) == sorted(REPORT_FEATURES)
        assert rows[0]["base"] + sum(row["log_odds"] for row in rows) == pytest.approx(
            score["margin"], abs=1e-9
        )
        scores_without_feature = [
            100 / (1 + math.exp(row["log_odds"] - score["margin"])) for row in rows
        ]
        assert [score["score"] - row["points"] for row in rows] == pytest.approx(
            scores_without_feature, abs=1e-9
        )


def test_top_contributors_are_five_largest_by_absolute_points(
    spark, awkward, contributions
):
    expected = []
    for key, rows in contributions.items():
        ranked = sorted(
            rows, key=lambda row: (-round(abs(row["points"]), 9), row["feature"])
        )
        expected += [
            (*key, rank, row["feature"]) for rank, row in enumerate(ranked[:5], start=1)
        ]
    assert [
        row[:4]
        for row in collect_sorted_tuples(explanations.top_contributors(spark, awkward))
    ] == sorted(expected)


def test_feature_importance_averages_contributions(spark, awkward, contributions):
    features_by_row_id = {
        row["row_id"]: row
        for row in collect_dicts(recodes.report_recode(spark, awkward))
    }
    by_feature = defaultdict(list)
    for row in (row for rows in contributions.values() for row in rows):
        by_feature[row["model_name"], row["feature"]].append(row)
    actual = collect_sorted_tuples(explanations.feature_importance(spark, awkward))
    assert len(actual) == len(by_feature)
    for model_name, feature, *metrics in actual:
        rows = by_feature[model_name, feature]
        points_when_null = [
            row["points"]
            for row in rows
            if features_by_row_id[row["row_id"]][feature] is None
        ]
        mean_abs_values = [
            sum(abs(row[name]) for row in rows) / len(rows)
            for name in ("log_odds", "points")
        ]
        mean_points_when_null = (
            sum(points_when_null) / len(points_when_null) if points_when_null else None
        )
        assert metrics == pytest.approx(
            [len(rows), *mean_abs_values, len(points_when_null), mean_points_when_null]
        )

"""Jobs that compute per-feature contributions to mortality and acute kidney injury (AKI) scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import array, column, literal
from riskward.models.learners import (
    FIRST_ORDER,
    TrainedModel,
    boosted_trees,
    load_as_trees,
    logistic_regression,
)
from riskward.models.linear import LinearExplainer
from riskward.models.report import ReportScorer
from riskward.operators.columns import aggregate, with_columns
from riskward.plans.training import TrainingSet
from riskward.profiles import report
from riskward.sources.storage import new_temp_path
from riskward.sources.tables import Inputs, read_table


def _load_included_patients(
    spark: SparkSession, inputs: Inputs, scorer: ReportScorer
) -> DataFrame:
    return report.recode_included(
        read_table(spark, inputs, "report_cells", spread=True), scorer.features
    )


def tree_contributions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact Shapley values per deployed model, patient and feature, in log-odds and percentage points."""
    scorer = ReportScorer.load(spark, inputs)
    contributions_df = scorer.contributions(
        _load_included_patients(spark, inputs, scorer), ["row_id"]
    )
    return contributions_df.selectExpr(
        "model_name", "row_id", "feature", "base", "log_odds", "points"
    )


def top_contributors(spark: SparkSession, inputs: Inputs, count: int = 5) -> DataFrame:
    """Return each patient's top features by absolute contribution, ranked within the row to avoid a shuffle."""
    scorer = ReportScorer.load(spark, inputs)
    # Round so that floating-point noise does not outrank features with zero contribution.
    ranking_expr = f"""transform(points, (shift, i) -> struct(
        -floor(abs(shift) * 1e9 + 0.5D) AS rank, {literal(scorer.features.names)}[i] AS feature, shift AS points
    ))"""
    return (
        scorer.explain(_load_included_patients(spark, inputs, scorer), ["row_id"])
        .selectExpr(
            "model_name",
            "row_id",
            f"posexplode(slice(sort_array({ranking_expr}), 1, {count})) AS (place, top)",
        )
        .selectExpr(
            "model_name", "row_id", "place + 1 AS place", "top.feature", "top.points"
        )
    )


def feature_importance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each feature's mean absolute contribution per deployed model, and its mean contribution when null."""
    scorer = ReportScorer.load(spark, inputs)
    null_mask = array(f"{column(name)} IS NULL" for name in scorer.features.names)
    patients_df = with_columns(
        _load_included_patients(spark, inputs, scorer), {"absent": null_mask}
    )
    return aggregate(
        scorer.contributions(patients_df, ["absent"]),
        ["model_name", "feature"],
        {
            "scored": "count(*)",
            "mean_abs_log_odds": "avg(abs(log_odds))",
            "mean_abs_points": "avg(abs(points))",
            "null_rows": "count_if(absent[slot])",
            "mean_points_when_null": "avg(if(absent[slot], points, NULL))",
        },
    )


def trained_tree_contributions(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    max_depth: int | None = None,
    min_leaf_cases: int | None = None,
    min_info_gain: float | None = None,
    method: str = FIRST_ORDER,
) -> DataFrame:
    """Train a new mortality model, save it as ``model``, and score and explain the exported patients with it."""
    learner = boosted_trees(max_depth, min_leaf_cases, min_info_gain, method)
    model_dir = f"{out_dir or new_temp_path(spark, 'trained-trees')}/model"
    training_set = TrainingSet.load(spark, inputs)
    training_set.train(
        "mortality", training_set.plain_preparation(), learner, model_dir
    )
    scorer = ReportScorer(
        {"mortality": load_as_trees(spark, model_dir)}, training_set.features
    )
    contributions_df = scorer.contributions(
        _load_included_patients(spark, inputs, scorer), ["row_id"]
    )
    return contributions_df.selectExpr(
        "row_id", "feature", "score", "margin", "base", "log_odds", "points"
    )


def linear_contributions(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Train the logistic regression mortality model and explain every training case. Writes ``coefficients``."""
    training_set = TrainingSet.load(spark, inputs)
    cases_df = training_set.labelled("mortality")
    preprocessor = training_set.imputing_preparations(["mortality"])["mortality"]
    explainer = LinearExplainer.fit(
        TrainedModel.fit(cases_df, preprocessor, logistic_regression), cases_df
    )
    explainer.coefficient_table(spark).write.parquet(
        f"{out_dir or new_temp_path(spark, 'linear-model')}/coefficients"
    )
    return explainer.contributions(cases_df, ["caseid"], training_set.features.names)

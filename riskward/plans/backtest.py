"""Jobs that backtest the deployed mortality and acute kidney injury (AKI) models against historical outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import case_when
from riskward.models.report import ReportScorer
from riskward.operators.columns import (
    with_columns,
    create_single_column_df,
    union_by_name,
)
from riskward.operators.ranks import binned_roc_auc, roc_auc
from riskward.plans.cohort import read_registry
from riskward.profiles import registry
from riskward.sources.schemas import LABELS
from riskward.sources.tables import Inputs


def cohort_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every historical case with each deployed model and attach the observed outcome as the label."""
    cases_df = registry.build_backtest_set(*read_registry(spark, inputs))
    scores_df = ReportScorer.load(spark, inputs).score(
        cases_df, ["caseid", "surg_type", *LABELS.values()]
    )
    label_expr = case_when(
        (f"model_name = '{model_name}'", label_col)
        for model_name, label_col in LABELS.items()
    )
    return scores_df.selectExpr(
        "model_name", "caseid", "surg_type", f"{label_expr} AS label", "margin", "score"
    )


def _backtest_with_placeholder_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add one unlabelled row per model to the backtest, so every model is reported without affecting the metrics."""
    return union_by_name(
        [
            cohort_backtest(spark, inputs),
            with_columns(
                create_single_column_df(spark, "model_name", LABELS), {"margin": "0D"}
            ),
        ]
    )


def backtest_auc(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each deployed model's exact ROC AUC, overall (scope ``all``) and by surgery type (scope ``type``)."""
    scope_expr = (
        "explode(if(label IS NULL, array('all'), array('all', 'type'))) AS scope"
    )
    exploded_df = _backtest_with_placeholder_rows(spark, inputs).selectExpr(
        "*", scope_expr
    )
    scoped_df = with_columns(
        exploded_df, {"surg_type": "if(scope = 'type', surg_type, NULL)"}
    )
    return roc_auc(scoped_df, ["model_name", "scope", "surg_type"], "margin")


def approx_backtest_auc(
    spark: SparkSession, inputs: Inputs, tolerance: float = 0.005
) -> DataFrame:
    """Approximate each deployed model's ROC AUC to within ``tolerance``. Cheap enough for frequent checks.

    Falls back to the exact AUC if scores are concentrated in so few bins that the error bound exceeds ``tolerance``.
    """
    scores_df = _backtest_with_placeholder_rows(spark, inputs)
    estimates = binned_roc_auc(scores_df, ["model_name"], "margin").toArrow()
    if any(
        error is not None and error > tolerance
        for error in estimates["max_error"].to_pylist()
    ):
        return roc_auc(scores_df, ["model_name"], "margin")
    return spark.createDataFrame(estimates.drop_columns("max_error"))

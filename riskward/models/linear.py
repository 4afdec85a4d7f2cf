"""Exact feature contributions for logistic regression: each coefficient times its mean-centred input."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskward.functions.risk import points
from riskward.functions.sql import Sql, array, literal
from riskward.models.learners import Preparation, TrainedModel
from riskward.operators.columns import aggregate, project, project_without_pushdown


@dataclass(frozen=True)
class LinearExplainer:
    """Explains a logistic model using its coefficients and the mean of each input over the rows being explained."""

    preparation: Preparation
    intercept: float
    coefficients: list[float]
    means: list[float]

    @classmethod
    def fit(cls, model: TrainedModel, df: DataFrame) -> LinearExplainer:
        """Compute the input means over ``df``, which serve as the baseline for contributions."""
        inputs_df = model.preparation.inputs(df, []).selectExpr(
            "posexplode_outer(inputs) AS (slot, value)"
        )
        means = [
            mean
            for _, mean in sorted(
                aggregate(inputs_df, ["slot"], {"mean": "avg(value)"}).collect()
            )
        ]
        classifier = model.classifier
        return cls(
            model.preparation,
            classifier.intercept,
            classifier.coefficients.toArray().tolist(),
            means,
        )

    @property
    def base(self) -> float:
        """The mean log-odds."""
        return self.intercept + sum(
            coefficient * mean
            for coefficient, mean in zip(self.coefficients, self.means)
        )

    @property
    def _sources(self) -> list[str]:
        """The source feature of each encoded input."""
        return [name.partition("=")[0] for name in self.preparation.encoder.inputs]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per model input, plus one for the intercept."""
        columns = {
            "input_name": ["(intercept)", *self.preparation.encoder.inputs],
            "feature": [None, *self._sources],
            "coefficient": [self.intercept, *self.coefficients],
            "mean": [1.0, *self.means],
        }
        return spark.createDataFrame(pa.table(columns))

    def contributions(
        self, df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
    ) -> DataFrame:
        """Return ``margin``, ``base``, ``log_odds`` and percentage ``points`` for each input row and ``feature``."""

        def contribution_sql(feature: str) -> Sql:
            terms = (
                f"{literal(self.coefficients[idx])} * (inputs[{idx}] - {literal(self.means[idx])})"
                for idx, source in enumerate(self._sources)
                if source == feature
            )
            return " + ".join(terms) or "0D"

        base = literal(self.base)
        contributions_df = project_without_pushdown(
            self.preparation.inputs(df, keep_cols),
            keep_cols,
            {"_parts": array(map(contribution_sql, features))},
        )
        margins_df = contributions_df.selectExpr(
            "*", f"aggregate(_parts, {base}, (total, part) -> total + part) AS margin"
        )
        return project(
            margins_df.selectExpr(
                *keep_cols, "margin", "posexplode(_parts) AS (slot, log_odds)"
            ),
            keep_cols,
            {
                "feature": f"get({literal(features)}, slot)",
                "margin": "margin",
                "base": base,
                "log_odds": "log_odds",
                "points": points("margin", "log_odds"),
            },
        )

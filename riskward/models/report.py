"""Scores and explains recoded patient records with the mortality and kidney tree models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.risk import percent, points
from riskward.functions.sql import Sql, array, column, literal, struct
from riskward.models.trees import TreeModel, load_models, with_margins
from riskward.operators.columns import with_columns, project
from riskward.profiles.report import DEPLOYED_FEATURES, FeatureSet
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import LABELS
from riskward.sources.tables import Inputs, read_table, resolve_source


def load_model_name_map(spark: SparkSession, inputs: Inputs) -> NameMap | None:
    path = resolve_source(inputs, "model_trees")
    return NameMap.saved_in(spark, f"{path}/..") if isinstance(path, str) else None


@dataclass(frozen=True)
class ReportScorer:
    """Applies named tree models to the report features. No method shuffles, so all support streaming DataFrames."""

    models: Mapping[str, TreeModel]
    features: FeatureSet = DEPLOYED_FEATURES

    @classmethod
    def load(
        cls, spark: SparkSession, inputs: Inputs, names: Sequence[str] = tuple(LABELS)
    ) -> ReportScorer:
        """Load the trees, taking feature names from the name map saved with them, if any (trained models have one)."""
        name_map = load_model_name_map(spark, inputs)
        models = load_models(read_table(spark, inputs, "model_trees"), names)
        return cls(models, FeatureSet.of(name_map) if name_map else DEPLOYED_FEATURES)

    @property
    def inputs(self) -> dict[str, Sql]:
        """The SQL expression for each model input.

        Numeric features pass through. One-hot inputs such as ``service=250`` are 1 for that category and 0 for any
        other value or null.
        """
        inputs = {name: column(name) for name in self.features.numbers}
        for model in self.models.values():
            for name in model.inputs:
                feature, separator, level = name.partition("=")
                if separator and feature in self.features.categories:
                    inputs[name] = f"if({column(feature)} = {literal(level)}, 1D, 0D)"
        return inputs

    def score(self, patients: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per patient and ``model_name``, with ``margin`` in log-odds and ``score`` in percent."""
        margins_df = with_margins(
            patients,
            keep_cols,
            {f"_{name}": model for name, model in self.models.items()},
            self.inputs,
        )
        unpivoted_df = self._per_model(
            margins_df, keep_cols, lambda name: {"margin": column(f"_{name}")}
        )
        return unpivoted_df.selectExpr("*", f"{percent('margin')} AS score")

    def with_explanations(
        self, patients: DataFrame, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per patient with a struct column per model, which is null where ``excluded`` is true.

        Each struct holds ``margin``, ``score`` and the feature contributions, in feature order, as
        ``log_odds`` and as percentage ``points``.
        """
        explained_df = patients.select(
            *dict.fromkeys([*keep_cols, "excluded"]),
            *(
                model.explanation_udf(
                    patients.sparkSession, self.inputs, self.features.names
                ).alias(name)
                for name, model in self.models.items()
            ),
        )

        def explanation_sql(name: str) -> Sql:
            margin = f"{column(name)}.margin"
            log_odds = f"{column(name)}.log_odds"
            points_sql = f"transform({log_odds}, part -> {points(margin, 'part')})"
            fields = {
                "margin": margin,
                "score": percent(margin),
                "log_odds": log_odds,
                "points": points_sql,
            }
            return f"if(excluded, NULL, {struct(fields)})"

        return project(
            explained_df,
            keep_cols,
            {name: explanation_sql(name) for name in self.models},
        )

    def explain(self, patients: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Unpivot ``with_explanations`` to one row per patient and ``model_name``, adding the ``base`` log-odds."""

        def get_fields(name: str) -> dict[str, Sql]:
            fields = {
                field: f"{column(name)}.{field}"
                for field in ("margin", "score", "log_odds", "points")
            }
            return {"base": literal(float(self.models[name].base)), **fields}

        return self._per_model(
            self.with_explanations(patients, keep_cols), keep_cols, get_fields
        )

    def contributions(self, patients: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Explode ``explain`` to one row per patient, model and ``feature``; ``slot`` is the feature index."""
        passthrough_cols = ["model_name", *keep_cols, "base", "margin", "score"]
        # A non-outer explode would add a filter on the array, making Catalyst evaluate the explanation twice per row.
        exploded_df = self.explain(patients, keep_cols).selectExpr(
            *passthrough_cols, "posexplode_outer(log_odds) AS (slot, log_odds)"
        )
        derived_cols = {
            "feature": f"get({literal(self.features.names)}, slot)",
            "points": points("margin", "log_odds"),
        }
        return with_columns(exploded_df.filter("slot IS NOT NULL"), derived_cols)

    def _per_model(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        get_fields: Callable[[str], dict[str, Sql]],
    ) -> DataFrame:
        model_structs = array(
            struct({"model_name": literal(name), **get_fields(name)})
            for name in self.models
        )
        return df.selectExpr(*map(column, keep_cols), f"inline({model_structs})")

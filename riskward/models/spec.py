"""Feature specs: training set statistics and category levels, and the feature encoding based on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import Sql, array, column, double, literal, lookup
from riskward.functions.values import is_missing, observed, present
from riskward.models import metadata
from riskward.operators.columns import (
    aggregate,
    conform_to_schema,
    with_columns,
    map_columns,
    to_long,
)
from riskward.operators.ranks import quantiles
from riskward.operators.summaries import value_counts
from riskward.session import collect_with_limit, run_concurrently
from riskward.sources import storage
from riskward.sources.tables import Inputs, read_table, resolve_source

MAX_FEATURES = 10_000
MAX_LEVELS = 100_000
SCALED_KINDS = ("continuous", "ordinal")


@dataclass(frozen=True)
class Feature:
    """A ``binary``, ``categorical``, ``ordinal`` or ``continuous`` feature.

    ``filled`` is the number of non-missing training values. ``fill_value``, if set, overrides the default
    imputation value for the feature's kind (see ``stand_in``).
    """

    feature: str
    kind: str
    filled: int | None = None
    train_mean: float | None = None
    train_std: float | None = None
    train_median: float | None = None
    train_min: float | None = None
    train_max: float | None = None
    levels: tuple[float | str, ...] = ()
    fill_value: float | None = None

    @classmethod
    def from_record(cls, record: Mapping) -> Feature:
        field_values = {field.name: record.get(field.name) for field in fields(cls)}
        return cls(**{**field_values, "levels": tuple(field_values["levels"] or ())})

    @property
    def stand_in(self) -> float | None:
        """The value used to impute missing values."""
        if self.fill_value is not None:
            return self.fill_value
        return {
            "binary": 0.0,
            "continuous": self.train_mean,
            "ordinal": self.train_median,
        }.get(self.kind)

    def level_values(self, as_numbers: bool = False) -> list[Sql]:
        """Return the category levels as SQL expressions to compare the column against.

        Set ``as_numbers`` for a numeric column: levels are cast to double, so non-numeric levels never match.
        """
        return [
            f"try_cast({literal(level)} AS double)" if as_numbers else literal(level)
            for level in self.levels
        ]

    def encoded(self, as_numbers: bool = False) -> dict[str, Sql]:
        """Return the SQL expressions that encode this feature, keyed by model input name."""
        value = column(self.feature)
        if self.kind == "categorical":
            conditions = [
                f"{value} = {level}" for level in self.level_values(as_numbers)
            ]
            indicators = {
                f"{self.feature}={level}": f"if({condition}, 1D, 0D)"
                for level, condition in zip(self.levels, conditions)
            }
            is_known_level = (
                f"{value} IN ({', '.join(self.level_values(as_numbers)) or 'NULL'})"
            )
            return {
                **indicators,
                f"{self.feature}=nan": f"if({is_known_level}, 0D, 1D)",
            }
        imputed = f"coalesce({value}, {double(self.stand_in)})"
        if self.kind == "binary":
            return {self.feature: imputed}
        return {
            self.feature: z_score(
                imputed, double(self.train_mean), double(self.train_std)
            )
        }


def z_score(value: Sql, mean: Sql, std: Sql) -> Sql:
    """Apply standard scaling. As with the other scalers, the result is null when the divisor is 0."""
    return f"try_divide({value} - {mean}, {std})"


def min_max(value: Sql, min_value: Sql, max_value: Sql) -> Sql:
    return f"try_divide({value} - {min_value}, {max_value} - {min_value})"


def min_over_max(value: Sql, min_value: Sql, max_value: Sql) -> Sql:
    """Scale like ``min_max``, but divide by the maximum instead of the range."""
    return f"try_divide({value} - {min_value}, {max_value})"


@dataclass(frozen=True)
class FeatureSpec:
    """A model's features in the order of its input vector."""

    features: tuple[Feature, ...]

    @classmethod
    def from_inputs(cls, spark: SparkSession, inputs: Inputs) -> FeatureSpec:
        """Load a job's ``feature_spec`` input, as JSON if its path ends in ``.json`` and otherwise as a table."""
        source = resolve_source(inputs, "feature_spec")
        is_json = isinstance(source, str) and source.endswith(".json")
        return (
            cls.load(spark, source)
            if is_json
            else cls.from_table(read_table(spark, inputs, "feature_spec"))
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FeatureSpec:
        """Read a ``feature_spec`` table, ordered by ``slot``."""
        rows = sorted(
            collect_with_limit(table, MAX_FEATURES, "The feature spec"),
            key=lambda row: (row.slot, row.feature),
        )
        return cls(tuple(Feature.from_record(row.asDict()) for row in rows))

    @classmethod
    def fit(cls, train_df: DataFrame, kinds: Mapping[str, str]) -> FeatureSpec:
        """Fit a spec on the given columns, ignoring all missing value representations. Medians are exact."""
        numeric_cols = [name for name, kind in kinds.items() if kind != "categorical"]
        moments, medians, level_counts = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_moments(train_df, numeric_cols),
            lambda: _fit_medians(
                train_df, [name for name in numeric_cols if kinds[name] == "ordinal"]
            ),
            lambda: _count_levels(
                train_df, [name for name in kinds if name not in numeric_cols]
            ),
        )

        def build_feature(name: str, kind: str) -> Feature:
            if kind == "categorical":
                return Feature(
                    name,
                    kind,
                    sum(level_counts[name].values()),
                    levels=tuple(sorted(level_counts[name])),
                )
            statistics = moments.get(name, {"filled": 0})
            if kind == "binary":
                return Feature(name, kind, statistics["filled"])
            return Feature.from_record(
                {
                    **statistics,
                    "feature": name,
                    "kind": kind,
                    "train_median": medians.get(name),
                }
            )

        return cls(tuple(build_feature(name, kind) for name, kind in kinds.items()))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_document(
            spark, path, {"features": [asdict(feature) for feature in self.features]}
        )

    def save_as_metadata(self, spark: SparkSession, path: str) -> None:
        """Save the spec in the format of a site's ``metadata`` document."""
        storage.write_document(
            spark,
            path,
            metadata.records_to_metadata(
                [asdict(feature) for feature in self.features]
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpec:
        """Load a spec from a JSON document in the ``save`` or ``save_as_metadata`` format."""
        document = storage.read_json_document(spark, path)
        records = (
            document["features"]
            if "features" in document
            else metadata.metadata_to_records(document)
        )
        return cls(tuple(map(Feature.from_record, records)))

    @property
    def names(self) -> list[str]:
        return [feature.feature for feature in self.features]

    def scaled(self) -> FeatureSpec:
        """Return a spec with only the continuous and ordinal features."""
        return FeatureSpec(
            tuple(feature for feature in self.features if feature.kind in SCALED_KINDS)
        )

    def values(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select ``keep_cols`` and the features, cast to the types that ``encoded`` expects.

        Absent columns and missing values become null.
        """
        string_cols = tuple(
            feature.feature
            for feature in self.features
            if any(isinstance(x, str) for x in feature.levels)
        )
        numeric_cols = tuple(name for name in self.names if name not in string_cols)
        typed_df = conform_to_schema(
            df,
            keep_cols,
            dict.fromkeys(string_cols, "string")
            | dict.fromkeys(numeric_cols, "double"),
        )
        return map_columns(typed_df, {string_cols: [present], numeric_cols: [observed]})

    def encoded(self, as_numbers: bool = False) -> dict[str, Sql]:
        """Return all model inputs by name, in order: imputed, scaled, or one-hot encoded with the fixed levels."""
        return {
            name: expr
            for feature in self.features
            for name, expr in feature.encoded(as_numbers).items()
        }

    def by_name(self, statistic: str) -> Sql:
        """Return an expression that looks up a statistic by each row's ``feature`` column."""
        values = {
            feature.feature: getattr(feature, statistic) for feature in self.features
        }
        return lookup("feature", values, "double(NULL)")

    def by_slot(self, statistic: str) -> Sql:
        """Return an expression that looks up a statistic by ``slot``, for tables unpivoted over ``names``."""
        values = array(double(getattr(feature, statistic)) for feature in self.features)
        return f"get(CAST({values} AS array<double>), slot)"


def _unpivot_observed_values(df: DataFrame, names: list[str]) -> DataFrame:
    return with_columns(
        to_long(df, [], names, "feature", "value", "double"),
        {"value": observed("value")},
    )


def _fit_moments(df: DataFrame, names: list[str]) -> dict[str, dict]:
    agg_functions = {
        "filled": "count",
        "train_mean": "avg",
        "train_std": "std",
        "train_min": "min",
        "train_max": "max",
    }
    agg_exprs = {name: f"{function}(value)" for name, function in agg_functions.items()}
    moments_df = aggregate(_unpivot_observed_values(df, names), ["feature"], agg_exprs)
    return {row.feature: row.asDict() for row in moments_df.collect()}


def _fit_medians(df: DataFrame, names: list[str]) -> dict[str, float]:
    medians_df = quantiles(
        _unpivot_observed_values(df, names), ["feature"], "value", [50]
    )
    return {row.feature: row.quantile for row in medians_df.collect()}


def _count_levels(df: DataFrame, names: list[str]) -> dict[str, dict[str, int]]:
    counts_df = value_counts(df, names).filter(f"NOT {is_missing('value')}")
    counts: dict[str, dict[str, int]] = {name: {} for name in names}
    for name, level, count in collect_with_limit(
        counts_df, MAX_LEVELS, "The list of category levels"
    ):
        counts[name][level] = count
    return counts

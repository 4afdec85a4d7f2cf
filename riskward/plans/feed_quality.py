"""Live feed profiling jobs: missing values, malformed values, new codes and values outside the training range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import Sql, array, case_when, literal, lookup, is_in
from riskward.functions.values import (
    is_blank,
    is_empty,
    is_integer,
    is_nan,
    is_sentinel,
    measurement,
    parse_number,
)
from riskward.models.icu import IcuFeatures
from riskward.models.spec import SCALED_KINDS
from riskward.operators.columns import (
    aggregate,
    get_existing_columns,
    with_columns,
    create_single_column_df,
    project,
    rename,
    union_by_name,
    to_long,
)
from riskward.operators.summaries import (
    aggregate_with_expected_keys,
    distinct_counts,
    value_class_counts,
    total,
    value_counts,
    with_share,
)
from riskward.profiles import icu
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import FEED_LABS, get_feature_columns
from riskward.sources.tables import Inputs, read_table

# Categorical codes that look numeric but must be treated as strings.
TEXT_COLUMNS = ("service", "anesthesia_type")

# Columns known to mix text with numeric values because of charting practices.
ERROR_PRONE_COLUMNS = ("weight_oz", "ethnicity", "pain_score", "race")


def _aggregate_per_column(
    spark: SparkSession, inputs: Inputs, class_expr: Sql, agg_exprs: dict[str, Sql]
) -> DataFrame:
    """Classify values with ``class_expr``, then aggregate each feature column's classes (``form``) and counts (``n``)."""
    feed_df = read_table(spark, inputs, "live_feed")
    feature_columns = get_feature_columns(feed_df.columns)
    return aggregate_with_expected_keys(
        value_class_counts(feed_df, feature_columns, class_expr),
        "column_name",
        feature_columns,
        agg_exprs,
    )


def feed_null_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each type of missing value per feature column, and rank the columns by ascending null count."""
    class_conditions = {
        "null": "value IS NULL",
        "blank": is_blank("value"),
        "nan": is_nan("value"),
        "sentinel": is_sentinel("value"),
        "present": "true",
    }
    class_expr = case_when(
        (condition, literal(name)) for name, condition in class_conditions.items()
    )
    counts_df = _aggregate_per_column(
        spark,
        inputs,
        class_expr,
        {f"{name}_count": total("n", f"form = '{name}'") for name in class_conditions},
    )
    return with_columns(
        counts_df, {"place": "row_number() OVER (ORDER BY null_count, column_name)"}
    )


def feed_type_inference(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer each feature column's type from all its values, and flag declared numeric columns that contain text."""
    type_conditions = {
        "empty": is_empty("value"),
        "int": is_integer("value"),
        "float": f"{parse_number('value')} IS NOT NULL",
        "str": "true",
    }
    narrowest_type_index = case_when(
        (condition, str(index))
        for index, condition in enumerate(type_conditions.values())
    )
    widest_type = f"{literal(type_conditions.keys())}[coalesce(max(form), 0)]"
    declared_types = NameMap.load(spark, inputs, "feed").translation(
        "field_name", "dtype"
    )
    agg_exprs = {
        "filled": total("n", "form > 0"),
        "inferred": f"if({is_in('column_name', TEXT_COLUMNS)}, 'str', {widest_type})",
        "declared": lookup("column_name", declared_types, "string(NULL)"),
    }
    conflict_expr = "coalesce(declared IN ('float', 'int') AND inferred = 'str', false)"
    return with_columns(
        _aggregate_per_column(spark, inputs, narrowest_type_index, agg_exprs),
        {"conflict": conflict_expr},
    )


def non_numeric_top_columns(
    spark: SparkSession, inputs: Inputs, count: int = 20
) -> DataFrame:
    """Return the ``count`` feature columns with the most non-numeric values, including nulls."""
    counts_df = _aggregate_per_column(
        spark,
        inputs,
        f"{parse_number('value')} IS NULL",
        {"non_numeric": total("n", "form")},
    )
    ranked_df = with_columns(
        counts_df,
        {"place": "row_number() OVER (ORDER BY non_numeric DESC, column_name)"},
    )
    return ranked_df.filter(f"place <= {count}")


def non_numeric_values(
    spark: SparkSession, inputs: Inputs, columns: tuple[str, ...] = ERROR_PRONE_COLUMNS
) -> DataFrame:
    """Return every non-numeric value in the given columns, with the keys of its feed row."""
    feed_df = read_table(spark, inputs, "live_feed")
    long_df = to_long(
        feed_df, ["feed_id", "csn"], columns, "column_name", "raw_value", "string"
    )
    return long_df.filter(f"{parse_number('raw_value')} IS NULL").selectExpr(
        "feed_id", "column_name", "csn", "raw_value"
    )


def code_frequencies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the raw values of the coded text columns to detect new codes, extra whitespace and concatenated entries."""
    feed_df = read_table(spark, inputs, "live_feed").drop("procedure_text")
    string_columns = get_existing_columns(
        feed_df, NameMap.load(spark, inputs, "feed").fields_of_type("str")
    )
    counts_df = distinct_counts(feed_df, string_columns, "csn")
    renamed_df = rename(
        counts_df, {"value": "raw_value", "n": "feed_rows", "members": "encounters"}
    )
    return with_share(renamed_df, "column_name", "feed_rows")


def _count_lab_findings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count (``n``), cleaned text and level of each distinct raw value per lab."""
    counts_df = value_counts(read_table(spark, inputs, "live_feed"), FEED_LABS)
    lab_results_df = rename(counts_df, {"column_name": "lab", "value": "raw_value"})
    return icu.with_lab_findings(lab_results_df, NameMap.load(spark, inputs, "feed"))


def level_map_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load ``level_map``, a JSON mapping of lab and text to level, and count the feed rows that match each entry.

    Each lab in the feed also gets a default row, with null text and level 0, that counts its unmatched rows.
    """
    level_map_df = read_table(spark, inputs, "level_map").selectExpr(
        "lab", "explode(levels) AS (lab_text, level)"
    )
    findings_df = _count_lab_findings(spark, inputs).selectExpr(
        "lab", "cleaned AS lab_text", "n"
    )
    joined_df = findings_df.join(
        with_columns(level_map_df, {"entry": "lab_text"}), ["lab", "lab_text"], "left"
    )
    usage_df = project(
        joined_df,
        ["lab", "n"],
        {"lab_text": "entry", "level": "if(entry IS NULL, 0, level)"},
    )
    defaults_df = with_columns(
        create_single_column_df(spark, "lab", FEED_LABS), {"level": "0"}
    )
    return aggregate(
        union_by_name([usage_df, level_map_df, defaults_df]),
        ["lab", "lab_text", "level"],
        {"feed_rows": total("n")},
    )


def unmapped_lab_texts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the lab result texts that silently default to level 0, so that the level map can be extended."""
    findings_df = _count_lab_findings(spark, inputs).filter("cleaned IS NOT NULL")
    agg_exprs = {
        "feed_rows": "sum(n)",
        "spellings": "count(*)",
        "example": "min(raw_value)",
    }
    counts_df = aggregate(findings_df, ["lab", "cleaned", "level"], agg_exprs)
    return with_share(counts_df, "lab", "feed_rows").filter("level = 0").drop("level")


def training_range_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count recoded values outside the ranges and levels seen in training, to catch unit and coding errors."""
    features = IcuFeatures.load(spark, inputs)
    spec = features.spec
    kind_expr = lookup(
        "feature",
        {feature.feature: feature.kind for feature in spec.features},
        "string(NULL)",
    )
    allowed_levels = array(
        {
            "categorical": array(feature.level_values(as_numbers=True)),
            "binary": "array(0, 1)",
        }.get(feature.kind, "NULL")
        for feature in spec.features
    )
    values_df = features.values(read_table(spark, inputs, "live_feed", spread=True), [])

    def count_out_of_range(comparison: str, bound_field: str) -> Sql:
        return f"if({is_in(kind_expr, SCALED_KINDS)}, count_if(value {comparison} {spec.by_slot(bound_field)}), 0)"

    return aggregate_with_expected_keys(
        to_long(values_df, [], spec.names, "feature", "value", "double"),
        "feature",
        spec.names,
        {
            "kind": kind_expr,
            "null_count": "count(slot) - count(value)",
            "below_min": count_out_of_range("<", "train_min"),
            "above_max": count_out_of_range(">", "train_max"),
            "unlisted": f"count_if(NOT array_contains(CAST({allowed_levels} AS array<array<double>>)[slot], value))",
        },
    )


def approx_feed_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct encounter count and the 5th, 50th and 95th percentiles of every numeric column.

    Only sketches are shuffled. Encounter counts have about 1% relative error, and percentiles 0.2% rank error.
    """
    feed_df = read_table(spark, inputs, "live_feed", spread=True)
    numeric_columns = get_existing_columns(
        feed_df, NameMap.load(spark, inputs, "feed").fields_of_type("float")
    )
    long_df = with_columns(
        to_long(feed_df, ["csn"], numeric_columns, "column_name", "value", "string"),
        {"value": measurement("value")},
    )
    agg_exprs = {
        "filled": "count(value)",
        "encounters": "hll_sketch_estimate(hll_sketch_agg(if(value IS NULL, NULL, csn), 14))",
        "quantiles": "percentile_approx(value, array(0.05, 0.5, 0.95), 500)",
    }
    return project(
        aggregate_with_expected_keys(
            long_df, "column_name", numeric_columns, agg_exprs
        ),
        ["column_name", "filled", "encounters"],
        {
            name: f"quantiles[{index}]"
            for index, name in enumerate(["p05", "p50", "p95"])
        },
    )

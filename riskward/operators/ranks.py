"""Exact order statistics (row numbers, quantiles, ROC AUC) without sorting a large group in a single task.

Each is computed from a histogram, so even a heavily skewed value is reduced to one row before sorting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskward.functions.sql import Sql, column, is_in, struct
from riskward.operators.columns import aggregate, with_columns, project
from riskward.sources.storage import materialize

ROWS_PER_RANGE = 250_000
MAX_RANGES = 20_000

_LABEL_COUNTS = {"positives": "count_if(label = 1)", "negatives": "count_if(label = 0)"}
_PAIR_COUNT = "(double(sum(positives)) * sum(negatives))"
_AUC_AGGREGATES = {
    "positives": "sum(positives)",
    "negatives": "sum(negatives)",
    "auc": f"try_divide(sum(positives * (negatives_below + negatives / 2D)), {_PAIR_COUNT})",
}


def with_running_totals(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<weight>_below``, the sum over a group's smaller values, and ``<weight>_total``, the group total.

    ``value_col`` must be numeric, non-null and unique within a group. Rows are range-partitioned by value into
    ranges of about ``rows_per_range`` rows. Running totals are computed within each range, then offset by the
    totals of the preceding ranges.
    """
    materialized_df = materialize(histogram_df)
    boundaries = _estimate_range_boundaries(materialized_df, value_col, rows_per_range)
    keyed_df = with_columns(
        materialized_df, {"_group": _null_safe_join_key(group_cols)}
    )
    if not boundaries:
        return with_columns(
            keyed_df, _running_total_expressions(value_col, weight_cols)
        ).drop("_group")

    bucketed_df = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=value_col,
        outputCol="_range",
    ).transform(keyed_df)
    range_totals_df = aggregate(
        bucketed_df,
        ["_group", "_range"],
        {name: f"sum({name})" for name in weight_cols},
    )
    offsets_df = project(
        range_totals_df,
        ["_group", "_range"],
        _running_total_expressions("_range", weight_cols),
    )
    window = f"(PARTITION BY _group, _range ORDER BY {column(value_col)} ROWS UNBOUNDED PRECEDING)"
    running_total_exprs = {
        f"{name}_below": f"{name}_below + sum({name}) OVER {window} - {name}"
        for name in weight_cols
    }
    return with_columns(
        bucketed_df.join(offsets_df, ["_group", "_range"]), running_total_exprs
    ).drop("_group", "_range")


def _null_safe_join_key(group_cols: Sequence[str]) -> Sql:
    """Combine any number of columns into a single struct join key in which nulls compare equal."""
    return struct({"all": "true", **{name: column(name) for name in group_cols}})


def _running_total_expressions(
    order_col: str, weight_cols: Sequence[str]
) -> dict[str, Sql]:
    window = f"PARTITION BY _group ORDER BY {column(order_col)} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return {
        **{
            f"{name}_below": f"sum({name}) OVER ({window} CURRENT ROW) - {name}"
            for name in weight_cols
        },
        **{
            f"{name}_total": f"sum({name}) OVER ({window} UNBOUNDED FOLLOWING)"
            for name in weight_cols
        },
    }


def _estimate_range_boundaries(
    df: DataFrame, value_col: str, rows_per_range: int
) -> list[float]:
    """Return boundaries that split the rows into even ranges. They only balance the load, so estimates suffice."""
    num_ranges = min(math.ceil(df.count() / rows_per_range), MAX_RANGES)
    if num_ranges <= 1:
        return []
    boundaries = df.approxQuantile(
        value_col, [idx / num_ranges for idx in range(1, num_ranges)], 0.1 / num_ranges
    )
    return sorted(set(filter(math.isfinite, boundaries)))


def with_row_numbers(
    df: DataFrame, key_col: str, output_col: str, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ordered by a unique numeric key. Only the keys are sorted."""
    ranked_df = with_running_totals(
        project(df, [key_col], {"n": "1L"}), [], key_col, ["n"], rows_per_range
    )
    return df.join(project(ranked_df, [key_col], {output_col: "n_below + 1"}), key_col)


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    weight: Sql = "1",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, as ``percent``, ``quantile`` and sample ``size``.

    Nulls are ignored, and groups with no values produce no rows. Each row is counted ``weight`` times.
    """
    non_null_df = df.filter(f"{column(value_col)} IS NOT NULL")
    histogram_df = aggregate(
        non_null_df, [*group_cols, value_col], {"n": f"sum({weight})"}
    )
    ranked_df = with_running_totals(
        histogram_df, group_cols, value_col, ["n"], rows_per_range
    )

    # A value contributes to each percentile whose position, (size - 1) * percent / 100, is less than 1 away
    # from any of the value's ranks.
    first_percent = "if(n_below = 0, 0, (n_below - 1) * 100 div (n_total - 1) + 1)"
    last_percent = (
        "if(n_below + n = n_total, 100, ((n_below + n) * 100 - 1) div (n_total - 1))"
    )
    neighbours_df = (
        with_columns(
            ranked_df,
            {"_first": f"int({first_percent})", "_last": f"int({last_percent})"},
        )
        .filter("_first <= _last")
        .selectExpr("*", "explode(sequence(_first, _last)) AS percent")
        .filter(is_in("percent", percents))
    )
    lower = f"double(min({column(value_col)}))"
    upper = f"double(max({column(value_col)}))"
    fraction = "(max(n_total) - 1) * percent % 100 / 100D"
    agg_exprs = {
        "quantile": f"{lower} + ({upper} - {lower}) * ({fraction})",
        "size": "max(n_total)",
    }
    return aggregate(neighbours_df, [*group_cols, "percent"], agg_exprs)


def roc_auc(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Compute the exact ROC AUC for a 0/1 ``label`` per group, counting tied scores as half.

    Returns ``positives``, ``negatives`` and ``auc``, which is null unless both labels occur. Every row
    must have a score; unlabelled rows are ignored.
    """
    histogram_df = aggregate(df, [*group_cols, score_col], _LABEL_COUNTS)
    ranked_df = with_running_totals(
        histogram_df, group_cols, score_col, ["negatives"], rows_per_range
    )
    return aggregate(ranked_df, group_cols, _AUC_AGGREGATES)


def binned_roc_auc(
    df: DataFrame, group_cols: Sequence[str], margin_col: str, bins_per_unit: int = 512
) -> DataFrame:
    """Approximate ``roc_auc`` using fixed-width log-odds bins, so the shuffle size is independent of the row count.

    Only pairs within the same bin can be misranked, which gives ``max_error``, a hard upper bound on the error.
    """
    margin = column(margin_col)
    binned_df = with_columns(
        df, {"_bin": f"floor(greatest(-32, least(32, {margin})) * {bins_per_unit})"}
    )
    histogram_df = aggregate(
        binned_df,
        [*group_cols, "_bin"],
        {**_LABEL_COUNTS, "mixed": f"min({margin}) < max({margin})"},
    )
    ranked_df = with_columns(
        with_columns(histogram_df, {"_group": _null_safe_join_key(group_cols)}),
        _running_total_expressions("_bin", ["negatives"]),
    )
    max_error = (
        f"try_divide(sum(if(mixed, positives * (negatives / 2D), 0)), {_PAIR_COUNT})"
    )
    return aggregate(ranked_df, group_cols, {**_AUC_AGGREGATES, "max_error": max_error})

"""Column operations for wide tables, batched so that the number of projections does not grow with the columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskward.functions.sql import (
    Sql,
    array,
    column,
    case_when,
    literal,
    matches,
    is_in,
    struct,
)
from riskward.functions.values import measurement, parse_number, present


def project(
    df: DataFrame, keep_cols: Iterable[str], exprs: Mapping[str, Sql]
) -> DataFrame:
    """Select ``keep_cols``, followed by the derived columns defined in ``exprs``."""
    return df.selectExpr(
        *map(column, keep_cols),
        *(_alias_expression(expr, name) for name, expr in exprs.items()),
    )


def _alias_expression(expr: Sql, name: str) -> Sql:
    return column(name) if expr in (name, column(name)) else f"{expr} AS {column(name)}"


def with_columns(df: DataFrame, exprs: Mapping[str, Sql]) -> DataFrame:
    """Add columns, or replace existing columns of the same name while preserving their position."""
    if not get_existing_columns(df, exprs):
        return df.selectExpr(
            "*", *(_alias_expression(expr, name) for name, expr in exprs.items())
        )
    return project(df, [], {**{name: column(name) for name in df.columns}, **exprs})


def aggregate(
    df: DataFrame, group_cols: Iterable[str], agg_exprs: Mapping[str, Sql]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named aggregate expressions."""
    agg_cols = (
        F.expr(_alias_expression(expr, name)) for name, expr in agg_exprs.items()
    )
    return df.groupBy(*map(column, group_cols)).agg(*agg_cols)


def project_without_pushdown(
    df: DataFrame, keep_cols: Iterable[str], exprs: Mapping[str, Sql]
) -> DataFrame:
    """Like ``project``, but block predicate pushdown. Use for expensive expressions that are filtered on later.

    Catalyst pushes a filter below a projection by inlining the expressions into the filter, once per reference.
    It cannot do that through a generator.
    """
    return df.selectExpr(*map(column, keep_cols), f"inline({array([struct(exprs)])})")


def map_columns(
    df: DataFrame, transforms: Mapping[tuple[str, ...], Sequence[Callable[[Sql], Sql]]]
) -> DataFrame:
    """Apply a sequence of transforms to each group of same-typed columns, skipping columns that do not exist.

    The transforms run over an array of the columns, so each appears in the query plan once, not once per column.
    """
    packed_exprs, unpacked_exprs = {}, {}
    for group_idx, (names, functions) in enumerate(transforms.items()):
        if existing_cols := get_existing_columns(df, names):
            array_expr = array(map(column, existing_cols))
            for function in functions:
                array_expr = f"transform({array_expr}, _cell -> {function('_cell')})"
            packed_exprs[f"_cells{group_idx}"] = array_expr
            unpacked_exprs |= {
                name: f"_cells{group_idx}[{idx}]"
                for idx, name in enumerate(existing_cols)
            }
    if not packed_exprs:
        return df
    packed_df = project(
        df, [name for name in df.columns if name not in unpacked_exprs], packed_exprs
    )
    return project(
        packed_df,
        [],
        {name: unpacked_exprs.get(name, column(name)) for name in df.columns},
    )


def to_long(
    df: DataFrame,
    keep_cols: Sequence[str],
    names: Sequence[str],
    name_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Unpivot to one row per input row and named column. ``slot`` is the column's index in ``names``."""
    values_expr = f"CAST({array(map(column, names))} AS array<{value_type}>)"
    exploded_df = df.selectExpr(
        *map(column, keep_cols),
        f"posexplode({values_expr}) AS (slot, {column(value_col)})",
    )
    name_expr = f"get(CAST({literal(names)} AS array<string>), slot)"
    return project(
        exploded_df,
        [*keep_cols, "slot"],
        {name_col: name_expr, value_col: column(value_col)},
    )


def create_single_column_df(
    spark: SparkSession, name: str, values: Iterable[Any], value_type: str = "string"
) -> DataFrame:
    """Create a single-column DataFrame of the given values, used to ensure a report includes every expected group."""
    values_expr = f"CAST({literal(values)} AS array<{value_type}>)"
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({values_expr}) AS {column(name)}"
    )


def union_by_name(dfs: Iterable[DataFrame], fill: bool = True) -> DataFrame:
    """Union DataFrames by column name. Missing columns are null if ``fill`` is set and raise an error otherwise."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def get_matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive match for the regular expression."""
    return [name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the distinct names that exist as columns in ``df``, in the order given."""
    columns = set(df.columns)
    return [name for name in dict.fromkeys(names) if name in columns]


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so that names can be swapped. Unlisted columns are unchanged."""
    names = [new_names.get(name, name) for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"Renaming would give several columns the same name: {duplicates}"
        )
    return df.toDF(*names)


def move_to_front(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Move the named columns to the front in the order given, skipping any that do not exist."""
    return project(
        df, dict.fromkeys([*get_existing_columns(df, names), *df.columns]), {}
    )


def conform_to_schema(
    df: DataFrame, keep_cols: Iterable[str], schema: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols``, then the ``schema`` columns in order, cast to their types.

    Missing schema columns are added as null, and all other columns are dropped.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str) -> Sql:
        if source_types.get(name) == schema[name]:
            return column(name)
        return f"try_cast({column(name) if name in source_types else 'NULL'} AS {schema[name]})"

    return project(df, keep_cols, {name: cast_column(name) for name in schema})


def cast_to_declared_types(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared type (``float``, ``int`` or ``str``).

    Missing and invalid values become null.
    """
    string_cols = tuple(name for name, dtype in dtypes.items() if dtype == "str")
    numeric_cols = tuple(name for name in dtypes if name not in string_cols)
    integer_cols = get_existing_columns(
        df, (name for name in numeric_cols if dtypes[name] == "int")
    )
    typed_df = map_columns(df, {string_cols: [present], numeric_cols: [measurement]})
    return with_columns(
        typed_df, {name: f"try_cast({column(name)} AS bigint)" for name in integer_cols}
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits every value of each string column.

    A single non-conforming value widens the type. Nulls are ignored.
    """
    is_integer = matches("value", r"\A *+[+-]?+[0-9]{1,38}+ *+\z")
    type_conditions = {
        "bigint": f"{is_integer} AND try_cast(value AS bigint) IS NOT NULL",
        "decimal(38,0)": is_integer,
        "double": f"{is_in('value', ('NaN', 'Inf', '-Inf'))} OR {parse_number('value')} IS NOT NULL",
        "string": "true",
    }
    long_df = to_long(df, [], df.columns, "name", "value", "string").filter(
        "value IS NOT NULL"
    )
    type_rank = case_when(
        (condition, str(rank))
        for rank, condition in enumerate(type_conditions.values())
    )
    max_rank_by_slot = dict(
        aggregate(long_df, ["slot"], {"width": f"max({type_rank})"}).collect()
    )
    return {
        name: list(type_conditions)[max_rank_by_slot.get(slot, -1)]
        for slot, name in enumerate(df.columns)
    }

"""Count and compare the values of many columns in a single pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from riskward.functions.sql import Sql, column, case_when, literal, lookup, is_in
from riskward.functions.values import finite_or_null, is_empty, parse_number
from riskward.operators.columns import (
    aggregate,
    with_columns,
    create_single_column_df,
    project,
    union_by_name,
    to_long,
)
from riskward.session import broadcast_if_small, shuffle_partitions
from riskward.sources.storage import materialize

_CELLS_PER_TASK = 1_000_000


def total(weight: Sql, condition: Sql = "true") -> Sql:
    """Sum ``weight`` over the rows that match ``condition``; 0 if there are none."""
    return f"coalesce(sum(if({condition}, {weight}, 0)), 0)"


def aggregate_with_expected_keys(
    rows: DataFrame,
    key: str,
    expected_keys: Iterable[Any],
    agg_exprs: Mapping[str, Sql],
    key_type: str = "string",
) -> DataFrame:
    """Aggregate by ``key``, including every expected key in the result even if it has no rows.

    Each expected key gets a placeholder row that is null in all other columns, which ``agg_exprs`` must ignore.
    """
    return aggregate(
        union_by_name(
            [
                rows,
                create_single_column_df(
                    rows.sparkSession, key, expected_keys, key_type
                ),
            ]
        ),
        [key],
        agg_exprs,
    )


def value_counts(
    rows: DataFrame,
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    value_type: str = "string",
) -> DataFrame:
    """Count the occurrences (``n``) of each ``value`` in each ``column_name``.

    Clinical chart columns have low cardinality, so parsing after this step is far cheaper than before it.
    """
    long_df = to_long(rows, group_cols, names, "column_name", "value", value_type)
    return aggregate(long_df, [*group_cols, "column_name", "value"], {"n": "count(*)"})


def distinct_counts(
    rows: DataFrame, names: Sequence[str], member_col: str
) -> DataFrame:
    """Count rows (``n``) and distinct non-null ``members`` for each non-null string ``value`` of each ``column_name``.

    Rows are repartitioned by member before unpivoting, with the partition count scaled to the number of cells. Each
    task deduplicates its own members, so its memory does not grow with the table and the unpivoted cells are never
    shuffled. Rows with a null member are salted with a hash of their values.
    """
    num_partitions = max(
        rows.count() * len(names) // _CELLS_PER_TASK + 1,
        shuffle_partitions(rows.sparkSession),
    )
    salt_expr = f"if({column(member_col)} IS NULL, xxhash64({', '.join(['0', *map(column, names)])}), NULL)"
    partitioned_df = project(
        rows, names, {"_member": column(member_col), "_lot": salt_expr}
    ).repartition(num_partitions, "_member", "_lot")
    long_df = to_long(
        partitioned_df, ["_member", "_lot"], names, "column_name", "value", "string"
    ).filter("value IS NOT NULL")
    member_counts_df = aggregate(
        long_df, ["_member", "_lot", "column_name", "value"], {"n": "count(*)"}
    )
    return aggregate(
        member_counts_df,
        ["column_name", "value"],
        {"n": "sum(n)", "members": "count(_member)"},
    )


def value_class_counts(rows: DataFrame, names: Sequence[str], form: Sql) -> DataFrame:
    """Return partial counts ``n`` per ``column_name`` and ``form``, a non-null expression that classifies ``value``.

    Short values repeat often, so they are aggregated first and classified once. Long values rarely repeat, so they
    are classified map-side and never shuffled.
    """
    is_long = "octet_length(value) > 8"
    long_df = to_long(rows, [], names, "column_name", "value", "string")
    keyed_df = with_columns(
        long_df,
        {
            "value": f"if({is_long}, NULL, value)",
            "form": f"if({is_long}, {form}, NULL)",
        },
    )
    counts = aggregate(keyed_df, ["column_name", "value", "form"], {"n": "count(*)"})
    return project(counts, ["column_name", "n"], {"form": f"coalesce(form, {form})"})


def numeric_value_counts(
    rows: DataFrame, names: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``value_counts`` for string and numeric columns, converting each value to a finite number or null.

    ``filled`` distinguishes non-numeric text (true) from nulls, blanks, NaN and infinities (false).
    """
    dtypes = dict(rows.dtypes)
    keep_cols = [*group_cols, "column_name", "n"]
    string_counts_df = value_counts(
        rows, [name for name in names if dtypes[name] == "string"], group_cols
    )
    count_dfs = [
        project(
            string_counts_df,
            keep_cols,
            {"filled": f"NOT {is_empty('value')}", "value": parse_number("value")},
        )
    ]
    if numeric_cols := [name for name in names if dtypes[name] != "string"]:
        numeric_exprs = {
            "filled": f"{finite_or_null('value')} IS NOT NULL",
            "value": finite_or_null("value"),
        }
        count_dfs.append(
            project(
                value_counts(rows, numeric_cols, group_cols, "double"),
                keep_cols,
                numeric_exprs,
            )
        )
    return union_by_name(count_dfs)


def describe_columns(rows: DataFrame) -> DataFrame:
    """Profile each string or numeric column: ordinal position (``place``), ``inferred`` type, counts, min and max.

    For numeric columns, only finite values count toward ``distinct_values``, but NaN is not counted as null.
    """
    numeric_cols = [name for name, sql_type in rows.dtypes if sql_type != "string"]
    # Casting to string keeps large integers distinct. Adding zero normalizes -0.0 to 0.0.
    strings_df = with_columns(
        rows, {name: f"string({column(name)} + 0)" for name in numeric_cols}
    )
    is_numeric = is_in("column_name", numeric_cols)
    parse_exprs = {
        "number": f"if({is_numeric}, {finite_or_null('try_cast(value AS double)')}, NULL)"
    }
    type_cases = [
        ("count(value) = 0", literal("empty")),
        (is_numeric, literal("number")),
    ]
    agg_exprs = {
        "place": lookup(
            "column_name",
            {name: position for position, name in enumerate(rows.columns, start=1)},
        ),
        "inferred": case_when(type_cases, literal("text")),
        "row_count": total("n"),
        "null_count": total("n", "value IS NULL"),
        "distinct_values": f"if({is_numeric}, count(number), count(value))",
        "min_value": "min(number)",
        "max_value": "max(number)",
    }
    return aggregate_with_expected_keys(
        with_columns(value_counts(strings_df, rows.columns), parse_exprs),
        "column_name",
        rows.columns,
        agg_exprs,
    )


def with_share(counts: DataFrame, group: str, count_col: str) -> DataFrame:
    """Add each count's ``share`` of its group total. Uses a join, as a window would put the whole group in one task."""
    materialized_df = materialize(counts)
    totals_df = broadcast_if_small(
        aggregate(materialized_df, [group], {"_total": f"sum({count_col})"})
    )
    return with_columns(
        materialized_df.join(totals_df, group), {"share": f"{count_col} / _total"}
    ).drop("_total")


def overlap_sizes(
    members: DataFrame, group: str, expected_groups: Iterable[str], side: str
) -> DataFrame:
    """Count the distinct members per group that are ``only_left``, ``in_both`` or ``only_right``.

    The boolean ``side`` column is true for the left set; the remaining columns form the member's composite key.
    """
    key_cols = [name for name in members.columns if name != side]
    membership_df = aggregate(
        members,
        key_cols,
        {"_left": f"bool_or({side})", "_right": f"bool_or(NOT {side})"},
    )
    agg_exprs = {
        "only_left": "count_if(NOT _right)",
        "in_both": "count_if(_left AND _right)",
        "only_right": "count_if(NOT _left)",
    }
    return aggregate_with_expected_keys(
        membership_df, group, expected_groups, agg_exprs
    )

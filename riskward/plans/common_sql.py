"""DuckDB SQL helpers for string parsing and tree traversal, shared by the ``*_sql`` modules.

The SQL deliberately shares no regexes or code mappings with the Spark implementation, so a bug in either one
shows up as a mismatch.
"""

from __future__ import annotations

from collections.abc import Iterable


def finite_or_null(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_number(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({text}, '^ *({pattern}) *$', 1) AS DOUBLE)"
    )


def parse_measurement(text: str) -> str:
    return f"nullif({parse_number(text)}, -1)"


def empty(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, ' *([nN][aA][nN])? *'), true)"


def is_missing(text: str) -> str:
    return f"({empty(text)} OR {parse_number(text)} IS NOT DISTINCT FROM -1)"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INTEGER"


def has(text: str, pattern: str) -> str:
    """Build a case-insensitive predicate that matches any of the ``|``-separated phrases in ``pattern``."""
    return f"regexp_matches({text}, '{pattern}', 'is')"


def parse_date(text: str) -> str:
    return f"try_strptime(regexp_extract({text}, '^[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}$'), '%m/%d/%Y')::DATE"


def to_local_time(timestamp: str) -> str:
    return f"timezone('America/Chicago', {timestamp})"


def with_utc_timestamps(query: str, *timestamp_cols: str) -> str:
    """Convert the given query columns to naive UTC timestamps, so results do not depend on the session time zone."""
    utc_exprs = ", ".join(
        f"timezone('UTC', {name}) AS {name}" for name in timestamp_cols
    )
    return f"SELECT * REPLACE ({utc_exprs}) FROM ({query})"


def parse_timestamp(text: str) -> str:
    first_line = f"split_part({text}, chr(13), 1)"
    seconds = (
        f"TRY_CAST(regexp_extract({first_line}, '^([0-9]{{1,10}})[^0-9]', 1) AS BIGINT)"
    )
    naive_ts = f"(TIMESTAMP '1841-01-01' + to_seconds({seconds}))"
    hour_before = f"({to_local_time(naive_ts)} - INTERVAL 1 HOUR)"
    return f"""(CASE regexp_extract({first_line}, '[A-Z]+$')
        WHEN 'UTC' THEN timezone('UTC', {naive_ts})
        WHEN 'CST' THEN timezone('UTC', {naive_ts} + INTERVAL 6 HOUR)
        WHEN 'CDT' THEN CASE WHEN {to_local_time(hour_before)} = {naive_ts} THEN {hour_before} ELSE {to_local_time(naive_ts)} END
    END)"""


def parse_start_seconds(text: str) -> str:
    return f"((trunc({parse_measurement(text)}) % 86400 + 86400) % 86400)"


def unpivot(
    source: str, id_cols: str, names: Iterable[str], value_type: str = "VARCHAR"
) -> str:
    """Build a subquery that unpivots ``names`` into ``name``/``val`` rows, keeping ``id_cols`` and null values."""
    names = list(names)
    values = ", ".join(f'"{name}"::{value_type}' for name in names)
    return f"(SELECT {id_cols}, unnest({names}) AS name, unnest([{values}]) AS val FROM {source})"


def tree_traversal_cte(features_query: str, model_names: str) -> str:
    """Build a WITH clause whose recursive ``walk`` CTE lists every tree node visited by each case.

    ``features_query`` must return long-format rows of ``id``, ``name`` and ``val``.
    """
    return f"""
    WITH RECURSIVE tree_inputs AS MATERIALIZED ({features_query}),
    tree_nodes AS MATERIALIZED (
        SELECT model_name, tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true)
        FROM model_trees WHERE model_name IN ({model_names})
    ),
    walk(id, tree_id, place) AS (
        SELECT id, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)), 0 FROM (SELECT DISTINCT id FROM tree_inputs)
        UNION ALL
        SELECT w.id, w.tree_id,
               CASE WHEN i.val IS NULL THEN null_child WHEN i.val < threshold THEN left_child ELSE right_child END
        FROM walk w JOIN tree_nodes n USING (tree_id, place)
        LEFT JOIN tree_inputs i ON i.id = w.id AND i.name = n.input_name
        WHERE n.input_name IS NOT NULL
    )
    """


def tree_margins(features_query: str, model_names: str) -> str:
    """Build a query for ``margin`` and ``score`` per model and case from long-format ``id``, ``name``, ``val`` rows."""
    return f"""
    {tree_traversal_cte(features_query, model_names)}
    SELECT model_name, id, sum(leaf_value) AS margin, 100 / (1 + exp(-sum(leaf_value))) AS score
    FROM walk JOIN tree_nodes USING (tree_id, place) GROUP BY ALL
    """

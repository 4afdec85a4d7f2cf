"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskward.sources.schemas import TABLE_SCHEMAS, to_ddl

STORED_TABLES = [
    name
    for name in TABLE_SCHEMAS
    if name not in ("unquoted_export", "level_map", "bulk_requests")
]


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Build a DataFrame with the declared schema of the named input table."""
    return make_df(spark, to_ddl(TABLE_SCHEMAS[name]), rows)


def write_table(path: Path, name: str, rows: Iterable[Mapping | tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(to_ddl(TABLE_SCHEMAS[name]), rows), path)
    return str(path)


def inputs_with(**overrides: str | DataFrame) -> dict[str, str | DataFrame]:
    """Return the input tables of the smallest dataset (sf0.001) with the given overrides applied."""
    return {
        name: f"{data_dir('sf0.001')}/{name}.parquet" for name in STORED_TABLES
    } | overrides


def make_request(entities: list, **features: list) -> str:
    """Build a request payload in the log's single-quoted JSON format."""
    return json.dumps(
        {"Data": {**features, "EntityId": [[csn, "CSN"] for csn in entities]}}
    ).replace('"', "'")


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def evaluate_expression(
    spark: SparkSession,
    expression: str,
    values: Iterable[Any],
    value_type: str = "string",
) -> list[Any]:
    """Evaluate a SQL expression with each value as column ``x`` and return the results in input order."""
    df = make_df(spark, f"place int, x {value_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.selectExpr("place", f"{expression} AS result")
        )
    ]


def run_sql(
    sql: str, inputs: str | Mapping[str, str], tables: Iterable[str] = STORED_TABLES
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            path = (
                inputs[name]
                if isinstance(inputs, Mapping)
                else f"{inputs}/{name}.parquet"
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.columns == (
        expected.columns if isinstance(expected, DataFrame) else expected.column_names
    )
    actual_rows, expected_rows = (
        collect_sorted_tuples(_to_naive_utc(data)) for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.columns, actual_row, expected_row)
            if not _is_close(a, b)
        }
        assert not mismatches, f"row {actual_row[:2]} differs in {mismatches}"


def _to_naive_utc(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table with all timestamp columns cast to timezone-naive UTC."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in arrow_table.columns
    ]
    return pa.table(columns, names=arrow_table.column_names)


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (tuple, list)):
        return (True, tuple(map(_sort_key, value)))
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def brute_force_auc(labelled_scores: Iterable[tuple[int | None, float]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels, scores = map(np.array, zip(*labelled_scores))
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)

"""Resolve and read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from riskward.session import tune_for_wide_tables
from riskward.sources import files, storage
from riskward.sources.schemas import TABLE_SCHEMAS, to_ddl

# Either a directory containing ``<table>.parquet``, or a mapping from table name to path or DataFrame.
Inputs = str | Mapping[str, str | DataFrame]

# Sites add and drop columns in these tables, so their schemas are inferred from the files.
_EXTRA_COLUMN_TYPES = {
    "live_feed": "string",
    "report_cells": "string",
    "preop_cases": "double",
}
_REPORTS_WITH_PREAMBLE = ("payload_log", "score_log")
_KEYED_JSON_TABLES = ("word_vectors", "level_map")
_SMALL_BYTES_PER_CORE = 16 << 20


def resolve_source(inputs: Inputs, table: str) -> str | DataFrame:
    return inputs[table] if isinstance(inputs, Mapping) else f"{inputs}/{table}.parquet"


def read_table(
    spark: SparkSession, inputs: Inputs, table: str, spread: bool = False
) -> DataFrame:
    """Read an input table from Parquet, JSON Lines, or its exported CSV or document files.

    With ``spread``, a table too small to be scanned on all cores is repartitioned by its ID column, which
    is worth the shuffle before expensive per-row work. Larger tables are not repartitioned.
    """
    tune_for_wide_tables(spark)
    source = resolve_source(inputs, table)
    if isinstance(source, DataFrame):
        return source
    df = _read_path(spark, str(source), table)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and is_small_input(spark, str(source), num_cores):
        return df.repartition(num_cores, next(iter(TABLE_SCHEMAS[table])))
    return df


def _read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    column_types = TABLE_SCHEMAS[table]
    if table == "unquoted_export":
        return files.read_unquoted(spark, path, column_types)
    file_name = _get_first_file_name(spark, path)
    if file_name.endswith(".parquet"):
        return (
            spark.read
            if table in _EXTRA_COLUMN_TYPES
            else spark.read.schema(to_ddl(column_types))
        ).parquet(path)
    if table == "replay_files":
        return files.read_documents(spark, path, files.RESULT_FILE_GLOB)
    if table == "bulk_requests":
        select_exprs = (
            "xxhash64(file_path) AS request_no",
            "file_path",
            "body AS request",
        )
        return files.read_documents(spark, path).selectExpr(*select_exprs)
    if table in _KEYED_JSON_TABLES and path.endswith(".json"):
        return files.read_keyed_json(spark, path, column_types)
    if file_name.endswith((".json", ".jsonl")):
        return spark.read.schema(to_ddl(column_types)).json(path, mode="FAILFAST")
    if table in _REPORTS_WITH_PREAMBLE:
        return files.read_report(spark, path, column_types)
    return files.read_csv(
        spark, path, column_types, _EXTRA_COLUMN_TYPES.get(table, "string")
    )


def _get_first_file_name(spark: SparkSession, path: str) -> str:
    """Return the path or file name whose extension determines the input format."""
    return (
        path
        if path.endswith((".parquet", ".csv"))
        else next(storage.iter_data_files(spark, path), (path, 0))[0]
    )


def is_small_input(spark: SparkSession, path: str, num_cores: int) -> bool:
    """Return whether the files at a path are too few and too small for the scan to use every core."""
    file_sizes = [
        size for _, size in islice(storage.iter_data_files(spark, path), num_cores)
    ]
    return (
        len(file_sizes) < num_cores
        and sum(file_sizes) < num_cores * _SMALL_BYTES_PER_CORE
    )


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema.

    For tables that allow site-specific columns, the schema also includes extra columns from the files present at
    startup. Replay results are read as one document per file, unless their directory contains Parquet files.
    """
    tune_for_wide_tables(spark)
    if table == "replay_files" and not _get_first_file_name(spark, source_dir).endswith(
        ".parquet"
    ):
        return files.read_documents_stream(
            spark, source_dir, files.RESULT_FILE_GLOB, files_per_batch
        )
    column_types = TABLE_SCHEMAS[table]
    if table in _EXTRA_COLUMN_TYPES and any(storage.iter_data_files(spark, source_dir)):
        column_types = column_types | {
            name: dtype
            for name, dtype in spark.read.parquet(source_dir).dtypes
            if name not in column_types
        }
    return (
        spark.readStream.schema(to_ddl(column_types))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )

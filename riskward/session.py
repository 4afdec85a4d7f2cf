"""SparkSession setup and helpers for running Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

# The JVM does not JIT-compile methods above this size, and Spark's generated code for a 70-column table
# exceeds it. Setting the limit makes Spark split up such code, which cuts the runtime by a quarter.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and the tests. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskward").config(
        map={"spark.ui.enabled": "false", **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_for_wide_tables(spark: SparkSession) -> None:
    """Set the codegen method size limit if unset. This is the only config the library sets; results are unaffected."""
    key, value = _HUGE_METHOD_LIMIT_CONF
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_with_limit(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table of column or model metadata. Raise rather than truncate if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return collected


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows`` rows, so joins on skewed keys avoid a shuffle.

    Larger tables fall back to a shuffle join, where adaptive query execution splits the skewed partitions.
    """
    return (
        rows.hint("broadcast") if rows.limit(max_rows + 1).count() <= max_rows else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions. Lineage is kept, so blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

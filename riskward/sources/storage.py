"""File utilities for any filesystem Spark is configured to use. None of them overwrite a caller-supplied path."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# By default, Parquet buffers 100 rows before checking their size, and copies values for dictionary encoding and
# statistics. Readers load thousands of rows from a row group at once regardless of size, so keep row groups small.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(1 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#log_message": "false",
    "parquet.column.statistics.enabled#_list": "false",
}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskward-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the name and size of each non-hidden file at or under a path or glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        root = match.getPath().toString()
        file_iter = fs.listFiles(match.getPath(), True)
        while file_iter.hasNext():
            status = file_iter.next()
            path = status.getPath().toString()
            if not re.search("/[_.]", path.removeprefix(root)):
                yield path.rpartition("/")[2], status.getLen()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_scanned_paths(rows: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, parallelizing Spark's file listing within the JVM."""
    spark = rows.sparkSession
    jvm = rows.sparkSession._jvm
    input_files = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        getattr(jvm, "scala.jdk.javaapi.CollectionConverters").asJava(input_files)
    ).rdd()
    encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a manifest or fitted statistics, to a single new file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()


def read_json_document(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def save_table(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame as a new Parquet table partitioned by ``partition_cols``, and read it back."""
    rows.write.options(**options or {}).parquet(
        path, partitionBy=list(partition_cols) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize a DataFrame in the shared directory. It survives executor loss and is deleted on application exit."""
    path = new_temp_path(rows.sparkSession, "intermediate")
    saved_df = save_table(rows, path, options=options)
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return saved_df


@contextmanager
def scratch_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared directory. Its tables are deleted when the ``with`` block exits."""
    path = new_temp_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replaceable_table(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that saves a DataFrame and then deletes the previous version, for iterative computations."""
    with scratch_dir(spark) as temp_dir:
        versions = count()

        def replace_table(rows: DataFrame) -> DataFrame:
            saved_df = save_table(rows, f"{temp_dir}/{(version := next(versions))}")
            fs, previous_path = _resolve_hadoop_path(spark, f"{temp_dir}/{version - 1}")
            fs.delete(previous_path, True)
            return saved_df

        yield replace_table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory to truncate lineage. Unlike ``materialize``, keeps partitioning and order."""
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return rows.checkpoint()


def publish(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Publish a directory atomically, or do nothing if it already exists.

    ``write`` populates a hidden staging directory that is then renamed, so a restarted job skips completed output
    and never sees partial output. Like Spark's streaming checkpoints, this requires storage with atomic renames.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        return
    staging_path = f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    write(staging_path)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], target_path
    ):
        raise OSError(
            f"Could not publish {path}; is another job writing to the same folder?"
        )

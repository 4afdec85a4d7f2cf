"""Shared Spark helpers for the corpus operators: input tables, tokenisation, materialisation and sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    regexp_extract_all,
    struct,
    xxhash64,
    zeroifnull,
)

from riskward.sources import storage
from riskward.sources.tables import is_small_input

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Narrow tables (a few numeric columns) are broadcast up to this many rows. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Overhead added to the text size of each sampled row, so that a byte limit also bounds the row count.
_SAMPLE_BYTES_PER_ROW = 32
_SAMPLE_BUCKETS_PER_QUOTA = 64
_MAX_OVERSAMPLING_FACTOR = 8


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has too few files to use all cores."""
    docs = read_corpus_table(spark, folder, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if is_small_input(spark, f"{folder}/documents.parquet", cores)
        else docs
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, so other input columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def assign_fold(folds: int) -> Column:
    """Assign each document a fold from 0 to ``folds - 1``, for holdout splits."""
    return crc32(col("doc_id").cast("string")) % folds


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def keep(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage, where it survives executor loss, and free its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return storage.materialize(rows)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``keep`` whose tables are deleted when the context exits."""
    table_ids = count()
    with storage.scratch_dir(spark) as folder:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(spark):
                return storage.save_table(rows, f"{folder}/{next(table_ids)}")

        yield store


@contextmanager
def relay(spark: SparkSession) -> Iterator[Store]:
    """Like ``scratch``, but each table is deleted once the next is written. Steps may read only the latest one."""
    with storage.replaceable_table(spark) as replace:

        def store(rows: DataFrame) -> DataFrame:
            with _shuffle_cleanup_enabled(spark):
                return replace(rows)

        yield store


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. By default the files accumulate on disk until the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return a stratified training sample of whole documents, as ``text`` and ``label``, up to ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``. Each label gets an equal byte quota, filled with distinct texts in hash
    order, so the sample does not depend on partitioning. Empty texts, null ids and null labels are excluded. Each
    label's shortest text is always included, so no label is lost even if all its texts exceed the quota. Raises
    ValueError if those shortest texts alone total more than eight times ``max_bytes``.
    """
    hashed_docs = select_id_and_text(docs).withColumn("draw", xxhash64("text"))
    doc_sizes = hashed_docs.select(
        "doc_id", "draw", (octet_length("text") + _SAMPLE_BYTES_PER_ROW).alias("size")
    )
    candidates = keep(
        doc_sizes.join(labels.select("doc_id", "label").dropna(), "doc_id")
        .filter(col("size") > _SAMPLE_BYTES_PER_ROW)
        .groupBy("label", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    shortest = keep(
        candidates.groupBy("label").agg(
            F.min(struct("size", "draw", "doc_id")).alias("shortest")
        )
    )
    n_labels, reserved_bytes = shortest.agg(
        F.count("*"), zeroifnull(F.sum("shortest.size"))
    ).first()
    if reserved_bytes > _MAX_OVERSAMPLING_FACTOR * max_bytes:
        raise ValueError(
            f"One text of each label takes {reserved_bytes} bytes; raise the sample size of {max_bytes} bytes"
        )
    quota = max_bytes / max(n_labels, 1)
    eligible = candidates.join(broadcast(shortest), "label").filter(
        f"size <= {quota} AND draw != shortest.draw"
    )
    label_totals = broadcast(
        eligible.groupBy("label").agg(F.sum("size").alias("total"))
    )
    # Sample in small hash buckets, and pass only the first few quotas' worth of them to the window function.
    bucket = floor(
        (col("draw") / 2.0**64 + 0.5) * col("total") / quota * _SAMPLE_BUCKETS_PER_QUOTA
    )
    bucketed = (
        eligible.join(label_totals, "label")
        .withColumn("lot", bucket)
        .filter(col("lot") < 4 * _SAMPLE_BUCKETS_PER_QUOTA)
    )
    cumulative_bytes = F.sum(F.sum("size")).over(
        Window.partitionBy("label").orderBy("lot")
    ) + F.max("shortest.size")
    selected_buckets = (
        bucketed.groupBy("label", "lot")
        .agg(cumulative_bytes.alias("filled"))
        .filter(col("filled") <= quota)
    )
    sampled = bucketed.join(broadcast(selected_buckets), ["label", "lot"]).select(
        "doc_id", "draw", "label"
    )
    sample_keys = sampled.union(
        shortest.select("shortest.doc_id", "shortest.draw", "label")
    )
    return (
        hashed_docs.join(broadcast(sample_keys), ["doc_id", "draw"])
        .select("text", "label")
        .distinct()
    )


def collect_sample(docs: DataFrame, labels: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the result of ``sample_labelled_documents`` to the driver, in a deterministic order."""
    return (
        sample_labelled_documents(docs, labels, max_bytes)
        .toArrow()
        .sort_by([("label", "ascending"), ("text", "ascending")])
    )

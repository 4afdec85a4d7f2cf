"""Parquet tables with exactly-once micro-batch writes, and helpers for streaming into them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskward.functions.sql import column
from riskward.operators.columns import aggregate
from riskward.sources import storage

MergeFunction = Callable[[DataFrame], DataFrame]


def start(writer: DataStreamWriter, out_dir: str, every: str | None) -> StreamingQuery:
    """Start a stream with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset."""
    triggered = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered.option("checkpointLocation", f"{out_dir}/checkpoint").start()


@dataclass(frozen=True)
class TableLayout:
    """A table's ``schema`` and the ``column`` that partitions each batch. Values must be valid in directory names."""

    schema: str
    column: str


class AppendTable:
    """An append-only Parquet table with one ``batch=<id>`` partition per micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently, skipping it if an earlier attempt already committed it."""
        partition_col = self.layout and self.layout.column
        writer = (
            df.hint("rebalance", partition_col).write.partitionBy(partition_col)
            if partition_col
            else df.write
        )
        storage.publish(self.spark, self.folder(batch_id), writer.parquet)

    def has(self, batch_id: int) -> bool:
        return storage.exists(self.spark, self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        names = storage.child_names(self.spark, self.path)
        return sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )

    def read(
        self, batch_ids: list[int] | None = None, only: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column.

        ``only`` lists the values of the layout's partition column to read. Other partitions are never opened.
        """
        reader = self.spark.read.option("basePath", self.path)
        if self.layout is None:
            return reader.parquet(
                *([self.path] if batch_ids is None else map(self.folder, batch_ids))
            )
        schema = f"{self.layout.schema}, batch int"
        pattern = f"{self.path}/batch={_build_glob_pattern(batch_ids)}/{self.layout.column}={_build_glob_pattern(only)}"
        paths = [pattern] if storage.glob_exists(self.spark, pattern) else []
        return (reader if paths else self.spark.read).schema(schema).parquet(*paths)

    def size_in_bytes(self, batch_ids: list[int]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, self.folder(batch_id))
            for batch_id in batch_ids
        )

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


def _build_glob_pattern(values: Collection[object] | None) -> str:
    return "*" if values is None else f"{{{','.join(map(str, values))}}}"


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the batch size rather than the table size.

    Each batch writes only its changes; ``merge`` reduces rows from multiple batches to the current state at read
    time. A new snapshot is written once pending changes reach the size of the last one or span ``max_pending``
    batches, which bounds both the rows and the directories to read. Nothing is deleted here; see ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFunction,
        layout: TableLayout | None = None,
        snapshot_every: int = 16,
        max_pending: int = 64,
    ) -> None:
        self.changes = AppendTable(spark, f"{path}/changes", layout)
        self.snapshots = AppendTable(spark, f"{path}/snapshots", layout)
        self.merge = merge
        self.snapshot_every = snapshot_every
        self.max_pending = max_pending

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of changed rows idempotently, then compact if a snapshot is due."""
        self.changes.add(df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot_ids, pending_ids = self._current_batches()
            backlog_full = len(pending_ids) >= self.max_pending
            if backlog_full or self.changes.size_in_bytes(
                pending_ids
            ) >= self.snapshots.size_in_bytes(snapshot_ids):
                self.compact()

    def compact(self) -> None:
        """Write the current rows as a snapshot that any Parquet reader can use without merging."""
        if pending_ids := self._current_batches()[1]:
            self.snapshots.add(self.read(), pending_ids[-1])

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the partition values in ``only``."""
        snapshot_ids, pending_ids = self._current_batches()
        if not snapshot_ids:
            return self.merge(self.changes.read(None, only)).drop("batch")
        df = self.snapshots.read(snapshot_ids, only)
        return (
            self.merge(df.unionByName(self.changes.read(pending_ids, only)))
            if pending_ids
            else df
        ).drop("batch")

    def superseded(self) -> list[str]:
        """List the directories superseded by the latest snapshot, for a cleanup job to remove."""
        latest_id = max(self.snapshots.batch_ids(), default=0)
        tables = (self.changes, self.snapshots)
        return [
            table.folder(batch_id)
            for table in tables
            for batch_id in table.batch_ids()
            if batch_id < latest_id
        ]

    def _current_batches(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID (as a list, empty if none exists) and the IDs of later change batches."""
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        return snapshot_ids, [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]


def start_upsert_stream(
    aggregated_df: DataFrame, table: UpsertTable, out_dir: str, every: str | None
) -> StreamingQuery:
    """Start a streaming aggregation that upserts the groups updated by each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.changes.has(batch_id):
            # The batch was written before a crash, but Spark only commits its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_df, batch_id)

    return start(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out_dir,
        every,
    )


def latest_by(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = ", ".join(column(name) for name in df.columns if name not in keys)
        return aggregate(
            df, keys, {"_row": f"max_by(struct({value_cols}), batch)"}
        ).select(*keys, "_row.*")

    return merge

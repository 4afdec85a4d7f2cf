"""Incrementally update the live patients table from overlapping request log exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskward.operators.columns import aggregate, project
from riskward.operators.requests import IS_OK, get_rejected_requests
from riskward.operators.unpacking import to_live_rows
from riskward.session import cached, shuffle_partitions
from riskward.sources.name_map import NameMap
from riskward.streaming.tables import UpsertTable, latest_by, start


def _filter_latest_messages(patients: DataFrame) -> DataFrame:
    """Return the deduplicated patient rows of each log entry's latest message, selected using only key columns."""
    latest_keys_df = aggregate(
        patients, ["error_id"], {"last": "max(struct(log_row, batch))"}
    ).select("error_id", "last.*")
    return project(
        patients.join(latest_keys_df, latest_keys_df.columns, "left_semi"),
        patients.columns,
        {},
    )


class LiveExtract:
    """Upserts log exports into ``patients`` by ``error_id``, and their malformed messages into ``quarantine``.

    A later message replaces all patient rows of an earlier one. Exports may overlap, repeat or arrive out of order.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.patients = UpsertTable(
            spark, f"{out_dir}/patients", _filter_latest_messages
        )
        self.quarantine = UpsertTable(
            spark, f"{out_dir}/quarantine", latest_by("log_row", "error_id")
        )

    def start(
        self, log_df: DataFrame, names: NameMap, every: str | None = None
    ) -> StreamingQuery:
        return start(
            log_df.writeStream.foreachBatch(partial(self.merge, names=names)),
            self.out_dir,
            every,
        )

    def merge(self, export_df: DataFrame, batch_id: int, names: NameMap) -> None:
        """Merge one export. Outside a stream, use sequential batch IDs starting at 0 and reuse the ID on retry."""
        # A batch may contain several overlapping exports. A fixed partition count keeps the parsing parallel.
        messages_df = export_df.filter("error_id IS NOT NULL").repartition(
            shuffle_partitions(export_df.sparkSession), "log_row"
        )
        deduplicated_df = messages_df.dropDuplicates(["log_row", "error_id"])
        with cached(
            to_live_rows(deduplicated_df, names, with_rejected=True)
        ) as parsed_df:
            self.patients.upsert(
                parsed_df.filter(IS_OK).drop("status", "log_message"), batch_id
            )
            self.quarantine.upsert(get_rejected_requests(parsed_df), batch_id)

    def read(self) -> DataFrame:
        """Return one row per log entry and patient, with all feature columns."""
        return self.patients.read()

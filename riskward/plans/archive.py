"""Ingest log reports into the request archive, and replay the archive through the ICU scorer."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.documents import normalize_quotes
from riskward.functions.sql import matches, is_in
from riskward.models.icu import IcuScorer
from riskward.operators.columns import aggregate, with_columns, project, rename
from riskward.operators.ranks import with_running_totals
from riskward.operators.requests import IS_OK
from riskward.operators.responses import build_request_responses
from riskward.session import broadcast_if_small, collect_with_limit
from riskward.sources.storage import (
    child_names,
    exists,
    new_temp_path,
    materialize,
    save_table,
    write_document,
)
from riskward.sources.tables import Inputs, read_table

# Broadcast entry keys and batch numbers up to this many rows to avoid shuffling the payloads.
MAX_BROADCAST_ENTRIES = 2_000_000
MAX_DAYS_PER_DELIVERY = 100_000
MAX_DELIVERIES_PER_READ = 1_000_000

_ARCHIVE_SCHEMA = """
    log_row bigint, error_id bigint, day_label string, entry_name string, payload string, checksum bigint,
    delivery string, day string
"""
# Row numbers restart in every report, so the entry key also includes a content checksum.
_ENTRY_KEY_COLUMNS = ["log_row", "checksum"]
# Dates are archived unvalidated, so hash malformed ones, which may not be valid partition directory names.
_DAY_PARTITION_EXPR = f"if({matches('day_label', r'\A(NA|[0-9_]{1,10})\z')}, day_label, concat('other-', md5(day_label)))"


def add_to_archive(log_df: DataFrame, archive_dir: str) -> str:
    """Append a log report's quote-normalized requests to ``payloads``, partitioned by day, skipping existing entries.

    Logs are ordered by time, so each task writes to few partitions and no shuffle by day is needed. Entries become
    visible only once the commit marker in ``deliveries`` is written, which happens last, so a failed delivery adds
    nothing and is safe to retry. Only the partitions and commit markers for the report's own days are read.
    Returns the delivery id, which is stored in the ``delivery`` column of the new entries.
    """
    spark = log_df.sparkSession
    delivery_id = uuid.uuid4().hex
    entries_df = project(
        _get_requests_with_day_label(log_df),
        ["log_row", "error_id", "day_label"],
        {
            "entry_name": "concat('row_', day_label, '-', log_row, '.json')",
            "payload": normalize_quotes("log_message"),
            "checksum": "xxhash64(day_label, error_id, isnull(log_message), log_message)",
            "delivery": f"'{delivery_id}'",
            "day": _DAY_PARTITION_EXPR,
        },
    )
    if exists(spark, f"{archive_dir}/payloads"):
        archived_keys_df = read_archive(
            spark, archive_dir, _list_day_partitions(entries_df)
        ).select(_ENTRY_KEY_COLUMNS)
        duplicate_keys_df = materialize(
            entries_df.select(_ENTRY_KEY_COLUMNS).join(
                archived_keys_df, _ENTRY_KEY_COLUMNS, "left_semi"
            )
        )
        entries_df = entries_df.join(
            broadcast_if_small(duplicate_keys_df, MAX_BROADCAST_ENTRIES),
            _ENTRY_KEY_COLUMNS,
            "left_anti",
        )
    entries_df.write.partitionBy("day").mode("append").parquet(
        f"{archive_dir}/payloads"
    )
    write_document(
        spark,
        f"{archive_dir}/deliveries/{delivery_id}",
        {"application": spark.sparkContext.applicationId},
    )
    return delivery_id


def _get_requests_with_day_label(log_df: DataFrame) -> DataFrame:
    day_label_expr = (
        "coalesce(nullif(replace(record_creation_date, '/', '_'), ''), 'NA')"
    )
    return with_columns(
        log_df.filter("error_id IS NOT NULL"), {"day_label": day_label_expr}
    )


def _list_day_partitions(df: DataFrame) -> list[str]:
    days = collect_with_limit(
        df.selectExpr(_DAY_PARTITION_EXPR).distinct(),
        MAX_DAYS_PER_DELIVERY,
        "The list of a report's days",
    )
    return [day for (day,) in days]


def read_archive(
    spark: SparkSession, archive_dir: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Read the entries of all committed deliveries, optionally limited to the partitions in ``days``."""
    markers_dir = f"{archive_dir}/deliveries"
    payloads_dir = f"{archive_dir}/payloads"
    paths = (
        [payloads_dir]
        if days is None
        else [
            path for day in days if exists(spark, path := f"{payloads_dir}/day={day}")
        ]
    )
    reader = (
        spark.read.option("basePath", payloads_dir) if paths else spark.read
    ).schema(_ARCHIVE_SCHEMA)
    if days is None:
        committed_ids = child_names(spark, markers_dir)
    else:
        deliveries_df = reader.parquet(*paths).select("delivery").dropna().distinct()
        delivery_rows = collect_with_limit(
            deliveries_df, MAX_DELIVERIES_PER_READ, "The list of these days' deliveries"
        )
        committed_ids = [
            delivery_id
            for (delivery_id,) in delivery_rows
            if exists(spark, f"{markers_dir}/{delivery_id}")
        ]
    # List data files after checking the commit markers, so no file of a committed delivery is missed.
    entries_df = reader.parquet(*paths)
    # Legacy entries that predate commit markers have a null delivery.
    return entries_df.filter(f"delivery IS NULL OR {is_in('delivery', committed_ids)}")


def archive_delivery(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Incrementally add the logged requests to the archive in ``out_dir`` and return counts per ``day_label``.

    The counts are the requests in the report (``offered``), the new ones (``added``) and the day's total after the
    write (``archived``). Only the report's days are read, so cost is independent of history; use this for daily runs.
    """
    out_dir = out_dir or new_temp_path(spark, "archive")
    log_df = read_table(spark, inputs, "payload_log")
    input_counts_df = materialize(
        aggregate(
            _get_requests_with_day_label(log_df), ["day_label"], {"offered": "count(*)"}
        )
    )
    delivery_id = add_to_archive(log_df, out_dir)
    entries_df = read_archive(spark, out_dir, _list_day_partitions(input_counts_df))
    archive_counts_df = aggregate(
        entries_df,
        ["day_label"],
        {"added": f"count_if(delivery = '{delivery_id}')", "archived": "count(*)"},
    )
    return input_counts_df.join(archive_counts_df, "day_label")


def payload_archive(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Add the logged requests to the archive in ``out_dir``, and return the whole archive.

    Reruns are idempotent. ``batch_no`` is the replay order: by ``log_row``, with ties broken by ``entry_name``.
    """
    out_dir = out_dir or new_temp_path(spark, "archive")
    add_to_archive(read_table(spark, inputs, "payload_log"), out_dir)
    entries_df = read_archive(spark, out_dir)
    # Each log_row has at most one entry per report, which bounds the collected list.
    agg_exprs = {
        "n": "count(*)",
        "checksums": "sort_array(collect_list(struct(entry_name, checksum))).checksum",
    }
    ranked_df = with_running_totals(
        aggregate(entries_df, ["log_row"], agg_exprs), [], "log_row", ["n"]
    )
    positions_df = ranked_df.selectExpr(
        "log_row", "n_below", "posexplode(checksums) AS (place, checksum)"
    )
    batch_numbers_df = project(
        positions_df, _ENTRY_KEY_COLUMNS, {"batch_no": "n_below + place + 1"}
    )
    numbered_df = entries_df.join(
        broadcast_if_small(batch_numbers_df, MAX_BROADCAST_ENTRIES), _ENTRY_KEY_COLUMNS
    )
    return numbered_df.select(
        "log_row", "batch_no", "day_label", "entry_name", "payload"
    )


def archive_replay(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    archive_dir: str = "archive",
) -> DataFrame:
    """Score every archived entry without the source log, returning one row per patient or per rejected request.

    Writes the scored rows to ``outcomes`` and the accepted entries' responses to ``replay_files.parquet``.
    """
    out_dir = out_dir or new_temp_path(spark, "archive-replay")
    requests_df = rename(read_archive(spark, archive_dir), {"payload": "log_message"})
    scorer = IcuScorer.load(spark, inputs)
    scored_df = scorer.score_requests(
        requests_df,
        with_rejected=True,
        keep=["day_label", "entry_name", "checksum", "day"],
    )
    outcomes_df = save_table(scored_df, f"{out_dir}/outcomes")
    responses_df = build_request_responses(
        outcomes_df.filter(IS_OK), "icu", [*_ENTRY_KEY_COLUMNS, "day"]
    )
    file_exprs = {
        "file_path": "concat(day, '/', hex(checksum), '-row_', log_row)",
        "body": "response",
    }
    project(responses_df, [], file_exprs).write.parquet(
        f"{out_dir}/replay_files.parquet"
    )
    return outcomes_df.select(
        "log_row",
        "pos",
        "error_id",
        "day_label",
        "entry_name",
        "status",
        "csn",
        "score",
    )

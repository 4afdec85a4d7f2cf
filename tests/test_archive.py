"""Tests that the archive ingests each entry exactly once, even with a malformed date, and replays without the log."""

from __future__ import annotations

from pathlib import Path

import pytest

from riskward.plans import archive, archive_sql, reconciliation, scoring
from riskward.sources.tables import read_table
from tests.support import (
    STORED_TABLES,
    assert_tables_equal,
    make_request,
    run_sql,
    table,
    collect_sorted_tuples,
)


def run_archive(spark, out, log_rows):
    return collect_sorted_tuples(
        archive.payload_archive(
            spark, {"payload_log": table(spark, "payload_log", log_rows)}, out
        )
    )


def test_ingestion_is_idempotent_and_partitions_any_date_string(spark, out):
    # The last two dates are deliberately malformed.
    days = ["9/1/2024", "9/1/2024", None, "007", "日付" * 200, "..\x00=%:*"]
    log_rows = [(n, 7, make_request([str(n)]), None, day) for n, day in enumerate(days)]
    run_archive(spark, out, log_rows[1:3])
    archived = run_archive(spark, out, log_rows)
    assert [row[:3] for row in archived] == [
        (n, n + 1, (day or "NA").replace("/", "_")) for n, day in enumerate(days)
    ]
    assert run_archive(spark, out, log_rows) == archived
    partition_dirs = {
        path.name for path in Path(out, "payloads").iterdir() if path.is_dir()
    }
    assert (
        len(partition_dirs) == 5
        and {"day=9_1_2024", "day=NA", "day=007"} < partition_dirs
    )


def test_keeps_distinct_entries_that_reuse_row_numbers(spark, out):
    run_archive(spark, out, [(1, 1, "a", None, "9/1/2024"), (2, 2, "b", None, None)])
    assert run_archive(
        spark, out, [(1, 1, "a", None, "9/2/2024"), (2, 3, "b", None, None)]
    ) == [
        (1, 1, "9_1_2024", "row_9_1_2024-1.json", "a"),
        (1, 2, "9_2_2024", "row_9_2_2024-1.json", "a"),
        (2, 3, "NA", "row_NA-2.json", "b"),
        (2, 4, "NA", "row_NA-2.json", "b"),
    ]


def test_ingestion_reads_only_affected_partitions_and_does_not_list_receipts(
    spark, out, monkeypatch
):
    log_rows = [
        (1, 1, "a", None, "9/1/2024"),
        (2, 2, "b", None, "9/2/2024"),
        (3, 3, "c", None, "9/3/2024"),
    ]
    run_archive(spark, out, log_rows[:2])
    for path in Path(out, "payloads", "day=9_1_2024").glob("*.parquet"):
        path.write_text("spoilt on purpose, so that opening it would fail")
    monkeypatch.setattr(
        archive, "child_names", lambda *_: pytest.fail("all receipts were listed")
    )
    archive.add_to_archive(table(spark, "payload_log", log_rows[1:]), out)
    assert collect_sorted_tuples(
        archive.read_archive(spark, out, ["9_2_2024", "9_3_2024"]).select("payload")
    ) == [("b",), ("c",)]
    assert archive.read_archive(spark, out, ["1_1_2000"]).isEmpty()


def test_failed_ingestion_commits_nothing_and_can_be_retried(spark, out, monkeypatch):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    log_rows = [(n, n, "text", None, f"9/{n}/2024") for n in range(1, 5)]
    rows_before_crash = run_archive(spark, out, log_rows[:1])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(archive, "write_document", simulate_crash)
        run_archive(spark, out, log_rows)
    assert run_archive(spark, out, []) == rows_before_crash
    assert [row[:2] for row in run_archive(spark, out, log_rows)] == [
        (n, n) for n in range(1, 5)
    ]


def test_replay_matches_log_scores_and_writes_readable_result_files(
    spark, awkward, tmp_path, out
):
    log_df = read_table(spark, awkward, "payload_log")
    archive_dir = str(tmp_path / "archive")
    for batch_filter in ("log_row % 2 = 0", "log_row % 2 != 0 OR log_row % 3 = 0"):
        archive.add_to_archive(log_df.filter(batch_filter), archive_dir)
    inputs = {
        name: f"{awkward}/{name}.parquet"
        for name in STORED_TABLES
        if name != "payload_log"
    }
    replayed_df = archive.archive_replay(spark, inputs, out, archive_dir)
    assert_tables_equal(replayed_df, run_sql(archive_sql.ARCHIVE_REPLAY, awkward))

    scores_df = replayed_df.filter("status = 'ok'").select(
        "log_row", "pos", "csn", "score"
    )
    assert_tables_equal(scores_df, scoring.icu_request_scoring(spark, awkward))
    stored_scores_df = reconciliation.replay_scores(
        spark, {"replay_files": f"{out}/replay_files.parquet", "payload_log": log_df}
    )
    assert_tables_equal(
        stored_scores_df.select("log_row", "pos", "score"), scores_df.drop("csn")
    )


def test_ingestion_reports_row_counts_without_reading_other_partitions(spark, out):
    def ingest_batch(*dated_rows: tuple[int, str | None]) -> list[tuple]:
        rows = [
            {"log_row": n, "error_id": n, "record_creation_date": date}
            for n, date in dated_rows
        ]
        return collect_sorted_tuples(
            archive.archive_delivery(
                spark, {"payload_log": table(spark, "payload_log", rows)}, out
            )
        )

    assert ingest_batch((1, "9/1/2024"), (2, "9/2/2024")) == [
        ("9_1_2024", 1, 1, 1),
        ("9_2_2024", 1, 1, 1),
    ]
    # Add a corrupt file so that any read of the first day's partition fails.
    Path(out, "payloads", "day=9_1_2024", "part-broken.parquet").write_text("no table")
    assert ingest_batch((2, "9/2/2024"), (3, "9/2/2024"), (4, None)) == [
        ("9_2_2024", 2, 1, 2),
        ("NA", 1, 1, 1),
    ]
    assert ingest_batch((3, "9/2/2024")) == [("9_2_2024", 1, 0, 2)]

"""Test that each streaming job matches its batch result despite out-of-order input, restarts and batch retries."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from riskward.models.report import ReportScorer
from riskward.plans import reconciliation_sql, requests_sql
from riskward.sources import storage
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import REPORT_FEATURES
from riskward.sources.tables import read_parquet_stream, read_table
from riskward.streaming import final_tables_sql
from riskward.streaming.extract import LiveExtract
from riskward.streaming.monitoring import FilingReconciliation, RequestHealth
from riskward.streaming.replay import ReplayProgress
from riskward.streaming.scoring import ReportScoring
from riskward.streaming.tables import UpsertTable, latest_by
from tests.support import (
    assert_tables_equal,
    make_df,
    collect_dicts,
    make_request,
    run_sql,
    table,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def run_with_a_crash(spark, awkward, tmp_path, monkeypatch):
    """Run a job on a third of its input, inject a failure after its next write, then restart it to process the rest."""

    def write_input_part(table_name: str, part: int) -> None:
        rows = pq.read_table(f"{awkward}/{table_name}.parquet").to_pylist()
        random.Random(1).shuffle(rows)
        write_table(
            tmp_path / table_name / f"{part}.parquet", table_name, rows[part::3]
        )

    def run(job, table_names: list[str], *resources, uses_publish: bool = True) -> None:
        def process_available() -> None:
            streams = (
                read_parquet_stream(
                    spark, str(tmp_path / name), name, files_per_batch=1
                )
                for name in table_names
            )
            job.start(*streams, *resources).awaitTermination()

        def publish_and_crash(*args, publish=storage.publish) -> None:
            publish(*args)
            raise RuntimeError("power cut")

        for name in table_names:
            write_input_part(name, 0)
        process_available()
        write_input_part(table_names[0], 1)
        if uses_publish:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(storage, "publish", publish_and_crash)
                process_available()
        else:
            # Spark's built-in file sink cannot be interrupted from here. Deleting the batch's commit has the same effect.
            process_available()
            for commit_file in Path(job.out_dir, "checkpoint/commits").glob("*1*"):
                commit_file.unlink()
        for name, part in [
            *((name, 1) for name in table_names[1:]),
            *((name, 2) for name in table_names),
        ]:
            write_input_part(name, part)
        process_available()

    return run


def get_rejected_requests(data_dir: str) -> list[tuple]:
    return collect_sorted_tuples(
        run_sql(
            f"SELECT log_row, status FROM ({requests_sql.PARSED_REQUESTS}) WHERE status <> 'ok'",
            data_dir,
        )
    )


def test_report_rows_are_scored_exactly_once_with_contributions(
    spark, awkward, out, run_with_a_crash
):
    job = ReportScoring(spark, out)
    run_with_a_crash(
        job, ["report_cells"], ReportScorer.load(spark, awkward), uses_publish=False
    )
    assert_tables_equal(job.read(), run_sql(final_tables_sql.REPORT_SCORES, awkward))
    for row in collect_dicts(job.read(with_contributions=True)):
        assert tuple(dict(row["aki_points"] or ())) == (
            () if row["excluded"] else REPORT_FEATURES
        )


def test_request_health_counts_late_rows_by_event_time(
    spark, awkward, out, run_with_a_crash
):
    job = RequestHealth(spark, out)
    run_with_a_crash(job, ["payload_log"])
    assert_tables_equal(job.read(), run_sql(final_tables_sql.HOURLY_HEALTH, awkward))


def test_reconciliation_deduplicates_across_batches(
    spark, awkward, out, run_with_a_crash
):
    job = FilingReconciliation(spark, out)
    run_with_a_crash(job, ["payload_log", "score_log"])
    assert_tables_equal(job.read(), run_sql(final_tables_sql.DAILY_FILINGS, awkward))


def test_live_extract_merge_is_idempotent_and_keeps_latest_message_per_entry(
    spark, awkward, out, run_with_a_crash
):
    job = LiveExtract(spark, out)
    name_map = NameMap.load(spark, awkward, "feed")
    run_with_a_crash(job, ["payload_log"], name_map)
    expected = run_sql(final_tables_sql.CURRENT_PATIENTS, awkward)
    assert_tables_equal(job.read(), expected)

    job.patients.compact()
    job.merge(read_table(spark, awkward, "payload_log"), 3, name_map)
    assert_tables_equal(job.read(), expected)
    assert collect_sorted_tuples(
        job.quarantine.read().select("log_row", "status")
    ) == get_rejected_requests(awkward)


def test_live_extract_deduplicates_overlapping_exports_within_batch(
    spark, awkward, tmp_path, out
):
    log_rows = pq.read_table(f"{awkward}/payload_log.parquet").to_pylist()
    for part, export_rows in enumerate(
        [log_rows, log_rows, log_rows[len(log_rows) // 2 :]]
    ):
        write_table(tmp_path / f"inbox/{part}.parquet", "payload_log", export_rows)
    job = LiveExtract(spark, out)
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "payload_log")
    job.start(stream_df, NameMap.load(spark, awkward, "feed")).awaitTermination()
    assert job.patients.changes.batch_ids() == [0]
    assert_tables_equal(job.read(), run_sql(final_tables_sql.CURRENT_PATIENTS, awkward))
    assert collect_sorted_tuples(
        job.quarantine.read().select("log_row", "status")
    ) == get_rejected_requests(awkward)


def test_reconciliation_batch_prunes_unaffected_date_partitions(spark, tmp_path, out):
    job = FilingReconciliation(spark, out)
    first_noon = 5796043200
    write_table(tmp_path / "payload_log/0.parquet", "payload_log", [])

    def ingest_scores(part: int, day_by_filing_id: dict[int, int]) -> None:
        rows = [
            {"filing_id": n, "instant_of_entry": f"{first_noon + 86400 * day} CDT"}
            for n, day in day_by_filing_id.items()
        ]
        write_table(tmp_path / f"score_log/{part}.parquet", "score_log", rows)
        streams = (
            read_parquet_stream(spark, str(tmp_path / name), name)
            for name in ("payload_log", "score_log")
        )
        job.start(*streams).awaitTermination()

    ingest_scores(0, {})
    ingest_scores(1, {1: 0, 2: 1})
    job.ledger.compact()
    first_partition = min(
        path.name for path in Path(out).glob("ledger/*/*/score_day=*")
    )
    for path in Path(out).glob(f"ledger/*/*/{first_partition}/*.parquet"):
        path.write_text("Spoilt for the test: any batch that opens this file fails.")
    ingest_scores(2, {2: 1, 3: 1})
    ingest_scores(3, {4: 2})
    assert [row[2] for row in collect_sorted_tuples(job.read())] == [1, 2, 1]


def test_max_pending_triggers_compaction_despite_large_snapshot(spark, out):
    upsert_table = UpsertTable(
        spark, out, latest_by("k"), snapshot_every=1, max_pending=3
    )
    for batch_id, num_rows in enumerate([20_000, 1, 1, 1, 1]):
        upsert_table.upsert(spark.range(num_rows, numPartitions=1).toDF("k"), batch_id)
    assert upsert_table.snapshots.batch_ids() == [0, 3]


def test_upsert_table_reads_are_consistent_across_snapshots(spark, out):
    upsert_table = UpsertTable(spark, out, latest_by("k"), snapshot_every=2)
    expected = {}
    for batch_id in [0, 1, 1, 2, 3, 4]:
        changes = {batch_id % 3: batch_id, None: -batch_id}
        upsert_table.upsert(make_df(spark, "k int, v int", changes.items()), batch_id)
        expected |= changes
        assert dict(collect_sorted_tuples(upsert_table.read())) == expected
    assert upsert_table.snapshots.batch_ids() == [1, 3]
    assert {Path(path).parent.name for path in upsert_table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }

    superseded_dirs = {path.removeprefix(out) for path in upsert_table.superseded()}
    assert superseded_dirs == {
        "/changes/batch=0",
        "/changes/batch=1",
        "/changes/batch=2",
        "/snapshots/batch=1",
    }


def test_replay_progress_counts_each_file_exactly_once(
    spark, awkward, out, run_with_a_crash
):
    job = ReplayProgress(spark, out)
    run_with_a_crash(job, ["replay_files"], read_table(spark, awkward, "payload_log"))
    assert_tables_equal(job.read(), run_sql(final_tables_sql.REPLAY_PROGRESS, awkward))
    scores_sql = f"SELECT file_path, log_row, pos, score FROM ({reconciliation_sql.REPLAY_SCORES}) WHERE log_row NOT NULL"
    assert_tables_equal(job.scores.read().drop("batch"), run_sql(scores_sql, awkward))


def test_replay_progress_reads_only_new_files_after_restart(spark, tmp_path, out):
    log_rows = [(n, n, make_request(["a", "b"])) for n in range(1, 6)] + [
        (6, 6, "no JSON"),
        (7, None, None),
    ]
    (results_dir := tmp_path / "results").mkdir()

    def ingest_results(**results: list[str] | None) -> list[tuple]:
        for filename, scores in results.items():
            document = {
                "Outputs": {"Classification1": {"Scores": {"ICU": {"Values": scores}}}}
            }
            (results_dir / filename).write_text(json.dumps(document) if scores else "")
        # A copied file may retain an old modification time.
        os.utime(results_dir / filename, (1, 1))
        job = ReplayProgress(spark, out)
        stream_df = read_parquet_stream(spark, str(results_dir), "replay_files")
        job.start(stream_df, table(spark, "payload_log", log_rows)).awaitTermination()
        return collect_sorted_tuples(job.read())

    assert ingest_results(row_1=["1", "nan"], row_2=None)[:3] == [
        (1, 2, 1, 1, "partial"),
        (2, 2, 1, 0, "failed"),
        (3, 2, 0, 0, "missing"),
    ]
    assert ingest_results(
        row_2=["8", "9"],
        again_1=["x", "2", "3"],
        row_3=["4"],
        row_4=None,
        row_6=["5"],
        row_7=["6"],
    ) == [
        (1, 2, 2, 2, "complete"),
        (2, 2, 1, 0, "failed"),
        (3, 2, 1, 1, "partial"),
        (4, 2, 1, 0, "failed"),
        (5, 2, 0, 0, "missing"),
        (6, None, 1, 0, "rejected"),
        (7, None, 1, 0, "orphan"),
    ]

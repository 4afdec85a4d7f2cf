"""Monitor the live system: hourly request health, daily feature drift, and requested versus filed scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskward.functions import times
from riskward.models.icu import IcuFeatures
from riskward.models.spec import z_score
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    project_without_pushdown,
    to_long,
)
from riskward.operators.requests import (
    IS_OK,
    STATUS_OK,
    REJECTION_STATUSES,
    parse_logged_requests,
)
from riskward.operators.summaries import total
from riskward.session import cached
from riskward.streaming.tables import (
    TableLayout,
    UpsertTable,
    latest_by,
    start,
    start_upsert_stream,
)

_ENTERED_AT = times.parse_timestamp("instant_of_entry")
_LEDGER_KEYS = ["score_day", "is_request", "id"]
_LEDGER_LAYOUT = TableLayout(
    "score_day date, is_request boolean, id bigint, version bigint, scores bigint",
    "score_day",
)


class RequestHealth:
    """Maintains hourly counts of requests by status, and of patients, in ``hours``. State is one row per hour."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.hours = UpsertTable(spark, f"{out_dir}/hours", latest_by("hour_start"))

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        hourly_counts_df = aggregate(
            with_columns(
                parse_logged_requests(log_df),
                {"hour_start": times.truncate_to_utc_hour(_ENTERED_AT)},
            ),
            ["hour_start"],
            {
                **{
                    status: f"count_if(status = '{status}')"
                    for status in (STATUS_OK, *REJECTION_STATUSES)
                },
                "entities": total("array_size(entity_ids)", IS_OK),
            },
        )
        return start_upsert_stream(hourly_counts_df, self.hours, self.out_dir, every)

    def read(self) -> DataFrame:
        return self.hours.read()


class DailyDrift:
    """Tracks each numeric feature's daily null rate and mean in ``days``. State is one row per day and feature.

    ``shift`` is the z-score of the daily mean, using the training mean and standard deviation.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.days = UpsertTable(
            spark, f"{out_dir}/days", latest_by("feed_day", "feature")
        )

    def start(
        self, feed_df: DataFrame, features: IcuFeatures, every: str | None = None
    ) -> StreamingQuery:
        spec = features.spec.scaled()
        dated_df = feed_df.filter("sent_at IS NOT NULL").selectExpr(
            "*", f"{times.to_local_date('sent_at')} AS feed_day"
        )
        values_df = replace(features, spec=spec).values(dated_df, ["feed_day"])
        daily_stats_df = aggregate(
            to_long(values_df, ["feed_day"], spec.names, "feature", "value", "double"),
            ["feed_day", "feature"],
            {
                "feed_rows": "count(*)",
                "null_share": "avg(int(value IS NULL))",
                "live_mean": "avg(value)",
            },
        )
        drift_df = with_columns(
            daily_stats_df,
            {
                "shift": z_score(
                    "live_mean", spec.by_name("train_mean"), spec.by_name("train_std")
                )
            },
        )
        return start_upsert_stream(drift_df, self.days, self.out_dir, every)

    def read(self) -> DataFrame:
        return self.days.read()


def _get_latest_counts(entries: DataFrame) -> DataFrame:
    """Return the latest version and net score count for each ledger key."""
    return aggregate(
        entries, _LEDGER_KEYS, {"version": "max(version)", "scores": "sum(scores)"}
    )


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return aggregate(
        days, ["score_day"], {"requested": "sum(requested)", "filed": "sum(filed)"}
    )


class FilingReconciliation:
    """Maintains daily counts of requested and filed scores in ``days``.

    Duplicates can arrive at any time, so counted records are tracked in the ``ledger`` table rather than a state
    store. Each batch reads only the ledger partitions for its own dates and adds the delta to the daily counts.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.ledger = UpsertTable(
            spark, f"{out_dir}/ledger", _get_latest_counts, _LEDGER_LAYOUT
        )
        self.days = UpsertTable(spark, f"{out_dir}/days", _sum_daily_counts)

    def start(
        self, log_df: DataFrame, filings_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        day_expr = {"score_day": times.to_local_date(_ENTERED_AT)}
        request_exprs = {
            "is_request": "true",
            "id": "error_id",
            "version": "log_row",
            "scores": "array_size(entity_ids)",
        }
        filing_exprs = {
            "is_request": "false",
            "id": "filing_id",
            "version": "0L",
            "scores": "1",
        }
        requests_df = project_without_pushdown(
            parse_logged_requests(log_df).filter(IS_OK), [], day_expr | request_exprs
        )
        events_df = requests_df.union(
            project_without_pushdown(filings_df, [], day_expr | filing_exprs)
        ).filter("score_day IS NOT NULL")
        return start(
            events_df.writeStream.foreachBatch(self._store), self.out_dir, every
        )

    def read(self) -> DataFrame:
        return with_columns(self.days.read(), {"unfiled": "requested - filed"})

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_aggs = {
            "version": "max(version)",
            "scores": "bigint(max_by(scores, version))",
        }
        with cached(aggregate(batch_df, _LEDGER_KEYS, latest_aggs)) as incoming_df:
            self.ledger.upsert(self._corrections(incoming_df), batch_id)
        # Aggregate from the persisted ledger entries so both tables stay consistent if the job fails between writes.
        daily_aggs = {
            "requested": total("scores", "is_request"),
            "filed": total("scores", "NOT is_request"),
        }
        self.days.upsert(
            aggregate(self.ledger.changes.read([batch_id]), ["score_day"], daily_aggs),
            batch_id,
        )

    def _corrections(self, incoming_df: DataFrame) -> DataFrame:
        """Return the records that are new or supersede an earlier version, with ``scores`` as the count delta."""
        if not self.ledger.changes.batch_ids():
            return incoming_df
        (batch_days,) = incoming_df.selectExpr("collect_set(string(score_day))").first()
        matched_df = self.ledger.read(only=batch_days).join(
            incoming_df, _LEDGER_KEYS, "left_semi"
        )
        previous_df = project(
            matched_df, _LEDGER_KEYS, {"old_version": "version", "old_scores": "scores"}
        )
        changed_df = incoming_df.join(previous_df, _LEDGER_KEYS, "left").filter(
            "old_version IS NULL OR old_version < version"
        )
        return project(
            changed_df,
            [*_LEDGER_KEYS, "version"],
            {"scores": "scores - coalesce(old_scores, 0)"},
        )

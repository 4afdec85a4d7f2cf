"""End-to-end audit of the live ICU scorer, from the request log to the charts. A single run writes::

payloads/       repaired request payloads, by day
quarantine/     rejected requests, with the rejection reason
extract/        patient rows from the valid requests
null_counts/    null count for each column of the extract
scores/         replayed scores for the extract
daily_scores/   daily counts of replayed and filed scores, by rounded score
drift/report/   drift between the deduplicated extract and the training data
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.sql import column
from riskward.functions.values import parse_number
from riskward.models.icu import IcuScorer
from riskward.operators.columns import aggregate, project, union_by_name, to_long
from riskward.operators.requests import IS_OK, get_rejected_requests
from riskward.operators.summaries import total
from riskward.operators.unpacking import to_live_rows
from riskward.plans.archive import add_to_archive
from riskward.plans.drift import AS_FEED, first_sends, patients_drift
from riskward.session import run_concurrently
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table

_SCORE_DAY = (
    f"{times.to_local_date(times.parse_timestamp('instant_of_entry'))} AS score_day"
)
_SCORE_SOURCES = ("replayed", "filed")


def live_audit(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Return daily counts of requests, rejections and new cases, and compare replayed with filed scores.

    ``matched`` counts scores found in both sources after rounding to one decimal place. Rows with unparseable
    timestamps are grouped under a null ``score_day``.
    """
    out_dir, scorer = out_dir or new_temp_path(spark, "audit"), IcuScorer.load(
        spark, inputs
    )
    log_df = read_table(spark, inputs, "payload_log", spread=True).selectExpr(
        "*", _SCORE_DAY
    )
    passthrough_cols = ["score_day", "record_creation_date"]
    live_df = to_live_rows(
        log_df, scorer.inputs.features.names, with_rejected=True, keep=passthrough_cols
    )
    parsed_df, _ = run_concurrently(
        spark,
        lambda: materialize(live_df),
        lambda: add_to_archive(read_table(spark, inputs, "payload_log"), out_dir),
    )
    extract_df = parsed_df.filter(IS_OK).drop("status", "log_message")

    def compare_scores() -> DataFrame:
        scores_df = save_table(
            scorer.score_feed(extract_df, ["log_row", "pos", "csn", "score_day"]),
            f"{out_dir}/scores",
        )
        return save_table(
            _aggregate_daily_scores(scores_df, read_table(spark, inputs, "score_log")),
            f"{out_dir}/daily_scores",
        )

    daily_scores_df, *_ = run_concurrently(
        spark,
        compare_scores,
        lambda: get_rejected_requests(parsed_df).write.parquet(f"{out_dir}/quarantine"),
        lambda: extract_df.write.parquet(f"{out_dir}/extract"),
        lambda: _count_nulls(extract_df).write.parquet(f"{out_dir}/null_counts"),
        lambda: patients_drift(extract_df, inputs, f"{out_dir}/drift"),
    )

    requests_df = parsed_df.filter("coalesce(pos, 0) = 0").select("score_day", "status")
    cases_df = first_sends(
        project(extract_df, ["score_day", "age_years", "an_start"], AS_FEED),
        {"score_day": "score_day"},
    )
    agg_exprs = {
        "requests": "count(status)",
        "rejected": f"count_if(NOT {IS_OK})",
        "replayed": total("replayed"),
        "new_cases": "count(sends)",
        "filed": total("filed"),
        "matched": total("least(replayed, filed)"),
        **{
            f"{source}_mean": f"try_divide(sum({source}_sum), sum({source}))"
            for source in _SCORE_SOURCES
        },
    }
    return aggregate(
        union_by_name(
            [requests_df, cases_df.select("score_day", "sends"), daily_scores_df]
        ),
        ["score_day"],
        agg_exprs,
    )


def _aggregate_daily_scores(replayed_df: DataFrame, filed_df: DataFrame) -> DataFrame:
    source_dfs = [
        replayed_df.selectExpr("score_day", "score AS replayed"),
        filed_df.selectExpr(
            _SCORE_DAY, f"{parse_number('acuity_rule_score')} AS filed"
        ),
    ]
    scores_df = union_by_name(source_dfs).selectExpr(
        "*", "bround(coalesce(replayed, filed), 1) AS score"
    )
    agg_exprs = {source: f"count({source})" for source in _SCORE_SOURCES} | {
        f"{source}_sum": f"sum({source})" for source in _SCORE_SOURCES
    }
    return aggregate(scores_df, ["score_day", "score"], agg_exprs)


def _count_nulls(df: DataFrame) -> DataFrame:
    counts_df = aggregate(
        df, [], {name: f"count(*) - count({column(name)})" for name in df.columns}
    )
    return to_long(
        counts_df, [], df.columns, "column_name", "null_count", "bigint"
    ).drop("slot")

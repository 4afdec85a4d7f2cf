"""Score patients from streams of requests, report rows and feed rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskward.functions.sql import literal
from riskward.models.icu import IcuScorer
from riskward.models.report import ReportScorer
from riskward.operators.columns import aggregate, get_matching_columns, project
from riskward.operators.requests import IS_OK, get_rejected_requests
from riskward.operators.responses import build_request_responses
from riskward.profiles import report
from riskward.session import cached, run_concurrently
from riskward.streaming.tables import AppendTable, UpsertTable, start


class RequestScoring:
    """Processes each ICU request exactly once, appending to ``scores``, ``responses`` and ``quarantine``."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.scores = AppendTable(spark, f"{out_dir}/scores")
        self.responses = AppendTable(spark, f"{out_dir}/responses")
        self.quarantine = AppendTable(spark, f"{out_dir}/quarantine")

    def start(
        self, log_df: DataFrame, scorer: IcuScorer, every: str | None = None
    ) -> StreamingQuery:
        return start(
            log_df.writeStream.foreachBatch(partial(self._answer, scorer)),
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        """Return one score per patient for every request processed so far."""
        return self.scores.read().drop("batch")

    def _answer(self, scorer: IcuScorer, log_df: DataFrame, batch_id: int) -> None:
        with cached(scorer.score_requests(log_df, with_rejected=True)) as results_df:
            self.scores.add(
                results_df.filter(IS_OK).selectExpr("log_row", "pos", "csn", "score"),
                batch_id,
            )
            run_concurrently(
                log_df.sparkSession,
                lambda: self.responses.add(
                    build_request_responses(results_df, "icu"), batch_id
                ),
                lambda: self.quarantine.add(
                    get_rejected_requests(results_df), batch_id
                ),
            )


class ReportScoring:
    """Appends each report row's scores to ``scores``, with a map of feature contributions for each score."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark, self.out_dir = spark, out_dir

    def start(
        self, cells_df: DataFrame, scorer: ReportScorer, every: str | None = None
    ) -> StreamingQuery:
        passthrough_cols = [*report.KEY_COLUMNS, "excluded"]
        feature_names_expr = literal(scorer.features.names)
        score_exprs = {f"{name}_score": f"{name}.score" for name in scorer.models}
        contribution_exprs = {
            f"{name}_points": f"map_from_arrays({feature_names_expr}, {name}.points)"
            for name in scorer.models
        }
        patients_df = report.recode_cells(cells_df, scorer.features)
        scored_df = project(
            scorer.with_explanations(patients_df, passthrough_cols),
            passthrough_cols,
            score_exprs | contribution_exprs,
        )
        return start(
            scored_df.writeStream.format("parquet").option(
                "path", f"{self.out_dir}/scores"
            ),
            self.out_dir,
            every,
        )

    def read(self, with_contributions: bool = False) -> DataFrame:
        scores_df = self.spark.read.parquet(f"{self.out_dir}/scores")
        return (
            scores_df
            if with_contributions
            else scores_df.drop(*get_matching_columns(scores_df, "_points$"))
        )


def _aggregate_encounter_risk(rows: DataFrame) -> DataFrame:
    """Aggregate scored feed rows, or earlier outputs of this function, to one row per encounter."""
    agg_exprs = {
        # Structs compare field by field with nulls first, so max() selects the most recent row.
        "latest": "max(struct(sent_at, feed_id, score))",
        "sends": "sum(sends)",
        "peak_score": "max(peak_score)",
    }
    encounters_df = aggregate(rows, ["csn"], agg_exprs)
    return encounters_df.selectExpr(
        "csn", "latest.feed_id", "latest.sent_at", "latest.score", "sends", "peak_score"
    )


class LatestScores:
    """Maintains each encounter's latest and peak ICU risk score in ``encounters``.

    Encounters never close, so a state store would grow without bound. All state is kept in the table instead.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.out_dir = out_dir
        self.encounters = UpsertTable(
            spark, f"{out_dir}/encounters", _aggregate_encounter_risk
        )

    def start(
        self, feed_df: DataFrame, scorer: IcuScorer, every: str | None = None
    ) -> StreamingQuery:
        return start(
            feed_df.writeStream.foreachBatch(partial(self._update, scorer)),
            self.out_dir,
            every,
        )

    def read(self) -> DataFrame:
        return self.encounters.read()

    def _update(self, scorer: IcuScorer, feed_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score_feed(
            feed_df.filter("csn IS NOT NULL"), ["csn", "feed_id", "sent_at"]
        )
        self.encounters.upsert(
            _aggregate_encounter_risk(
                scored_df.selectExpr("*", "1L AS sends", "score AS peak_score")
            ),
            batch_id,
        )

"""Match filed scores, which have no patient or request ID, to their most likely source request and patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.values import parse_number
from riskward.operators.columns import project
from riskward.operators.neighbours import latest_points, nearest_points
from riskward.operators.requests import IS_OK, entity_csn, parse_logged_requests
from riskward.operators.responses import parse_result_files, explode_stored_scores
from riskward.session import run_concurrently
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table

_ENTRY_EPOCH_SECONDS = f"unix_seconds({times.parse_timestamp('instant_of_entry')})"


def filed_score_tracing(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """As-of join each filed score to the latest accepted request, then match that request's patient with the nearest score.

    Ties are broken by the lowest ``log_row`` for requests and the lowest ``pos`` for patients. ``gap`` is the filed score minus
    the replayed score. Columns that depend on an unparseable time or score, or on a missing match, are null. Writes ``traces``.
    """
    filing_exprs = {
        "second": _ENTRY_EPOCH_SECONDS,
        "score": parse_number("acuity_rule_score"),
    }
    accepted_df = parse_logged_requests(
        read_table(spark, inputs, "payload_log", spread=True)
    ).filter(IS_OK)
    request_exprs = {
        "second": _ENTRY_EPOCH_SECONDS,
        "csns": f"transform(entity_ids, e -> {entity_csn('e')})",
    }
    filings_df, requests_df, replayed_df = run_concurrently(
        spark,
        lambda: materialize(
            project(
                read_table(spark, inputs, "score_log"), ["filing_id"], filing_exprs
            ).distinct()
        ),
        lambda: materialize(project(accepted_df, ["log_row"], request_exprs)),
        lambda: materialize(
            explode_stored_scores(
                parse_result_files(read_table(spark, inputs, "replay_files")).drop(
                    "file_path"
                )
            )
        ),
    )

    latest_requests_df = latest_points(
        filings_df, requests_df.drop("csns"), [], "second"
    )
    request_matches_df = latest_requests_df.selectExpr(
        "second", "point.log_row", "second - point.second AS lag_seconds"
    )
    filings_with_request_df = materialize(
        filings_df.join(request_matches_df, "second", "left")
    )
    nearest_scores_df = nearest_points(
        filings_with_request_df, replayed_df, ["log_row"], "score"
    )
    score_matches_df = nearest_scores_df.selectExpr(
        "log_row", "score", "point.pos", "point.score AS replayed_score"
    )
    entities_df = requests_df.selectExpr("log_row", "posexplode(csns) AS (pos, csn)")
    patient_matches_df = score_matches_df.join(entities_df, ["log_row", "pos"], "left")
    traces_df = filings_with_request_df.join(
        patient_matches_df, ["log_row", "score"], "left"
    ).selectExpr(
        *(
            "filing_id",
            "timestamp_seconds(second) AS entered_at",
            "score",
            "log_row",
            "lag_seconds",
        ),
        *("pos", "csn", "replayed_score", "score - replayed_score AS gap"),
    )
    return save_table(traces_df, f"{out_dir or new_temp_path(spark, 'tracing')}/traces")

"""DuckDB SQL reference query for the ``tracing`` job, using a brute-force comparison of all pairs."""

from riskward.plans.common_sql import with_utc_timestamps, parse_timestamp
from riskward.plans.loading_sql import DECODED_FILINGS
from riskward.plans.reconciliation_sql import REPLAY_SCORES
from riskward.plans.requests_sql import ACCEPTED_REQUESTS, LIVE_EXTRACT

_TRACES = f"""
WITH filings AS MATERIALIZED (SELECT DISTINCT filing_id, entered_at, score FROM ({DECODED_FILINGS})),
requests AS MATERIALIZED (SELECT log_row, {parse_timestamp("instant_of_entry")} AS sent_at FROM ({ACCEPTED_REQUESTS})),
placed AS (
    SELECT filings.*, log_row, (epoch(entered_at) - epoch(sent_at))::BIGINT AS lag_seconds
    FROM filings LEFT JOIN requests ON sent_at <= entered_at
    QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY sent_at DESC, log_row) = 1
), matched AS (
    SELECT placed.*, pos, replayed.score AS replayed_score, placed.score - replayed.score AS gap
    FROM placed LEFT JOIN ({REPLAY_SCORES}) replayed
    ON placed.log_row = replayed.log_row AND placed.score IS NOT NULL AND replayed.score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filing_id ORDER BY abs(gap), pos, replayed_score) = 1
)
SELECT filing_id, entered_at, score, log_row, lag_seconds, pos, csn, replayed_score, gap
FROM matched LEFT JOIN (SELECT log_row, pos, csn FROM ({LIVE_EXTRACT})) USING (log_row, pos)
"""

FILED_SCORE_TRACING = with_utc_timestamps(_TRACES, "entered_at")

"""DuckDB SQL reference queries for the ``reconciliation`` jobs."""

from riskward.plans.common_sql import (
    parse_date,
    with_utc_timestamps,
    parse_timestamp,
    to_local_time,
    parse_number,
)
from riskward.plans.loading_sql import DECODED_FILINGS
from riskward.plans.scoring_sql import ICU_REQUEST_SCORING

_LOG = f"""(
    SELECT *, {parse_timestamp("instant_of_entry")} AS entered_at, {parse_date("record_creation_date")} AS record_date FROM payload_log
)"""
_REQUESTS = f"(SELECT * FROM {_LOG} WHERE error_id IS NOT NULL)"
_FILINGS = f"({DECODED_FILINGS})"

_REPLAYED = f"""
WITH results AS (
    SELECT file_path, regexp_extract(file_path, '[0-9]+$') AS digits, if(json_valid(body), body, NULL) AS doc,
           json_extract_string(doc, '$.Outputs.Classification1.Scores.ICU.Values[*]') AS texts
    FROM replay_files
), scores AS (
    SELECT file_path, if(length(digits) <= 18, TRY_CAST(digits AS BIGINT), NULL) AS log_row,
           (generate_subscripts(texts, 1) - 1)::INTEGER AS pos, unnest(texts) AS val
    FROM results WHERE digits <> ''
)
SELECT file_path, pos, log_row, {parse_number("val")} AS score, entered_at, record_date
FROM scores LEFT JOIN {_LOG} USING (log_row)
"""

REPLAY_SCORES = with_utc_timestamps(_REPLAYED, "entered_at")

REPLAY_REGRESSION_CHECK = f"""
SELECT log_row, count(DISTINCT fresh.pos) AS fresh_scores, count(file_path) AS stored_scores,
       count(fresh.score - kept.score) AS pairs, avg(fresh.score - kept.score) AS mean_shift,
       max(abs(fresh.score - kept.score)) AS max_gap
FROM ({ICU_REQUEST_SCORING}) fresh FULL JOIN ({_REPLAYED}) kept USING (log_row, pos)
WHERE log_row IS NOT NULL GROUP BY log_row
"""

_SCORES = f"""(
    SELECT is_filed, score, {to_local_time("entered_at")} AS entered_local FROM (
        SELECT true AS is_filed, score, entered_at FROM {_FILINGS}
        UNION ALL SELECT false, score, entered_at FROM ({_REPLAYED})
    ) WHERE score IS NOT NULL AND entered_at IS NOT NULL
)"""
_COUNTS_BY_SOURCE = (
    "count(*) FILTER (is_filed) AS filed, count(*) FILTER (NOT is_filed) AS replayed"
)

SCORE_RECONCILIATION = f"""
SELECT score_day, if(tenths - floor(tenths) = 0.5, 2 * round(tenths * 0.5), round(tenths))::DOUBLE / 10 AS score,
       {_COUNTS_BY_SOURCE}
FROM (SELECT is_filed, entered_local::DATE AS score_day, score::VARCHAR::DECIMAL(30, 20) * 10 AS tenths FROM {_SCORES})
GROUP BY 1, 2 QUALIFY sum(filed) OVER (PARTITION BY score_day) > 0
"""

HOURLY_SCORE_VOLUME = f"""
SELECT hour_of_day, {_COUNTS_BY_SOURCE},
       avg(score) FILTER (is_filed) AS filed_mean, avg(score) FILTER (NOT is_filed) AS replayed_mean
FROM (SELECT unnest(range(24))::INTEGER AS hour_of_day) LEFT JOIN {_SCORES} ON hour(entered_local) = hour_of_day
GROUP BY hour_of_day
"""

FILING_DATE_LAGS = f"""
SELECT (contact_date - patient_date)::INTEGER AS contact_lag,
       (patient_date - record_creation_date)::INTEGER AS creation_lag, count(*) AS filings
FROM {_FILINGS} WHERE contact_lag IS NOT NULL AND creation_lag IS NOT NULL GROUP BY ALL
"""

FILING_INSTANT_LAGS = f"""
SELECT measure, delta, count(*) AS filings FROM (
    SELECT 'rule_minus_entry_seconds' AS measure, (epoch(rule_filed_at) - epoch(entered_at))::BIGINT AS delta
    FROM {_FILINGS}
    UNION ALL
    SELECT 'filing_minus_creation_days', {to_local_time("score_filed_at")}::DATE - record_creation_date FROM {_FILINGS}
) WHERE delta IS NOT NULL GROUP BY ALL
"""


def _build_overlap_query(basis: str, column: str, filings_table: str) -> str:
    requests_query, filings_query = (
        f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL"
        for table in (_REQUESTS, filings_table)
    )
    return f"""SELECT '{basis}' AS basis,
        (SELECT count(*) FROM ({requests_query} EXCEPT {filings_query})) AS only_requests,
        (SELECT count(*) FROM ({requests_query} INTERSECT {filings_query})) AS in_both,
        (SELECT count(*) FROM ({filings_query} EXCEPT {requests_query})) AS only_filed"""


INSTANT_OVERLAP = f"""
{_build_overlap_query("text", "instant_of_entry", "score_log")} UNION ALL {_build_overlap_query("instant", "entered_at", _FILINGS)}
"""

_QUANTILE_PROBABILITIES = [percent / 100 for percent in range(101)]

INSTANT_QUANTILES = f"""
SELECT unnest(range(101))::INTEGER AS "percent",
       unnest((SELECT quantile_cont(epoch(entered_at), {_QUANTILE_PROBABILITIES}) FROM {_REQUESTS})) AS request_seconds,
       unnest((SELECT quantile_cont(epoch(entered_at), {_QUANTILE_PROBABILITIES}) FROM {_FILINGS})) AS entry_seconds,
       unnest((SELECT quantile_cont(epoch(score_filed_at), {_QUANTILE_PROBABILITIES}) FROM {_FILINGS})) AS filing_seconds
"""

DAILY_MEDIAN_GAP = f"""
SELECT record_date, count(*) FILTER (is_request) AS requests, count(*) FILTER (NOT is_request) AS filings,
       median(seconds) FILTER (is_request) - median(seconds) FILTER (NOT is_request) AS gap_seconds
FROM (
    SELECT true AS is_request, record_date, epoch(entered_at) AS seconds FROM {_REQUESTS}
    UNION ALL SELECT false, record_creation_date, epoch(entered_at) FROM {_FILINGS}
) WHERE record_date IS NOT NULL AND seconds IS NOT NULL GROUP BY record_date
"""

# The exact counts that ``approx_instant_overlap`` estimates.
DAILY_INSTANT_OVERLAP = f"""
SELECT {to_local_time("entered_at")}::DATE AS score_day, count(requested) AS request_instants, count(filed) AS filed_instants,
       count(requested + filed) AS in_both
FROM (SELECT DISTINCT entered_at, 1 AS requested FROM {_REQUESTS})
FULL JOIN (SELECT DISTINCT entered_at, 1 AS filed FROM {_FILINGS}) USING (entered_at)
WHERE entered_at IS NOT NULL GROUP BY 1
"""

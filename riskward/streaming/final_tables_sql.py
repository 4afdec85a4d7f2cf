"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from riskward.plans import reconciliation_sql, requests_sql, scoring_sql
from riskward.plans.common_sql import (
    with_utc_timestamps,
    parse_timestamp,
    to_local_time,
)

_ENTERED_AT = parse_timestamp("instant_of_entry")

CURRENT_PATIENTS = f"""
SELECT * FROM ({requests_sql.LIVE_EXTRACT})
QUALIFY log_row = max(log_row) OVER (PARTITION BY error_id)
"""

REPORT_SCORES = f"""
SELECT row_id, m.export_id, m.mrn, m.excluded, m.score AS mortality_score, a.score AS aki_score
FROM ({scoring_sql.MORTALITY_SCORING}) m JOIN ({scoring_sql.AKI_SCORING}) a USING (row_id)
"""

_LATEST_SENDS = f"""
SELECT csn, feed_id, sent_at, score,
       count(*) OVER (PARTITION BY csn) AS sends, max(score) OVER (PARTITION BY csn) AS peak_score
FROM ({scoring_sql.ICU_FEED_SCORING}) JOIN live_feed USING (feed_id, csn)
QUALIFY row_number() OVER (PARTITION BY csn ORDER BY sent_at DESC NULLS LAST, feed_id DESC) = 1
"""

LATEST_SCORES = with_utc_timestamps(_LATEST_SENDS, "sent_at")

_HOURLY_COUNTS = f"""
SELECT to_timestamp(floor(epoch({_ENTERED_AT}) / 3600) * 3600) AS hour_start,
       count(*) FILTER (status = 'ok') AS ok, count(*) FILTER (status = 'bad_json') AS bad_json,
       count(*) FILTER (status = 'no_entities') AS no_entities, count(*) FILTER (status = 'ragged') AS ragged,
       sum(if(status = 'ok', entities, 0))::BIGINT AS entities
FROM ({requests_sql.PARSED_REQUESTS}) GROUP BY 1
"""

HOURLY_HEALTH = with_utc_timestamps(_HOURLY_COUNTS, "hour_start")

DAILY_DRIFT = f"""
SELECT {to_local_time("sent_at")}::DATE AS feed_day, feature, count(*) AS feed_rows, 1 - count(val) / count(*) AS null_share,
       avg(val) AS live_mean, (avg(val) - train_mean) / train_std AS shift
FROM ({scoring_sql.FEATURE_VALUES}) JOIN live_feed USING (feed_id)
WHERE sent_at IS NOT NULL AND kind IN ('continuous', 'ordinal') GROUP BY 1, feature, train_mean, train_std
"""

DAILY_FILINGS = f"""
WITH requests AS (
    SELECT {to_local_time(_ENTERED_AT)}::DATE AS score_day, error_id, arg_max(entities, log_row) AS entities
    FROM ({requests_sql.ACCEPTED_REQUESTS}) GROUP BY ALL
), filings AS (SELECT {to_local_time(_ENTERED_AT)}::DATE AS score_day, filing_id FROM score_log)
SELECT score_day, coalesce(sum(entities), 0)::BIGINT AS requested, count(DISTINCT filing_id) AS filed,
       requested - filed AS unfiled
FROM (FROM requests UNION ALL BY NAME FROM filings) WHERE score_day IS NOT NULL GROUP BY score_day
"""

REPLAY_PROGRESS = f"""
WITH requests AS MATERIALIZED (
    SELECT log_row, status, if(status = 'ok', entities, NULL) AS entities FROM ({requests_sql.REQUEST_VALIDATION})
), counts AS (
    SELECT digits::BIGINT AS log_row, count(*) AS n
    FROM (SELECT regexp_extract(file_path, '[0-9]+$') AS digits FROM replay_files)
    WHERE length(digits) BETWEEN 1 AND 18 GROUP BY ALL
), answers AS (
    SELECT log_row, count(DISTINCT pos) AS places
    FROM ({reconciliation_sql.REPLAY_SCORES}) JOIN requests USING (log_row)
    WHERE score IS NOT NULL AND pos < entities GROUP BY ALL
)
SELECT log_row, entities, coalesce(n, 0) AS files, coalesce(places, 0) AS answered,
       CASE WHEN status IS NULL THEN 'orphan' WHEN status != 'ok' THEN 'rejected' WHEN n IS NULL THEN 'missing'
            WHEN places IS NULL THEN 'failed' WHEN places < entities THEN 'partial' ELSE 'complete'
       END AS state
FROM requests FULL JOIN counts USING (log_row) LEFT JOIN answers USING (log_row)
"""

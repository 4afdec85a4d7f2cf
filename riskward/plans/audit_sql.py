"""DuckDB reference query for the ``audit`` job."""

from riskward.plans.common_sql import (
    parse_timestamp,
    to_local_time,
    parse_measurement,
    parse_number,
)
from riskward.plans.requests_sql import LIVE_EXTRACT, PARSED_REQUESTS
from riskward.plans.scoring_sql import ICU_REQUEST_SCORING

_SCORE_DAY = f"{to_local_time(parse_timestamp('instant_of_entry'))}::DATE AS score_day"

LIVE_AUDIT = f"""
WITH sent AS MATERIALIZED (SELECT log_row, status, {_SCORE_DAY} FROM ({PARSED_REQUESTS})),
scores AS MATERIALIZED (
    SELECT score_day, score, false AS is_filed FROM ({ICU_REQUEST_SCORING}) JOIN sent USING (log_row)
    UNION ALL SELECT {_SCORE_DAY}, {parse_number("acuity_rule_score")}, true FROM score_log
), facts AS (
    SELECT score_day, status FROM sent
    UNION ALL BY NAME SELECT * FROM scores
    UNION ALL BY NAME (
        SELECT score_day, true AS is_new FROM ({LIVE_EXTRACT}) JOIN sent USING (log_row)
        QUALIFY row_number() OVER (PARTITION BY {parse_measurement("age_years")}, start_at ORDER BY log_row, pos) = 1
    )
    UNION ALL BY NAME (
        SELECT score_day, least(count(score) FILTER (is_filed), count(score) FILTER (NOT is_filed)) AS pairs
        FROM (SELECT *, score::VARCHAR::DECIMAL(30, 20) * 10 AS tenths FROM scores)
        GROUP BY score_day, if(tenths - floor(tenths) = 0.5, 2 * round(tenths * 0.5), round(tenths))
    )
)
SELECT score_day, count(status) AS requests, count(*) FILTER (status <> 'ok') AS rejected,
       count(score) FILTER (NOT is_filed) AS replayed, count(is_new) AS new_cases,
       count(score) FILTER (is_filed) AS filed, coalesce(sum(pairs), 0)::BIGINT AS matched,
       avg(score) FILTER (NOT is_filed) AS replayed_mean, avg(score) FILTER (is_filed) AS filed_mean
FROM facts GROUP BY score_day
"""

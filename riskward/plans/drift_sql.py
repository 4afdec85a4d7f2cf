"""DuckDB reference queries for the ``drift`` jobs."""

from riskward.plans import recodes_sql
from riskward.plans.cohort_sql import TRAINING_FEATURES
from riskward.plans.common_sql import empty, unpivot, parse_measurement, parse_number
from riskward.plans.requests_sql import REQUESTS_AS_FEED
from riskward.sources.schemas import (
    CASE_COLUMNS,
    CASE_KINDS,
    FEED_FEATURES,
    REPORT_NUMERIC_FEATURES,
)

DISTINCT_LIVE_CASES = f"""
SELECT feed_id, csn, age, start_at, count(*) OVER (PARTITION BY age, start_at) AS sends
FROM (SELECT feed_id, csn, {parse_measurement("age_years")} AS age FROM live_feed)
JOIN ({recodes_sql.ANESTHESIA_START_TIMES}) USING (feed_id)
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY age, start_at)
"""

# One row per dataset (live or train), record and shared feature, with a non-empty flag ``filled`` and numeric value ``x``.
_LIVE_AND_TRAIN_CTES = f"""
shared AS (
    SELECT field_name, train_name FROM name_map
    WHERE profile = 'feed' AND field_name IN {list(FEED_FEATURES)} AND train_name IN {list(CASE_KINDS)}
), past_cases AS (
    SELECT * REPLACE ({recodes_sql.recode_offline_disposition("planned_dispo")} AS planned_dispo) FROM preop_cases
), texts AS (
    SELECT 'live' AS side, raw.feed_id, NULL AS surg_type, field_name,
           if(offline.name IS NULL, raw.val, offline.val) AS val
    FROM {unpivot("live_feed", "feed_id", FEED_FEATURES)} raw JOIN shared ON field_name = raw.name
    LEFT JOIN {unpivot(f"({recodes_sql.OFFLINE_RECODE})", "feed_id", recodes_sql.OFFLINE_OUTPUTS)} offline
        ON offline.feed_id = raw.feed_id AND offline.name = train_name
    WHERE raw.feed_id IN (SELECT feed_id FROM ({DISTINCT_LIVE_CASES}))
    UNION ALL
    SELECT 'train', NULL, surg_type, field_name,
           if(name IN {list(CASE_COLUMNS["categorical"])} OR isfinite(TRY_CAST(val AS DOUBLE)), val, NULL)
    FROM {unpivot("past_cases", "surg_type", CASE_KINDS)} JOIN shared ON train_name = name
), sides AS MATERIALIZED (SELECT * EXCLUDE (val), NOT {empty("val")} AS filled, {parse_number("val")} AS x FROM texts)
"""


def _drift_metrics(dataset: str) -> str:
    dataset_filter = f"side = '{dataset}'"
    return f"""
        avg((NOT filled)::INTEGER) FILTER ({dataset_filter}) AS {dataset}_null_share,
        avg((x IS NOT DISTINCT FROM -1)::INTEGER) FILTER ({dataset_filter} AND filled) AS {dataset}_sentinel_share,
        {dataset}_null_share + {dataset}_sentinel_share AS {dataset}_missing_rate,
        avg(x) FILTER ({dataset_filter} AND (side = 'train' OR x <> -1)) AS {dataset}_mean
    """


DRIFT_REPORT = f"""
WITH {_LIVE_AND_TRAIN_CTES}
SELECT field_name, train_name, {_drift_metrics("live")}, {_drift_metrics("train")}
FROM shared LEFT JOIN sides USING (field_name) GROUP BY field_name, train_name
"""

REQUEST_DRIFT_REPORT = f"WITH live_feed AS MATERIALIZED ({REQUESTS_AS_FEED}) SELECT * FROM ({DRIFT_REPORT})"

DRIFT_BY_SURGERY_TYPE = f"""
WITH {_LIVE_AND_TRAIN_CTES}, typed AS (
    SELECT * FROM sides WHERE side = 'train'
    UNION ALL
    SELECT sides.* REPLACE (m.surg_type AS surg_type)
    FROM sides JOIN ({recodes_sql.RECODE_SERVICE_GROUP}) USING (feed_id)
    JOIN (SELECT DISTINCT service, surg_type FROM service_map) m ON m.service = service_code
), expected AS (
    SELECT DISTINCT surg_type, unnest((SELECT list(field_name) FROM shared)) AS field_name
    FROM service_map WHERE surg_type IS NOT NULL
)
SELECT surg_type, field_name, live_rows, train_rows, live_missing_rate, train_missing_rate, live_mean, train_mean
FROM (
    SELECT surg_type, field_name, count(*) FILTER (side = 'live') AS live_rows,
           count(*) FILTER (side = 'train') AS train_rows, {_drift_metrics("live")}, {_drift_metrics("train")}
    FROM expected LEFT JOIN typed USING (surg_type, field_name) GROUP BY surg_type, field_name
)
"""

QUANTILE_DRIFT = f"""
WITH {_LIVE_AND_TRAIN_CTES}
SELECT field_name, unnest({list(range(0, 101, 5))}) AS "percent",
       unnest(live) AS live_value, unnest(train) AS train_value
FROM (
    SELECT field_name,
           quantile_cont(x, {[step / 20 for step in range(21)]}) FILTER (side = 'live' AND x <> -1) AS live,
           quantile_cont(x, {[step / 20 for step in range(21)]}) FILTER (side = 'train' AND x <> -1) AS train
    FROM shared LEFT JOIN sides USING (field_name) GROUP BY field_name
)
"""


def _moments(dataset: str, query: str) -> str:
    return f"""(
        SELECT name AS feature, avg((val IS NULL)::INTEGER) AS {dataset}_null_share,
               avg(val) AS {dataset}_mean, stddev_samp(val) AS {dataset}_std
        FROM {unpivot(f"({query})", "NULL", REPORT_NUMERIC_FEATURES, "DOUBLE")} GROUP BY name
    )"""


REPORT_TRAINING_SKEW = f"""
SELECT * FROM {_moments("report", f"SELECT * FROM ({recodes_sql.REPORT_RECODE}) WHERE NOT excluded")}
JOIN {_moments("train", TRAINING_FEATURES)} USING (feature)
"""

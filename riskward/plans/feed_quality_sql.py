"""DuckDB reference queries for the ``feed_quality`` jobs."""

from riskward.plans.common_sql import empty, unpivot, is_missing, parse_number
from riskward.plans.recodes_sql import LAB_FINDINGS
from riskward.plans.scoring_sql import FEATURE_VALUES
from riskward.sources.schemas import FEED_FEATURES

_CELLS = unpivot("live_feed", "feed_id, csn", FEED_FEATURES)

FEED_NULL_COUNTS = f"""
SELECT name AS column_name,
       count(*) - count(val) AS null_count,
       count(*) FILTER (trim(val, ' ') = '') AS blank_count,
       count(*) FILTER (upper(trim(val, ' ')) = 'NAN') AS nan_count,
       count(*) FILTER ({parse_number("val")} = -1) AS sentinel_count,
       count(*) FILTER (NOT {is_missing("val")}) AS present_count,
       (row_number() OVER (ORDER BY count(*) - count(val), name))::INTEGER AS place
FROM {_CELLS} GROUP BY name
"""

FEED_TYPE_INFERENCE = f"""
SELECT column_name, filled,
       CASE WHEN column_name IN ('service', 'anesthesia_type') THEN 'str' WHEN filled = 0 THEN 'empty'
            WHEN filled = integers THEN 'int' WHEN filled = numbers THEN 'float' ELSE 'str'
       END AS inferred,
       dtype AS declared, coalesce(dtype IN ('float', 'int') AND inferred = 'str', false) AS conflict
FROM (
    SELECT name AS column_name, count(*) FILTER (NOT {empty("val")}) AS filled, count({parse_number("val")}) AS numbers,
           count(*) FILTER (regexp_full_match(val, ' *[+-]?[0-9]{{1,18}} *')) AS integers
    FROM {_CELLS} GROUP BY name
) LEFT JOIN name_map ON profile = 'feed' AND field_name = column_name
"""

NON_NUMERIC_TOP_COLUMNS = f"""
SELECT *, (row_number() OVER (ORDER BY non_numeric DESC, column_name))::INTEGER AS place
FROM (SELECT name AS column_name, count(*) - count({parse_number("val")}) AS non_numeric FROM {_CELLS} GROUP BY name)
QUALIFY place <= 20
"""

NON_NUMERIC_VALUES = f"""
SELECT feed_id, name AS column_name, csn, val AS raw_value FROM {_CELLS}
WHERE name IN ('weight_oz', 'ethnicity', 'pain_score', 'race') AND {parse_number("val")} IS NULL
"""

CODE_FREQUENCIES = f"""
SELECT name AS column_name, val AS raw_value, count(*) AS feed_rows, count(DISTINCT csn) AS encounters,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM {_CELLS} JOIN name_map ON profile = 'feed' AND field_name = name
WHERE dtype = 'str' AND name <> 'procedure_text' AND val IS NOT NULL
GROUP BY name, val
"""

UNMAPPED_LAB_TEXTS = f"""
SELECT lab, cleaned, count(*) AS feed_rows, count(DISTINCT raw_value) AS spellings, min(raw_value) AS example,
       count(*) / sum(count(*)) OVER (PARTITION BY lab) AS share
FROM ({LAB_FINDINGS}) WHERE cleaned IS NOT NULL GROUP BY lab, cleaned, level QUALIFY level = 0
"""

TRAINING_RANGE_CHECK = f"""
SELECT feature, kind, count(*) - count(val) AS null_count,
       count(*) FILTER (kind IN ('continuous', 'ordinal') AND val < train_min) AS below_min,
       count(*) FILTER (kind IN ('continuous', 'ordinal') AND val > train_max) AS above_max,
       count(val) FILTER (
           kind = 'binary' AND val NOT IN (0, 1) OR kind = 'categorical' AND NOT list_contains(levels::DOUBLE[], val)
       ) AS unlisted
FROM ({FEATURE_VALUES}) GROUP BY ALL
"""

"""DuckDB SQL reference implementation of the ``alignment`` job."""

from riskward.plans.common_sql import unpivot, parse_measurement

_LABS = "albumin creatinine glucose hematocrit sodium potassium bun wbc inr".split()
_CASES = "(SELECT DISTINCT *, urea_nitrogen AS bun, white_cells AS wbc FROM preop_cases WHERE caseid IS NOT NULL)"

LAB_RANK_ALIGNMENT = f"""
WITH live AS (
    SELECT feed_id, name AS lab, {parse_measurement("val")} AS live_value FROM {unpivot("live_feed", "feed_id", _LABS)}
), ranked AS (
    SELECT *, (rank() OVER by_value - 1 + count(*) OVER by_value) / 2 / count(*) OVER (PARTITION BY lab) AS rank_share
    FROM live WHERE live_value IS NOT NULL WINDOW by_value AS (PARTITION BY lab ORDER BY live_value)
), past AS (
    SELECT name AS lab, val, row_number() OVER (PARTITION BY name ORDER BY val) - 1 AS place
    FROM {unpivot(_CASES, "caseid", _LABS, "DOUBLE")} WHERE isfinite(val) AND val <> -1
), placed AS (
    SELECT *, (SELECT max(place) FROM past WHERE past.lab = ranked.lab) * rank_share AS sought FROM ranked
)
SELECT feed_id, p.lab, live_value, rank_share, low.val + (high.val - low.val) * (sought - low.place) AS aligned_value
FROM placed p
LEFT JOIN past low ON low.lab = p.lab AND low.place = floor(sought)
LEFT JOIN past high ON high.lab = p.lab AND high.place = ceil(sought)
"""

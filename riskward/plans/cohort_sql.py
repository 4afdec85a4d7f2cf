"""DuckDB reference queries for the ``cohort`` jobs."""

from riskward.plans.common_sql import finite_or_null, unpivot, is_missing
from riskward.plans.recodes_sql import RECODED_PATIENTS
from riskward.sources.schemas import (
    CASE_COLUMNS,
    REPORT_CATEGORICAL_FEATURES,
    REPORT_NUMERIC_FEATURES,
)

_CASES = "(SELECT DISTINCT * FROM preop_cases WHERE caseid IS NOT NULL)"
_COMORBIDITY_POINTS = "chf + pad + tia_stroke + dementia + cirrhosis + dm + outpatient_insulin + copd + 2 * (ckd + cancer_hx)"

COMORBIDITY_INDEX = f"""
SELECT caseid, least(4, greatest(0, floor({finite_or_null("age")} / 10) - 4)) + {finite_or_null(_COMORBIDITY_POINTS)} AS cci,
       pow(0.983, exp(0.9 * cci)) AS survival
FROM {_CASES}
"""

_REGISTRY_NAMES = {
    "height": "height_m",
    "weight": "weight_kg",
    "charlson": "survival",
    "asa": "asa_class",
    "sbp": "preop_systolic",
    "pulse": "preop_hr",
    "sao2": "preop_spo2",
    "mets": "functional_capacity",
    "stroke": "tia_stroke",
    "insulin": "outpatient_insulin",
    "dialysis": "dialysis_history",
    "cancer": "cancer_hx",
    "smoker": "smoking_ever",
    "bun": "urea_nitrogen",
    "wbc": "white_cells",
    "sex": "(CASE sex WHEN '1' THEN 0 WHEN '2' THEN 1 END)::DOUBLE",
    "diastolic": "trunc(diastolic_function) - 1",
}

# The training set columns that do not depend on random sampling.
TRAINING_FEATURES = f"""
SELECT caseid, surg_type, anesthesia_type,
       {", ".join(f"{finite_or_null(_REGISTRY_NAMES.get(name, name))} AS {name}" for name in REPORT_NUMERIC_FEATURES)}
FROM {_CASES} JOIN ({COMORBIDITY_INDEX}) USING (caseid) WHERE caseid IN (SELECT caseid FROM case_outcomes)
"""

COHORT_OVERLAP = f"""
WITH cases AS (SELECT caseid, count(*) AS case_rows FROM preop_cases GROUP BY ALL),
outcomes AS (
    SELECT caseid, count(*) AS outcome_rows,
           count(DISTINCT {finite_or_null("mortality_30d")}) > 1 OR count(DISTINCT {finite_or_null("aki")}) > 1 AS conflict
    FROM case_outcomes GROUP BY ALL
), ids AS (
    SELECT coalesce(c.caseid, o.caseid) AS id, case_rows, outcome_rows, conflict,
           CASE WHEN id IS NULL THEN 'no_id' WHEN o.caseid IS NULL THEN 'cases_only'
                WHEN c.caseid IS NULL THEN 'outcomes_only' ELSE 'both'
           END AS membership
    FROM cases c FULL JOIN outcomes o ON c.caseid = o.caseid
)
SELECT membership, count(id) AS case_ids, coalesce(sum(case_rows), 0)::BIGINT AS case_rows,
       coalesce(sum(outcome_rows), 0)::BIGINT AS outcome_rows,
       count(id) FILTER (outcome_rows > 1) AS repeated_outcomes, count(id) FILTER (conflict) AS conflicts
FROM (SELECT unnest(['cases_only', 'both', 'outcomes_only', 'no_id']) AS membership) LEFT JOIN ids USING (membership)
GROUP BY membership
"""

_NUMERIC_CELLS = " UNION ALL ".join(
    f"SELECT caseid, '{kind}' AS kind, name AS feature, nullif({finite_or_null('val')}, -1) AS val "
    f"FROM {unpivot(_CASES, 'caseid', CASE_COLUMNS[kind], 'DOUBLE')}"
    for kind in ("continuous", "ordinal", "binary")
)

FEATURE_SPEC_FIT = f"""
SELECT feature, kind, count(val) AS filled, avg(scaled) AS train_mean, stddev_samp(scaled) AS train_std,
       median(val) FILTER (kind = 'ordinal') AS train_median, min(scaled) AS train_min, max(scaled) AS train_max,
       []::VARCHAR[] AS levels
FROM (SELECT *, if(kind = 'binary', NULL, val) AS scaled FROM ({_NUMERIC_CELLS})) GROUP BY feature, kind
UNION ALL BY NAME
SELECT name AS feature, 'categorical' AS kind, count(level) AS filled, list_sort(list_distinct(list(level))) AS levels
FROM (SELECT name, if({is_missing("val")}, NULL, val) AS level FROM {unpivot(_CASES, "caseid", CASE_COLUMNS["categorical"])})
GROUP BY name
"""

SAVED_SPEC_ENCODING = f"""
WITH spec AS MATERIALIZED ({FEATURE_SPEC_FIT}), parts AS (
    SELECT caseid, feature, [CASE kind
        WHEN 'binary' THEN coalesce(val, 0)
        ELSE (coalesce(val, if(kind = 'ordinal', train_median, train_mean)) - train_mean) / nullif(train_std, 0)
    END] AS elements
    FROM ({_NUMERIC_CELLS}) JOIN spec USING (feature, kind)
    UNION ALL
    SELECT caseid, feature, [(val IS NOT DISTINCT FROM x)::DOUBLE FOR x IN levels]
           || [(NOT coalesce(list_contains(levels, val), false))::DOUBLE]
    FROM {unpivot(_CASES, "caseid", CASE_COLUMNS["categorical"])} JOIN spec ON feature = name
)
SELECT caseid, flatten(list(elements ORDER BY cid)) AS features
FROM parts JOIN pragma_table_info('preop_cases') ON name = feature GROUP BY caseid
"""

FITTED_SCALING = f"""
SELECT caseid, feature, val IS NULL AS imputed,
       (x - train_mean) / nullif(train_std, 0) AS z_score,
       (x - train_min) / nullif(train_max - train_min, 0) AS min_max,
       (x - train_min) / nullif(train_max, 0) AS min_over_max
FROM (
    SELECT *, coalesce(val, if(kind = 'ordinal', train_median, train_mean)) AS x
    FROM ({_NUMERIC_CELLS}) JOIN ({FEATURE_SPEC_FIT}) USING (feature, kind) WHERE kind <> 'binary'
)
"""

FITTED_ONE_HOT = f"""
WITH patients AS MATERIALIZED (SELECT * FROM ({RECODED_PATIENTS}) WHERE NOT excluded),
levels AS (
    SELECT 1 AS block, 'service' AS name, coalesce(m.service, 'NA') AS level
    FROM {_CASES} c LEFT JOIN service_map m ON c.surg_type IS NOT DISTINCT FROM m.surg_type
    UNION SELECT 2, 'anesthesia_type', anesthesia_type FROM {_CASES} WHERE anesthesia_type IS NOT NULL
), elements AS (
    SELECT row_id, block, level, 0 AS entry_no, (val = level)::INTEGER::DOUBLE AS val
    FROM {unpivot("patients", "row_id", REPORT_CATEGORICAL_FEATURES)} JOIN levels USING (name)
    UNION ALL
    SELECT row_id, 3, '', entry_no, val
    FROM {unpivot("patients", "row_id", REPORT_NUMERIC_FEATURES, "DOUBLE")}
    JOIN name_map ON profile = 'report' AND field_name = name
)
SELECT row_id, list(val ORDER BY block, level, entry_no) AS encoded,
       (2 - sum(val) FILTER (block < 3))::INTEGER AS unseen
FROM elements GROUP BY row_id
"""

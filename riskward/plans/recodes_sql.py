"""DuckDB reference queries for the ``recodes`` jobs."""

from riskward.plans.common_sql import (
    parse_date,
    flag,
    has,
    unpivot,
    parse_measurement,
    is_missing,
    parse_number,
    parse_start_seconds,
)
from riskward.plans.loading_sql import REPORT_CELL_VALUES
from riskward.sources.schemas import FEED_LABS

_PASSTHROUGH_COLUMNS = """
    age_years height_in systolic_bp pulse sao2 albumin creatinine glucose hematocrit sodium potassium bun wbc inr
    barthel morse asa mets lvef htn cad dm copd ckd afib cancer dvt pe
""".split()

RECODE_MEASUREMENTS = f"""
SELECT feed_id, {", ".join(f"{parse_measurement(name)} AS {name}" for name in _PASSTHROUGH_COLUMNS)},
       {parse_measurement("weight_oz")} / 16 / 2.2 AS weight_kg,
       {parse_measurement("trop_i")} * (CASE WHEN {parse_measurement("trop_i")} > 0 THEN 0.001 ELSE 1 END) AS troponin,
       fmod({parse_measurement("an_start")}, 86400) / 60 AS time_of_day,
       CASE WHEN NOT {is_missing("pain_score")} THEN {parse_number("regexp_replace(pain_score, '[^0-9.]', '', 'g')")}
       END AS pain,
       2021 AS case_year, 0 AS hcg_level, 0 AS preop_vent
FROM live_feed
"""

RECODE_CODES = f"""
SELECT feed_id,
       {flag(f"{parse_number('sex_id')} = 2")} AS sex,
       CASE race WHEN '1' THEN 0 WHEN '2' THEN 1 ELSE -1 END AS race_group,
       CASE ethnicity WHEN '8' THEN 1 WHEN '9' THEN 0 ELSE -1 END AS ethnicity_group,
       CASE {parse_number("gait")} WHEN 0 THEN 1 WHEN 10 THEN 2 WHEN 20 THEN 3 END AS gait_level,
       CASE {parse_number("diastolic")}
           WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN 2 WHEN 3 THEN 3 WHEN 888 THEN 1 WHEN 999 THEN 1
       END AS diastolic_grade,
       CASE replace(dispo, '  NONE', '')
           WHEN 'OUTPATIENT' THEN 0 WHEN 'ER' THEN 0 WHEN '23 HOUR ADMIT' THEN 1 WHEN 'FLOOR' THEN 1
           WHEN 'OBS. UNIT' THEN 2 WHEN 'ICU' THEN 3
       END AS planned_dispo,
       {flag("anesthesia_type IN ('1', '2')")} AS planned_anesthesia,
       {flag("anesthesia_type IN ('4', '5', '6', '8', '9', '10', '11', '12')")} AS has_block
FROM live_feed
"""

RECODE_SERVICE_GROUP = """
SELECT feed_id, regexp_replace(service, ' +NONE', '', 'gi') AS service_code,
       CASE WHEN service_code IN ('5', '120', '400') THEN 1
            WHEN service_code IN ('10', '50', '100', '187', '360', '440', '450') THEN 4
            WHEN service_code IN ('250', '480') THEN 11
            WHEN service_code IN ('190', '340') THEN 13
            ELSE CASE service_code
                WHEN '40' THEN 2 WHEN '55' THEN 3 WHEN '165' THEN 5 WHEN '185' THEN 6 WHEN '666' THEN 7
                WHEN '200' THEN 8 WHEN '230' THEN 10 WHEN '255' THEN 12 WHEN '390' THEN 14 WHEN '410' THEN 15
                WHEN '420' THEN 16 ELSE 0
            END
       END AS service_group
FROM live_feed
"""

RECODE_SCREENINGS = f"""
SELECT feed_id,
       (nullif({parse_measurement("cam")}, 0) >= 1)::INTEGER AS delirium,
       ({parse_measurement("ad8")} <> 0)::INTEGER AS ad8_flag,
       ({parse_measurement("ambulatory")} <> 0)::INTEGER AS ambulatory_flag,
       ({parse_measurement("fall")} <> 0)::INTEGER AS fall_flag,
       CASE WHEN {is_missing("mental_status")} THEN NULL WHEN mental_status = '0' THEN 0 ELSE 1 END AS mental_flag,
       CASE WHEN {is_missing("dementia_cog")} OR dementia_cog = '0' THEN 0 ELSE 1 END AS dementia_flag,
       {flag(f"{parse_number('mews_loc')} = 0")} AS alert,
       1 - {flag("trim(active_infection, ' ') = 'NONE'")} AS infection
FROM live_feed
"""

RECODE_ASSESSMENT_TEXT = f"""
SELECT feed_id,
       greatest(
           4 * {flag(has("cancer_details", "metastatic cancer"))},
           3 * {flag(has("cancer_details", "current cancer"))},
           2 * {flag(has("cancer_details", "in remission|s/p radiation|s/p chemo"))},
           {flag(has("cancer_details", "skin cancer only"))}
       ) AS cancer_status,
       greatest(
           list_max(regexp_extract_all(orientation, '[xX]([1-4])', 1))::INTEGER,
           {" + ".join(flag(has("orientation", axis)) for axis in ("person", "place", "time", "situation"))}
       ) AS orientation_score,
       CASE WHEN {has("dyspnea", "never")} THEN 0 WHEN {has("dyspnea", "or less")} THEN 1
            WHEN {has("dyspnea", "not dail")} THEN 2 WHEN {has("dyspnea", "daily")} THEN 3
            WHEN {has("dyspnea", "throughout")} THEN 4 ELSE 0
       END AS dyspnea_freq,
       CASE WHEN {has("dentition", "loose|poor|missing|chipped")} THEN 2
            WHEN {has("dentition", "edentulous|partials|dentures")} THEN 1 ELSE 0
       END AS poor_dentition,
       {flag(has("mental_hx", "anxiety"))} AS anxiety,
       {flag(has("mental_hx", "bipol"))} AS bipolar,
       {flag(has("mental_hx", "depr"))} AS depression,
       {flag(has("mental_hx", "schiz"))} AS schizophrenia
FROM live_feed
"""

RECODE_COMBINED_FLAGS = f"""
SELECT feed_id,
       {flag(f"{parse_measurement('dvt')} + {parse_measurement('pe')} > 0")} AS dvt_pe,
       {flag(f"{has('coombs_lab', 'positive')} OR coombs_sde = '1'")} AS coombs,
       {flag(f"{parse_number('emergency_b')} > 0 OR emergent = 'E'")} AS emergency,
       {flag(f"{parse_number('chf')} > 0 AND {parse_number('no_chf')} > 0")} AS heart_failure,
       {flag(f"{parse_number('dialysis')} > 0 AND {parse_number('past_dialysis')} > 0")} AS on_dialysis,
       greatest(
           {flag(f"NOT {is_missing('resp_support')} AND resp_support NOT IN ('NASAL CANNULA STRIP', ' STRIP')")},
           {flag(f"{parse_number('ono2')} > 0")},
           {flag(f"NOT {is_missing('ono2_sde')} AND ono2_sde <> '0'")}
       ) AS on_o2,
       greatest(
           CASE trunc({parse_measurement("tobacco_status")}) WHEN 1 THEN 2 WHEN 4 THEN 1 ELSE 0 END,
           2 * coalesce(trunc({parse_measurement("tobacco_sde")}), 0)
       ) AS tobacco_use
FROM live_feed
"""

LAB_FINDINGS = rf"""
WITH worded AS (
    SELECT feed_id, name AS lab, val AS raw_value,
           translate(lower(CASE
               WHEN {is_missing("val")} THEN NULL
               WHEN name = 'blood_type' THEN replace(val, ' STRIP', '')
               WHEN name = 'ur_epithelial' THEN regexp_replace(val, '[[:space:]]', '', 'g')
               ELSE val
           END), '<>', '') AS wording
    FROM {unpivot("live_feed", "feed_id", FEED_LABS)}
), findings AS (
    SELECT feed_id, lab, raw_value, CASE
        WHEN regexp_matches(wording, 'not|none|undetected') THEN '0'
        WHEN contains(wording, 'cancel') THEN NULL
        WHEN regexp_matches(wording, '\w{{3,}}[[:space:]]negative') THEN '0'
        WHEN regexp_matches(wording, '\w{{3,}}[[:space:]]positive') THEN '1'
        WHEN regexp_matches(wording, 'negative[[:space:]]\w{{3,}}') THEN '0'
        WHEN regexp_matches(wording, 'positive[[:space:]]\w{{3,}}') THEN '1'
        WHEN contains(wording, 'nonreactive') OR wording IN ('negative', 'trace', 'rare') THEN '0'
        WHEN wording IN ('positive', 'presumptive', 'detected', 'reactive', 'repeatedly reactive',
                         '1+', '2+', '3+', '4+', 'small', 'moderate', 'large', 'present') THEN '1'
        ELSE wording
    END AS cleaned
    FROM worded
), listed AS (SELECT field_name, unnest(lab_levels, recursive := true) FROM name_map WHERE profile = 'feed')
SELECT feed_id, lab, raw_value, cleaned, coalesce(lab_level, 0) AS level
FROM findings LEFT JOIN listed ON field_name = lab AND lab_text = cleaned
"""

LAB_TEXT_LEVELS = f"SELECT * EXCLUDE (raw_value) FROM ({LAB_FINDINGS})"


def recode_offline_disposition(expr: str) -> str:
    return f"""CASE WHEN {has(expr, "23 hour")} THEN 1 WHEN {has(expr, "outpatient")} THEN 0
        WHEN {has(expr, "floor")} THEN 1 WHEN {has(expr, "obs. unit")} THEN 2
        WHEN {has(expr, "icu")} THEN 3 WHEN {has(expr, "er")} THEN 1 END"""


_ORIENTATION_COUNT = " + ".join(
    flag(has("orientation", f"oriented to {axis}"))
    for axis in ("time", "person", "place", "situation")
)

OFFLINE_RECODE = rf"""
SELECT feed_id,
       CASE WHEN {has("cancer_details", "metastatic")} THEN 4 WHEN {has("cancer_details", "current cancer")} THEN 3
            WHEN {has("cancer_details", "in remission|radiation|chemo")} THEN 2
            WHEN {has("cancer_details", "skin cancer only")} THEN 1 ELSE 0
       END AS cancer_status,
       CASE WHEN {has("dentition", "loose|chipped|poor dentition|missing")} THEN 2
            WHEN {has("dentition", "edentulous|partials|dentures")} THEN 1 ELSE 0
       END AS poor_dentition,
       CASE WHEN {has("dyspnea", "throughout")} THEN 4 WHEN {has("dyspnea", "daily")} THEN 3
            WHEN {has("dyspnea", "not dail")} THEN 2 WHEN {has("dyspnea", "or less")} THEN 1 ELSE 0
       END AS dyspnea_freq,
       greatest(
           TRY_CAST(regexp_extract(orientation, 'ORIENTED\s[xX]\s*([0-9])', 1) AS INTEGER), {_ORIENTATION_COUNT}
       ) AS orientation_numeric,
       {recode_offline_disposition("dispo")} AS planned_dispo,
       CASE WHEN {is_missing("active_infection")} THEN NULL WHEN trim(active_infection, ' ') = 'NONE' THEN 0 ELSE 1
       END AS active_infection,
       CASE WHEN {parse_number("diastolic")} IN (888, 999) THEN 1 ELSE trunc({parse_measurement("diastolic")})
       END AS diastolic_function,
       (nullif({parse_measurement("cam")}, 0) >= 1)::INTEGER AS preop_del
FROM live_feed
"""

OFFLINE_OUTPUTS = """
    cancer_status poor_dentition dyspnea_freq orientation_numeric planned_dispo active_infection
    diastolic_function preop_del
""".split()

RECODE_DISAGREEMENT = f"""
WITH online AS (
    SELECT feed_id, cancer_status, poor_dentition, dyspnea_freq, orientation_score AS orientation_numeric,
           planned_dispo, infection AS active_infection, diastolic_grade AS diastolic_function, delirium AS preop_del
    FROM ({RECODE_ASSESSMENT_TEXT}) JOIN ({RECODE_CODES}) USING (feed_id) JOIN ({RECODE_SCREENINGS}) USING (feed_id)
)
SELECT name AS feature, a.val AS online_value, b.val AS offline_value, count(*) AS feed_rows,
       a.val IS NOT DISTINCT FROM b.val AS agree
FROM {unpivot("online", "feed_id", OFFLINE_OUTPUTS, "DOUBLE")} a
JOIN {unpivot(f"({OFFLINE_RECODE})", "feed_id", OFFLINE_OUTPUTS, "DOUBLE")} b USING (feed_id, name)
GROUP BY ALL
"""

RECODED_PATIENTS = f"""
SELECT row_id, anesthesia_type IS NOT DISTINCT FROM '0' AS excluded, * EXCLUDE (row_id) REPLACE (
    CASE WHEN service IN ('20', '60', '80', '170', '395') THEN '10' WHEN service = '30' THEN '40'
         WHEN service IN ('70', '350', '480') THEN '250' WHEN service IN ('90', '160', '180') THEN '255'
         WHEN service = '140' THEN '200' WHEN service = '150' THEN '340' WHEN service IN ('190', '490') THEN '666'
         WHEN service IN ('130', '280') OR service IS NULL THEN 'NA' ELSE service
    END AS service,
    CASE WHEN anesthesia_type IN ('2', '5', '12') THEN '1' WHEN anesthesia_type IN ('4', '9', '10', '11') THEN '2'
         WHEN anesthesia_type = '7' THEN '4'
         WHEN anesthesia_type IN ('6', '8', '999') OR anesthesia_type IS NULL THEN 'Other' ELSE anesthesia_type
    END AS anesthesia_type,
    nullif({parse_number("sex")}, 3) - 1 AS sex,
    CASE WHEN lvef IN (1, 2, 3, 4, 5, 6, 7, 8) THEN [.08, .15, .25, .35, .45, .55, .65, .7][lvef::INTEGER]
         WHEN lvef IN (101, 102, 103, 104) THEN [.6, .4, .33, .2][lvef::INTEGER - 100] ELSE nullif(lvef, 999)
    END AS lvef,
    CASE WHEN diastolic = 888 THEN 2 ELSE nullif(diastolic, 999) END AS diastolic,
    CASE WHEN mets IN (1, 2, 3, 4) THEN 5 - mets WHEN mets IN (888, 889) THEN 5 ELSE nullif(mets, 999) END AS mets
)
FROM ({REPORT_CELL_VALUES})
"""

REPORT_RECODE = f"SELECT * EXCLUDE (export_id, mrn) FROM ({RECODED_PATIENTS})"

ANESTHESIA_START_TIMES = f"""
SELECT feed_id, seconds / 60 AS start_minutes, {parse_date("record_date")} + to_seconds(seconds) AS start_at,
       CASE WHEN length(clock) >= 3 THEN clock[:2]::DOUBLE * 60 + clock[3:]::DOUBLE END AS event_minutes
FROM (
    SELECT *, {parse_start_seconds("an_start")} AS seconds,
           regexp_extract(event_text, '([0-9]+): Anesthesia Start', 1) AS clock
    FROM live_feed
)
"""

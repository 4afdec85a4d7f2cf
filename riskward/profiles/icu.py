"""Transform the live feed's raw text into the features that the ICU model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskward.functions.sql import (
    Sql,
    case_when,
    to_indicator,
    literal,
    lookup,
    is_in,
    recode,
    replace_pattern,
)
from riskward.functions.text import (
    contains_any,
    count_phrases,
    fold_case,
    grade_by_phrases,
    lab_finding,
    lab_wording,
)
from riskward.functions.times import minute_of_day
from riskward.functions.values import strip_non_numeric, measurement, present, truncate
from riskward.operators.columns import (
    get_existing_columns,
    with_columns,
    map_columns,
    project,
    project_without_pushdown,
)
from riskward.operators.rules import (
    RuleSet,
    constant,
    many_to_one,
    one_to_many,
    one_to_one,
)
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import FEED_LABS

# Numeric columns that are passed through without renaming.
PASSTHROUGH_NUMERIC_COLUMNS = """
    age_years height_in systolic_bp pulse sao2 albumin creatinine glucose hematocrit sodium potassium bun wbc
    inr barthel morse asa mets lvef htn cad dm copd ckd afib cancer dvt pe
""".split()

# Default values for features that the feed does not provide yet.
MISSING_COLUMN_DEFAULTS = {"case_year": 2021, "hcg_level": 0, "preop_vent": 0}

# Maps surgical service codes to model groups. All other codes map to group 0.
SERVICE_GROUPS = {
    ("5", "120", "400"): 1,
    "40": 2,
    "55": 3,
    ("10", "50", "100", "187", "360", "440", "450"): 4,
    "165": 5,
    "185": 6,
    "666": 7,
    "200": 8,
    "230": 10,
    ("250", "480"): 11,
    "255": 12,
    ("190", "340"): 13,
    "390": 14,
    "410": 15,
    "420": 16,
}

# Mappings from chart codes to model codes.
RACES = {"1": 0, "2": 1}
ETHNICITIES = {"8": 1, "9": 0}
GAITS = {0: 1, 10: 2, 20: 3}
DIASTOLIC_GRADES = {0: 0, (1, 888, 999): 1, 2: 2, 3: 3}
DISPOSITIONS = {
    ("OUTPATIENT", "ER"): 0,
    ("23 HOUR ADMIT", "FLOOR"): 1,
    "OBS. UNIT": 2,
    "ICU": 3,
}
TOBACCO_STATUSES = {1: 2, 4: 1}
GENERAL_ANESTHESIA = ("1", "2")
NERVE_BLOCKS = ("4", "5", "6", "8", "9", "10", "11", "12")
NO_BREATHING_SUPPORT = ("NASAL CANNULA STRIP", " STRIP")

# Phrases to match in free-text assessments, by grade. The first matching grade takes precedence.
CANCER_GRADES = {
    4: ["metastatic cancer"],
    3: ["current cancer"],
    2: ["in remission", "s/p radiation", "s/p chemo"],
    1: ["skin cancer only"],
}
ORIENTATION_GRADES = {4: ["x4"], 3: ["x3"], 2: ["x2"], 1: ["x1"]}
ORIENTATION_AXES = ("person", "place", "time", "situation")
DYSPNEA_GRADES = {
    0: ["never"],
    1: ["or less"],
    2: ["not dail"],
    3: ["daily"],
    4: ["throughout"],
}
DENTITION_GRADES = {
    2: ["loose", "poor", "missing", "chipped"],
    1: ["edentulous", "partials", "dentures"],
}
MENTAL_HISTORY = {
    "anxiety": "anxiety",
    "bipolar": "bipol",
    "depression": "depr",
    "schizophrenia": "schiz",
}

# Columns normalized before the rules run: parsed as numbers, lowercased, or set to null when missing.
NUMERIC_COLUMNS = (
    *PASSTHROUGH_NUMERIC_COLUMNS,
    *MISSING_COLUMN_DEFAULTS,
    *"""
    weight_oz trop_i an_start pain_score sex_id gait diastolic cam ad8 ambulatory fall mews_loc emergency_b
    chf no_chf dialysis past_dialysis ono2 tobacco_status tobacco_sde
    """.split(),
)
LOWERCASE_COLUMNS = (
    "cancer_details",
    "orientation",
    "dyspnea",
    "dentition",
    "mental_hx",
    "coombs_lab",
)
NULL_IF_MISSING_COLUMNS = ("mental_status", "dementia_cog", "resp_support", "ono2_sde")

# Lab-specific noise patterns to strip from results.
LAB_NOISE_PATTERNS = {"blood_type": " STRIP", "ur_epithelial": r"\s+"}


def clean_service_code(service: Sql) -> Sql:
    """Strip the ``NONE`` padding that the export appends to a service code."""
    return replace_pattern(service, "(?i)(?<! ) ++NONE")


MEASUREMENT_RULES = RuleSet(
    *(one_to_one(name, name) for name in PASSTHROUGH_NUMERIC_COLUMNS),
    one_to_one("weight_oz", "weight_oz / 16 / 2.2D", into="weight_kg"),
    one_to_one("trop_i", "if(trop_i > 0, trop_i * 0.001D, trop_i)", into="troponin"),
    one_to_one("an_start", minute_of_day("an_start"), into="time_of_day"),
    one_to_one("pain_score", "pain_score", into="pain"),
    *(one_to_one(name, f"try_cast({name} AS int)") for name in MISSING_COLUMN_DEFAULTS),
    *(constant(name, value) for name, value in MISSING_COLUMN_DEFAULTS.items()),
)

CODE_RULES = RuleSet(
    one_to_one("sex_id", to_indicator("sex_id = 2"), into="sex"),
    one_to_one("race", recode("race", RACES, "-1"), into="race_group"),
    one_to_one(
        "ethnicity", recode("ethnicity", ETHNICITIES, "-1"), into="ethnicity_group"
    ),
    one_to_one("gait", recode("gait", GAITS), into="gait_level"),
    one_to_one(
        "diastolic", recode("diastolic", DIASTOLIC_GRADES), into="diastolic_grade"
    ),
    one_to_one(
        "dispo",
        recode("replace(dispo, '  NONE', '')", DISPOSITIONS),
        into="planned_dispo",
    ),
    one_to_many(
        "anesthesia_type",
        {
            "planned_anesthesia": to_indicator(
                is_in("anesthesia_type", GENERAL_ANESTHESIA)
            ),
            "has_block": to_indicator(is_in("anesthesia_type", NERVE_BLOCKS)),
        },
    ),
)

SERVICE_RULES = RuleSet(
    one_to_many(
        "service",
        {
            "service_code": clean_service_code("service"),
            "service_group": lookup(clean_service_code("service"), SERVICE_GROUPS, "0"),
        },
    )
)

SCREENING_RULES = RuleSet(
    one_to_one("cam", "if(cam = 0, NULL, int(cam >= 1))", into="delirium"),
    *(
        one_to_one(name, f"int({name} != 0)", into=f"{name}_flag")
        for name in ("ad8", "ambulatory", "fall")
    ),
    one_to_one("mental_status", "int(mental_status != '0')", into="mental_flag"),
    one_to_one(
        "dementia_cog", to_indicator("dementia_cog != '0'"), into="dementia_flag"
    ),
    one_to_one("mews_loc", to_indicator("mews_loc = 0"), into="alert"),
    one_to_one(
        "active_infection",
        "if(trim(active_infection) = 'NONE', 0, 1)",
        into="infection",
    ),
)

ASSESSMENT_RULES = RuleSet(
    one_to_one(
        "cancer_details",
        grade_by_phrases("cancer_details", CANCER_GRADES),
        into="cancer_status",
    ),
    one_to_one(
        "orientation",
        f"greatest({grade_by_phrases('orientation', ORIENTATION_GRADES)}, {count_phrases('orientation', ORIENTATION_AXES)})",
        into="orientation_score",
    ),
    one_to_one(
        "dyspnea", grade_by_phrases("dyspnea", DYSPNEA_GRADES), into="dyspnea_freq"
    ),
    one_to_one(
        "dentition",
        grade_by_phrases("dentition", DENTITION_GRADES),
        into="poor_dentition",
    ),
    one_to_many(
        "mental_hx",
        {
            name: to_indicator(contains_any("mental_hx", [stem]))
            for name, stem in MENTAL_HISTORY.items()
        },
    ),
)

COMBINED_FLAG_RULES = RuleSet(
    many_to_one(["dvt", "pe"], to_indicator("dvt + pe > 0"), into="dvt_pe"),
    many_to_one(
        ["coombs_lab", "coombs_sde"],
        to_indicator("contains(coombs_lab, 'positive') OR coombs_sde = '1'"),
        into="coombs",
    ),
    many_to_one(
        ["emergency_b", "emergent"],
        to_indicator("emergency_b > 0 OR emergent = 'E'"),
        into="emergency",
    ),
    many_to_one(
        ["chf", "no_chf"], to_indicator("chf > 0 AND no_chf > 0"), into="heart_failure"
    ),
    many_to_one(
        ["dialysis", "past_dialysis"],
        to_indicator("dialysis > 0 AND past_dialysis > 0"),
        into="on_dialysis",
    ),
    many_to_one(
        ["resp_support", "ono2", "ono2_sde"],
        to_indicator(
            f"NOT {is_in('resp_support', NO_BREATHING_SUPPORT)} OR ono2 > 0 OR ono2_sde != '0'"
        ),
        into="on_o2",
    ),
    many_to_one(
        ["tobacco_status", "tobacco_sde"],
        f"greatest({recode(truncate('tobacco_status'), TOBACCO_STATUSES, '0')}, 2 * {truncate('tobacco_sde')})",
        into="tobacco_use",
    ),
)


def build_lab_rules(names: NameMap) -> RuleSet:
    """Build rules that encode text lab findings as their levels in the name map, defaulting to 0."""
    return RuleSet(
        *(one_to_one(lab, lookup(lab, names.lab_levels(lab), "0")) for lab in FEED_LABS)
    )


def build_all_rules(names: NameMap) -> RuleSet:
    """Build the rules for every feature that this profile can derive."""
    return (
        MEASUREMENT_RULES
        + CODE_RULES
        + SERVICE_RULES
        + SCREENING_RULES
        + ASSESSMENT_RULES
        + COMBINED_FLAG_RULES
        + build_lab_rules(names)
    )


def _clean_lab_result(lab: str | None, raw: Sql) -> Sql:
    return (
        replace_pattern(present(raw), LAB_NOISE_PATTERNS[lab])
        if lab in LAB_NOISE_PATTERNS
        else present(raw)
    )


def normalize_raw_columns(feed: DataFrame) -> DataFrame:
    """Normalize the raw columns present in the feed to the format that the rules expect."""
    strip_exprs = {
        "pain_score": strip_non_numeric("pain_score"),
        **{lab: _clean_lab_result(lab, lab) for lab in FEED_LABS},
    }
    return map_columns(
        with_columns(
            feed,
            {
                name: strip_exprs[name]
                for name in get_existing_columns(feed, strip_exprs)
            },
        ),
        {
            NUMERIC_COLUMNS: [measurement],
            LOWERCASE_COLUMNS: [fold_case],
            NULL_IF_MISSING_COLUMNS: [present],
            FEED_LABS: [lab_wording, lab_finding],
        },
    )


def recode_feed(feed: DataFrame, rules: RuleSet, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns and the rule outputs. Unused columns are pruned, so they are not scanned or parsed."""
    pruned = project(feed, get_existing_columns(feed, [*keep, *rules.inputs]), {})
    return rules.derive(normalize_raw_columns(pruned), keep)


def with_lab_findings(results: DataFrame, names: NameMap) -> DataFrame:
    """Add the ``cleaned`` finding and its ``level`` to a DataFrame with ``lab`` and ``raw_value`` columns."""
    result_expr = case_when(
        (
            (f"lab = {literal(lab)}", _clean_lab_result(lab, "raw_value"))
            for lab in LAB_NOISE_PATTERNS
        ),
        _clean_lab_result(None, "raw_value"),
    )
    level_expr = case_when(
        (
            (f"lab = {literal(lab)}", lookup("cleaned", names.lab_levels(lab), "0"))
            for lab in FEED_LABS
        ),
        "0",
    )
    normalized = with_columns(results, {"cleaned": lab_wording(result_expr)})
    findings = project_without_pushdown(
        normalized, results.columns, {"cleaned": lab_finding("cleaned")}
    )
    return with_columns(findings, {"level": level_expr})

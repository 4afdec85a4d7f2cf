"""Jobs that return the recoded features for each feed or report row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions import times
from riskward.functions.sql import array, to_indicator, literal, struct
from riskward.functions.values import measurement, format_as_float
from riskward.operators.columns import (
    aggregate,
    cast_to_declared_types,
    with_columns,
    move_to_front,
    project,
    rename,
    to_long,
)
from riskward.operators.rules import (
    RuleSet,
    constant,
    many_to_one,
    one_to_many,
    one_to_one,
)
from riskward.profiles import analyst, icu, report
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import FEED_KEYS, FEED_LABS
from riskward.sources.storage import read_json_document
from riskward.sources.tables import Inputs, read_table

# Maps each offline (analyst) output column to the equivalent online (scorer) column.
COUNTERPART_COLUMNS = {
    "cancer_status": "cancer_status",
    "poor_dentition": "poor_dentition",
    "dyspnea_freq": "dyspnea_freq",
    "orientation_numeric": "orientation_score",
    "planned_dispo": "planned_dispo",
    "active_infection": "infection",
    "diastolic_function": "diastolic_grade",
    "preop_del": "delirium",
}

# Typical site-specific rules: unit conversions, one measurement split into two flags, merged source columns, and
# a rule for a lab value that is only present in some feeds.
SITE_RULES = RuleSet(
    one_to_one("height_in", f"{measurement('height_in')} * 0.0254D", into="height_m"),
    one_to_one("creatinine", f"{measurement('creatinine')} * 88.42D"),
    one_to_one("asa", format_as_float("asa")),
    one_to_one(
        "lactate", to_indicator(f"{measurement('lactate')} > 2"), into="high_lactate"
    ),
    one_to_many(
        "pulse",
        {
            "bradycardia": to_indicator(f"{measurement('pulse')} < 60"),
            "tachycardia": to_indicator(f"{measurement('pulse')} > 100"),
        },
    ),
    many_to_one(
        ["dvt", "pe"],
        to_indicator(f"{measurement('dvt')} > 0 OR {measurement('pe')} > 0"),
        into="any_clot",
    ),
    many_to_one(
        ["chf", "no_chf"],
        to_indicator(f"{measurement('chf')} > 0 AND {measurement('no_chf')} > 0"),
        into="chf",
    ),
    constant("preop_vent", 0),
)


def _load_recoded_feed(
    spark: SparkSession, inputs: Inputs, rules: RuleSet
) -> DataFrame:
    return icu.recode_feed(read_table(spark, inputs, "live_feed"), rules, ["feed_id"])


def recode_measurements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Convert feed measurements to numbers in the model's units, with defaults for features the feed lacks."""
    return _load_recoded_feed(spark, inputs, icu.MEASUREMENT_RULES)


def recode_codes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map sex, race, gait, disposition and other chart codes to the ICU model's encoding."""
    return _load_recoded_feed(spark, inputs, icu.CODE_RULES)


def recode_service_group(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each feed row's surgical service code and the model's service group for it."""
    return _load_recoded_feed(spark, inputs, icu.SERVICE_RULES)


def recode_screenings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recode bedside screenings as yes (1), no (0) or unknown (null)."""
    return _load_recoded_feed(spark, inputs, icu.SCREENING_RULES)


def recode_assessment_text(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive numeric features from free text on cancer, orientation, dyspnea, dentition and mental health history."""
    return _load_recoded_feed(spark, inputs, icu.ASSESSMENT_RULES)


def recode_combined_flags(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Combine conditions that are charted in multiple columns into one feature each."""
    return _load_recoded_feed(spark, inputs, icu.COMBINED_FLAG_RULES)


def lab_text_levels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Normalize each free-text lab result and encode it as the model's level."""
    lab_results_df = to_long(
        read_table(spark, inputs, "live_feed"),
        ["feed_id"],
        FEED_LABS,
        "lab",
        "raw_value",
        "string",
    )
    return icu.with_lab_findings(
        lab_results_df, NameMap.load(spark, inputs, "feed")
    ).select("feed_id", "lab", "cleaned", "level")


def offline_recode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recode eight feed columns with the offline (analyst) rules, for comparison with the case registry."""
    return analyst.recode_feed(read_table(spark, inputs, "live_feed"), ["feed_id"])


def recode_disagreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cross-tabulate the online (scorer) and offline (analyst) recodes of the same columns to find mismatches."""
    # Both profiles recode the same columns differently, so keep the raw values in a struct for the online rules.
    source_columns = analyst.RULES.inputs
    feed_df = project(
        read_table(spark, inputs, "live_feed"),
        source_columns,
        {"raw": f"struct({', '.join(source_columns)})"},
    )
    offline_df = analyst.recode_feed(feed_df, ["raw"]).selectExpr(
        "raw.*", f"struct({', '.join(COUNTERPART_COLUMNS)}) AS offline"
    )
    online_rules = (
        icu.CODE_RULES + icu.SCREENING_RULES + icu.ASSESSMENT_RULES
    ).limited_to(COUNTERPART_COLUMNS.values())
    pairs_expr = array(
        struct(
            {
                "feature": literal(offline_name),
                "online_value": f"double({online_name})",
                "offline_value": f"double(offline.{offline_name})",
            }
        )
        for offline_name, online_name in COUNTERPART_COLUMNS.items()
    )
    pairs_df = icu.recode_feed(offline_df, online_rules, ["offline"]).selectExpr(
        f"inline({pairs_expr})"
    )
    return aggregate(
        pairs_df,
        pairs_df.columns,
        {"feed_rows": "count(*)", "agree": "online_value <=> offline_value"},
    )


def report_recode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recode exported patients for the mortality and kidney models, flagging those without anesthesia."""
    return report.recode_cells(read_table(spark, inputs, "report_cells")).drop(
        "export_id", "mrn"
    )


def anesthesia_start_times(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive the anesthesia start time from ``an_start`` seconds (as time of day and timestamp) and the event text."""
    feed_df = with_columns(
        read_table(spark, inputs, "live_feed"), {"an_start": measurement("an_start")}
    )
    start_seconds = times.second_of_day("an_start")
    return project(
        feed_df,
        ["feed_id"],
        {
            "start_minutes": f"{start_seconds} / 60",
            "start_at": times.make_local_timestamp(
                times.parse_date("record_date"), start_seconds
            ),
            "event_minutes": times.extract_event_minutes("event_text"),
        },
    )


def user_recode_rules(
    spark: SparkSession, inputs: Inputs, rules: RuleSet | str = SITE_RULES
) -> DataFrame:
    """Apply site-specific rules, given as a ``RuleSet`` or a JSON file path, to the whole feed."""
    if isinstance(rules, str):
        rules = RuleSet.from_document(read_json_document(spark, rules))
    return rules.apply(read_table(spark, inputs, "live_feed"))


def typed_feed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the name map's field names, column order and declared types to the feed, without changing units or codes.

    The export may use either field names or display names. Unmapped columns come last, unchanged.
    """
    name_map = NameMap.load(spark, inputs, "feed")
    feed_df = read_table(spark, inputs, "live_feed")
    naming_scheme = name_map.detect_naming(feed_df.columns)
    typed_df = rename(
        cast_to_declared_types(feed_df, name_map.translation(naming_scheme, "dtype")),
        name_map.translation(naming_scheme, "field_name"),
    )
    return move_to_front(typed_df, [*FEED_KEYS, *name_map.by("field_name")])

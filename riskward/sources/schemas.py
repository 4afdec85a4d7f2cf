"""Schemas for all input tables."""

from __future__ import annotations

from collections.abc import Iterable

# Raw inputs of the ICU model, as they appear in the live feed and in requests.
FEED_LABS = tuple(
    "blood_type covid_rna hep_c ur_glucose ur_ketone ur_color ur_wbc ur_epithelial".split()
)
FEED_FEATURES = (
    *"""
    age_years height_in weight_oz systolic_bp pulse sao2 albumin creatinine glucose hematocrit sodium
    potassium bun wbc inr trop_i barthel morse asa mets lvef an_start htn cad dm copd ckd afib cancer chf
    dialysis dvt pe no_chf past_dialysis emergency_b tobacco_sde ono2 ono2_sde coombs_sde dementia_cog
    mental_status fall sex_id race ethnicity gait service diastolic anesthesia_type tobacco_status cam ad8
    ambulatory mews_loc pain_score emergent dispo resp_support active_infection coombs_lab cancer_details
    orientation dyspnea dentition mental_hx procedure_text event_text
    """.split(),
    *FEED_LABS,
)
FEED_KEYS = {
    "feed_id": "bigint",
    "csn": "bigint",
    "sent_at": "timestamp",
    "record_date": "string",
}

# Features of the deployed mortality and AKI models. A newly trained model gets its features from the name map.
REPORT_CATEGORICAL_FEATURES = ("service", "anesthesia_type")
REPORT_NUMERIC_FEATURES = tuple("""
    age sex height weight bmi charlson asa sbp pulse sao2 diastolic lvef mets emergency htn cad chf afib
    stroke pad dm insulin ckd dialysis copd cirrhosis cancer dementia smoker albumin creatinine glucose
    hematocrit sodium bun wbc
    """.split())
REPORT_FEATURES = (*REPORT_CATEGORICAL_FEATURES, *REPORT_NUMERIC_FEATURES)

# Case registry columns, grouped by feature type.
CASE_COLUMNS = {
    "categorical": ("surg_type", "sex", "anesthesia_type", "planned_dispo"),
    "continuous": tuple("""
        age height_m weight_kg bmi preop_systolic preop_hr preop_spo2 albumin creatinine glucose hematocrit
        sodium urea_nitrogen white_cells potassium inr barthel morse
        """.split()),
    "ordinal": tuple("""
        asa_class diastolic_function lvef functional_capacity pain_score cancer_status poor_dentition
        dyspnea_freq orientation_numeric
        """.split()),
    "binary": tuple("""
        emergency htn cad chf afib tia_stroke pad dm outpatient_insulin ckd dialysis_history copd cirrhosis
        cancer_hx dementia smoking_ever active_infection preop_del
        """.split()),
}
CASE_KINDS = {name: kind for kind, names in CASE_COLUMNS.items() for name in names}

# Label column for each trainable model.
LABELS = {"mortality": "mortality_30d", "aki": "aki"}


def _string_types(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "live_feed": {**FEED_KEYS, **_string_types(FEED_FEATURES)},
    "unquoted_export": {
        "feed_id": "bigint",
        **_string_types(
            ["age_years", "height_in", "weight_oz", "dispo", "procedure_text"]
        ),
    },
    "payload_log": {
        "log_row": "bigint",
        "error_id": "bigint",
        **_string_types(["log_message", "instant_of_entry", "record_creation_date"]),
    },
    "bulk_requests": {"request_no": "bigint", "request": "string"},
    "replay_files": _string_types(["file_path", "body"]),
    "score_log": {
        "filing_id": "bigint",
        **_string_types(
            ["rule_filing_instant_utc", "score_filing_instant_utc", "instant_of_entry"]
        ),
        **_string_types(
            [
                "contact_date",
                "patient_date",
                "record_creation_date",
                "acuity_rule_score",
            ]
        ),
    },
    "report_cells": {
        "row_id": "bigint",
        "export_id": "bigint",
        **_string_types(["mrn", *REPORT_FEATURES]),
    },
    "preop_cases": {
        "caseid": "bigint",
        **{
            name: "string" if kind == "categorical" else "double"
            for name, kind in CASE_KINDS.items()
        },
    },
    "case_outcomes": {"caseid": "bigint", **dict.fromkeys(LABELS.values(), "double")},
    "name_map": {
        "entry_no": "bigint",
        **_string_types(
            ["profile", "field_name", "display_name", "train_name", "dtype"]
        ),
        "lab_levels": "array<struct<lab_text: string, lab_level: int>>",
    },
    "level_map": {"lab": "string", "levels": "map<string, int>"},
    "feature_spec": {
        "feature": "string",
        "slot": "bigint",
        "kind": "string",
        **dict.fromkeys(
            ["train_mean", "train_std", "train_median", "train_min", "train_max"],
            "double",
        ),
        "levels": "array<int>",
    },
    "service_map": _string_types(["service", "service_label", "surg_type"]),
    "word_vectors": {"token": "string", "vec": "array<double>"},
    "model_trees": {
        "tree_id": "bigint",
        "model_name": "string",
        "nodes": "array<struct<input_name: string, threshold: double, left_child: int, right_child: int, "
        "null_child: int, leaf_value: double, cover: double>>",
    },
}

# When included in a job's inputs, each of these overrides part of another table.
OPTIONAL_TABLES = ("level_map",)


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


def get_feature_columns(feed_columns: Iterable[str]) -> list[str]:
    """Return the feed's feature columns, excluding its key columns."""
    return [name for name in feed_columns if name not in FEED_KEYS]

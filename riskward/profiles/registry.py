"""Build a training set from the case registry, with the same feature names and codes as live scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskward.functions.risk import comorbidity_index, ten_year_survival
from riskward.functions.sql import Sql, column, recode
from riskward.functions.values import finite_or_null, observed, truncate
from riskward.operators.columns import aggregate, with_columns, project
from riskward.operators.sampling import deduplicate_by_key, sample_one_per_key, uniform
from riskward.session import broadcast_if_small
from riskward.sources.name_map import NameMapEntry, NameMap
from riskward.sources.schemas import LABELS, REPORT_FEATURES

NO_SERVICE = "NA"


def drop_null_case_ids(df: DataFrame) -> DataFrame:
    return df.filter("caseid IS NOT NULL")


def deduplicate_cases(cases: DataFrame) -> DataFrame:
    """Return one row per case. Duplicates in the registry are exact copies, so it does not matter which is kept."""
    return deduplicate_by_key(drop_null_case_ids(cases), "caseid")


def _feature_expression(entry: NameMapEntry, columns: Sequence[str]) -> Sql:
    name = entry.field_name
    source = column(entry.train_name) if entry.train_name in columns else "NULL"
    if name == "sex":
        return recode(f"string({source})", {"1": 0.0, "2": 1.0})
    if entry.dtype == "str":
        return f"string({source})"
    value = finite_or_null(f"try_cast({source} AS double)")
    if name == "charlson":
        return ten_year_survival(
            value if entry.train_name in columns else comorbidity_index()
        )
    if name == "diastolic":
        return f"{truncate(value)} - 1"
    # The deployed models were trained with the sentinel value, so only added features null it out, as in scoring.
    return value if name in REPORT_FEATURES else observed(value)


def build_case_features(
    cases: DataFrame, names: NameMap, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per case with ``caseid``, the ``keep`` columns and the features.

    ``service`` still holds the surgery type. The comorbidity index is computed only if the registry lacks that column.
    """
    features = {
        name: _feature_expression(entry, cases.columns)
        for name, entry in names.by("field_name").items()
    }
    return deduplicate_cases(project(cases, ["caseid", *keep], features))


def _with_service_codes(
    cases: DataFrame, services: DataFrame, surg_type_col: str
) -> DataFrame:
    """Add ``codes``, a sorted array with one element per service map row for the case's surgery type, or null if none.

    The map is aggregated to one row per type first, so the join cannot duplicate cases.
    """
    aggregations = {"codes": "sort_array(collect_list(struct(service))).service"}
    codes_by_type = aggregate(
        broadcast_if_small(services).withColumnRenamed("surg_type", "_type"),
        ["_type"],
        aggregations,
    )
    return cases.join(
        codes_by_type, expr(f"{column(surg_type_col)} <=> _type"), "left"
    ).drop("_type")


def _assign_service_code(
    features: DataFrame, services: DataFrame, at_random: bool
) -> DataFrame:
    """Replace the surgery type in ``service`` with one of its live codes: a random one, or the first in sort order."""
    if "service" not in features.columns:
        return features
    if at_random:
        code = f"get(codes, int({uniform('service', ['caseid'])} * array_size(codes)))"
    else:
        code = "array_min(codes)"
    candidates = _with_service_codes(features, services, "service")
    return with_columns(
        candidates, {"service": f"coalesce({code}, '{NO_SERVICE}')"}
    ).drop("codes")


def get_possible_categories(cases: DataFrame, services: DataFrame) -> DataFrame:
    """Return every ``service`` and ``anesthesia_type`` that a training set could contain, regardless of sampling."""
    distinct_types = (
        drop_null_case_ids(cases).select("surg_type", "anesthesia_type").distinct()
    )
    with_codes = _with_service_codes(distinct_types, services, "surg_type")
    return with_codes.selectExpr(
        "anesthesia_type", "explode_outer(codes) AS service"
    ).fillna({"service": NO_SERVICE})


def filter_cases_with_outcome(cases: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the cases that have an outcome row."""
    return cases.join(
        drop_null_case_ids(outcomes).select("caseid").distinct(), "caseid", "left_semi"
    )


def build_training_set(
    cases: DataFrame, outcomes: DataFrame, names: NameMap, services: DataFrame
) -> DataFrame:
    """Return the ``caseid``, features and labels of each case that has an outcome.

    If several service codes or outcome rows match a case, one of each is sampled deterministically.
    """
    labels = project(
        drop_null_case_ids(outcomes),
        ["caseid"],
        {name: finite_or_null(name) for name in LABELS.values()},
    )
    sampled_labels = sample_one_per_key(labels, "caseid")
    return _assign_service_code(
        build_case_features(cases, names).join(sampled_labels, "caseid"),
        services,
        at_random=True,
    )


def build_backtest_set(
    cases: DataFrame, outcomes: DataFrame, names: NameMap, services: DataFrame
) -> DataFrame:
    """Like ``build_training_set``, but with ``surg_type`` and no sampling: any recorded event sets the label to 1."""
    max_labels = {
        name: f"max({recode(name, {0: 0, 1: 1})})" for name in LABELS.values()
    }
    labels = aggregate(drop_null_case_ids(outcomes), ["caseid"], max_labels)
    return _assign_service_code(
        build_case_features(cases, names, ["surg_type"]).join(labels, "caseid"),
        services,
        at_random=False,
    )

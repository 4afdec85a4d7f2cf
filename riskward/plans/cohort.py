"""Jobs that prepare historical cases for training: extract, train/test split, feature statistics and encoders."""

from __future__ import annotations

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskward.functions import risk
from riskward.functions.sql import array, column, case_when, to_indicator, literal
from riskward.functions.values import finite_or_null, observed
from riskward.models.encoder import OneHotEncoder
from riskward.models.imputer import IterativeImputer
from riskward.models.spec import (
    SCALED_KINDS,
    FeatureSpec,
    min_max,
    min_over_max,
    z_score,
)
from riskward.operators.columns import (
    aggregate,
    with_columns,
    project,
    union_by_name,
    to_long,
)
from riskward.operators.sampling import with_train_test_split
from riskward.operators.summaries import aggregate_with_expected_keys, total
from riskward.profiles import registry, report
from riskward.session import cached, run_concurrently
from riskward.sources.files import read_csv, write_csv
from riskward.sources.name_map import NameMapEntry, NameMap
from riskward.sources.schemas import (
    CASE_KINDS,
    LABELS,
    REPORT_CATEGORICAL_FEATURES,
    REPORT_FEATURES,
)
from riskward.sources.storage import (
    new_temp_path,
    materialize,
    save_table,
    write_document,
)
from riskward.sources.tables import Inputs, read_table

MEMBERSHIPS = ("no_id", "cases_only", "outcomes_only", "both")

_SPEC_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "kind": pa.string(),
        "filled": pa.int64(),
        **dict.fromkeys(
            ["train_mean", "train_std", "train_median", "train_min", "train_max"],
            pa.float64(),
        ),
        "levels": pa.list_(pa.string()),
    }
)


def comorbidity_index(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the Charlson Comorbidity Index and estimated ten-year survival for each historical case."""
    cases_df = registry.drop_null_case_ids(read_table(spark, inputs, "preop_cases"))
    cci_df = project(cases_df, ["caseid"], {"cci": risk.comorbidity_index()}).distinct()
    return with_columns(cci_df, {"survival": risk.ten_year_survival("cci")})


def cohort_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile cases with outcomes, counting the unmatched, duplicate and conflicting records the extract drops."""
    cases_df = read_table(spark, inputs, "preop_cases").selectExpr(
        "caseid", "true AS is_case"
    )
    outcomes_df = read_table(spark, inputs, "case_outcomes").selectExpr(
        "*", "false AS is_case"
    )
    case_stats_df = aggregate(
        union_by_name([cases_df, outcomes_df]),
        ["caseid"],
        {
            "case_rows": "count_if(is_case)",
            "outcome_rows": "count_if(NOT is_case)",
            "conflict": " OR ".join(
                f"min({finite_or_null(name)}) < max({finite_or_null(name)})"
                for name in LABELS.values()
            ),
        },
    )
    conditions = ("caseid IS NULL", "outcome_rows = 0", "case_rows = 0", "true")
    return aggregate_with_expected_keys(
        with_columns(
            case_stats_df,
            {"membership": case_when(zip(conditions, map(literal, MEMBERSHIPS)))},
        ),
        "membership",
        MEMBERSHIPS,
        {
            "case_ids": "count(caseid)",
            "case_rows": total("case_rows"),
            "outcome_rows": total("outcome_rows"),
            "repeated_outcomes": "count(if(outcome_rows > 1, caseid, NULL))",
            "conflicts": "count(if(conflict, caseid, NULL))",
        },
    )


def read_registry(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame, NameMap, DataFrame]:
    """Return the cases, outcomes, name map and service map."""
    cases_df, name_map = run_concurrently(
        spark,
        lambda: read_table(spark, inputs, "preop_cases"),
        lambda: NameMap.load(spark, inputs, "report"),
    )
    return (
        cases_df,
        read_table(spark, inputs, "case_outcomes"),
        name_map,
        read_table(spark, inputs, "service_map"),
    )


def load_numeric_training_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the training set's numeric features, which require no random sampling."""
    name_map = NameMap.load(spark, inputs, "report")
    features_df = registry.build_case_features(
        read_table(spark, inputs, "preop_cases"), name_map
    )
    numeric_df = project(
        features_df, ["caseid", *report.FeatureSet.of(name_map).numbers], {}
    )
    return registry.filter_cases_with_outcome(
        numeric_df, read_table(spark, inputs, "case_outcomes")
    )


def training_extract(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Build the training set with the column names and category codes used in live scoring.

    Writes ``table``, the name map, and the CSV directories ``features`` and ``labels``. Both CSV outputs are sorted
    by ``caseid`` across part files and include it as a join key, so readers need not rely on row order.
    """
    out_dir = out_dir or new_temp_path(spark, "training-extract")
    cases_df, outcomes_df, name_map, service_map_df = read_registry(spark, inputs)
    name_map.save(spark, out_dir)
    with cached(
        registry.build_training_set(
            cases_df, outcomes_df, name_map, service_map_df
        ).orderBy("caseid")
    ) as extract_df:
        saved_df = save_table(extract_df, f"{out_dir}/table")
        run_concurrently(
            spark,
            lambda: write_csv(extract_df.drop(*LABELS.values()), f"{out_dir}/features"),
            lambda: write_csv(
                extract_df.select("caseid", *LABELS.values()), f"{out_dir}/labels"
            ),
        )
    return saved_df


def load_extract_name_map(spark: SparkSession, extract_dir: str) -> NameMap:
    """Load an extract's name map, defaulting to the deployed models' features if none was saved."""
    default_entries = (
        NameMapEntry(
            name, name, name, "str" if name in REPORT_CATEGORICAL_FEATURES else "float"
        )
        for name in REPORT_FEATURES
    )
    return NameMap.saved_in(spark, extract_dir) or NameMap(tuple(default_entries))


def read_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Read the training set from the CSV files written by ``training_extract``, keeping category codes as strings."""
    column_types = {
        "caseid": "bigint",
        **dict.fromkeys(
            report.FeatureSet.of(load_extract_name_map(spark, extract_dir)).categories,
            "string",
        ),
    }
    features_df, labels_df = (
        read_csv(spark, f"{extract_dir}/{subdir}", column_types, "double")
        for subdir in ("features", "labels")
    )
    return features_df.join(labels_df, "caseid")


def train_test_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split the training cases into ``train`` (two thirds) and ``test`` (one third) by hashing ``caseid``."""
    case_ids_df = read_table(spark, inputs, "preop_cases").select("caseid").distinct()
    return with_train_test_split(
        registry.filter_cases_with_outcome(
            case_ids_df, read_table(spark, inputs, "case_outcomes")
        ),
        "caseid",
    )


def _fit_spec(
    spark: SparkSession, inputs: Inputs, feature_kinds: dict[str, str]
) -> tuple[DataFrame, FeatureSpec]:
    cases_df = read_table(spark, inputs, "preop_cases")
    feature_kinds = {
        name: feature_kinds[name] for name in cases_df.columns if name in feature_kinds
    }
    deduplicated_df = materialize(
        registry.deduplicate_cases(project(cases_df, ["caseid", *feature_kinds], {}))
    )
    return deduplicated_df, FeatureSpec.fit(deduplicated_df, feature_kinds)


def feature_spec_fit(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Fit the statistics and category levels of every registry column. Writes ``feature_spec.json``."""
    path = f"{out_dir or new_temp_path(spark, 'feature-spec')}/feature_spec.json"
    _, spec = _fit_spec(spark, inputs, CASE_KINDS)
    spec.save(spark, path)
    records = [asdict(feature) for feature in FeatureSpec.load(spark, path).features]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SPEC_SCHEMA))


def saved_spec_encoding(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    spec_path: str | None = None,
) -> DataFrame:
    """Encode each case as a feature vector using the spec at ``spec_path``, or fit and save a spec if none is given.

    Writes ``matrix`` and ``elements.json``, which lists the vector's element names in order.
    """
    out_dir = out_dir or new_temp_path(spark, "case-matrix")
    if not spec_path:
        spec_path = f"{out_dir}/feature_spec.json"
        _fit_spec(spark, inputs, CASE_KINDS)[1].save(spark, spec_path)
    spec = FeatureSpec.load(spark, spec_path)
    cases_df = spec.values(
        registry.deduplicate_cases(read_table(spark, inputs, "preop_cases")), ["caseid"]
    )
    write_document(spark, f"{out_dir}/elements.json", list(spec.encoded()))
    return save_table(
        project(cases_df, ["caseid"], {"features": array(spec.encoded().values())}),
        f"{out_dir}/matrix",
    )


def fitted_scaling(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute continuous and ordinal features and apply three scaling methods, using statistics from the same cases."""
    cases_df, spec = _fit_spec(
        spark,
        inputs,
        {name: kind for name, kind in CASE_KINDS.items() if kind in SCALED_KINDS},
    )
    imputed_df = project(
        to_long(cases_df, ["caseid"], spec.names, "feature", "value", "double"),
        ["caseid", "feature"],
        {
            "imputed": f"{observed('value')} IS NULL",
            "value": f"coalesce({observed('value')}, {spec.by_slot('stand_in')})",
            **{
                name: spec.by_slot(name)
                for name in ("train_mean", "train_std", "train_min", "train_max")
            },
        },
    )
    return project(
        imputed_df,
        ["caseid", "feature", "imputed"],
        {
            "z_score": z_score("value", "train_mean", "train_std"),
            "min_max": min_max("value", "train_min", "train_max"),
            "min_over_max": min_over_max("value", "train_min", "train_max"),
        },
    )


def fitted_one_hot(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder on all possible training levels and encode the exported patients. Writes ``encoder.json``."""
    path = f"{out_dir or new_temp_path(spark, 'encoder')}/encoder.json"
    cases_df = read_table(spark, inputs, "preop_cases")
    service_map_df = read_table(spark, inputs, "service_map")
    numeric_cols = report.FeatureSet.of(NameMap.load(spark, inputs, "report")).numbers
    OneHotEncoder.fit(
        registry.get_possible_categories(cases_df, service_map_df),
        REPORT_CATEGORICAL_FEATURES,
        numeric_cols,
    ).save(spark, path)

    encoder = OneHotEncoder.load(spark, path)
    feature_set = report.FeatureSet((*encoder.levels, *encoder.numbers))
    patients_df = report.recode_included(
        read_table(spark, inputs, "report_cells"), feature_set
    )
    return project(
        patients_df,
        ["row_id"],
        {"encoded": encoder.encoded(), "unseen": encoder.unseen()},
    )


def iterative_imputation(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None, max_rounds: int = 5
) -> DataFrame:
    """Impute the training set's numeric features by predicting each from all the others. Writes ``imputer.json``."""
    cases_df = materialize(load_numeric_training_features(spark, inputs))
    imputer = IterativeImputer.fit(
        cases_df, cases_df.drop("caseid").columns, max_rounds
    )
    imputer.save(spark, f"{out_dir or new_temp_path(spark, 'imputer')}/imputer.json")
    null_count_expr = (
        " + ".join(to_indicator(f"{column(name)} IS NULL") for name in imputer.columns)
        or "0"
    )
    return imputer.transform(
        with_columns(
            cases_df, {"imputed": null_count_expr, "rounds": str(len(imputer.rounds))}
        )
    )

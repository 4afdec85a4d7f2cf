"""Jobs for models that do not accept nulls: imputing exported patient data and packaging models as full pipelines."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import array, column, literal
from riskward.models.bayesian import fit_bayesian_imputer
from riskward.models.imputer import IterativeImputer
from riskward.models.learners import TrainedModel, logistic_regression, random_forest
from riskward.operators.columns import (
    get_existing_columns,
    with_columns,
    project,
    union_by_name,
)
from riskward.plans.cohort import load_numeric_training_features
from riskward.plans.training import TrainingSet
from riskward.profiles import report
from riskward.session import run_concurrently
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import LABELS
from riskward.sources.storage import new_temp_path, materialize, save_table
from riskward.sources.tables import Inputs, read_table

MODEL_FAMILIES = {"logistic": logistic_regression, "forest": random_forest}


def _convert_to_training_units(patients_df: DataFrame) -> DataFrame:
    """Convert the Charlson survival estimate from a percentage (reports) to a probability (registry)."""
    return with_columns(
        patients_df,
        {
            name: f"{name} / 100"
            for name in get_existing_columns(patients_df, ["charlson"])
        },
    )


def report_imputation(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None, max_rounds: int = 5
) -> DataFrame:
    """Impute exported patients' missing values with a Bayesian imputer fitted on the training cases.

    Writes ``imputer.json``. Returns one row per numeric feature for each patient with anesthesia, with an ``imputed``
    flag. Features that are missing from every training case stay null.
    """
    imputer_path = f"{out_dir or new_temp_path(spark, 'imputer')}/imputer.json"
    training_df = materialize(load_numeric_training_features(spark, inputs))
    numeric_columns = training_df.drop("caseid").columns
    fit_bayesian_imputer(training_df, numeric_columns, max_rounds).save(
        spark, imputer_path
    )

    report_df = read_table(spark, inputs, "report_cells", spread=True)
    patients_df = _convert_to_training_units(
        report.recode_included(report_df, report.FeatureSet(tuple(numeric_columns), ()))
    )
    flagged_df = with_columns(
        patients_df,
        {"_gaps": array(f"{column(name)} IS NULL" for name in numeric_columns)},
    )
    feature_structs = f"arrays_zip({literal(numeric_columns)}, _gaps, {array(map(column, numeric_columns))})"
    imputed_df = IterativeImputer.load(spark, imputer_path).transform(flagged_df)
    return imputed_df.selectExpr(
        "row_id", f"inline_outer({feature_structs}) AS (feature, imputed, value)"
    )


def package_models(spark: SparkSession, inputs: Inputs, model_dir: str) -> None:
    """Train each model family for each outcome, and save it with its imputer and encoder as ``<outcome>-<family>``."""
    training_set = TrainingSet.load(spark, inputs)
    preprocessors = training_set.imputing_preparations(
        list(LABELS), fit_bayesian_imputer
    )

    def train_and_save(outcome: str, family: str) -> None:
        model = TrainedModel.fit(
            training_set.labelled(outcome),
            preprocessors[outcome],
            MODEL_FAMILIES[family],
        )
        model.as_pipeline().save(f"{model_dir}/{outcome}-{family}")

    run_concurrently(
        spark,
        *(
            partial(train_and_save, outcome, family)
            for outcome in LABELS
            for family in MODEL_FAMILIES
        ),
    )
    training_set.names.save(spark, model_dir)


def packaged_model_scoring(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every exported patient with the packaged logistic regression and random forest pipelines.

    If ``model_dir`` is given, models are loaded from it and no training table is read. Otherwise they are trained first
    and saved to ``models``. Writes ``scores``; the score is null for patients without anesthesia.
    """
    out_dir = out_dir or new_temp_path(spark, "packaged")
    if not model_dir:
        package_models(spark, inputs, model_dir := f"{out_dir}/models")
    name_map = NameMap.saved_in(spark, model_dir)
    features = report.FeatureSet.of(name_map) if name_map else report.DEPLOYED_FEATURES
    report_df = read_table(spark, inputs, "report_cells", spread=True)
    patients_df = materialize(
        _convert_to_training_units(report.recode_cells(report_df, features))
    )

    def score_patients(outcome: str, family: str) -> DataFrame:
        scored_df = PipelineModel.load(f"{model_dir}/{outcome}-{family}").transform(
            patients_df
        )
        output_exprs = {
            "model_name": literal(outcome),
            "family": literal(family),
            "row_id": "row_id",
            "excluded": "excluded",
        }
        return project(
            scored_df, [], output_exprs | {"score": "if(excluded, NULL, score)"}
        )

    score_dfs = run_concurrently(
        spark,
        *(
            partial(score_patients, outcome, family)
            for outcome in LABELS
            for family in MODEL_FAMILIES
        ),
    )
    return save_table(union_by_name(score_dfs), f"{out_dir}/scores")

"""Resumable pipeline that trains, saves and smoke-tests two models from the raw training tables.

Each stage writes a subdirectory of the release, which is published only once the stage completes::

    settings/       the version and settings the release was started with
    extract/        the training set, as a table and as CSV files
    mortality/      classifier, encoder, name map, manifest, and the trees as a deployable table
    aki/            the same artifacts for acute kidney injury (AKI)
    smoke_test/     the reloaded models' scores for a few exported patients
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import double, literal
from riskward.models.learners import FIRST_ORDER, Learner, TrainedModel, boosted_trees
from riskward.operators.columns import project, union_by_name
from riskward.operators.responses import SCORE_NAMES
from riskward.operators.sampling import with_train_test_split
from riskward.plans.cohort import load_extract_name_map, training_extract
from riskward.plans.training import TrainingSet, areas_by_split, make_deployable
from riskward.profiles import report
from riskward.session import run_concurrently
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import LABELS
from riskward.sources.storage import (
    new_temp_path,
    publish,
    read_json_document,
    save_table,
    write_document,
)
from riskward.sources.tables import Inputs, read_table


def model_release(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    version: str = "1.0",
    sample_size: int = 8,
    max_depth: int | None = None,
    min_leaf_cases: int | None = None,
    min_info_gain: float | None = None,
    method: str = FIRST_ORDER,
) -> DataFrame:
    """Build a release and return its smoke test scores.

    Rerunning with the same ``out_dir`` skips completed stages. Resuming with a different version or different
    settings raises ``ValueError``, since it would mix artifacts from two releases.
    """
    release = out_dir or new_temp_path(spark, "release")
    learner = boosted_trees(max_depth, min_leaf_cases, min_info_gain, method)
    _initialize_or_resume_release(
        spark,
        release,
        {"version": version, "sample_size": sample_size, **asdict(learner)},
    )

    def publish_model(name: str) -> None:
        publish(
            spark,
            f"{release}/{name}",
            partial(_build_model, spark, learner, release, name, version),
        )

    def run_smoke_test(folder: str) -> None:
        sample_df = (
            read_table(spark, inputs, "report_cells")
            .orderBy("row_id")
            .limit(sample_size)
        )
        model_score_dfs = run_concurrently(
            spark,
            *(
                partial(_smoke_test_model, sample_df, f"{release}/{name}")
                for name in LABELS
            ),
        )
        scores_df = save_table(union_by_name(model_score_dfs), f"{folder}/scores")
        if not scores_df.filter(
            "NOT excluded AND NOT coalesce(score BETWEEN 0 AND 100, false)"
        ).isEmpty():
            raise RuntimeError(f"A reloaded model gave no valid score; see {folder}")

    publish(spark, f"{release}/extract", partial(training_extract, spark, inputs))
    run_concurrently(spark, *(partial(publish_model, name) for name in LABELS))
    publish(spark, f"{release}/smoke_test", run_smoke_test)
    return spark.read.parquet(f"{release}/smoke_test/scores")


def _initialize_or_resume_release(
    spark: SparkSession, release: str, settings: dict
) -> None:
    publish(
        spark,
        f"{release}/settings",
        lambda folder: write_document(spark, f"{folder}/settings.json", settings),
    )
    if (
        saved_settings := read_json_document(spark, f"{release}/settings/settings.json")
    ) != settings:
        raise ValueError(
            f"The release in {release} was begun with {saved_settings} and cannot be resumed with {settings}"
        )


def _build_model(
    spark: SparkSession,
    learner: Learner,
    release: str,
    name: str,
    version: str,
    folder: str,
) -> None:
    cases_df = with_train_test_split(
        spark.read.parquet(f"{release}/extract/table"), "caseid"
    )
    training_set = TrainingSet(
        cases_df, load_extract_name_map(spark, f"{release}/extract")
    )
    model = training_set.train(name, training_set.plain_preparation(), learner, folder)

    def save_manifest() -> None:
        auc_metrics = areas_by_split(
            model.score(training_set.labelled(name), ["split", "label"])
        )
        manifest = {
            "name": name,
            "version": version,
            "score_name": SCORE_NAMES[name],
            "cases": cases_df.count(),
            **auc_metrics,
        }
        write_document(spark, f"{folder}/manifest.json", manifest)

    run_concurrently(
        spark, partial(make_deployable, spark, {name: folder}, folder), save_manifest
    )


def _smoke_test_model(cells: DataFrame, folder: str) -> DataFrame:
    manifest = read_json_document(cells.sparkSession, f"{folder}/manifest.json")
    sample_df = report.recode_cells(
        cells, report.FeatureSet.of(NameMap.saved_in(cells.sparkSession, folder))
    )
    return project(
        TrainedModel.load(sample_df.sparkSession, folder).score(
            sample_df, ["row_id", "excluded"]
        ),
        [],
        {
            "model_name": literal(manifest["name"]),
            "row_id": "row_id",
            "cases": f"bigint({manifest['cases']})",
            "excluded": "excluded",
            "score": "if(excluded, NULL, score)",
            "test_auc": double(manifest["test_auc"]),
        },
    )

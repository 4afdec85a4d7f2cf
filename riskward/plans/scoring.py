"""Jobs that score patients with the deployed models and build response documents.

Each document is stored as a keyed row, since one file per document would mean billions of files. The exception is the
response to a very large export, which is written as ordered part files so that no task has to hold it in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskward.functions.sql import array
from riskward.models.icu import IcuInputs, IcuScorer
from riskward.models.report import ReportScorer
from riskward.operators.columns import aggregate, with_columns, project, union_by_name
from riskward.operators.requests import IS_OK, get_rejected_requests
from riskward.operators.responses import (
    build_export_responses,
    build_request_responses,
    build_sample_requests,
    write_export_parts,
)
from riskward.operators.unpacking import unpack_requests
from riskward.profiles import report
from riskward.session import broadcast_if_small, cached, run_concurrently
from riskward.sources.name_map import NameMap
from riskward.sources.schemas import REPORT_FEATURES
from riskward.sources.storage import (
    new_temp_path,
    materialize,
    save_table,
    write_document,
)
from riskward.sources.tables import Inputs, read_table

# Each patient adds up to 1 KB to a response that includes feature contributions.
MAX_RESPONSE_PATIENTS = 100_000
MAX_RETURNED_PATIENTS = 1_500_000

_PATIENT_KEYS = (*report.KEY_COLUMNS, "excluded")


def icu_feature_matrix(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """The intensive-care model's input vector for every feed row. Writes ``matrix`` and ``elements.json``."""
    out_dir = out_dir or new_temp_path(spark, "icu-matrix")
    feature_builder = IcuInputs.load(spark, inputs)
    prepared_df = feature_builder.prepare(
        read_table(spark, inputs, "live_feed", spread=True), ["feed_id"]
    )
    write_document(spark, f"{out_dir}/elements.json", list(feature_builder.elements))
    matrix_df = project(
        prepared_df, ["feed_id"], {"features": array(feature_builder.elements.values())}
    )
    return save_table(matrix_df, f"{out_dir}/matrix")


def icu_feed_scoring(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Compute the ICU risk score for every feed row.

    Writes ``scores``, and lists the tree inputs that have no matching feature in ``missing_inputs.json``.
    """
    out_dir = out_dir or new_temp_path(spark, "icu-feed")
    scorer = IcuScorer.load(spark, inputs)
    write_document(spark, f"{out_dir}/missing_inputs.json", scorer.missing_inputs)
    feed_df = read_table(spark, inputs, "live_feed", spread=True)
    return save_table(
        scorer.score_feed(feed_df, ["feed_id", "csn"]), f"{out_dir}/scores"
    )


def _load_and_score_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    log_df = read_table(spark, inputs, "payload_log", spread=True)
    return IcuScorer.load(spark, inputs).score_requests(log_df, with_rejected=True)


def icu_request_scoring(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Replay all logged requests through the ICU scorer and return one score per patient.

    The log is scanned once to write ``outcomes``; ``responses`` and ``quarantine`` are derived from that table.
    """
    out_dir = out_dir or new_temp_path(spark, "icu-requests")
    outcomes_df = save_table(
        _load_and_score_requests(spark, inputs), f"{out_dir}/outcomes"
    )
    run_concurrently(
        spark,
        lambda: build_request_responses(outcomes_df, "icu").write.parquet(
            f"{out_dir}/responses"
        ),
        lambda: get_rejected_requests(outcomes_df).write.parquet(
            f"{out_dir}/quarantine"
        ),
    )
    return outcomes_df.filter(IS_OK).selectExpr("log_row", "pos", "csn", "score")


def icu_response_documents(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Build a response for each logged request, with its patients' scores in order or an error. Writes ``responses``."""
    responses_df = build_request_responses(
        _load_and_score_requests(spark, inputs), "icu"
    )
    return save_table(
        responses_df, f"{out_dir or new_temp_path(spark, 'icu-responses')}/responses"
    )


def _load_exported_patients(
    spark: SparkSession, inputs: Inputs, scorer: ReportScorer
) -> DataFrame:
    return report.recode_cells(
        read_table(spark, inputs, "report_cells", spread=True), scorer.features
    )


def _build_size_limited_responses(
    explained_df: DataFrame,
    export_rows_df: DataFrame,
    scorer: ReportScorer,
    out_dir: str,
    max_patients: int,
) -> DataFrame:
    """Like ``build_export_responses``, but write responses for exports over ``max_patients`` rows to ``response_parts``."""
    feature_names = scorer.features.names
    large_exports_df = (
        export_rows_df.groupBy("export_id").count().filter(f"count > {max_patients}")
    )
    if not large_exports_df.count():
        return build_export_responses(explained_df, feature_names)
    large_exports_df = broadcast_if_small(materialize(large_exports_df))
    large_export_patients_df = materialize(
        explained_df.join(large_exports_df, "export_id", "left_semi")
    )
    for model_name in scorer.models:
        write_export_parts(
            large_export_patients_df,
            model_name,
            feature_names,
            f"{out_dir}/response_parts/model_name={model_name}",
        )
    counts_df = aggregate(
        large_export_patients_df,
        ["export_id", "model_name"],
        {"entities": "count(*)", "scored": "count(score)"},
    )
    return union_by_name(
        [
            build_export_responses(
                explained_df.join(large_exports_df, "export_id", "left_anti"),
                feature_names,
            ),
            counts_df,
        ]
    )


def _score_and_write_responses(
    patients_df: DataFrame, scorer: ReportScorer, out_dir: str
) -> DataFrame:
    scores_df = save_table(
        scorer.explain(patients_df, _PATIENT_KEYS).drop("log_odds"), f"{out_dir}/scores"
    )
    export_rows_df = scores_df.filter(scores_df.model_name == next(iter(scorer.models)))
    _build_size_limited_responses(
        scores_df, export_rows_df, scorer, out_dir, MAX_RESPONSE_PATIENTS
    ).write.parquet(f"{out_dir}/responses")
    return scores_df


def _score_exports(
    spark: SparkSession, inputs: Inputs, model_name: str, out_dir: str | None
) -> DataFrame:
    scorer = ReportScorer.load(spark, inputs, [model_name])
    out_dir = out_dir or new_temp_path(spark, model_name)
    scores_df = _score_and_write_responses(
        _load_exported_patients(spark, inputs, scorer), scorer, out_dir
    )
    return scores_df.selectExpr(*report.KEY_COLUMNS, "excluded", "margin", "score")


def mortality_scoring(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Score each exported patient's 30-day mortality risk. Writes ``scores`` and ``responses`` with explanations."""
    return _score_exports(spark, inputs, "mortality", out_dir)


def aki_scoring(
    spark: SparkSession, inputs: Inputs, out_dir: str | None = None
) -> DataFrame:
    """Score each exported patient's acute kidney injury risk. Writes ``scores`` and ``responses`` with explanations."""
    return _score_exports(spark, inputs, "aki", out_dir)


def explained_response_documents(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    max_patients: int = MAX_RETURNED_PATIENTS,
) -> DataFrame:
    """Build one clinician-facing document per export and model, with all scores and feature contributions.

    Writes ``responses``, partitioned by model. Above ``max_patients``, an export's document may be too large for a single
    column value, so its ``response`` is null and the full document is written as ordered part files under ``response_parts``.
    """
    out_dir = out_dir or new_temp_path(spark, "explained")
    scorer = ReportScorer.load(spark, inputs)
    explained_df = scorer.explain(
        _load_exported_patients(spark, inputs, scorer), _PATIENT_KEYS
    )
    responses_df = _build_size_limited_responses(
        explained_df,
        read_table(spark, inputs, "report_cells"),
        scorer,
        out_dir,
        max_patients,
    )
    saved_df = save_table(responses_df, f"{out_dir}/responses", ["model_name"])
    return saved_df.selectExpr(
        "export_id", "model_name", "entities", "scored", "response"
    )


def score_report_requests(
    spark: SparkSession, inputs: Inputs, requests_df: DataFrame, out_dir: str
) -> DataFrame:
    """Score JSON requests, given as rows of ``export_id`` and ``request``, with the mortality and AKI models.

    Writes ``scores``, ``responses`` with explanations, and ``quarantine``. ``pos`` is the patient's index in the request.
    """
    name_map, scorer = run_concurrently(
        spark,
        lambda: NameMap.load(spark, inputs, "report"),
        lambda: ReportScorer.load(spark, inputs),
    )
    messages_df = requests_df.selectExpr("export_id", "request AS log_message")
    feature_columns = scorer.features.raw_columns
    with cached(
        unpack_requests(
            messages_df,
            "log_message",
            name_map,
            feature_columns,
            ["export_id"],
            with_rejected=True,
        )
    ) as unpacked_df:
        accepted_df = with_columns(
            unpacked_df.filter(IS_OK), {"row_id": "pos", "mrn": "csn"}
        )
        scores_df = _score_and_write_responses(
            report.recode_raw_values(accepted_df, report.KEY_COLUMNS, scorer.features),
            scorer,
            out_dir,
        )
        get_rejected_requests(unpacked_df, ["export_id"]).write.parquet(
            f"{out_dir}/quarantine"
        )
    return scores_df.selectExpr(
        "model_name", "export_id", "row_id AS pos", "mrn", "excluded", "score"
    )


def sample_request_scoring(
    spark: SparkSession,
    inputs: Inputs,
    out_dir: str | None = None,
    sample_size: int = 8,
) -> DataFrame:
    """Score each export's sample request with the mortality and AKI models to test the request path.

    The results must match those from scoring the exported rows directly.
    """
    samples_df = build_sample_requests(
        read_table(spark, inputs, "report_cells"), REPORT_FEATURES, sample_size
    )
    requests_df = with_columns(samples_df, {"request": "to_json(request)"})
    return score_report_requests(
        spark, inputs, requests_df, out_dir or new_temp_path(spark, "sample-requests")
    )

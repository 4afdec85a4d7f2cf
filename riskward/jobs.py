"""Registry of jobs by name, for the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskward.models.icu import IcuFeatures, IcuScorer
from riskward.models.report import ReportScorer
from riskward.plans import (
    alignment,
    archive,
    audit,
    backtest,
    boosting,
    bulk,
    cohort,
    drift,
    explanations,
    feed_quality,
    loading,
    metadata,
    packaging,
    procedures,
    recodes,
    reconciliation,
    release,
    requests,
    scoring,
    tracing,
    training,
    tree_review,
)
from riskward.sources.name_map import NameMap
from riskward.sources.tables import Inputs, read_table
from riskward.streaming.extract import LiveExtract
from riskward.streaming.monitoring import (
    DailyDrift,
    FilingReconciliation,
    RequestHealth,
)
from riskward.streaming.replay import ReplayProgress
from riskward.streaming.scoring import LatestScores, ReportScoring, RequestScoring

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loading.log_report_load,
        loading.report_cell_values,
        loading.unquoted_export_read,
        loading.score_log_load,
        loading.inferred_csv_load,
        requests.request_validation,
        requests.request_cells,
        requests.live_extract,
        requests.request_layouts,
        requests.column_set_diff,
        archive.archive_delivery,
        archive.payload_archive,
        archive.archive_replay,
        audit.live_audit,
        requests.report_to_requests,
        recodes.recode_measurements,
        recodes.recode_codes,
        recodes.recode_service_group,
        recodes.recode_screenings,
        recodes.recode_assessment_text,
        recodes.recode_combined_flags,
        recodes.lab_text_levels,
        recodes.offline_recode,
        recodes.recode_disagreement,
        recodes.report_recode,
        recodes.anesthesia_start_times,
        recodes.user_recode_rules,
        recodes.typed_feed,
        procedures.procedure_text_clean,
        procedures.procedure_text_light_clean,
        procedures.procedure_embedding,
        procedures.vocabulary_usage,
        scoring.icu_feature_matrix,
        scoring.icu_feed_scoring,
        scoring.icu_request_scoring,
        scoring.icu_response_documents,
        scoring.mortality_scoring,
        scoring.aki_scoring,
        scoring.explained_response_documents,
        scoring.sample_request_scoring,
        bulk.bulk_request_scoring,
        metadata.metadata_document_load,
        explanations.tree_contributions,
        explanations.top_contributors,
        explanations.feature_importance,
        explanations.trained_tree_contributions,
        explanations.linear_contributions,
        feed_quality.feed_null_counts,
        feed_quality.feed_type_inference,
        feed_quality.non_numeric_top_columns,
        feed_quality.non_numeric_values,
        feed_quality.code_frequencies,
        feed_quality.unmapped_lab_texts,
        feed_quality.level_map_load,
        feed_quality.training_range_check,
        feed_quality.approx_feed_profile,
        drift.distinct_live_cases,
        drift.drift_report,
        drift.request_drift_report,
        drift.drift_by_surgery_type,
        drift.quantile_drift,
        drift.report_training_skew,
        alignment.lab_rank_alignment,
        reconciliation.replay_scores,
        reconciliation.replay_regression_check,
        reconciliation.score_reconciliation,
        reconciliation.hourly_score_volume,
        reconciliation.filing_date_lags,
        reconciliation.filing_instant_lags,
        reconciliation.instant_overlap,
        reconciliation.approx_instant_overlap,
        reconciliation.instant_quantiles,
        reconciliation.daily_median_gap,
        tracing.filed_score_tracing,
        cohort.comorbidity_index,
        cohort.cohort_overlap,
        cohort.training_extract,
        cohort.train_test_split,
        cohort.feature_spec_fit,
        cohort.saved_spec_encoding,
        cohort.fitted_scaling,
        cohort.fitted_one_hot,
        cohort.iterative_imputation,
        training.train_mortality_model,
        training.train_aki_model,
        training.name_map_retraining,
        training.train_logistic_models,
        training.train_forest_models,
        boosting.train_deployable_trees,
        boosting.extend_deployed_trees,
        packaging.report_imputation,
        packaging.packaged_model_scoring,
        release.model_release,
        backtest.cohort_backtest,
        backtest.backtest_auc,
        backtest.approx_backtest_auc,
        tree_review.tree_node_audit,
        tree_review.tree_learning_curve,
    )
}


@dataclass(frozen=True)
class Stream:
    """A streaming job, its streaming source tables, and the loaders for its static resources."""

    job: type
    arriving: tuple[str, ...]
    resources: tuple[Callable[[SparkSession, Inputs], Any], ...] = ()


STREAMS = {
    "live_extract_merge": Stream(
        LiveExtract, ("payload_log",), (partial(NameMap.load, profile="feed"),)
    ),
    "stream_icu_scoring": Stream(RequestScoring, ("payload_log",), (IcuScorer.load,)),
    "stream_report_scoring": Stream(
        ReportScoring, ("report_cells",), (ReportScorer.load,)
    ),
    "stream_latest_score": Stream(LatestScores, ("live_feed",), (IcuScorer.load,)),
    "stream_request_health": Stream(RequestHealth, ("payload_log",)),
    "stream_daily_drift": Stream(DailyDrift, ("live_feed",), (IcuFeatures.load,)),
    "stream_reconciliation": Stream(FilingReconciliation, ("payload_log", "score_log")),
    "stream_replay_progress": Stream(
        ReplayProgress, ("replay_files",), (partial(read_table, table="payload_log"),)
    ),
}

"""Compare every job expressible in SQL with its reference query, on a mix of regular and edge-case rows."""

from __future__ import annotations

import pytest

from riskward.plans import (
    alignment,
    alignment_sql,
    archive,
    archive_sql,
    audit,
    audit_sql,
    backtest,
    backtest_sql,
    cohort,
    cohort_sql,
    feed_quality,
    feed_quality_sql,
    loading,
    loading_sql,
    procedures,
    procedures_sql,
    recodes,
    recodes_sql,
    reconciliation,
    reconciliation_sql,
    requests,
    requests_sql,
    scoring,
    scoring_sql,
    tracing,
    tracing_sql,
    tree_review,
    tree_review_sql,
)
from tests.support import assert_tables_equal, run_sql

SQL_BY_JOB = {
    loading.log_report_load: loading_sql.LOG_REPORT_LOAD,
    loading.score_log_load: loading_sql.SCORE_LOG_LOAD,
    loading.report_cell_values: loading_sql.REPORT_CELL_VALUES,
    requests.request_validation: requests_sql.REQUEST_VALIDATION,
    requests.request_cells: requests_sql.REQUEST_CELLS,
    requests.live_extract: requests_sql.LIVE_EXTRACT,
    requests.request_layouts: requests_sql.REQUEST_LAYOUTS,
    requests.column_set_diff: requests_sql.COLUMN_SET_DIFF,
    archive.payload_archive: archive_sql.PAYLOAD_ARCHIVE,
    audit.live_audit: audit_sql.LIVE_AUDIT,
    alignment.lab_rank_alignment: alignment_sql.LAB_RANK_ALIGNMENT,
    recodes.recode_measurements: recodes_sql.RECODE_MEASUREMENTS,
    recodes.recode_codes: recodes_sql.RECODE_CODES,
    recodes.recode_service_group: recodes_sql.RECODE_SERVICE_GROUP,
    recodes.recode_screenings: recodes_sql.RECODE_SCREENINGS,
    recodes.recode_assessment_text: recodes_sql.RECODE_ASSESSMENT_TEXT,
    recodes.recode_combined_flags: recodes_sql.RECODE_COMBINED_FLAGS,
    recodes.lab_text_levels: recodes_sql.LAB_TEXT_LEVELS,
    recodes.offline_recode: recodes_sql.OFFLINE_RECODE,
    recodes.recode_disagreement: recodes_sql.RECODE_DISAGREEMENT,
    recodes.report_recode: recodes_sql.REPORT_RECODE,
    recodes.anesthesia_start_times: recodes_sql.ANESTHESIA_START_TIMES,
    procedures.procedure_text_clean: procedures_sql.PROCEDURE_TEXT_CLEAN,
    procedures.procedure_text_light_clean: procedures_sql.PROCEDURE_TEXT_LIGHT_CLEAN,
    procedures.procedure_embedding: procedures_sql.PROCEDURE_EMBEDDING,
    procedures.vocabulary_usage: procedures_sql.VOCABULARY_USAGE,
    scoring.icu_feature_matrix: scoring_sql.ICU_FEATURE_MATRIX,
    scoring.icu_feed_scoring: scoring_sql.ICU_FEED_SCORING,
    scoring.icu_request_scoring: scoring_sql.ICU_REQUEST_SCORING,
    scoring.mortality_scoring: scoring_sql.MORTALITY_SCORING,
    scoring.aki_scoring: scoring_sql.AKI_SCORING,
    scoring.sample_request_scoring: scoring_sql.SAMPLE_REQUEST_SCORING,
    feed_quality.feed_null_counts: feed_quality_sql.FEED_NULL_COUNTS,
    feed_quality.feed_type_inference: feed_quality_sql.FEED_TYPE_INFERENCE,
    feed_quality.non_numeric_top_columns: feed_quality_sql.NON_NUMERIC_TOP_COLUMNS,
    feed_quality.non_numeric_values: feed_quality_sql.NON_NUMERIC_VALUES,
    feed_quality.code_frequencies: feed_quality_sql.CODE_FREQUENCIES,
    feed_quality.unmapped_lab_texts: feed_quality_sql.UNMAPPED_LAB_TEXTS,
    feed_quality.training_range_check: feed_quality_sql.TRAINING_RANGE_CHECK,
    reconciliation.replay_scores: reconciliation_sql.REPLAY_SCORES,
    reconciliation.replay_regression_check: reconciliation_sql.REPLAY_REGRESSION_CHECK,
    reconciliation.score_reconciliation: reconciliation_sql.SCORE_RECONCILIATION,
    reconciliation.hourly_score_volume: reconciliation_sql.HOURLY_SCORE_VOLUME,
    reconciliation.filing_date_lags: reconciliation_sql.FILING_DATE_LAGS,
    reconciliation.filing_instant_lags: reconciliation_sql.FILING_INSTANT_LAGS,
    reconciliation.instant_overlap: reconciliation_sql.INSTANT_OVERLAP,
    reconciliation.instant_quantiles: reconciliation_sql.INSTANT_QUANTILES,
    reconciliation.daily_median_gap: reconciliation_sql.DAILY_MEDIAN_GAP,
    tracing.filed_score_tracing: tracing_sql.FILED_SCORE_TRACING,
    cohort.comorbidity_index: cohort_sql.COMORBIDITY_INDEX,
    cohort.cohort_overlap: cohort_sql.COHORT_OVERLAP,
    cohort.feature_spec_fit: cohort_sql.FEATURE_SPEC_FIT,
    cohort.saved_spec_encoding: cohort_sql.SAVED_SPEC_ENCODING,
    cohort.fitted_scaling: cohort_sql.FITTED_SCALING,
    cohort.fitted_one_hot: cohort_sql.FITTED_ONE_HOT,
    backtest.cohort_backtest: backtest_sql.COHORT_BACKTEST,
    backtest.backtest_auc: backtest_sql.BACKTEST_AUC,
    tree_review.tree_node_audit: tree_review_sql.TREE_NODE_AUDIT,
    tree_review.tree_learning_curve: tree_review_sql.TREE_LEARNING_CURVE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, awkward, job):
    expected = run_sql(SQL_BY_JOB[job], awkward)
    assert expected.num_rows
    assert_tables_equal(job(spark, awkward), expected)

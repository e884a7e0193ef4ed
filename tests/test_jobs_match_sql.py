"""Check that every job expressible in SQL matches its reference query on the sample tables."""

import pytest

from riskloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    incremental,
    incremental_sql,
    monitoring,
    monitoring_sql,
    portfolio,
    portfolio_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    refitting,
    refitting_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table

JOBS_AND_SQL = {
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.export_feature_manifest: features_sql.FEATURE_MANIFEST,
    features.column_completeness: features_sql.COLUMN_COMPLETENESS,
    features.bureau_summary: features_sql.BUREAU_SUMMARY,
    features.previous_summary: features_sql.PREVIOUS_SUMMARY,
    features.installments_summary: features_sql.INSTALLMENTS_SUMMARY,
    features.credit_card_summary: features_sql.CREDIT_CARD_SUMMARY,
    features.pos_cash_summary: features_sql.POS_CASH_SUMMARY,
    features.join_history_summaries: features_sql.APPLICANT_HISTORY,
    features.application_ratios: features_sql.APPLICATION_RATIOS,
    features.payment_behaviour: features_sql.PAYMENT_BEHAVIOUR,
    features.loan_level_features: features_sql.LOAN_LEVEL_FEATURES,
    features.recent_payment_features: features_sql.RECENT_PAYMENT_FEATURES,
    features.backfill_payment_features: features_sql.PAYMENT_FEATURES_AT_DECISIONS,
    preparation.encode_categories: preparation_sql.CATEGORY_CODES,
    preparation.one_hot_encode: preparation_sql.ONE_HOT_INDICATORS,
    preparation.class_weights: preparation_sql.CLASS_WEIGHTS,
    refitting.fit_scaler: refitting_sql.FITTED_SCALER,
    refitting.early_stopped_predictions: refitting_sql.EARLY_STOPPED_PREDICTIONS,
    scoring.score_requests_batch: scoring_sql.REQUEST_SCORES,
    scoring.validate_requests: scoring_sql.REQUEST_ERRORS,
    scoring.align_request_features: scoring_sql.ALIGNED_REQUESTS,
    scoring.scale_request_features: scoring_sql.SCALED_REQUESTS,
    scoring.request_reason_codes: scoring_sql.REASON_CODES,
    scoring.score_requests_with_history: scoring_sql.REQUEST_SCORES_WITH_HISTORY,
    scoring.daily_review_queue: scoring_sql.REVIEW_QUEUE,
    scoring.score_portfolio: scoring_sql.PORTFOLIO_SCORES,
    scoring.predict_saved_trees: scoring_sql.PORTFOLIO_TREE_SCORES,
    evaluation.roc_auc: evaluation_sql.EXTERNAL_SCORE_AUC,
    evaluation.roc_curve: evaluation_sql.EXTERNAL_SCORE_CURVES,
    evaluation.validation_curve: evaluation_sql.VALIDATION_CURVE,
    evaluation.compare_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.model_auc_difference: evaluation_sql.AUC_DIFFERENCE,
    evaluation.segment_performance: evaluation_sql.SEGMENT_PERFORMANCE,
    portfolio.gains_by_decile: portfolio_sql.GAINS_BY_DECILE,
    portfolio.approval_cutoff_table: portfolio_sql.APPROVAL_CUTOFFS,
    portfolio.model_swap_matrix: portfolio_sql.SWAP_MATRIX,
    portfolio.portfolio_credit_at_risk: portfolio_sql.CREDIT_AT_RISK,
    portfolio.delinquency_roll_rates: portfolio_sql.ROLL_RATES,
    portfolio.arrears_vintage_curves: portfolio_sql.VINTAGE_CURVES,
    monitoring.training_serving_skew: monitoring_sql.TRAINING_SERVING_SKEW,
    monitoring.request_field_usage: monitoring_sql.FIELD_USAGE,
    monitoring.unseen_request_levels: monitoring_sql.UNSEEN_LEVELS,
    monitoring.weekly_feature_drift: monitoring_sql.WEEKLY_DRIFT,
    profiling.history_key_audit: profiling_sql.KEY_AUDIT,
    profiling.default_rate_by_level: profiling_sql.DEFAULT_RATE_BY_LEVEL,
    profiling.feature_profile_by_outcome: profiling_sql.PROFILE_BY_OUTCOME,
    profiling.feature_auc_ranking: profiling_sql.FEATURE_AUC,
    profiling.weight_of_evidence: profiling_sql.WEIGHT_OF_EVIDENCE,
    profiling.correlated_feature_pairs: profiling_sql.CORRELATED_PAIRS,
    incremental.refresh_history_features: incremental_sql.STORED_HISTORY,
    incremental.rescore_after_load: incremental_sql.RESCORED_APPLICANTS,
    streams.score_requests_stream: scoring_sql.REQUEST_SCORES,
    streams.stream_tree_scores: streams_sql.REQUEST_TREE_SCORES,
    streams.stream_csv_applications: streams_sql.LOADED_APPLICATIONS,
    streams.stream_installments_summary: features_sql.INSTALLMENTS_SUMMARY,
    streams.stream_latest_score: streams_sql.LATEST_SCORES,
    streams.stream_hourly_monitor: streams_sql.HOURLY_TRAFFIC,
    streams.stream_score_drift: streams_sql.DAILY_SCORE_DRIFT,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, database, job):
    expected = database.sql(JOBS_AND_SQL[job]).to_arrow_table()
    assert len(expected) > 0
    assert_same_table(job(spark, data_dir).toArrow(), expected)

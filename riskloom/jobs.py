"""Registry of the jobs exposed by the CLI, keyed by name."""

from __future__ import annotations

from riskloom.plans.behaviour import arrears, borrowing, payments
from riskloom.plans.evaluation import combining, ranking
from riskloom.plans.features import history, refresh, tables, target_rates
from riskloom.plans.ingest import application_lines, source_files, storage, vocabulary
from riskloom.plans.modelling import (
    baseline,
    deployment,
    diagnostics,
    experiments,
    explanations,
    resumable,
    scoring_runs,
    separability,
)
from riskloom.plans.quality import audits, default_rates, drift, profiling
from riskloom.streaming import applications as application_streams
from riskloom.streaming import history as history_streams

JOBS = {
    job.__name__: job
    for job in (
        source_files.load_source_files,
        history.bureau_full,
        history.previous_full,
        history.pos_full,
        history.installments_full,
        history.credit_card_full,
        history.bureau_light,
        history.previous_light,
        history.pos_light,
        history.installments_light,
        history.credit_card_light,
        history.account_snapshot_rollup,
        refresh.pos_features_refresh,
        tables.application_full,
        tables.application_light,
        tables.feature_table_full,
        tables.feature_table_light,
        target_rates.category_default_rates,
        application_lines.application_csv_ingest,
        application_lines.csv_type_inference,
        application_lines.application_upsert,
        storage.sentinel_cleanup,
        storage.compact_schema_by_range,
        storage.compact_schema_by_tolerance,
        vocabulary.category_vocabulary,
        vocabulary.one_hot_saved_vocabulary,
        vocabulary.sanitize_feature_names,
        audits.key_integrity_audit,
        audits.repeated_history_audit,
        audits.future_dated_history,
        default_rates.default_rate_by_category,
        default_rates.default_rate_by_decile,
        default_rates.history_coverage,
        default_rates.information_value,
        drift.train_test_numeric_drift,
        drift.train_test_category_drift,
        drift.feature_drift_screen,
        profiling.column_profile,
        profiling.approx_distinct_profile,
        profiling.approx_feature_bins,
        profiling.heavy_history_keys,
        profiling.missing_patterns,
        profiling.feature_correlations,
        arrears.bureau_arrears_recency,
        arrears.arrears_streaks,
        arrears.status_roll_rates,
        arrears.monthly_arrears_timeline,
        arrears.vintage_curves,
        borrowing.debt_exposure,
        borrowing.open_account_peaks,
        borrowing.card_utilization_trend,
        borrowing.recent_application_outcomes,
        borrowing.peer_rank_features,
        payments.payment_burden,
        payments.recent_payment_stats,
        payments.time_decayed_payments,
        payments.payment_timing_segments,
        payments.approx_payment_quantiles,
        payments.loan_repayment_rollup,
        combining.score_blend_review,
        combining.score_calibration,
        ranking.stratified_folds,
        ranking.roc_auc,
        ranking.fold_metrics,
        ranking.auc_by_segment,
        ranking.roc_curve,
        ranking.feature_auc_screen,
        ranking.approx_roc_auc,
        ranking.auc_confidence_interval,
        baseline.logistic_baseline,
        deployment.saved_model_scoring,
        experiments.feature_block_ablation,
        experiments.parameter_search,
        experiments.top_feature_retrain,
        explanations.fit_boosted_trees,
        explanations.score_explanations,
        explanations.risk_report,
        resumable.cv_scoring_resume,
        scoring_runs.risk_scoring_full,
        scoring_runs.risk_scoring_light,
        scoring_runs.feature_importance_top200,
        scoring_runs.run_summary,
        scoring_runs.score_feature_tables,
        scoring_runs.cv_scoring_full,
        scoring_runs.cv_scoring_light,
        diagnostics.early_stopping_curve,
        diagnostics.residuals_by_segment,
        diagnostics.score_bands,
        separability.train_test_separability,
        resumable.resume_cross_validation,
        deployment.train_scoring_model,
        deployment.score_applications,
        history_streams.stream_installment_features,
        history_streams.stream_latest_card_state,
        history_streams.stream_bureau_rollup,
        application_streams.stream_application_intake,
        application_streams.store_history_blocks,
        application_streams.stream_application_scoring,
    )
}

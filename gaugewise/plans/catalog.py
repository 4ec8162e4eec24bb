"""Every job by name, for the command-line runner and the test suite."""

from __future__ import annotations

from gaugewise.plans import (checks, decisions, forecasting, ingest, monitoring, profiles, registry, scoring, series,
                             streams, training, tuning)

JOBS = {
    "current_records": series.current_records_job,
    "build_feature_matrix": series.build_feature_matrix_job,
    "latest_feature_row": series.latest_feature_row_job,
    "purged_split": series.purged_split_job,
    "expanding_folds": series.expanding_folds_job,
    "calendar_gaps": series.calendar_gaps_job,
    "upsert_scores": scoring.upsert_scores_job,
    "rolling_pi": scoring.rolling_pi_job,
    "score_accuracy": scoring.score_accuracy_job,
    "skill_by_month": scoring.skill_by_month_job,
    "calibrate_pi": scoring.calibrate_pi_job,
    "breach_runs": scoring.breach_runs_job,
    "attach_predictions": scoring.attach_predictions_job,
    "resolve_champion": registry.resolve_champion_job,
    "model_age": registry.model_age_job,
    "system_health": registry.system_health_job,
    "promotion_gate": registry.promotion_gate_job,
    "rollback_champion": registry.rollback_champion_job,
    "version_history": registry.version_history_job,
    "champion_timeline": registry.champion_timeline_job,
    "score_provenance": registry.score_provenance_job,
    "recent_alerts": registry.recent_alerts_job,
    "cross_validate": tuning.cross_validate_job,
    "search_convergence": tuning.search_convergence_job,
    "compare_methods": tuning.compare_methods_job,
    "select_best_params": tuning.select_best_params_job,
    "series_overview": profiles.series_overview_job,
    "value_summary": profiles.value_summary_job,
    "flow_histogram": profiles.flow_histogram_job,
    "monthly_box_stats": profiles.monthly_box_stats_job,
    "provenance_counts": profiles.provenance_counts_job,
    "estimated_by_month": profiles.estimated_by_month_job,
    "provisional_tail": profiles.provisional_tail_job,
    "driver_correlation": profiles.driver_correlation_job,
    "pair_density": profiles.pair_density_job,
    "event_response": profiles.event_response_job,
    "flatten_gauge_pages": ingest.flatten_gauge_pages_job,
    "unnest_weather": ingest.unnest_weather_job,
    "ingest_latest_fetch": ingest.ingest_latest_fetch_job,
    "merge_raw_history": ingest.merge_raw_history_job,
    "fetch_revisions": ingest.fetch_revisions_job,
    "feed_chain_audit": ingest.feed_chain_audit_job,
    "quality_gate": checks.quality_gate_job,
    "quality_checks": checks.quality_checks_job,
    "request_contract": checks.request_contract_job,
    "request_feature_row": checks.request_feature_row_job,
    "column_psi": monitoring.column_psi_job,
    "drift_report": monitoring.drift_report_job,
    "regression_report": monitoring.regression_report_job,
    "drift_sensitivity": monitoring.drift_sensitivity_job,
    "psi_by_window": monitoring.psi_by_window_job,
    "compare_references": monitoring.compare_references_job,
    "calibrate_drift": monitoring.calibrate_drift_job,
    "psi_false_alarms": monitoring.psi_false_alarms_job,
    "seasonal_anomaly": monitoring.seasonal_anomaly_job,
    "seasonal_anomaly_approx": monitoring.seasonal_anomaly_approx_job,
    "monitor_decisions": decisions.monitor_decisions_job,
    "fit_forecaster": training.fit_forecaster_job,
    "forecast_next_day": forecasting.forecast_next_day_job,
    "serve_forecast_requests": forecasting.serve_forecast_requests_job,
    "monitor_pass": forecasting.monitor_pass_job,
    "retrain_and_gate": training.retrain_and_gate_job,
    "backtest": training.backtest_job,
    "tune_search": training.tune_search_job,
    "adaptive_search": training.adaptive_search_job,
    "refit_search_winners": training.refit_search_winners_job,
    "daily_cycle": forecasting.daily_cycle_job,
    "incremental_ingest": streams.incremental_ingest_job,
    "incremental_monitor": streams.incremental_monitor_job,
    "streaming_forecast": streams.streaming_forecast_job,
    "alert_transitions": registry.alert_transitions_job,
    "feature_importance": registry.feature_importance_job,
    "score_versions": registry.score_versions_job,
    "restate_scores": scoring.restate_scores_job,
    "flood_events": scoring.flood_events_job,
    "score_span": scoring.score_span_job,
    "run_log": tuning.run_log_job,
    "drift_by_season": monitoring.drift_by_season_job,
    "paged_feed_source": ingest.paged_feed_source_job,
    "calibrate_model_age": scoring.calibrate_model_age_job,
    "flood_warning_skill": scoring.flood_warning_skill_job,
    "promotion_outcomes": scoring.promotion_outcomes_job,
    "refresh_features": ingest.refresh_features_job,
    "replay_monitoring": decisions.replay_monitoring_job,
}

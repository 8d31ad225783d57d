"""The catalogue of batch jobs, by name, for the command line."""

from __future__ import annotations

from fieldflow.plans import enrich, features, feeds, forecasts, lookups, modeling, reports, visits

JOBS = {
    "feed_parse": feeds.feed_parse,
    "feed_mean_gap": feeds.feed_mean_gap,
    "city_suffix": feeds.city_suffix,
    "crew_prefix_fix": feeds.crew_prefix_fix,
    "occurrence_number": feeds.occurrence_number,
    "timestamp_parse_audit": feeds.timestamp_parse_audit,
    "feed_duplicate_audit": feeds.feed_duplicate_audit,
    "late_extract_audit": feeds.late_extract_audit,
    "workbook_feed_ingest": feeds.workbook_feed_ingest,
    "lookup_dimensions": lookups.lookup_dimensions,
    "lookup_duplicate_labels": lookups.lookup_duplicate_labels,
    "lookup_coverage_audit": lookups.lookup_coverage_audit,
    "visit_timeline_repair": enrich.visit_timeline_repair,
    "crew_workload": enrich.crew_workload,
    "city_failures": enrich.city_failures,
    "crew_month_response": enrich.crew_month_response,
    "commercial_enrich": enrich.commercial_enrich,
    "emergency_enrich": enrich.emergency_enrich,
    "unified_orders": enrich.unified_orders,
    "csv_round_trip": enrich.csv_round_trip,
    "timeline_anomaly_audit": enrich.timeline_anomaly_audit,
    "repeat_visits": enrich.repeat_visits,
    "training_features": features.training_features,
    "horizon_rows": features.horizon_rows,
    "outlier_audit": features.outlier_audit,
    "travel_time_stats": features.travel_time_stats,
    "travel_sigma_trim": features.travel_sigma_trim,
    "city_category_codes": features.city_category_codes,
    "crew_median_service": features.crew_median_service,
    "train_test_split": features.train_test_split,
    "balance_classes": features.balance_classes,
    "class_distribution": features.class_distribution,
    "feature_standardize": features.feature_standardize,
    "category_dummies": features.category_dummies,
    "fixed_decimal_export": features.fixed_decimal_export,
    "distinct_visits": visits.distinct_visits,
    "crew_utilization": visits.crew_utilization,
    "first_visit_resolution": visits.first_visit_resolution,
    "open_backlog": visits.open_backlog,
    "order_history_features": visits.order_history_features,
    "kpi_summary": reports.kpi_summary,
    "kpi_ranking": reports.kpi_ranking,
    "response_sla_breaches": reports.response_sla_breaches,
    "regional_clusters": reports.regional_clusters,
    "approx_distinct_crew_orders": reports.approx_distinct_crew_orders,
    "approx_city_failures": reports.approx_city_failures,
    "approx_response_quantiles": reports.approx_response_quantiles,
    "approx_crew_median_service": reports.approx_crew_median_service,
    "model_duration": modeling.model_duration,
    "model_outcome": modeling.model_outcome,
    "model_response": modeling.model_response,
    "model_ideal_time": modeling.model_ideal_time,
    "scenario_score": modeling.scenario_score,
    "model_travel": modeling.model_travel,
    "response_backtest": forecasts.response_backtest,
    "outcome_forecast": forecasts.outcome_forecast,
    "grid_search_travel": modeling.grid_search_travel,
    "tuned_travel_metrics": modeling.tuned_travel_metrics,
    "model_save_reload": modeling.model_save_reload,
    "holdout_regression_metrics": modeling.holdout_regression_metrics,
    "scored_orders": modeling.scored_orders,
    "travel_preview": modeling.travel_preview,
    "full_refresh": modeling.full_refresh,
}

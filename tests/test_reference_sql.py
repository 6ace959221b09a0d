"""Each SQL-stateable query against its reference SQL in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import rows_of
from tarmac.operators import (cleaning, connections, delay_mart, evaluation, features, monitoring, operations, outcomes,
                              prior_delays, records, reports, sampling)
from tarmac.plans import batch, jobs, modeling, stores, streams
from tarmac.streaming import flight_streams

CASES = {
    "clean_flights_strict": (batch.clean_flights_strict, cleaning.CLEAN_FLIGHTS_STRICT_SQL),
    "clean_flights_basic": (batch.clean_flights_basic, cleaning.CLEAN_FLIGHTS_BASIC_SQL),
    "clean_flights_relaxed": (batch.clean_flights_relaxed, cleaning.CLEAN_FLIGHTS_RELAXED_SQL),
    "clean_flights_minimal": (batch.clean_flights_minimal, cleaning.CLEAN_FLIGHTS_MINIMAL_SQL),
    "clean_flights_strict_route": (batch.clean_flights_strict_route, cleaning.CLEAN_FLIGHTS_STRICT_ROUTE_SQL),
    "cleaning_audit": (batch.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    "rule_violation_counts": (batch.rule_violation_counts, cleaning.RULE_VIOLATION_COUNTS_SQL),
    "derive_flight_features": (batch.derive_flight_features, cleaning.DERIVE_FLIGHT_FEATURES_SQL),
    "class_balance": (batch.class_balance, reports.CLASS_BALANCE_SQL),
    "class_weights": (batch.class_weights, reports.CLASS_WEIGHTS_SQL),
    "delay_by_weekday": (batch.delay_by_weekday, reports.DELAY_BY_WEEKDAY_SQL),
    "delay_by_weekday_name": (batch.delay_by_weekday_name, reports.DELAY_BY_WEEKDAY_NAME_SQL),
    "worst_routes": (batch.worst_routes, reports.WORST_ROUTES_SQL),
    "delay_by_distance_fine": (batch.delay_by_distance_fine, reports.DELAY_BY_DISTANCE_FINE_SQL),
    "delay_by_distance_coarse": (batch.delay_by_distance_coarse, reports.DELAY_BY_DISTANCE_COARSE_SQL),
    "worst_origins": (batch.worst_origins, reports.WORST_ORIGINS_SQL),
    "delay_by_airline": (batch.delay_by_airline, reports.DELAY_BY_AIRLINE_SQL),
    "delay_by_hour": (batch.delay_by_hour, reports.DELAY_BY_HOUR_SQL),
    "delay_by_month": (batch.delay_by_month, reports.DELAY_BY_MONTH_SQL),
    "delay_by_origin_state": (batch.delay_by_origin_state, reports.DELAY_BY_ORIGIN_STATE_SQL),
    "delay_by_airline_hour": (batch.delay_by_airline_hour, reports.DELAY_BY_AIRLINE_HOUR_SQL),
    "airline_hour_matrix": (batch.airline_hour_matrix, reports.AIRLINE_HOUR_MATRIX_SQL),
    "flights_per_origin": (batch.flights_per_origin, reports.FLIGHTS_PER_ORIGIN_SQL),
    "airline_distance_stats": (batch.airline_distance_stats, reports.AIRLINE_DISTANCE_STATS_SQL),
    "same_day_origin_pair_count": (batch.same_day_origin_pair_count, reports.SAME_DAY_ORIGIN_PAIR_COUNT_SQL),
    "dedupe_flight_records": (batch.dedupe_flight_records, records.LATEST_FLIGHT_RECORDS_SQL),
    "apply_flight_corrections": (batch.apply_flight_corrections, records.APPLY_FLIGHT_CORRECTIONS_SQL),
    "unknown_airport_flights": (batch.unknown_airport_flights, records.UNKNOWN_AIRPORT_FLIGHTS_SQL),
    "roc_auc_exact": (batch.roc_auc_exact, evaluation.ROC_AUC_EXACT_SQL),
    "accuracy_report": (batch.accuracy_report, evaluation.ACCURACY_REPORT_SQL),
    "confusion_matrix": (batch.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "roc_curve": (batch.roc_curve, evaluation.ROC_CURVE_SQL),
    "pr_curve": (batch.pr_curve, evaluation.PR_CURVE_SQL),
    "threshold_sweep": (batch.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    "best_threshold": (batch.best_threshold, evaluation.BEST_THRESHOLD_SQL),
    "apply_threshold": (batch.apply_threshold, evaluation.APPLY_THRESHOLD_SQL),
    "model_evaluation_summary": (batch.model_evaluation_summary, evaluation.MODEL_EVALUATION_SUMMARY_SQL),
    "sample_flights": (batch.sample_flights, sampling.SAMPLE_FLIGHTS_SQL),
    "train_test_split": (batch.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL),
    "index_categories": (modeling.index_categories, features.INDEX_CATEGORIES_SQL),
    "one_hot_encode": (modeling.one_hot_encode, features.ONE_HOT_ENCODE_SQL),
    "encode_categories": (modeling.encode_categories, features.ENCODE_CATEGORIES_SQL),
    "time_bins": (modeling.time_bins, features.TIME_BINS_SQL),
    "min_max_scale_features": (modeling.min_max_scale_features, features.MIN_MAX_SCALE_FEATURES_SQL),
    "assemble_feature_table": (modeling.assemble_feature_table, features.ASSEMBLE_FEATURE_TABLE_SQL),
    "incremental_flight_load": (streams.incremental_flight_load, flight_streams.LATEST_FLIGHTS_SQL),
    "delay_cause_minutes": (batch.delay_cause_minutes, operations.DELAY_CAUSE_MINUTES_SQL),
    "cancellation_rate_by_code": (batch.cancellation_rate_by_code, operations.CANCELLATION_RATE_BY_CODE_SQL),
    "late_delivery_report": (batch.late_delivery_report, operations.LATE_DELIVERY_REPORT_SQL),
    "bank_congestion_by_origin": (batch.bank_congestion_by_origin, operations.BANK_CONGESTION_BY_ORIGIN_SQL),
    "delay_propagation_by_origin": (batch.delay_propagation_by_origin, operations.DELAY_PROPAGATION_BY_ORIGIN_SQL),
    "refresh_delay_mart": (stores.refresh_delay_mart, delay_mart.DELAY_MART_SQL),
    "prior_delay_features": (batch.prior_delay_features, prior_delays.PRIOR_DELAY_FEATURES_SQL),
    "missed_connections": (batch.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    "aircraft_rotation_delay": (batch.aircraft_rotation_delay, connections.ROTATION_DELAYS_SQL),
    "rescore_revised_outcomes": (batch.rescore_revised_outcomes, outcomes.RESCORE_SQL),
    "model_input_drift": (batch.model_input_drift, monitoring.INPUT_DRIFT_SQL),
    "exploratory_reports": (jobs.exploratory_reports, jobs.EXPLORATORY_REPORTS_SQL),
    "stream_delay_rate_by_airline": (streams.stream_delay_rate_by_airline, flight_streams.AIRLINE_DELAY_SQL),
    "stream_daily_origin_delay": (streams.stream_daily_origin_delay, flight_streams.DAILY_ORIGIN_DELAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck_factory, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    got = query(spark, data_dir)
    rel = duck_factory(data_dir).sql(sql)
    assert list(got.columns) == list(rel.columns)
    assert rows_of(got.collect()) == rows_of(rel.fetchall())

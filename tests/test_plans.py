"""Physical plans of the batch queries: no Python UDFs and no window without a partition key."""

from __future__ import annotations

import re

import pytest

from tarmac.plans import batch

BATCH_QUERIES = [
    "clean_flights_strict", "cleaning_audit", "rule_violation_counts", "derive_flight_features",
    "delay_by_weekday", "worst_routes", "delay_by_airline", "airline_hour_matrix", "delay_by_origin_state",
    "flights_per_origin", "airline_distance_stats", "same_day_origin_pair_count", "class_balance",
    "dedupe_flight_records", "apply_flight_corrections", "unknown_airport_flights", "ingest_flight_files",
    "quarantine_bad_lines", "accuracy_report", "confusion_matrix", "threshold_sweep", "apply_threshold",
    "sample_flights", "train_test_split", "delay_cause_minutes", "taxi_out_by_origin_hour",
    "route_delay_distribution",
]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_stays_in_the_jvm_and_partitions_windows(spark, sf001, name):
    df = getattr(batch, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line

"""Operational reports: the approximate taxi-out percentile against an exact computation."""

from __future__ import annotations

import math
from collections import defaultdict

from tarmac.operators import operations
from tarmac.plans import batch


def test_taxi_out_percentile_brackets_exact(spark, sf001):
    latest = batch.dedupe_flight_records(spark, sf001)
    rows = latest.filter(
        "CANCELLED = 0 AND DIVERTED = 0 AND TAXI_OUT IS NOT NULL AND NOT isnan(TAXI_OUT) "
        "AND CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60"
    ).select("ORIGIN", "CRS_DEP_TIME", "TAXI_OUT").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["ORIGIN"], r["CRS_DEP_TIME"] // 100)].append(r["TAXI_OUT"])
    got = {(r["ORIGIN"], r["DepHour"]): r for r in batch.taxi_out_by_origin_hour(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        r = got[key]
        assert r["flights"] == len(values)
        assert math.isclose(r["mean_taxi_out"], sum(values) / len(values))
        rank = max(1, math.ceil(0.9 * len(values)))
        assert r["p90_taxi_out"] == values[rank - 1]


def test_route_quartiles_bracket_exact(spark, sf001):
    from tarmac.operators import cleaning

    clean = cleaning.clean(batch._flights(spark, sf001), "strict", keep=("ARR_DELAY",))
    rows = clean.filter("ARR_DELAY IS NOT NULL AND NOT isnan(ARR_DELAY)").select("ORIGIN", "DEST", "ARR_DELAY").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[f"{r['ORIGIN']}-{r['DEST']}"].append(r["ARR_DELAY"])
    got = {r["Route"]: r for r in batch.route_delay_distribution(spark, sf001).collect()}
    assert set(got) == set(groups)
    for route, values in groups.items():
        values.sort()
        r = got[route]
        assert r["flights"] == len(values)
        for p, name in ((0.25, "p25_delay"), (0.5, "median_delay"), (0.75, "p75_delay")):
            assert r[name] == values[max(1, math.ceil(p * len(values))) - 1]


def test_revisions_nan_delays_and_constant_rates(spark):
    from datetime import date, datetime

    month = date(2023, 1, 10)
    records = spark.createDataFrame(
        [(1, "AA", month, datetime(2023, 2, 5)), (1, "AA", month, datetime(2023, 9, 1)), (2, "AA", month, datetime(2023, 6, 1))],
        "FLIGHT_ID long, AIRLINE_CODE string, FL_DATE date, LOADED_AT timestamp")
    report = {r.Load_Month: (r.records, r.late_records) for r in operations.late_delivery_report(records).collect()}
    assert report == {2: (1, 0), 6: (1, 1)}

    causes = ", ".join(f"{c} double" for c, _ in operations.DELAY_CAUSES)
    flights = spark.createDataFrame(
        [("AA", month, 0.0, 0.0, delay, 20.0, None, None, None, None) for delay in (float("nan"), 20.0)],
        f"AIRLINE_CODE string, FL_DATE date, CANCELLED double, DIVERTED double, ARR_DELAY double, {causes}")
    assert operations.delay_cause_minutes(flights).first().late_flights == 1

    days = spark.range(40).crossJoin(spark.range(39).withColumnRenamed("id", "n")).selectExpr(
        "'X' ORIGIN", "date_add(date'2023-01-01', cast(id as int)) FL_DATE", "int(n > 0) Is_Delayed", "9 DepHour")
    evening = days.selectExpr("ORIGIN", "FL_DATE", "int(dayofmonth(FL_DATE) % 2 = 0) Is_Delayed", "18 DepHour")
    assert operations.delay_propagation_by_origin(days.union(evening)).first().correlation is None

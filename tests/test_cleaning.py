"""Boundary cases of the cleaning rules, each a valid flight with one thing changed."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac.operators import cleaning, reports
from tarmac.sources.tables import flights_from_rows

COLUMNS = ("FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME",
           "CRS_ELAPSED_TIME", "DISTANCE", "CANCELLED", "DIVERTED", "ARR_DELAY")

# A made-up valid flight; each test changes one field of it.
BASE = dict(FLIGHT_ID=1, FL_DATE=dt.date(2023, 1, 2), AIRLINE="Alpha Air", ORIGIN="AAA", DEST="BBB",
            CRS_DEP_TIME=900, CRS_ARR_TIME=1100, CRS_ELAPSED_TIME=60.0, DISTANCE=300.0,
            CANCELLED=0.0, DIVERTED=0.0, ARR_DELAY=0.0)


def one(spark, profile="strict", **change):
    row = dict(BASE, **change)
    df = flights_from_rows(spark, [tuple(row[c] for c in COLUMNS)], COLUMNS)
    return cleaning.clean(df, profile).collect()


@pytest.mark.parametrize("delay, label", [(15.0, 0), (16.0, 1), (None, 0), (float("nan"), 1)])
def test_label(spark, delay, label):
    rows = one(spark, ARR_DELAY=delay)
    assert len(rows) == 1 and rows[0]["Is_Delayed"] == label


@pytest.mark.parametrize("dep, hour", [(0, 0), (59, 0), (2359, 23)])
def test_departure_kept(spark, dep, hour):
    rows = one(spark, CRS_DEP_TIME=dep)
    assert [r["DepHour"] for r in rows] == [hour]


@pytest.mark.parametrize("field", ["CRS_DEP_TIME", "CRS_ARR_TIME"])
@pytest.mark.parametrize("value", [-1, 1260, 2400, None])
def test_bad_clock_dropped(spark, field, value):
    assert one(spark, **{field: value}) == []


@pytest.mark.parametrize("miles, minutes, kept", [
    (10.0, 11.0, False), (11.0, 11.0, True),
    (10000.0, 1200.0, False), (9999.0, 1200.0, True),
    (50.0, 10.0, False), (300.0, 0.0, False),
    (50.0, 60.0, False), (51.0, 60.0, True), (699.0, 60.0, True), (700.0, 60.0, False),
])
def test_leg_and_speed(spark, miles, minutes, kept):
    rows = one(spark, DISTANCE=miles, CRS_ELAPSED_TIME=minutes)
    assert (len(rows) == 1) == kept


def test_same_endpoints_dropped(spark):
    assert one(spark, DEST="AAA") == []


@pytest.mark.parametrize("airline, kept", [("", False), (None, False), (" ", True)])
def test_airline_keys(spark, airline, kept):
    assert (len(one(spark, AIRLINE=airline)) == 1) == kept


@pytest.mark.parametrize("change", [dict(CANCELLED=1.0), dict(DIVERTED=1.0), dict(CANCELLED=None),
                                    dict(DIVERTED=None)])
def test_not_operated_dropped(spark, change):
    for profile in cleaning.AUDITED_PROFILES:
        assert one(spark, profile, **change) == []


def test_null_date_only_matters_where_output(spark):
    assert one(spark, "strict", FL_DATE=None) == []
    assert len(one(spark, "basic", FL_DATE=None)) == 1
    assert len(one(spark, "relaxed", FL_DATE=None)) == 1
    assert one(spark, "minimal", FL_DATE=None) == []


def test_minimal_keeps_hour_24_and_empty_strings(spark):
    rows = one(spark, "minimal", CRS_DEP_TIME=2400, AIRLINE="", DISTANCE=5.0)
    assert [(r["DepHour"], r["AIRLINE"], r["Route"]) for r in rows] == [(24, "", "AAA-BBB")]


def test_basic_skips_minutes_and_arrival(spark):
    assert len(one(spark, "basic", CRS_DEP_TIME=1275, CRS_ARR_TIME=2400)) == 1
    assert one(spark, "strict", CRS_DEP_TIME=1275) == []


def test_relaxed_has_no_speed_rule(spark):
    assert len(one(spark, "relaxed", DISTANCE=5000.0, CRS_ELAPSED_TIME=60.0)) == 1
    assert one(spark, "basic", DISTANCE=5000.0, CRS_ELAPSED_TIME=60.0) == []


def test_calendar_and_bands(spark):
    row = dict(BASE, FL_DATE=dt.date(2023, 1, 1), DISTANCE=250.0, CRS_ELAPSED_TIME=60.0)
    df = flights_from_rows(spark, [tuple(row[c] for c in COLUMNS)], COLUMNS)
    feats = cleaning.derive_flight_features(cleaning.clean_strict(df)).collect()[0]
    assert (feats["Day_Num"], feats["DayOfWeek"], feats["Day_Name"]) == (7, 1, "Sun")
    assert feats["Fine_Band"] == "1. (0-250 mi)" and feats["Coarse_Band"] == "1. Short (<500 mi)"
    row2 = dict(row, DISTANCE=251.0)
    df2 = flights_from_rows(spark, [tuple(row2[c] for c in COLUMNS)], COLUMNS)
    assert cleaning.derive_flight_features(cleaning.clean_strict(df2)).collect()[0]["Fine_Band"] == "2. (251-500 mi)"


def test_clean_is_narrow(spark, sf001):
    from tarmac.sources import tables

    plan = cleaning.clean_strict(tables.read_flights(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "PushedFilters" in plan


def test_demo_rows_all_kept(spark):
    """Five literal flights repeated 100 times: all pass, 200 delayed, ratio 1.5."""
    delays = [5.0, 25.0, 0.0, 100.0, -5.0]
    rows = []
    for i in range(100):
        for j, d in enumerate(delays):
            rows.append((i * 5 + j, dt.date(2023, 1, 1), "Alpha Air", "AAA", "BBB", 900, 1100, 60.0,
                         300.0, 0.0, 0.0, d))
    df = flights_from_rows(spark, rows, COLUMNS)
    for profile in cleaning.AUDITED_PROFILES:
        assert cleaning.clean(df, profile).count() == 500
    bal = reports.class_balance(cleaning.clean_strict(df)).collect()[0]
    assert (bal["delayed"], bal["on_time"], bal["ratio"], bal["ratio_int"]) == (200, 300, 1.5, 1)


def test_audit_has_four_rows_on_empty_input(spark):
    df = flights_from_rows(spark, [], COLUMNS)
    got = {r["profile"]: r for r in cleaning.cleaning_audit(df).collect()}
    assert set(got) == {"strict", "basic", "relaxed", "minimal"}
    assert all(r["rows_in"] == 0 and r["rows_clean"] == 0 for r in got.values())

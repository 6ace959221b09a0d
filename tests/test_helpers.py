"""Small table helpers, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from tarmac.operators import cleaning, reports, sampling


def test_classes_union_and_order(spark):
    day = lambda n: dt.date(2023, 1, n)
    flights = spark.createDataFrame([(1, day(3), 1), (2, day(1), 0), (3, day(2), None), (4, day(4), 0)],
                                    "FLIGHT_ID long, FL_DATE date, Is_Delayed int")
    late, on_time = cleaning.by_class(flights)
    assert [r[0] for r in late.collect()] == [1] and {r[0] for r in on_time.collect()} == {2, 4}
    both = sampling.combine(late.select("Is_Delayed", "FL_DATE", "FLIGHT_ID"), late.union(on_time).select(
        "Is_Delayed", "FL_DATE", "FLIGHT_ID"))
    assert [r["FLIGHT_ID"] for r in sampling.order_by_date(both).collect()] == [2, 1, 1, 4]


def test_report_order_and_top_rows(spark):
    rows = spark.createDataFrame([("a", 5, 0.5), ("b", 50, 0.5), ("c", 60, 0.5), ("d", 70, 0.1)],
                                 "k string, Total_Flights long, rate double")
    assert [r[0] for r in reports.order_report(rows, ["rate", "k"], desc=True).collect()] == ["c", "b", "a", "d"]
    assert [r[0] for r in reports.top_k(rows, "rate", 2, ["k"], more_than=5).collect()] == ["b", "c"]

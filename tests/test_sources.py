"""Readers and helpers: CSV bound by name, literal rows, SQL views, previews, bounded collection, caching."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from tarmac.operators import cleaning
from tarmac.sources import io, tables


def test_csv_round_trip_binds_by_name(spark, sf0001, tmp_path):
    flights = tables.read_flights(spark, sf0001)
    cols = list(tables.SCHEDULED_COLUMNS) + ["FLIGHT_ID", "CANCELLED", "DIVERTED"]
    # Written in a shuffled column order: reading must bind by header name.
    shuffled = list(reversed(cols))
    path = str(tmp_path / "flights_csv")
    (flights.select(*shuffled).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = tables.read_flights_csv(spark, path)
    assert set(back.columns) == set(cols)
    assert dict(back.dtypes)["CRS_DEP_TIME"] == "int" and dict(back.dtypes)["FL_DATE"] == "date"
    # Empty strings read back from CSV as null, so compare after strict cleaning.
    got = cleaning.clean_strict(back)
    expected = cleaning.clean_strict(flights.select(*cols))
    assert rows_of(got.collect()) == rows_of(expected.collect())


def test_flights_from_rows(spark):
    df = tables.flights_from_rows(spark, [(dt.date(2023, 1, 1), "A", "X", "Y", 900, 1000, 60.0, 300.0, 5.0)])
    assert df.columns == list(tables.SCHEDULED_COLUMNS) and df.count() == 1


def test_query_view_preview_and_collect(spark, sf0001):
    clean = cleaning.clean_strict(tables.read_flights(spark, sf0001))
    out = io.query_flights(clean, "SELECT DepHour, count(*) AS n FROM flights GROUP BY DepHour")
    assert out.count() <= 24
    schema, head = io.preview(clean, 3)
    assert "Is_Delayed" in schema and head.count() == 3
    pdf = io.collect_report(out)
    assert len(pdf) == out.count()
    with pytest.raises(ValueError):
        io.collect_report(clean, max_rows=10)


def test_materialized_releases_cache(spark, sf0001):
    df = tables.read_flights(spark, sf0001).select("FLIGHT_ID")
    with io.materialized(df) as cached:
        assert cached.is_cached
    assert not cached.is_cached

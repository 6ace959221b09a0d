"""CSV delivery lines: the Spark parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tarmac.sources import delivery_files as D
from tarmac.sources import tables

NUMERIC = {n: t for n, t in D.DELIVERY_FIELDS if t in ("int", "double")}


def _parse_number(text, kind):
    s = text.strip()
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            raise ValueError(text)
        return int(s)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(NaN|Infinity|Inf)", s):
        raise ValueError(text)
    return float(s)


def python_reading(rows):
    """Brute-force classification of (FILE_NAME, LINE_NO, LINE) rows with the csv module."""
    headers = {f: line for f, n, line in rows if n == 0}
    good, bad = {}, {}
    for f, n, line in rows:
        if n == 0 or line.strip() == "" or line == headers.get(f):
            continue
        if f not in headers:
            bad[(f, n)] = "field_count"
            continue
        names = next(csv.reader([headers[f]]))
        fields = next(csv.reader([line])) if line else [""]
        if len(fields) != len(names):
            bad[(f, n)] = "field_count"
            continue
        rec = dict(zip(names, fields))
        date = rec.get("FL_DATE", "")
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
                raise ValueError(date)
            day = dt.date.fromisoformat(date)
        except ValueError:
            bad[(f, n)] = "bad_date"
            continue
        out = {"FL_DATE": day}
        try:
            for name, kind in D.DELIVERY_FIELDS:
                if name == "FL_DATE":
                    continue
                v = rec.get(name, "")
                if v == "":
                    out[name] = None
                elif kind in ("int", "double"):
                    out[name] = _parse_number(v, kind)
                else:
                    out[name] = v
        except ValueError:
            bad[(f, n)] = "bad_number"
            continue
        good[(f, n)] = out
    return good, bad


def _compare(spark, lines_df):
    rows = [(r["FILE_NAME"], r["LINE_NO"], r["LINE"]) for r in lines_df.collect()]
    good, bad = python_reading(rows)
    got_good = {(r["FILE_NAME"], r["LINE_NO"]): r.asDict() for r in D.ingest_flight_files(lines_df).collect()}
    got_bad = {(r["FILE_NAME"], r["LINE_NO"]): r["reason"] for r in D.quarantine_bad_lines(lines_df).collect()}
    assert got_bad == bad
    assert set(got_good) == set(good)
    for k, exp in good.items():
        for name, value in exp.items():
            g = got_good[k][name]
            if isinstance(value, float) and value != value:
                assert g != g
            else:
                assert g == value, (k, name, g, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_csv(spark, data_root, folder):
    _compare(spark, tables.read_table(spark, os.path.join(data_root, folder), "flight_lines"))


def test_ingest_odd_rows(spark):
    # Invented delivery lines exercising quoting, layouts and dirt (made up for the test).
    h13 = ("FL_DATE,AIRLINE,AIRLINE_CODE,FL_NUMBER,ORIGIN,DEST,CRS_DEP_TIME,CRS_ARR_TIME,"
           "CRS_ELAPSED_TIME,DISTANCE,CANCELLED,DIVERTED,ARR_DELAY")
    h15 = ("FL_DATE,AIRLINE_CODE,AIRLINE,FL_NUMBER,ORIGIN,ORIGIN_CITY,DEST,CRS_DEP_TIME,DEP_DELAY,"
           "CRS_ARR_TIME,ARR_DELAY,CANCELLED,DIVERTED,CRS_ELAPSED_TIME,DISTANCE")
    a = [
        h13,
        '2023-01-05,"Quote ""Q"" Air, Inc.",QQ,12,AAA,BBB,0545,0730,105.0,600.0,0.0,0.0,-0.0',
        '2023-01-05,Plain Air,PA,13,AAA,BBB,545,730,105.0,600.0,1.0,0.0,',
        "",
        "   ",
        h13,
        "1/5/2023,Plain Air,PA,13,AAA,BBB,545,730,105.0,600.0,0.0,0.0,3.0",
        "2023-01-05,Plain Air,PA,13,AAA,BBB,545,730,NA,600.0,0.0,0.0,3.0",
        "2023-01-05,Plain Air,PA,13,AAA,BBB,545,730,105.0,600.0,0.0,0.0,3.0,extra",
        '2023-01-05,"Trunc Air, Ltd',
        "2023-02-30,Plain Air,PA,13,AAA,BBB,545,730,105.0,600.0,0.0,0.0,3.0",
        "2023-01-05,Plain Air,PA,13.5,AAA,BBB,545,730,105.0,600.0,0.0,0.0,3.0",
    ]
    b = [
        h15,
        '2022-07-01,ZZ,"Zeta, Air",77,CCC,"Town, ST",DDD,1200,5.0,1400,7.0,0.0,0.0,120.0,800.0',
        '2022-07-01,ZZ,"Zeta, Air",77,CCC,"Town, ST",DDD,1200,5.0,1400,7.0,0.0,0.0,120.0,800.0',
        ",ZZ,Zeta,77,CCC,Town,DDD,1200,5.0,1400,7.0,0.0,0.0,120.0,800.0",
    ]
    rows = [("a.csv", i, l) for i, l in enumerate(a)] + [("b.csv", i, l) for i, l in enumerate(b)]
    rows.append(("headless.csv", 3, "2023-01-05,Plain Air,PA,13,AAA,BBB,545,730,105.0,600.0,0.0,0.0,3.0"))
    df = spark.createDataFrame([(i, f, n, l) for i, (f, n, l) in enumerate(rows)],
                               "LINE_ID bigint, FILE_NAME string, LINE_NO bigint, LINE string")
    _compare(spark, df)
    got = {(r["FILE_NAME"], r["LINE_NO"]): r for r in D.ingest_flight_files(df).collect()}
    assert got[("a.csv", 1)]["AIRLINE"] == 'Quote "Q" Air, Inc.'
    assert got[("a.csv", 1)]["CRS_DEP_TIME"] == 545
    assert got[("b.csv", 1)]["AIRLINE"] == "Zeta, Air" and got[("b.csv", 2)]["DISTANCE"] == 800.0
    reasons = {(r["FILE_NAME"], r["LINE_NO"]): r["reason"] for r in D.quarantine_bad_lines(df).collect()}
    assert reasons[("a.csv", 6)] == "bad_date" and reasons[("a.csv", 7)] == "bad_number"
    assert reasons[("a.csv", 8)] == "field_count" and reasons[("a.csv", 9)] == "field_count"
    assert ("a.csv", 3) not in reasons and ("a.csv", 5) not in reasons
    assert reasons[("headless.csv", 3)] == "field_count"


def test_resumable_load(spark, sf0001, tmp_path):
    lines = tables.read_table(spark, sf0001, "flight_lines")
    files = sorted(r[0] for r in lines.select("FILE_NAME").distinct().collect())
    out = str(tmp_path / "loaded")
    first = lines.filter(lines.FILE_NAME == files[0])
    assert D.load_delivery_files(spark, first, out) is not None
    # A load interrupted before its commit leaves rows that readers must ignore.
    D.typed_rows(D.parse_delivery_lines(lines)).write.parquet(os.path.join(out, "flights", "load_id=crashed"))
    assert D.load_delivery_files(spark, lines, out) is not None
    assert D.load_delivery_files(spark, lines, out) is None
    loaded = D.read_loaded_flights(spark, out)
    expected = D.ingest_flight_files(lines)
    assert loaded.count() == expected.count()
    assert sorted(loaded.select("FILE_NAME", "LINE_NO").collect()) == sorted(
        expected.select("FILE_NAME", "LINE_NO").collect())
    manifest = D.committed_files(spark, out)
    assert manifest.count() == len(files)


def test_salted_header_join_matches_broadcast(spark, sf0001):
    lines = tables.read_table(spark, sf0001, "flight_lines")
    broadcast = D.parse_delivery_lines(lines)
    salted = D.parse_delivery_lines(lines, max_broadcast_files=0, salt_buckets=5)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert sorted(salted.collect()) == sorted(broadcast.collect())


def test_long_quoted_fields_and_strict_numbers(spark):
    long = 'x,""' * 25_000
    rows = spark.createDataFrame([(f'a,"{long}",b',), (f'a,"{long}',)], "LINE string")
    closed, cut = (r[0] for r in rows.select(D.split_csv_line(F.col("LINE"))).collect())
    assert closed == ["a", long.replace('""', '"'), "b"] and cut == ["a", long.replace('""', '"')]
    numbers = spark.createDataFrame([(v,) for v in ("1d", "1.5f", "0x1p3", "-0.0", "12", "1e2", "NA", "")], "v string")
    typed = [r[0] for r in numbers.select(D._typed(F.col("v"), "double")).collect()]
    assert typed == [None, None, None, 0.0, 12.0, 100.0, None, None]

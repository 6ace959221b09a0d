"""Table-writing jobs: clean table counts, corrections merge rerun, the analysis job's outputs."""

from __future__ import annotations

from conftest import rows_of
from tarmac.operators import cleaning, features, records
from tarmac.plans import jobs
from tarmac.sources import tables


def test_write_clean_table_counts(spark, sf0001, tmp_path):
    raw = tables.read_flights(spark, sf0001)
    counts = jobs.write_clean_table(raw, str(tmp_path / "clean"))
    written = spark.read.parquet(str(tmp_path / "clean"))
    assert counts["rows_clean"] == written.count() == cleaning.clean_strict(raw).count()
    assert counts["rows_operated"] == cleaning.operated_flights(raw).count()


def test_merge_corrections_rerun_is_identical(spark, sf0001, tmp_path):
    latest = records.latest_flight_records(tables.read_flights(spark, sf0001))
    corrections = tables.read_table(spark, sf0001, "flight_corrections")
    first = jobs.merge_corrections(latest, corrections, str(tmp_path / "run1"))
    second = jobs.merge_corrections(latest, corrections, str(tmp_path / "run2"))
    a = spark.read.parquet(first["flights"]).collect()
    b = spark.read.parquet(second["flights"]).collect()
    assert rows_of(a) == rows_of(b) and len(a) == latest.count()
    orphans = spark.read.parquet(first["orphan_corrections"])
    assert orphans.join(latest.select("FLIGHT_ID"), "FLIGHT_ID", "left_semi").count() == 0


def test_analyze_returns_reports_and_encoding(spark, sf0001):
    out = jobs.analyze(tables.read_flights(spark, sf0001))
    assert set(jobs.REPORTS) <= set(out) and "encode_categories" in out
    assert out["encode_categories"].count() == out["delay_by_hour"].agg({"Total_Flights": "sum"}).first()[0]
    assert jobs.reports_long(out).count() == sum(out[r].count() for r in (*jobs.REPORTS, "category_index"))
    layout = {(f"{r.column_name} {r.category}", r.hot, r.size) for r in features.one_hot_layout(out["category_index"]).collect()}
    encoded = jobs.reports_long(out).where("report = 'category_index'").select("key", "Hot_Position", "Vector_Size")
    assert {tuple(r) for r in encoded.collect()} == layout

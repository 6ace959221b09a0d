"""Streaming jobs: stop and restart midway, replayed batches, and the final tables against batch."""

from __future__ import annotations

import os
import time

from conftest import rows_of
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning, records, reports
from tarmac.sources import tables
from tarmac.streaming import commits
from tarmac.streaming import flight_streams as S


def _delivery_folder(spark, sf001, tmp_path, parts=6):
    """Flights written as several delivery files in LOADED_AT order (input made for the test)."""
    flights = tables.read_flights(spark, sf001)
    folder = str(tmp_path / "deliveries")
    ranked = flights.withColumn("_part", F.ntile(parts).over(Window.orderBy("LOADED_AT", "FLIGHT_ID")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part={p:02d}")
    return flights, folder


def _run_with_restart(spark, folder, start, table, checkpoint, compact=None):
    stream = S.flight_stream(spark, folder + "/*/*.parquet", max_files_per_trigger=1)
    q = start(stream, table, checkpoint, available_now=False)
    deadline = time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 1) and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    if compact is not None:
        compact()
    # An attempt that wrote rows but never committed must stay invisible.
    spark.range(3).withColumnRenamed("id", "junk").write.parquet(f"{table}/data/batch_id=999/attempt=adead")
    q2 = start(S.flight_stream(spark, folder + "/*/*.parquet", max_files_per_trigger=1), table, checkpoint,
               available_now=True)
    q2.awaitTermination()


def test_small_files_share_a_batch(spark, sf001, tmp_path):
    flights, folder = _delivery_folder(spark, sf001, tmp_path)
    table = str(tmp_path / "together")
    S.start_airline_delay(S.flight_stream(spark, folder + "/*/*.parquet"), table, str(tmp_path / "ckpt")).awaitTermination()
    assert commits.committed_batches(spark, table).count() == 1
    expected = reports.delay_by_airline(cleaning.clean_strict(flights))
    assert rows_of(S.read_airline_delay(spark, table).collect()) == rows_of(expected.collect())


def test_automatic_compaction(spark, sf001, tmp_path):
    flights, folder = _delivery_folder(spark, sf001, tmp_path)
    table, ckpt = str(tmp_path / "auto"), str(tmp_path / "ckpt-auto")
    q = S.start_latest_flights(S.flight_stream(spark, folder + "/*/*.parquet", 1), table, ckpt,
                               available_now=True, compact_every=2)
    q.awaitTermination()
    assert commits.snapshot_parts(spark, table)
    expected = records.latest_flight_records(flights).select(*S.LATEST_COLUMNS)
    assert rows_of(S.read_latest_flights(spark, table).collect()) == rows_of(expected.collect())


def test_latest_flights_survive_restart(spark, sf001, tmp_path):
    flights, folder = _delivery_folder(spark, sf001, tmp_path)
    table, ckpt = str(tmp_path / "latest"), str(tmp_path / "ckpt-latest")
    _run_with_restart(spark, folder, S.start_latest_flights, table, ckpt)
    got = S.read_latest_flights(spark, table)
    expected = records.latest_flight_records(flights).select(*S.LATEST_COLUMNS)
    assert rows_of(got.collect()) == rows_of(expected.collect())
    assert commits.committed_batches(spark, table).count() >= 3
    upto = S.compact_latest_flights(spark, table)
    assert upto is not None
    assert rows_of(S.read_latest_flights(spark, table).collect()) == rows_of(expected.collect())


def test_running_airline_delay_survives_restart(spark, sf001, tmp_path):
    flights, folder = _delivery_folder(spark, sf001, tmp_path)
    table, ckpt = str(tmp_path / "airline"), str(tmp_path / "ckpt-airline")
    _run_with_restart(spark, folder, S.start_airline_delay, table, ckpt)
    got = S.read_airline_delay(spark, table)
    expected = reports.delay_by_airline(cleaning.clean_strict(flights))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    S.compact_running(spark, table, ["AIRLINE"])
    assert rows_of(S.read_airline_delay(spark, table).collect()) == rows_of(expected.collect())


def test_daily_origin_counts_late_rows(spark, sf001, tmp_path):
    flights, folder = _delivery_folder(spark, sf001, tmp_path)
    table, ckpt = str(tmp_path / "daily"), str(tmp_path / "ckpt-daily")
    _run_with_restart(spark, folder, S.start_daily_origin_delay, table, ckpt,
                      compact=lambda: S.compact_running(spark, table, ["FL_DATE", "ORIGIN"]))
    got = S.read_daily_origin_delay(spark, table)
    clean = cleaning.clean_strict(flights)
    expected = clean.groupBy("FL_DATE", "ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("Is_Delayed").cast("bigint").alias("delayed")
    ).withColumn("Delay_Rate", F.col("delayed") / F.col("flights"))
    assert rows_of(got.collect()) == rows_of(expected.collect())
    assert os.path.isdir(ckpt)


def test_reading_before_any_batch(spark, tmp_path):
    table = str(tmp_path / "empty")
    assert S.read_latest_flights(spark, table).count() == 0
    assert S.read_latest_flights(spark, table).columns == list(S.LATEST_COLUMNS)
    assert S.read_airline_delay(spark, table).columns == ["AIRLINE", "Total_Flights", "Delay_Rate"]
    assert S.read_daily_origin_delay(spark, table).count() == 0


def test_compaction_rewrites_only_changed_buckets(spark, tmp_path):
    table = str(tmp_path / "buckets")
    rows = spark.range(200).selectExpr("id", "0 as version")
    commits.commit_batch(rows, 0, table)

    def resolve(rows):
        return records.latest_by(rows, "id", "version")

    assert commits.compact(spark, table, resolve, ["id"], buckets=8) == 0
    before = {p["bucket"]: p["attempt"] for p in commits.snapshot_parts(spark, table)}
    assert len(before) == 8
    commits.commit_batch(spark.createDataFrame([(7, 1), (7, 2)], "id bigint, version int"), 1, table)
    assert commits.compact(spark, table, resolve, ["id"], buckets=99) == 1
    after = {p["bucket"]: p["attempt"] for p in commits.snapshot_parts(spark, table)}
    assert sum(before[b] != after[b] for b in before) == 1
    current = {r.id: r.version for r in resolve(commits.read_committed(spark, table)).collect()}
    assert current == {i: 2 if i == 7 else 0 for i in range(200)}
    commits.commit_batch(rows.limit(0), 2, table)
    assert commits.compact(spark, table, resolve, ["id"]) == 1

"""Structured Streaming jobs over flight deliveries.

* ``start_latest_flights``: keeps a stored table holding the latest version
  of each flight. Each micro-batch reduces its rows to the latest per
  ``FLIGHT_ID`` and commits them (``commits``); the table is read
  merge-on-read, keeping per flight the row with the greatest ``LOADED_AT``
  over all committed batches. Batch boundaries, arrival order, repeats and
  restarts do not change the result.
* ``start_airline_delay`` and ``start_daily_origin_delay``: running delay
  counts kept in Spark's fault-tolerant state store (a streaming
  aggregation in update mode). Each micro-batch commits the keys it
  changed with their new running totals; the current table keeps per key
  the row of the latest batch. No watermark evicts state, so a record
  delivered months late still updates its own day; the state holds one row
  per key (airline, or day and origin), which grows with the calendar, not
  with the number of flights.

Progress lives in each query's checkpoint folder: a restart with the same
folder resumes after the last completed batch. Every ``compact_every``
batches (and on demand with ``compact_*``) a snapshot of the current table
is written, so that reads need not scan every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import cleaning, records
from tarmac.sources.tables import FLIGHT_TYPES
from tarmac.streaming import commits

LATEST_COLUMNS = (
    "FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "ARR_DELAY",
    "CANCELLED", "DIVERTED", "CRS_ELAPSED_TIME", "DISTANCE", "LOADED_AT",
)

#: Bytes of delivery files per micro-batch. Each batch costs seconds whatever its size, so small files go together.
BATCH_BYTES = 1 << 30

# Schemas of the stored tables, for reading them before any batch is committed.
LATEST_SCHEMA = ", ".join(f"{c} {FLIGHT_TYPES[c]}" for c in LATEST_COLUMNS)
AIRLINE_COUNTS_SCHEMA = "AIRLINE string, flights bigint, delayed bigint"
DAILY_COUNTS_SCHEMA = "FL_DATE date, ORIGIN string, flights bigint, delayed bigint"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def flight_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flight deliveries as a stream of Parquet files, with the stored schema declared up front.

    A micro-batch takes about ``BATCH_BYTES`` of files, or ``max_files_per_trigger`` if given.

    ``path`` is a folder of delivery files, a glob pattern, or a single file
    (then its folder is watched for files of that name only).
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if not any(ch in path for ch in "*?[") and not _is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _start(stream: DataFrame, sink, checkpoint: str, available_now: bool, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


# ---------------------------------------------------------------- latest flight per id
def start_latest_flights(stream: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Upsert every micro-batch into the latest-flight table at ``table``.

    Every ``compact_every`` batches the table is compacted into a snapshot.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        latest = records.latest_flight_records(batch.select(*LATEST_COLUMNS))
        commits.commit_batch(latest, batch_id, table)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_latest_flights(batch.sparkSession, table)

    return _start(stream, sink, checkpoint, available_now)


def _resolve_latest(rows: DataFrame) -> DataFrame:
    return records.latest_flight_records(rows.drop("batch_id")).select(*LATEST_COLUMNS)


def read_latest_flights(spark: SparkSession, table: str) -> DataFrame:
    """The stored table: per FLIGHT_ID the committed row with the greatest LOADED_AT."""
    return _resolve_latest(commits.read_committed(spark, table, LATEST_SCHEMA))


def compact_latest_flights(spark: SparkSession, table: str) -> int | None:
    """Bring the latest-flight snapshot up to date, rewriting only buckets with new deliveries."""
    return commits.compact(spark, table, _resolve_latest, ["FLIGHT_ID"])


# ---------------------------------------------------------------- running delay counts
def _running_counts(stream: DataFrame, keys) -> DataFrame:
    clean = cleaning.clean(stream, "strict")
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("Is_Delayed").cast("bigint").alias("delayed"),
    )


def _start_running(stream: DataFrame, keys, table: str, checkpoint: str, available_now: bool,
                   compact_every: int | None = 100):
    def sink(batch: DataFrame, batch_id: int) -> None:
        commits.commit_batch(batch, batch_id, table)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact_running(batch.sparkSession, table, keys)

    return _start(_running_counts(stream, keys), sink, checkpoint, available_now, "update")


def _read_running(spark: SparkSession, table: str, keys, schema: str) -> DataFrame:
    rows = commits.read_committed(spark, table, schema)
    return records.latest_by(rows, keys, "batch_id").drop("batch_id")


def compact_running(spark: SparkSession, table: str, keys) -> int | None:
    """Snapshot running totals (latest row per key) so later reads skip the batches it covers."""
    return commits.compact(spark, table, lambda rows: records.latest_by(rows, keys, "batch_id"), keys)


def start_airline_delay(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Running clean-flight and delayed counts per airline."""
    return _start_running(stream, ["AIRLINE"], table, checkpoint, available_now, compact_every)


def read_airline_delay(spark: SparkSession, table: str) -> DataFrame:
    """Current per-airline totals: AIRLINE, Total_Flights, Delay_Rate."""
    cur = _read_running(spark, table, ["AIRLINE"], AIRLINE_COUNTS_SCHEMA)
    return cur.select(
        "AIRLINE",
        F.col("flights").alias("Total_Flights"),
        (F.col("delayed") / F.col("flights")).alias("Delay_Rate"),
    )


def start_daily_origin_delay(stream: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Running clean-flight and delayed counts per (flight date, origin)."""
    return _start_running(stream, ["FL_DATE", "ORIGIN"], table, checkpoint, available_now, compact_every)


def read_daily_origin_delay(spark: SparkSession, table: str) -> DataFrame:
    """Current per-day, per-origin totals: FL_DATE, ORIGIN, flights, delayed, Delay_Rate."""
    cur = _read_running(spark, table, ["FL_DATE", "ORIGIN"], DAILY_COUNTS_SCHEMA)
    return cur.select(
        "FL_DATE", "ORIGIN", "flights", "delayed",
        (F.col("delayed") / F.col("flights")).alias("Delay_Rate"),
    )


# Reference SQL (DuckDB): the final latest-flight table, whatever the batching.
LATEST_FLIGHTS_SQL = """
SELECT FLIGHT_ID, FL_DATE, AIRLINE, ORIGIN, DEST, CRS_DEP_TIME, CRS_ARR_TIME, ARR_DELAY, CANCELLED, DIVERTED,
       CRS_ELAPSED_TIME, DISTANCE, CAST(LOADED_AT AS TIMESTAMP) AS LOADED_AT
FROM (SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY LOADED_AT DESC) AS rn FROM flights) t
WHERE rn = 1
"""


# Reference SQL (DuckDB): the final per-airline delay rate over all deliveries.
AIRLINE_DELAY_SQL = f"""
SELECT AIRLINE, count(*) AS Total_Flights, avg(Is_Delayed) AS Delay_Rate
FROM ({cleaning.CLEAN_FLIGHTS_STRICT_SQL}) s GROUP BY AIRLINE
"""

# Reference SQL (DuckDB): the final daily per-origin delay counts over all deliveries.
DAILY_ORIGIN_DELAY_SQL = f"""
SELECT FL_DATE, ORIGIN, count(*) AS flights, CAST(sum(Is_Delayed) AS BIGINT) AS delayed,
       sum(Is_Delayed) / count(*) AS Delay_Rate
FROM ({cleaning.CLEAN_FLIGHTS_STRICT_SQL}) s GROUP BY FL_DATE, ORIGIN
"""

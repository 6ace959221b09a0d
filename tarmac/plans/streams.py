"""Streaming jobs over a data folder, run to completion over the deliveries present.

Each run reads ``flights`` as a stream of Parquet files, processes every
available file (``availableNow``) and returns the resulting stored table. The
run's checkpoint and table live in a new folder under the session's
checkpoint folder; a long-running deployment passes fixed folders to the
``tarmac.streaming.flight_streams`` functions instead, and restarts resume
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources import tables
from tarmac.sources.workspace import run_folder
from tarmac.streaming import flight_streams as S


def _run(spark: SparkSession, data_dir: str, name: str, start, read) -> DataFrame:
    folder = run_folder(spark, name)
    stream = S.flight_stream(spark, tables.table_path(data_dir, "flights"))
    query = start(stream, f"{folder}/table", f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return read(spark, f"{folder}/table")


def incremental_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each flight, loaded incrementally from the delivery stream."""
    return _run(spark, data_dir, "incremental_flight_load", S.start_latest_flights, S.read_latest_flights)


def stream_delay_rate_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline delay rate kept current by a streaming aggregation."""
    return _run(spark, data_dir, "stream_delay_rate_by_airline", S.start_airline_delay, S.read_airline_delay)


def stream_daily_origin_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delay counts per origin kept current by a streaming aggregation."""
    return _run(spark, data_dir, "stream_daily_origin_delay", S.start_daily_origin_delay,
                S.read_daily_origin_delay)

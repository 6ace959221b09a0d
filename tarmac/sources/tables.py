"""Readers for the flight tables.

Parquet tables are read with their stored schema (no inference pass); CSV
files are read as text and cast by column name to the declared types, so a
file whose columns come in another order still binds correctly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared types of the on-time performance feed, in feed order.
FLIGHT_FIELDS = (
    ("FLIGHT_ID", "bigint"),
    ("FL_DATE", "date"),
    ("AIRLINE", "string"),
    ("AIRLINE_CODE", "string"),
    ("DOT_CODE", "int"),
    ("FL_NUMBER", "int"),
    ("ORIGIN", "string"),
    ("ORIGIN_CITY", "string"),
    ("DEST", "string"),
    ("DEST_CITY", "string"),
    ("CRS_DEP_TIME", "int"),
    ("DEP_TIME", "int"),
    ("DEP_DELAY", "double"),
    ("TAXI_OUT", "double"),
    ("TAXI_IN", "double"),
    ("CRS_ARR_TIME", "int"),
    ("ARR_TIME", "int"),
    ("ARR_DELAY", "double"),
    ("CANCELLED", "double"),
    ("CANCELLATION_CODE", "string"),
    ("DIVERTED", "double"),
    ("CRS_ELAPSED_TIME", "double"),
    ("ELAPSED_TIME", "double"),
    ("AIR_TIME", "double"),
    ("DISTANCE", "double"),
    ("DELAY_DUE_CARRIER", "double"),
    ("DELAY_DUE_WEATHER", "double"),
    ("DELAY_DUE_NAS", "double"),
    ("DELAY_DUE_SECURITY", "double"),
    ("DELAY_DUE_LATE_AIRCRAFT", "double"),
    ("LOADED_AT", "timestamp"),
)

FLIGHT_TYPES = dict(FLIGHT_FIELDS)

# The scheduled columns the cleaning rules and models read.
SCHEDULED_COLUMNS = (
    "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME",
    "CRS_ELAPSED_TIME", "DISTANCE", "ARR_DELAY",
)

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


FLIGHTS_SCHEMA = T.StructType([T.StructField(n, spark_type(t), True) for n, t in FLIGHT_FIELDS])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``flights`` or ``airports``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports")


def read_flights_csv(spark: SparkSession, path: str, columns=None, infer: bool = False) -> DataFrame:
    """Read flight CSV files with a header row.

    By default every field is read as text and cast by name to its declared
    type: a CSV ``schema=`` binds by position, which silently mislabels a
    file with another column order. ``infer=True`` reproduces an inferring
    read (an extra pass over the data) for ad-hoc use.
    """
    if infer:
        return spark.read.csv(path, header=True, inferSchema=True)
    raw = (
        spark.read.option("header", True).option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    present = set(raw.columns)
    wanted = [c for c in (columns or [n for n, _ in FLIGHT_FIELDS]) if c in present]
    return raw.select(
        *[F.expr(f"try_cast(`{c}` as {FLIGHT_TYPES.get(c, 'string')})").alias(c) for c in wanted]
    )


def flights_from_rows(spark: SparkSession, rows, columns=SCHEDULED_COLUMNS) -> DataFrame:
    """Build a flights table from literal rows given in ``columns`` order."""
    schema = T.StructType(
        [T.StructField(c, spark_type(FLIGHT_TYPES[c]), True) for c in columns]
    )
    return spark.createDataFrame(list(rows), schema)

"""Published tables: each publication replaces the one before it as a whole.

The tables of a publication are written to a new folder. Only then is a line added to the
log that names it, and readers take the publication that the log names last. A job that
stops midway therefore changes nothing for them, and one that runs again never adds to
what is there. Old publications stay, for reports that must be repeated, until whoever
runs the store removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.io import read_if_written

LOG = "_publications"


def last_publication(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and folder name of the current publication, or None before the first."""
    log = read_if_written(spark, f"{folder}/{LOG}")
    row = None if log is None else log.orderBy(F.desc("number"), "name").first()
    return None if row is None else (row["number"], row["name"])


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> int:
    """Write ``tables`` and then make them the current ones, all at once; returns the publication's number."""
    name = f"p{uuid.uuid4().hex}"
    for table, df in tables.items():
        df.write.parquet(f"{folder}/{name}/{table}")
    last = last_publication(spark, folder)
    number = last[0] + 1 if last else 1
    spark.createDataFrame([(number, name)], "number bigint, name string") \
        .withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/{LOG}")
    return number


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the current publication."""
    last = last_publication(spark, folder)
    if last is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return spark.read.parquet(f"{folder}/{last[1]}/{table}")

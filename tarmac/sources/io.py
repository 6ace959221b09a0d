"""Small helpers around a DataFrame: SQL views, previews, bounded collection, scoped caching."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def query_flights(df: DataFrame, sql: str, view: str = "flights") -> DataFrame:
    """Name ``df`` as a temporary view and run ad-hoc Spark SQL over it."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def preview(df: DataFrame, n: int = 5):
    """(schema as a tree string, first ``n`` rows as a DataFrame); nothing is printed."""
    return df._jdf.schema().treeString(), df.limit(n)


def collect_report(df: DataFrame, max_rows: int = 100_000):
    """A small result as a pandas frame; refuses results larger than ``max_rows``."""
    head = df.limit(max_rows + 1)
    pdf = head.toPandas()
    if len(pdf) > max_rows:
        raise ValueError(f"report has more than {max_rows} rows; write it out instead of collecting it")
    return pdf


@contextmanager
def materialized(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Cache ``df`` for the block (forced once by a count) and release it afterwards."""
    cached = df.persist(level)
    cached.count()
    try:
        yield cached
    finally:
        cached.unpersist()


def read_if_written(spark, path: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.workspace import run_folder

#: Per open ``scratch`` block, the innermost last: the folders that ``saved`` made in it.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())
#: Session setting that removes a query's shuffle files as soon as it has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` once and read it back, so later steps survive lost executors and never redo it.

    A table saved in a ``scratch`` block goes with it; a ``lasting`` one stays until the
    block around that one ends, if there is any. The shuffle files of the write go at once,
    since nothing reads them again.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    blocks = _passing.get()[:-1] if lasting else _passing.get()
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession):
    """Removes the tables that were saved in the block when it ends; nothing may read them after that."""
    paths: list[str] = []
    outer = _passing.set((*_passing.get(), paths))
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

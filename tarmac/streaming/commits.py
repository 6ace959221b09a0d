"""Exactly-once micro-batch output for ``foreachBatch`` sinks, without deleting anything.

A micro-batch writes its rows under ``data/batch_id=<n>/attempt=<id>`` (a
fresh folder per attempt) and then appends one row to ``_commits``. Readers
see only committed attempts, one per batch id. When Structured Streaming
replays a batch after a failure, a batch already committed is skipped and
an uncommitted attempt is simply ignored, so no row is lost or applied twice
and nothing has to be removed.

Compaction keeps the resolved rows as a snapshot, split into buckets by a hash of
the table's keys (``snapshots/upto=<n>/attempt=<id>/bucket=<b>``, committed in
``_snapshots``). Only buckets with rows in the batches since the last compaction are
written anew; the others keep their files, so a day's deliveries don't cost a rewrite
of the whole table. Readers take the newest files of each bucket plus the batches
after the last compaction.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import fits_broadcast
from tarmac.sources.io import read_if_written

COMMITS = "_commits"
DATA = "data"
SNAPSHOTS = "snapshots"
SNAPSHOT_LOG = "_snapshots"
#: Buckets of a snapshot. A table keeps the number it was first compacted with.
BUCKETS = 32


def committed_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """(batch_id, attempt) of every committed batch, the first commit per batch."""
    commits = read_if_written(spark, f"{table}/{COMMITS}")
    if commits is None:
        return None
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    commits = read_if_written(spark, f"{table}/{COMMITS}")
    return commits is not None and commits.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit_batch(df: DataFrame, batch_id: int, table: str) -> None:
    """Write one micro-batch's rows, then record the commit; a committed batch is skipped."""
    spark = df.sparkSession
    if is_committed(spark, table, batch_id):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{DATA}/batch_id={batch_id}/attempt={attempt}")
    (spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{table}/{COMMITS}"))


def snapshot_parts(spark: SparkSession, table: str) -> list:
    """The newest (bucket, buckets, upto, attempt) of each bucket that has one."""
    log = read_if_written(spark, f"{table}/{SNAPSHOT_LOG}")
    if log is None:
        return []
    newest = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("upto"), "attempt"))
    return log.withColumn("place", newest).where("place = 1").select("bucket", "buckets", "upto", "attempt").collect()


def _snapshot_rows(spark: SparkSession, table: str, parts: list) -> DataFrame:
    """Snapshot rows of these buckets, with the last compaction's end as their batch id."""
    paths = [f"{table}/{SNAPSHOTS}/upto={p['upto']}/attempt={p['attempt']}/bucket={p['bucket']}" for p in parts]
    return spark.read.parquet(*paths)


def _batches_after(spark: SparkSession, table: str, last: int) -> DataFrame | None:
    """Rows of the committed batches after ``last``, or None if nothing was ever committed."""
    commits = committed_batches(spark, table)
    data = read_if_written(spark, f"{table}/{DATA}") if commits is not None else None
    if data is None:
        return None
    commits = commits.filter(F.col("batch_id") > last)
    if fits_broadcast(commits, 100_000):
        commits = F.broadcast(commits)
    data = data.withColumn("batch_id", F.col("batch_id").cast("bigint"))
    return data.join(commits, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_committed(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Rows of the newest snapshot and of every committed batch after it, with their ``batch_id``.

    Snapshot rows carry the id of the last batch that was compacted.
    """
    parts = snapshot_parts(spark, table)
    last = max((p["upto"] for p in parts), default=-1)
    rows = _batches_after(spark, table, last)
    if rows is None:
        if schema is None:
            raise ValueError(f"no committed batches under {table}")
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    if not parts:
        return rows
    return _snapshot_rows(spark, table, parts).withColumn("batch_id", F.lit(last).cast("bigint")).unionByName(rows)


def compact(spark: SparkSession, table: str, resolve, keys, buckets: int = BUCKETS) -> int | None:
    """Bring the snapshot up to the last committed batch; returns that batch's id.

    ``resolve`` turns the rows of some ``keys`` (with ``batch_id``) into their current table
    rows. New files only count once they are in the log, so a compaction stopped midway
    changes nothing.
    """
    commits = committed_batches(spark, table)
    if commits is None:
        return None
    upto = commits.agg(F.max("batch_id")).first()[0]
    parts = snapshot_parts(spark, table)
    last = max((p["upto"] for p in parts), default=-1)
    if last >= upto:
        return last
    buckets = parts[0]["buckets"] if parts else buckets
    bucket = F.pmod(F.hash(*keys), F.lit(buckets))
    rows = _batches_after(spark, table, last).filter(F.col("batch_id") <= upto)
    changed = {r[0] for r in rows.select(bucket).distinct().collect()}  # bucket numbers
    if not changed:
        return last
    old = [p for p in parts if p["bucket"] in changed]
    if old:
        rows = _snapshot_rows(spark, table, old).withColumn("batch_id", F.lit(last).cast("bigint")).unionByName(rows)
    attempt = f"a{uuid.uuid4().hex}"
    resolve(rows).drop("batch_id").withColumn("bucket", bucket).repartition("bucket") \
        .write.partitionBy("bucket").parquet(f"{table}/{SNAPSHOTS}/upto={upto}/attempt={attempt}")
    log = spark.createDataFrame([(b, buckets, int(upto), attempt) for b in sorted(changed)],
                                "bucket int, buckets int, upto bigint, attempt string")
    log.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{table}/{SNAPSHOT_LOG}")
    return int(upto)

"""Honest probabilities from model scores: isotonic regression over any number of scores.

The regression pools neighbouring scores until the share of delayed flights never falls
from one block to the next. Pooling may start anywhere, so each range of scores is pooled by
its own task, and only the blocks that remain are pooled again per model. Blocks have ever
higher shares of whole numbers, so n rows leave at most about n^(2/3) of them, and usually far fewer.

Between blocks the calibrated value runs in a straight line. Scores to calibrate are dealt
out by range together with the blocks' edges, and each takes the edges next to it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.evaluation import SCORE, score_counts, scored_rows
from tarmac.operators.joins import join_small
from tarmac.sources.workspace import checkpoint_root

BLOCK = "MODEL string, low double, high double, pos bigint, n bigint"


def pool(blocks, done: list[list]) -> None:
    """Append (low, high, pos, n) to ``done``, merging neighbours until the share ``pos / n`` rises from each to the next."""
    for low, high, pos, n in blocks:
        while done and done[-1][2] * n >= pos * done[-1][3]:
            low, _, more, rows = done.pop()
            pos, n = pos + more, n + rows
        done.append([low, high, pos, n])


def _pool_sorted(frames):
    """Pools the blocks of each model; they come sorted by model and score."""
    model, done = None, []
    for frame in frames:
        for name, part in frame.groupby("MODEL", sort=False):
            if name != model and done:
                yield pd.DataFrame([[model, *b] for b in done], columns=["MODEL", "low", "high", "pos", "n"])
                done = []
            model = name
            pool(zip(*(part[c].tolist() for c in ("low", "high", "pos", "n"))), done)
    if done:
        yield pd.DataFrame([[model, *b] for b in done], columns=["MODEL", "low", "high", "pos", "n"])


def isotonic_blocks(train: DataFrame, ranges: int | None = None) -> DataFrame:
    """(MODEL, low, high, pos, n): score ranges of equal calibrated value ``pos / n``, per model."""
    counts = score_counts(train, ["MODEL"]).select(
        "MODEL", F.col(SCORE).alias("low"), F.col(SCORE).alias("high"), "pos", (F.col("pos") + F.col("neg")).alias("n"))
    by_range = [F.col("MODEL"), F.col("low")]
    dealt = counts.repartitionByRange(ranges, *by_range) if ranges else counts.repartitionByRange(*by_range)
    pooled = dealt.sortWithinPartitions("MODEL", "low").mapInPandas(_pool_sorted, BLOCK)
    return pooled.repartition("MODEL").sortWithinPartitions("MODEL", "low").mapInPandas(_pool_sorted, BLOCK)


def interpolate(rows: DataFrame, knots: DataFrame) -> DataFrame:
    """``rows`` (MODEL, score, ...) with ``calibrated``, in a straight line between the ``knots`` (MODEL, score, value).

    Beyond the outer knots their values hold. Rows of models without knots are dropped.
    """
    checkpoint_root(rows.sparkSession)
    knot = F.struct(F.col(SCORE).alias("x"), F.col("value").alias("y"))
    both = rows.unionByName(knots.select("MODEL", SCORE, knot.alias("knot")), allowMissingColumns=True)
    # The checkpoint fixes which range each row is in, for the two readings below.
    ranged = both.repartitionByRange(F.col("MODEL"), F.col(SCORE)).withColumn("_range", F.spark_partition_id()) \
        .checkpoint(eager=True)
    within = Window.partitionBy("_range", "MODEL")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    near = ranged.withColumn("_below", F.max("knot").over(within.orderBy(SCORE).rangeBetween(*so_far))) \
        .withColumn("_above", F.min("knot").over(within.orderBy(F.desc(SCORE)).rangeBetween(*so_far)))
    edges = ranged.groupBy("_range", "MODEL").agg(F.min("knot").alias("first"), F.max("knot").alias("last"))
    others = Window.partitionBy("MODEL")
    edges = edges.select(
        "_range", "MODEL", F.max("last").over(others.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.min("first").over(others.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)).alias("_after"))
    joined = join_small(near.where("knot is null"), edges, ["_range", "MODEL"]) \
        .withColumn("_lo", F.coalesce("_below", "_before")).withColumn("_hi", F.coalesce("_above", "_after"))
    rise = (F.col("_hi.y") - F.col("_lo.y")) * (F.col(SCORE) - F.col("_lo.x")) / (F.col("_hi.x") - F.col("_lo.x"))
    value = F.when(F.col("_lo").isNull(), F.col("_hi.y")) \
        .when(F.col("_hi").isNull() | (F.col("_hi.x") == F.col("_lo.x")), F.col("_lo.y")) \
        .otherwise(F.least(F.col("_lo.y") + rise, F.col("_hi.y")))
    return joined.withColumn("calibrated", value).where("calibrated is not null").select(*rows.columns, "calibrated")


def calibrate_scores(model_scores: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each test score with its calibrated probability, fitted on the model's train scores.

    Rows without a score take no part; models without train rows have no result.
    """
    scored = scored_rows(model_scores).where(~F.isnan(SCORE))
    blocks = isotonic_blocks(scored.where("SPLIT = 'train'"), ranges)
    edges = F.array_distinct(F.array("low", "high"))
    knots = blocks.select("MODEL", F.explode(edges).alias(SCORE), (F.col("pos") / F.col("n")).alias("value"))
    tests = scored.where("SPLIT = 'test'").select("SCORE_ID", "MODEL", SCORE)
    # Each distinct score once, so that a score shared by many rows doesn't land in one task.
    values = interpolate(tests.select("MODEL", SCORE).distinct(), knots)
    return join_small(tests, values, ["MODEL", SCORE]).select("SCORE_ID", "MODEL", SCORE, "calibrated")

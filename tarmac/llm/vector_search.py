"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Rotations of the centred vectors are learned so that the signs of the rotated axes
keep the angles between vectors. The sign bits form a code, which is cut into short
substrings with an index for each. If two codes differ in at most r bits, some
substring differs in at most r / substrings bits, so probing all substrings that close
finds every code within r. The nearest codes are then ranked by exact distances.

Equal vectors are searched once, and only the ids that can be among the nearest are
kept for them. Vectors are spread over shards of bounded size; each shard answers all
queries, which arrive in blocks of bounded size.

Edge cases: vectors that are null, zero, or hold null or non-finite components take no
part, nor do those of another length than most; equal distances go to the smaller id;
with fewer than k other vectors all are returned.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import saved

#: Vectors that the rotations are learned from, at most.
TRAINING_VECTORS = 20_000
ROTATIONS = 2
SHARD_VECTORS = 8192
QUERY_BLOCK = 20_000
#: Nearest codes of each shard that are ranked by exact distance.
RANKED_CODES = 512

_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def learn_rotation(vectors: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation whose axes split the vectors by sign with the least rounding error."""
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(steps):
        turned = vectors @ rotation
        left, _, right = np.linalg.svd(np.where(turned > 0, 1.0, -1.0).T @ vectors)
        rotation = (left @ right).T
    return rotation


def codes_of(vectors: np.ndarray, centre: np.ndarray, rotations: list[np.ndarray]) -> np.ndarray:
    """Sign bits under all rotations, packed into bytes: each byte is one substring."""
    return np.hstack([np.packbits((vectors - centre) @ r > 0, axis=1) for r in rotations])


class SubstringIndex:
    """Codes indexed by each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """All codes at most ``radius`` bits away, with their distances."""
        near = radius // len(code)
        met = np.zeros(len(self.codes), bool)
        for k, byte in enumerate(code):
            values = np.flatnonzero(_BITS[np.arange(256) ^ int(byte)] <= near)
            for a, b in zip(self.starts[k][values], self.starts[k][values + 1]):
                met[self.order[a:b, k]] = True
        found = np.flatnonzero(met)
        distance = _BITS[self.codes[found] ^ code].sum(axis=1, dtype=np.int64)
        inside = distance <= radius
        return found[inside], distance[inside]

    def nearest(self, code: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest codes and all as near as the last, by growing the radius."""
        count = min(count, len(self.codes))
        step = len(code)
        for radius in range(step - 1, 8 * step + step, step):
            found, distance = self.within(code, radius)
            if len(found) >= count:
                return found[distance <= np.partition(distance, count - 1)[count - 1]]
        return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, ranked_codes: int = RANKED_CODES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the k nearest to each query.

    Both tables need ``vec_id`` and ``embedding``; a query's own id is never its neighbour.
    """
    spark = vectors.sparkSession
    usable = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
              "and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    length = clean(vectors).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], schema)
    vectors = clean(vectors).where(F.size("embedding") == length[0]).distinct()
    queries = clean(queries).where(F.size("embedding") == length[0]).distinct()
    # Only the k + 1 smallest ids of equal vectors can be among the k nearest.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = vectors.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = saved(vectors.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")

    total = distinct.count()
    share = min(1.0, TRAINING_VECTORS / total)
    sample = np.array([r[0] for r in distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(10**6)) < int(share * 10**6) + 1)
                       .select("embedding").orderBy(F.xxhash64("embedding")).limit(TRAINING_VECTORS).collect()] or [[0.0] * length[0]])
    centre = sample.mean(axis=0)
    rotations = [learn_rotation(sample - centre, seed) for seed in range(ROTATIONS)]

    def search(batches, block):
        held = [b for b in batches if b.num_rows]  # one shard
        if not held:
            return
        points = np.concatenate([np.array(b.column(0).to_pylist(), np.float64) for b in held])
        ids = [i for b in held for i in b.column(1).to_pylist()]
        index = SubstringIndex(codes_of(points, centre, rotations))
        query_ids, query_points = block.value
        rows = []
        for query, point, code in zip(query_ids, query_points, codes_of(query_points, centre, rotations)):
            at = index.nearest(code, ranked_codes)
            score = np.sqrt(((points[at] - point) ** 2).sum(axis=1))
            close = np.flatnonzero(score <= np.partition(score, min(k, len(at) - 1))[min(k, len(at) - 1)])
            best = sorted((score[j], i) for j in close for i in ids[at[j]] if i != query)[:k]
            rows += [(query, i, s) for s, i in best]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["query_id", "vec_id", "score"])

    shards = distinct.repartition(-(-total // SHARD_VECTORS), F.xxhash64("embedding"))
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = []
    for number in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        if rows:
            block = spark.sparkContext.broadcast(([r[0] for r in rows], np.array([r[1] for r in rows])))
            found.append(shards.mapInArrow(lambda batches, block=block: search(batches, block),
                                           "query_id long, vec_id long, score double"))
    if not found:
        return spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return functools.reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")

"""Exact n-gram Jaccard join by vertical partitioning, and the groups its links form.

The distinct n-grams of all texts have one global order, that of their 64-bit
hashes. It is cut into fragments, so every text's set falls into one short segment
per fragment.

* Finding pairs: two sets above the threshold differ in few n-grams. With more
  fragments than that, one segment at least must be equal in both, so only texts
  with an equal segment are compared.
* Comparing pairs: overlaps are counted fragment by fragment and summed per pair.

Texts with equal sets are collapsed into one representative first. Texts with an
equal segment are first compared with the smallest id among them, which joins most
near copies. Only pairs that this leaves in different groups are compared after
that, so the groups are exactly those of the full join. Before a comparison, a parity
sketch bounds the difference of two sets from below and rules most pairs out.

Edge cases: a text with fewer words than ``n`` has its whole word sequence as its
only n-gram; a null, empty or wordless text has an empty set and links with nothing;
repeated ids count as one document each; null ids are grouped like others.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import smallest_reachable
from tarmac.llm.storage import saved, scratch
from tarmac.llm.words import SPACED, WordBatch, mix, slices
from tarmac.operators.joins import join_small

#: Sizes of one band differ by less than this factor; each band has its own number of fragments.
BAND_RATIO = 1.5
#: Fragments in which the overlap of a pair is counted.
COUNTED_FRAGMENTS = 8
#: Ids that are broadcast at most, to pick rows with long lists; beyond that the rows are shuffled.
MOST_IDS = 1_000_000
#: Segment keys meet, and n-grams are compared, in turns, so that only a share of them moves at a time:
#: one more turn for this many texts or pairs, up to ``COUNTED_FRAGMENTS``.
TURN_ROWS = 100_000
#: Characters taken at once.
SLICE = 1 << 19
#: 64-bit words of the parity sketch.
SKETCH_WORDS = 8


@dataclass(frozen=True)
class Similarity:
    """Sets of ``n``-word shingles link at a Jaccard similarity of ``least`` or more."""

    n: int = 5
    least: Fraction = Fraction(4, 5)

    def most_different(self, size: int) -> int:
        """N-grams in only one of two linked sets, if the smaller set has ``size``."""
        return int((1 - self.least) * size / self.least)


def shingle_sets(words: WordBatch, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes = words.hashes()
    grams = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = mix(grams + hashes[k:len(hashes) - n + 1 + k] + np.uint64(k + 1))
    out = []
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= n:
            out.append(np.unique(grams[lo:hi - n + 1]))
        elif hi > lo:
            places = np.arange(1, hi - lo + 1, dtype=np.uint64) << np.uint64(50)
            out.append(mix(np.sum(mix(hashes[lo:hi] + places), keepdims=True)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def band_of(size: int) -> int:
    return int(np.log(size) / np.log(BAND_RATIO) + 1e-9)


def band_top(band: int) -> int:
    """The largest size in a band."""
    size = int(BAND_RATIO ** (band + 1)) + 1
    while band_of(size) > band:
        size -= 1
    return size


def segment_keys(grams: np.ndarray, like: Similarity) -> np.ndarray:
    """Hashes of the segments by which ``grams`` can meet a set that it links with.

    A pair meets in the band of its smaller set. A band has more fragments than linked
    sets of it can differ in, so one segment is equal. Empty segments only count for
    sets whose filled segments are few enough to differ all.
    """
    size = len(grams)
    least_partner = -(-size * like.least.numerator // like.least.denominator)
    keys = []
    for band in range(band_of(least_partner), band_of(size) + 1):
        differ = like.most_different(band_top(band))
        count = differ + 1 + differ // 16
        fragment = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
        edges = np.searchsorted(fragment, np.arange(count + 1))
        filled = edges[1:] > edges[:-1]
        if filled.sum() <= like.most_different(size):
            filled[:] = True
        label = np.arange(count, dtype=np.uint64) + np.uint64((band + 1) << 32)
        keys.append(mix(mix(sums[edges[1:]] - sums[edges[:-1]]) + label)[filled])
    return np.concatenate(keys)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of n-grams hash to i: two sketches differ in no more bits than the sets."""
    odd = np.bincount((grams & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, id_column: str, like: Similarity) -> DataFrame:
    """Per document: id, set size, digest of the set, and its segment keys."""
    def run(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for lo, hi in slices(texts, SLICE):
                sets = shingle_sets(WordBatch(texts[lo:hi], SPACED), like.n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, hi - lo),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([segment_keys(s, like).view(np.int64) if len(s) else None for s in sets],
                             pa.list_(pa.int64())),
                    pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                ], names=["id", "n_shingles", "digest", "keys", "sketch"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "id long, n_shingles long, digest binary, keys array<long>, sketch array<long>")


def _fragments(docs: DataFrame, id_column: str, wanted: DataFrame, n: int) -> DataFrame:
    """The sets of the wanted documents, one row per fragment of the global order."""
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in slices(texts, SLICE):
                rows = []
                for i, grams in zip(ids[lo:hi], shingle_sets(WordBatch(texts[lo:hi], SPACED), n)):
                    edges = np.searchsorted(grams >> np.uint64(48), np.arange(COUNTED_FRAGMENTS + 1)
                                            * (65536 // COUNTED_FRAGMENTS))
                    rows += [(i, f, parity_sketch(grams[a:b]), grams[a:b].view(np.int64))
                             for f, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), longs, longs))],
                    names=["id", "fragment", "sketch", "grams"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.join(wanted, "id", "left_semi").mapInArrow(
        run, "id long, fragment int, sketch array<long>, grams array<long>")


def _different(a: str, b: str) -> str:
    """SQL for the number of bits in which two sketches differ."""
    return f"aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"


def _turns(rows: DataFrame) -> int:
    return min(COUNTED_FRAGMENTS, 1 + rows.count() // TURN_ROWS)


def _linked(pairs: DataFrame, docs: DataFrame, id_column: str, like: Similarity) -> DataFrame:
    """The pairs (a, b) of (a, b, size_a, size_b) that reach the similarity.

    How many n-grams only one side has is summed up over the fragments, some of them at a
    time, and pairs drop out once there are too many. The sketches of the fragments come
    first. They are small, and leave few pairs whose n-grams have to meet.
    """
    key = ["a", "b", "size_a", "size_b"]
    in_one = F.size("grams_a") + F.size("grams_b") - 2 * F.size(F.array_intersect("grams_a", "grams_b"))

    def remaining(pairs: DataFrame, what: str, apart, turns: int) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        fragments = saved(_fragments(docs, id_column, wanted, like.n).select("id", "fragment", what), what)
        pairs = pairs.withColumn("apart", F.lit(0).cast("long"))
        for turn in range(turns):
            some = fragments.where(F.col("fragment") % turns == turn).dropDuplicates(["id", "fragment"])
            a, b = (some.withColumnsRenamed({"id": side, what: f"{what}_{side}"}) for side in "ab")
            pairs = pairs.join(a, "a").join(b, ["b", "fragment"]).groupBy(*key, "apart").agg(F.sum(apart).alias("more"))
            pairs = pairs.select(*key, (F.col("apart") + F.col("more")).alias("apart"))
            pairs = saved(pairs.where(_within("apart", "size_a", "size_b", like)), "pairs")
        return pairs.select(key)

    with scratch(docs.sparkSession):
        pairs = remaining(pairs, "sketch", F.expr(_different("sketch_a", "sketch_b")), 1)
        return saved(remaining(pairs, "grams", in_one, _turns(pairs)).select("a", "b"), "links", lasting=True)


def _within(different: str, size_a: str, size_b: str, like: Similarity) -> str:
    """SQL for whether two sets of these sizes link if they differ in so many n-grams."""
    part, both = like.least, f"({size_a} + {size_b})"
    return f"({both} - {different}) * {part.denominator} >= ({both} + {different}) * {part.numerator}"


def _met(signatures: DataFrame, reps: DataFrame, turn: int, turns: int) -> DataFrame:
    """(key, id, centre) of one turn's segment keys that several representatives have; ``centre`` is the smallest of these."""
    keys = signatures.select("id", F.filter("keys", lambda key: F.pmod(key, F.lit(turns)) == turn).alias("keys"))
    rows = join_small(keys, reps, "id", "left_semi", MOST_IDS).select("id", F.explode("keys").alias("key"))
    same_key = Window.partitionBy("key")
    met = rows.withColumn("centre", F.min("id").over(same_key)).withColumn("last", F.max("id").over(same_key))
    return saved(met.where("centre < last").select("key", "id", "centre"), "met", lasting=True)


def near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    with scratch(docs.sparkSession):  # the segment keys take as much room as the texts
        signatures = saved(_signatures(docs, id_column, like), "signatures")
        sets = saved(signatures.select("id", "n_shingles", "digest"), "sets", lasting=True)
        classes = signatures.where("n_shingles > 0").groupBy("digest").agg(
            F.min("id").alias("rep"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
        classes = saved(classes.where("rep is not null"), "classes", lasting=True)
        reps = classes.select(F.col("rep").alias("id"), "size", "sketch")
        turns = _turns(reps)
        met = reduce(DataFrame.union, [_met(signatures, reps.select("id"), turn, turns) for turn in range(turns)])

    part = like.least
    close = (f"least(size, size_b) * {part.denominator} >= greatest(size, size_b) * {part.numerator} and "
             + _within(_different("sketch", "sketch_b"), "size", "size_b", like))
    other = reps.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs.select(F.col("id").alias("a"), "b", F.col("size").alias("size_a"), "size_b").distinct(), "pairs")
        return _linked(pairs, docs, id_column, like)

    to_centre = met.where("id <> centre").select("id", F.col("centre").alias("b")).distinct()
    links = compared(to_centre.join(reps, "id").join(other, "b").where(close))
    labels = smallest_reachable(links)
    met = saved(met.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("label")), "met")
    mixed = met.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_keys = saved(met.join(mixed.select("key"), "key", "left_semi").join(reps, "id"), "open")
    right = open_keys.select("key", F.col("id").alias("b"), F.col("size").alias("size_b"),
                             F.col("sketch").alias("sketch_b"), F.col("label").alias("label_b"))
    links = links.union(compared(open_keys.join(right, "key").where("label < label_b").where(close)))

    groups = smallest_reachable(links).select(F.col("id").alias("rep"), "component")
    groups = classes.select("digest", "rep").join(groups, "rep", "left")
    return sets.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "rep", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity(), id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id; rows without an id come last.

    Rows are told apart by a key of their own, so repeated and missing ids make no difference.
    """
    key = "row" + "_" * max(map(len, docs.columns))  # longer than the name of any column
    rows = saved(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    ids = rows.select(F.col(key).alias("doc_id"), F.col(f"`{id_column}`").alias("id"))
    with scratch(docs.sparkSession):
        groups = near_duplicates(rows, like, key).join(ids, "doc_id").select(
            "component_id", F.struct(F.col("id").isNull().alias("last"), "id", F.col("doc_id").alias("row")).alias("member"))
        groups = saved(groups, "groups")
        kept = groups.groupBy("component_id").agg(F.min("member").alias("kept"), F.count("*").alias("n")).where("n > 1")
        extra = groups.join(kept, "component_id").where("member.row <> kept.row").select(F.col("member.row").alias(key))
        extra = saved(extra, "copies", lasting=True)
    return join_small(rows, extra, key, "left_anti", MOST_IDS).select(*(F.col(f"`{c}`") for c in docs.columns))

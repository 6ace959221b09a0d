"""Quality selection by importance resampling.

Two generative models over hashed character n-grams are estimated: one from texts
labelled good (the target), one from all texts (the raw data). A document's log
importance weight is the log ratio of its probabilities under them. Gumbel noise on
the weights and a top-k then draw k documents without replacement, in proportion to
their weights.

Edge cases: a null, empty or very short text has no n-grams and weight 0, which is
neutral; documents of equal weight differ by their keyed noise, and exact ties stay
together; without labels the target equals the raw data and every weight is near 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import saved
from tarmac.llm.words import SPACED, WordBatch, mix, slices

BUCKETS = 1 << 16
ORDERS = (3, 4)
#: Labelled rows that the target model and the number of draws are fitted on, at most.
LABELLED_ROWS = 20_000
#: Characters taken at once; each needs some 60 bytes.
SLICE = 1 << 18


def _gram_buckets(batch: WordBatch) -> np.ndarray:
    """For each n-gram order, the bucket of the n-gram that starts at each byte."""
    out = np.empty((len(ORDERS), len(batch.buffer)), np.int32)
    for i, n in enumerate(ORDERS):
        last = len(batch.buffer) - n + 1
        gram = np.full(len(batch.buffer), n, np.uint64)
        for k in range(n):
            gram[:last] = (gram[:last] << np.uint64(8)) | batch.buffer[k:last + k]
        out[i] = (mix(gram) >> np.uint64(48)).astype(np.int32) + BUCKETS * i
    return out


def _inside(batch: WordBatch) -> np.ndarray:
    """For each order, which bytes start an n-gram that ends within its text."""
    ends = np.repeat(batch.text_starts[1:] - 1, np.diff(batch.text_starts))
    return np.stack([np.arange(len(ends)) + n <= ends for n in ORDERS])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all ``text`` values; counted where the data is."""
    def run(batches):
        total = np.zeros(BUCKETS * len(ORDERS), np.int64)
        for batch in batches:
            column = batch.column(0).to_pylist()
            for lo, hi in slices(column, SLICE):
                words = WordBatch(column[lo:hi], SPACED)
                total += np.bincount(_gram_buckets(words)[_inside(words)], minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": bucket, "n": total[bucket]})

    counts = np.zeros(BUCKETS * len(ORDERS), np.int64)
    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # one row per bucket at most
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def _log_shares(counts: np.ndarray, towards: np.ndarray, strength: float = 1000.0) -> np.ndarray:
    shares = counts.reshape(len(ORDERS), -1) + strength * towards
    return np.log(shares / shares.sum(axis=1, keepdims=True))


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of the target's and the raw data's share; rare buckets lean to 0."""
    prior = raw.reshape(len(ORDERS), -1) + 0.5
    prior = prior / prior.sum(axis=1, keepdims=True)
    return (_log_shares(target, prior) - _log_shares(raw, prior)).ravel().astype(np.float32)


def importance(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with ``log_weight``, the summed log ratios of a text's n-grams, the orders averaged."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)  # BUCKETS x ORDERS numbers
    docs = docs.drop("log_weight")

    def run(batches):
        for batch in batches:
            texts, weights = batch.column("text").to_pylist(), []
            for lo, hi in slices(texts, SLICE):
                words = WordBatch(texts[lo:hi], SPACED)
                each = np.where(_inside(words), shared.value[_gram_buckets(words)], 0).sum(axis=0) / len(ORDERS)
                weights.append(np.add.reduceat(each, words.text_starts[:-1], dtype=np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *weights]))],
                                             names=[*batch.schema.names, "log_weight"])

    return docs.mapInArrow(run, docs.withColumn("log_weight", F.lit(0.0)).schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> DataFrame:
    """At most about ``most_rows`` labelled texts, drawn by a hash of the id: (doc_id, text, quality).

    The ids are drawn first, so that the texts of the others needn't move.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, most_rows / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < int(share * 10**6))
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def cut_weight(scored) -> float:
    """The log weight that separates good from bad labelled documents best, midway in its gap."""
    scored = scored.sort_values("log_weight")
    weight, good = scored["log_weight"].to_numpy(), scored["quality"].to_numpy() > 0
    if good.all() or not good.any():
        return -np.inf
    missed = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    passed = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    wide = np.concatenate([[weight[0] - 1], weight, [weight[-1] + 1]])
    # Losing a good document costs more than keeping a bad one.
    cost = 20 * missed + passed
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float((wide[best[0]] + wide[best[-1] + 1]) / 2)


def kth_largest(values: DataFrame, k: int, bins: int = 4096) -> float:
    """The k-th largest of a double column ``value``, by histograms of ever narrower ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        bin_of = F.least(F.floor((F.col("value") - low) / width), F.lit(bins - 1))
        counts = values.where(F.col("value").between(low, high)).groupBy(bin_of.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy(F.desc("bin")).collect()
        for row in counts:
            if above + row.n >= k:
                if len(counts) == 1 and (row.low, row.high) == (low, high) and width < 1e-12 * max(1.0, abs(low)):
                    return low
                low, high = row.low, row.high
                break
            above += row.n
    return low


def select_documents(docs: DataFrame, labels: DataFrame, keep: int | None = None, seed: int = 1,
                     with_text: bool = True) -> DataFrame:
    """``docs`` with ``log_weight``, ``draw`` (weight plus noise) and ``selected``: the ``keep`` highest draws.

    By default as many are drawn as documents lie above the weight that separates
    labelled good from bad ones. Columns of ``docs`` with these three names are replaced.
    """
    docs = docs.drop("log_weight", "draw", "selected")
    sample = saved(labelled_sample(docs, labels), "labelled")
    raw = gram_counts(docs)
    good = gram_counts(sample.where("quality > 0"))
    ratios = log_ratios(good if good.any() else raw, raw)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / 2**52
    scored = importance(docs, ratios).withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform)))
    weights = saved(scored.drop("text"), "weights")
    if not with_text:
        scored = weights  # else texts are weighed again at the end, which costs less than another copy of them
    if keep is None:
        cut = cut_weight(importance(sample, ratios).select("quality", "log_weight").toPandas())
        keep = weights.where(F.col("log_weight") > cut).count()
    if keep == 0:
        return scored.withColumn("selected", F.lit(False))
    return scored.withColumn("selected", F.col("draw") >= kth_largest(weights.select(F.col("draw").alias("value")), keep))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The selected documents, in the columns they came in."""
    # Renamed meanwhile, so that no column of docs can clash with those of the selection.
    names = {c: c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    return select_documents(plain, labels).where("selected").select(*(F.col(n).alias(c) for c, n in names.items()))

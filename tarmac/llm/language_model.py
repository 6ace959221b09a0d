"""Text probabilities from online logistic context mixing.

Every byte is predicted bit by bit. For each of several context lengths, the counts of
what followed the same context in all training texts say how likely the next bit is a
one. The counts are a table that grows with the texts. Tasks hold the most frequent
contexts, and those of all others are joined to the slices of text that need them. Weights
chosen by how familiar the context is combine these predictions in the logistic
domain, and they are refined while a text is read. The summed costs of all bits, with
an end mark, give the text's log probability.

Beside it stands the score of a smoothed word-frequency model over the same training
texts, as a baseline.

Edge cases: a null or empty text consists of the end alone; repeated ids are scored
row by row; without training texts every bit and every word is equally likely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import saved
from tarmac.llm.words import SPACED, WordBatch, byte_class, hashes_so_far, mix, slices

#: Context lengths in bytes. Length 0 is the word so far.
CONTEXTS = (2, 3, 5, 0)
START_WEIGHTS = (0.15, 0.15, 0.25, 0.5)
#: Bytes of a text after which the weights are refined.
REFINED_BYTES = 128
RATE = 0.001
#: Added to the counts of both bits.
PRIOR = 0.4
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 1 << 19
#: Contexts whose counts every task holds (256 bytes each); the counts of all others are joined.
HELD_CONTEXTS = 1 << 18

_END = 5  # zero bytes behind each text: the end mark, and a clean context for the next text
_INSIDE = byte_class(separators=b"\0 \t\n\x0b\x0c\r")
_SLICE = 2 << 20
_SCALE = 12.0
_BYTE = np.uint64(255)
# For each byte, the tree node of each of its bits, and the bits.
_NODES = np.array([[(1 << j) | (b >> (8 - j)) for j in range(8)] for b in range(256)], np.int32)
_BITS = np.array([[b >> (7 - j) & 1 for j in range(8)] for b in range(256)], np.float32)


class Stream:
    """The bytes of several texts with a hash of each context; its last eight bits are free for the next byte."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\0" * _END + b"".join(p + b"\0" * _END for p in parts), np.uint8)
        self.sizes = np.array([len(p) + 1 for p in parts], np.int64)
        starts = _END + np.cumsum(self.sizes + _END - 1) - (self.sizes + _END - 1)
        self.text = np.repeat(np.arange(len(parts)), self.sizes)
        self.nth = np.arange(len(self.text)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        at = starts[self.text] + self.nth
        self.bytes = data[at]
        self.contexts = []
        for length in CONTEXTS:
            if length:
                context = np.full(len(at), length, np.uint64)
                for back in range(1, length + 1):
                    context = (context << np.uint64(8)) | data[at - back]
                context = mix(context)
            else:
                context = hashes_so_far(data, at, _INSIDE)
            self.contexts.append(context & ~_BYTE)


class ContextTable:
    """Bit predictions of contexts, from counts of (context and next byte)."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        contexts, rows = np.unique(keys & ~_BYTE, return_inverse=True)
        self.odds = bit_table(rows * 256 + (keys & _BYTE).astype(np.int64), counts, len(contexts))
        # Open addressing: a context stands in the first free slot from the one that its first bits name.
        bits = max(4 * len(contexts), 16).bit_length()
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.rows = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1, np.int32)
        slot, left = (contexts >> self.shift).astype(np.int64), np.arange(len(contexts))
        while len(left):
            free = left[self.rows[slot[left]] < 0]
            self.rows[slot[free]] = free
            left = left[self.rows[slot[left]] != left]
            slot[left] = (slot[left] + 1) & self.last
        used = self.rows >= 0
        self.keys[used] = contexts[self.rows[used]]

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """The row of each context, or -1."""
        slot = (contexts >> self.shift).astype(np.int64)
        out = self.rows[slot]
        left = np.flatnonzero((self.keys[slot] != contexts) & (out >= 0))
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & self.last
            out[left] = self.rows[slot]
            on = (self.keys[slot] != contexts[left]) & (out[left] >= 0)
            left, slot = left[on], slot[on]
        return out


def _count(texts: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word occurs (kind 0), and each byte after each context (kind 1)."""
    def rows(kind, keys, counts):
        return pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(keys), kind, np.int32)),
                                           "key": pa.array(keys.astype(np.int64)), "n": pa.array(counts.astype(np.int64))})

    def run(batches):
        for batch in batches:
            column = batch.column(0).to_pylist()
            for lo, hi in slices(column, 2 * _SLICE):
                words, counts = np.unique(WordBatch(column[lo:hi], SPACED).hashes(), return_counts=True)
                yield rows(0, words.view(np.int64), counts)
                stream = Stream(column[lo:hi])
                while stream.contexts:
                    keys, counts = np.unique(stream.contexts.pop() | stream.bytes, return_counts=True)
                    yield rows(1, keys.view(np.int64), counts)

    return texts.mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def bit_table(places: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` contexts and node of the byte tree, the log odds of a one, in steps of 1 / 12.

    ``places`` are 256 times the context's number, plus the byte; they ascend.
    """
    out = np.zeros((size, 256), np.int8)
    for bit in range(7 if size else -1, -1, -1):
        ones, places = counts * (places & 1), places >> 1
        first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        places, counts, ones = places[first], np.add.reduceat(counts, first), np.add.reduceat(ones, first)
        odds = np.log((ones + PRIOR) / (counts - ones + PRIOR))
        out[places >> bit, (1 << bit) + (places & ((1 << bit) - 1))] = np.clip(np.rint(_SCALE * odds), -127, 127)
    return out


def text_bits(texts: list[str | None], held: ContextTable, joined: ContextTable) -> np.ndarray:
    """Bits that each text costs, its end included; ``joined`` has the contexts that ``held`` lacks."""
    stream = Stream(texts)
    unseen = len(held.odds) + len(joined.odds)
    flat = np.concatenate([held.odds, joined.odds, np.zeros((1, 256), np.int8)]).ravel()
    places = []
    for contexts in stream.contexts:
        rows = held.find(contexts)
        missing = np.flatnonzero(rows < 0)
        more = joined.find(contexts[missing])
        rows[missing] = np.where(more < 0, unseen, more + len(held.odds))
        places.append(rows)
    part = stream.nth // REFINED_BYTES
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(part.max() + 2))
    weights = np.tile(np.array(START_WEIGHTS, np.float32), (len(texts) * 3, 1))
    cost = np.zeros(len(texts))
    for a, b in zip(edges[:-1], edges[1:]):
        at = order[a:b]
        own, value = stream.text[at], stream.bytes[at]
        familiar = sum((places[k][at] != unseen).astype(np.int64) for k in (-1, -2))
        gate = own * 3 + familiar
        nodes, chosen = _NODES[value], weights[gate] / np.float32(_SCALE)
        votes = [flat[(rows[at] * 256)[:, None] + nodes].astype(np.float32) for rows in places]
        mixed = sum(vote * chosen[:, k, None] for k, vote in enumerate(votes))
        error = _BITS[value] - 1 / (1 + np.exp(np.clip(-mixed, -9, 9)))
        cost -= np.bincount(own, np.log(np.prod(1 - np.abs(error), axis=1)), len(texts))
        for k, vote in enumerate(votes):
            weights[:, k] += RATE / _SCALE * np.bincount(gate, np.einsum("nb,nb->n", error, vote), len(weights))
    return cost / np.log(2)


def _least_held(counts: DataFrame, room: int) -> int:
    """The count from which on the rows of ``counts`` are no more than ``room``."""
    least = 1 << 62
    sizes = counts.groupBy(F.floor(F.log2("n") * 64).alias("size")).agg(F.count("*").alias("rows"), F.min("n").alias("n"))
    for row in sizes.orderBy(F.desc("size")).collect():
        room -= row.rows
        if room < 0:
            break
        least = row.n
    return least


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """Per row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Rows for which the column ``held_out`` is true are kept out of training. Scores are
    log10 probabilities: of the text's bytes, and in ``base_score`` of its words.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    spark = docs.sparkSession
    counts = saved(_count(docs.where("not held_out").select("text")), "counts")
    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    ends = docs.where("not held_out").count()
    distinct, tokens = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    distinct, tokens = distinct + (ends > 0), tokens + ends
    total = float(tokens + 0.5 * (distinct + 1))
    # The most frequent words stay with every task, as many as HELD_WORDS allows.
    held = words.where(F.col("n") >= _least_held(words, HELD_WORDS)).toArrow()
    held_words = held["word"].to_numpy().view(np.uint64)
    by_word = np.argsort(held_words)
    # So do the most frequent contexts.
    following = counts.where("kind = 1").select(F.expr("key & -256").alias("context"), "key", "n")
    contexts = saved(following.groupBy("context").agg(F.sum("n").alias("n")), "contexts")
    frequent = contexts.where(F.col("n") >= _least_held(contexts, HELD_CONTEXTS)).select("context")
    odds = following.join(F.broadcast(frequent), "context", "left_semi").select("key", "n").toArrow()
    order = np.argsort(odds["key"].to_numpy().view(np.uint64))
    table = ContextTable(odds["key"].to_numpy().view(np.uint64)[order], odds["n"].to_numpy()[order])
    shared_words = spark.sparkContext.broadcast((held_words[by_word], held["n"].to_numpy()[by_word]))
    shared_table = spark.sparkContext.broadcast(table)
    end_value = float(np.log10((ends + 0.5) / total))

    def run(batches):
        from pyspark import TaskContext

        (known, n), table = shared_words.value, shared_table.value
        known, n = np.append(known, ~np.uint64(0)), np.append(n, 0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in slices(texts, _SLICE):
                words = WordBatch(texts[lo:hi], SPACED)
                hashes, size = words.hashes(), hi - lo
                owner = np.repeat(np.arange(size), words.counts())
                at = np.searchsorted(known[:-1], hashes)
                count = np.where(known[at] == hashes, n[at], 0)
                values = np.where(count > 0, np.log10((count + 0.5) / total), 0)
                rare = count == 0
                split = np.searchsorted(owner[rare], np.arange(1, size))
                missing = np.unique(np.concatenate([c[table.find(c) < 0] for c in Stream(texts[lo:hi]).contexts]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + size)), pa.array(np.full(size, row)),
                    *(batch.column(c).slice(lo, size) for c in ("doc_id", "held_out", "text")),
                    pa.array(words.counts() + 1), pa.array(np.bincount(owner, count > 0, size).astype(np.int64) + (ends > 0)),
                    pa.array(np.bincount(owner, values, size) + end_value),
                    pa.array([r.view(np.int64) for r in np.split(hashes[rare], split)], pa.list_(pa.int64())),
                    pa.array([missing.view(np.int64)] + [None] * (size - 1), pa.list_(pa.int64()))],
                    names=["row", "slice", "doc_id", "held_out", "text", "n_tokens", "n_known", "base_score", "rare", "missing"])
                row += size

    id_type = docs.schema["doc_id"].dataType.simpleString()
    read = saved(docs.mapInArrow(run, f"row long, slice long, doc_id {id_type}, held_out boolean, text string, n_tokens long, "
                                      "n_known long, base_score double, rare array<long>, missing array<long>"), "read")

    def score(own, joined):
        keys = joined["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        bits = text_bits(own["text"].to_pylist(), shared_table.value, ContextTable(keys[order], joined["n"].to_numpy()[order]))
        return own.drop_columns(["slice", "text"]).append_column("score", pa.array(-bits * np.log10(2)))

    joined = read.select("slice", F.explode("missing").alias("context")).join(following, "context").select(
        F.col("slice").alias("wanted_by"), "key", "n")
    scored = read.drop("rare", "missing").groupBy("slice").cogroup(joined.groupBy("wanted_by")).applyInArrow(
        score, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    scored = saved(scored, "scored")
    rare = read.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more_known"),
                                   F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / total)).alias("more"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"), "score")

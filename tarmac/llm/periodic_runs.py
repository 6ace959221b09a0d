"""Periodic runs: stretches of text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that no neighbouring word extends, at least ``MIN_REPEATS`` periods and
``MIN_WORDS`` words long. Every run has a Lyndon root: its period, started at the right
word, is the longest Lyndon word that begins there. So the longest Lyndon word at each
place, in the order of the words and in the reverse order, gives all candidates. Each is
extended to the right and to the left as far as its period lasts, by the longest common
extension of two places. Suffix trees of the words and of their reversal (Ukkonen) answer
that in constant time: the extension is the depth of the lowest common ancestor of two
leaves, which a range minimum over the tree's Euler tour finds.

In a run, every three words in a row occur at least three times. Where they don't, no run
passes, so trees are only built for the stretches between such places. That loses nothing,
and most text needs no tree.

Edge cases: a null or empty text has no words and no runs; equal words are equal byte by
byte, upper and lower case differ; repeated rows are treated each on its own. A text is
always searched whole. A very long one is held by one task, with about 1 KB for each word
of its longest stretch that may hold runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.words import SPACED, WordBatch, mix, range_hashes, slices

MIN_REPEATS = 4
MIN_WORDS = 6
_BYTES = mix(np.arange(5001, 5257, dtype=np.uint64))
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SLICE = 1 << 19


class SuffixTree:
    """Suffix tree of a sequence of numbers from 1 on, with constant-time common extensions."""

    def __init__(self, words: np.ndarray):
        self._build([*words.tolist(), 0])
        self._tour(len(words) + 1)

    def _build(self, text: list[int]) -> None:
        """Ukkonen's construction: one pass, each step adding the word to all suffixes so far."""
        width = self.width = max(text) + 1
        size = len(text)
        edges: dict[int, int] = {}  # node * width + first word: child
        start, end, link, depth, leaf = [0], [0], [0], [0], [-1]
        node = length = pending = suffix = 0
        edge = 0
        for i, word in enumerate(text):
            pending += 1
            open_link = 0
            while pending:
                if not length:
                    edge = i
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    above = node
                else:
                    first = start[child]
                    span = min(end[child], i + 1) - first
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if text[first + length] == word:
                        if open_link:
                            link[open_link] = node
                        length += 1
                        break
                    above = edges[key] = len(start)
                    start.append(first)
                    end.append(first + length)
                    link.append(0)
                    depth.append(pending - 1)
                    leaf.append(-1)
                    start[child] = first + length
                    edges[above * width + text[first + length]] = child
                    edges[above * width + word] = len(start)
                start.append(i)
                end.append(size)
                link.append(0)
                depth.append(0)
                leaf.append(suffix)
                suffix += 1
                if open_link:
                    link[open_link] = above
                open_link = above
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - pending + 1
        self.edges, self.depth, self.leaf = edges, depth, leaf

    def _tour(self, leaves: int) -> None:
        """The leaves in tour order, and the shallowest node passed between neighbours."""
        keys = np.fromiter(self.edges.keys(), np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        order = np.argsort(keys)
        children = children[order]
        bounds = np.searchsorted(keys[order] // self.width, np.arange(len(self.leaf) + 1)).tolist()
        children, depth, leaf = children.tolist(), self.depth, self.leaf
        del self.edges
        tour, between = [], []
        stack = [(0, 0)]  # node, shallowest depth since the last leaf
        while stack:
            node, least = stack.pop()
            if leaf[node] >= 0:
                tour.append(leaf[node])
                between.append(least)
                continue
            lo, hi = bounds[node], bounds[node + 1]
            own = depth[node]
            stack.extend([(child, own) for child in children[hi - 1:lo:-1]])
            stack.append((children[lo], least))
        del self.depth, self.leaf
        #: Place of each suffix among all, in the order of the words.
        self.rank = np.empty(leaves, np.int64)
        self.rank[tour] = np.arange(leaves)
        self.minima = [np.array(between, np.int32)]
        while 2 ** len(self.minima) <= leaves:
            half = 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(self.minima[-1][:-half], self.minima[-1][half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``a`` and from ``b`` (never equal) have in common."""
        a, b = self.rank[a], self.rank[b]
        lo, hi = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((hi - lo).astype(np.float64))[1] - 1
        out = np.empty(len(lo), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][lo[at]], self.minima[k][hi[at] - (1 << int(k))])
        return out


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value (the length, if none)."""
    out, waiting = np.full(len(values), len(values)), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def runs_of(words: np.ndarray, repeats: int = MIN_REPEATS, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of a sequence as rows (start, length, period), by start and then period."""
    n = len(words)
    if n < max(least, repeats):
        return np.zeros((0, 3), np.int64)
    words = np.unique(words, return_inverse=True)[1] + 1
    forward, backward = SuffixTree(words), SuffixTree(words[::-1])
    rank = forward.rank[:n]
    i = np.concatenate([np.arange(n)] * 2)
    j = np.concatenate([_next_smaller(rank.tolist()), _next_smaller((-rank).tolist())])
    near = (j < n) & ((j - i) * repeats <= n)
    i, j = i[near], j[near]
    ends = j + forward.common(i, j)
    # Suffix n - i of the reversal runs from word i - 1 down to word 0.
    starts = i - backward.common(n - i, n - j)
    found = np.stack([starts, ends - starts, j - i], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(least, repeats * found[:, 2])], axis=0)


def _stretches(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of words that may hold runs: each three words in a row recur within the text."""
    n = len(words)
    if n < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    triples = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:]) + mix(text_of[:-2].astype(np.uint64))
    _, inverse, counts = np.unique(triples, return_inverse=True, return_counts=True)
    recurs = (counts[inverse] >= 3) & (text_of[:-2] == text_of[2:])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], recurs.astype(np.int8), [0]])))
    lo, hi = edges[0::2], edges[1::2] + 2
    long = hi - lo >= MIN_WORDS
    return lo[long], hi[long]


def _without_repeats(batch: WordBatch, dropped: np.ndarray) -> pa.Array:
    """The texts' words that aren't ``dropped``, joined by single spaces."""
    stays = np.zeros(len(batch.buffer) + 1, np.int8)
    stays[batch.starts[~dropped]] += 1
    stays[batch.ends[~dropped] + 1] -= 1  # with the white space behind the word
    stays = np.cumsum(stays[:-1]).astype(bool)
    letters = batch.buffer.copy()
    letters[batch.ends] = 32
    text_of = np.repeat(np.arange(len(batch.first) - 1), batch.counts())[~dropped]
    last = np.flatnonzero(np.diff(text_of, append=-1))  # nothing follows a text's last word
    stays[batch.ends[~dropped][last]] = False
    offsets = np.concatenate([[0], np.cumsum(stays)])[batch.text_starts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters[stays].tobytes())])


def _search(texts: list[str | None]) -> tuple[list[list[dict]], pa.Array, np.ndarray]:
    batch = WordBatch(texts, SPACED)
    words = range_hashes(batch.buffer, batch.starts, batch.ends, _BYTES)
    text_of = np.repeat(np.arange(len(texts)), batch.counts())
    runs: list[list[dict]] = [[] for _ in texts]
    dropped = np.zeros(len(words) + 1, np.int64)
    for lo, hi in zip(*_stretches(words, text_of)):
        found = runs_of(words[lo:hi]) + [lo, 0, 0]
        np.add.at(dropped, found[:, 0] + found[:, 2], 1)
        np.add.at(dropped, found[:, 0] + found[:, 1], -1)
        text = text_of[lo]
        runs[text] += [{"start": s, "length": n, "period": p}
                       for s, n, p in (found - [batch.first[text], 0, 0]).tolist()]
    return runs, _without_repeats(batch, np.cumsum(dropped[:-1]) > 0), batch.counts()


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs``, ``collapsed`` and ``n_words``; columns of it with these names are replaced.

    ``runs`` lists (start, length, period) in words, by start and then period. ``collapsed``
    is the text with only the first period of each run, its words joined by single spaces.
    """
    docs = docs.drop("runs", "collapsed", "n_words")
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType()), T.StructField("n_words", T.LongType())])

    def search(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in slices(texts, _SLICE):
                runs, collapsed, n_words = _search(texts[lo:hi])
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(runs, pa.list_(_RUN)), collapsed.cast(pa.string()),
                     pa.array(n_words, pa.int64())], names=schema.names)

    return docs.mapInArrow(search, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most repeats, and digests of runs and collapsed text."""
    found = find_runs(docs.select("doc_id", "text"))
    # Exact comparison of length / period: greatest first, then the smallest start, then period.
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (a, r) ->
        if(a is null or r.length * a.period > a.length * r.period, r, a))""")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

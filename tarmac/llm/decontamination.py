"""Benchmark decontamination: find benchmark passages in training texts and cut them out.

The normalised benchmark items go into a generalised suffix automaton over word
ids. Training texts stream through it, and the automaton tracks the longest
stretch of words ending at each place that some item also has. Wherever that
length reaches the window size, the window's words are hits.

Edge cases: a null or empty text has no words and no hits; an item without words
matches nothing; an item shorter than the window must occur whole; repeated items
are all reported; passages of items without an id are hits too, but no list of items
names them; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import ALNUM, WordBatch, slices

WINDOW = 10
#: Words of items held by one automaton (about 400 bytes each in a worker).
AUTOMATON_WORDS = 200_000


class SuffixAutomaton:
    """All substrings of several word sequences, each ending in a state."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state of p's longest string plus ``word``, split off a longer one if need be."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, p = self._state(self.length[last] + 1, {}, 0), last
            while p >= 0 and word not in self.next[p]:
                self.next[p][word] = state
                p = self.link[p]
            if p >= 0:
                self.link[state] = self._split(p, word)
            last = state

    def walk(self, words):
        """Per word, the state and length of the longest known string that ends there."""
        state, length = 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length

    def holding(self, state: int, length: int) -> int:
        """The state, up the links, of the last ``length`` words."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state


class Matcher:
    """Finds windows of benchmark items in streams of word hashes."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window = window
        batch = WordBatch([text for _, text in items], ALNUM)
        hashes, first = batch.hashes(), batch.first
        self.vocabulary = np.unique(hashes)
        words = [hashes[first[i]:first[i + 1]].tolist() for i in range(len(items))]
        self.automaton = SuffixAutomaton()
        for sequence in words:
            self.automaton.add(sequence)
        self.shortest = min((min(len(s), window) for s in words if s), default=window)
        #: By state: {window length: items that have the window}.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for (item, _), sequence in zip(items, words):
            size = min(len(sequence), window)
            for end, (state, _) in enumerate(self.automaton.walk(sequence), 1):
                if end >= size:
                    at = self.automaton.holding(state, size)
                    self.windows.setdefault(at, {}).setdefault(size, set()).update([] if item is None else [item])
        #: By state: the next one up the links, itself included, that ends a window.
        self.up = list(range(len(self.automaton.link)))
        for state in sorted(self.up, key=self.automaton.length.__getitem__):
            if state not in self.windows:
                self.up[state] = self.up[self.automaton.link[state]] if state else 0

    def find(self, hashes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges inside window occurrences, and the items they come from."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(len(self.vocabulary) - 1, 0))
        known = np.zeros(len(hashes) + 2, bool)
        if len(self.vocabulary):
            known[1:-1] = self.vocabulary[at] == hashes
        edges = np.flatnonzero(known[1:] != known[:-1])
        for lo, hi in zip(edges[0::2], edges[1::2]):
            if hi - lo < self.shortest:  # no window fits between unknown words
                continue
            for end, (state, length) in enumerate(self.automaton.walk(hashes[lo:hi].tolist()), int(lo) + 1):
                reach = 0
                state = self.up[state]
                while state:
                    for size, owners in self.windows[state].items():
                        if size <= length:
                            reach = max(reach, size)
                            items |= owners
                    state = self.up[self.automaton.link[state]]
                if reach:
                    start = end - reach
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, items


def _matchers(benchmark: DataFrame, window: int, most_words: int):
    """One matcher for every ``most_words`` words of items; no more than that is held at once."""
    rows, words = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        rows.append((row[0], row[1]))
        words += len(row[1]) // 4 + 1
        if words >= most_words:
            yield Matcher(rows, window)
            rows, words = [], 0
    if rows:
        yield Matcher(rows, window)


def _merged(spans):
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   most_words: int = AUTOMATON_WORDS, finish=None, schema=None) -> DataFrame:
    """``docs`` with ``hit_from``, ``hit_to`` (word ranges, ends excluded), ``found_items`` and ``n_words``.

    ``docs`` needs a ``text`` column; columns of it with these four names are replaced.
    A benchmark beyond ``most_words`` words is matched by several automata in turn. ``finish``
    turns the found batches into ones of ``schema`` within the same task.
    """
    docs = docs.drop("hit_from", "hit_to", "found_items", "n_words")
    out = docs.selectExpr("*", "cast(array() as array<long>) hit_from", "cast(array() as array<long>) hit_to",
                          "cast(array() as array<string>) found_items", "0L n_words")
    found_schema = out.schema
    matchers = [docs.sparkSession.sparkContext.broadcast(m) for m in _matchers(benchmark, window, most_words)]

    def run(batches, shared):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            new = {name: [] for name in ("hit_from", "hit_to", "found_items", "n_words")}
            old = [batch.column(n).to_pylist() for n in ("hit_from", "hit_to", "found_items")]
            for lo, hi in slices(texts):
                words = WordBatch(texts[lo:hi], ALNUM)
                hashes = words.hashes()
                for i in range(hi - lo):
                    own = hashes[words.first[i]:words.first[i + 1]]
                    spans, items = shared.value.find(own) if shared else ([], set())
                    spans = _merged([*zip(old[0][lo + i], old[1][lo + i]), *spans])
                    new["hit_from"].append([s for s, _ in spans])
                    new["hit_to"].append([e for _, e in spans])
                    new["found_items"].append(sorted(items.union(old[2][lo + i])))
                    new["n_words"].append(len(own))
            kept = [batch.column(n) for n in batch.schema.names if n not in new]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(v, batch.schema.field(n).type) for n, v in new.items())],
                names=[*(n for n in batch.schema.names if n not in new), *new])

    *first, last = matchers or [None]
    for shared in first:
        out = out.mapInArrow(lambda batches, shared=shared: run(batches, shared), found_schema)
    if finish:
        return out.mapInArrow(lambda batches: finish(run(batches, last)), schema)
    return out.mapInArrow(lambda batches: run(batches, last), found_schema)


_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def cut_words(text: str, starts: list[int], ends: list[int]) -> str:
    """``text`` without the given word ranges; the characters around a range stay."""
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))]
    parts, at = [], 0
    for lo, hi in zip(starts, ends):
        parts.append(text[at:places[lo][0]])
        at = places[hi - 1][1]
    return "".join([*parts, text[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  most_coverage: float = 0.5) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, in the same columns.

    A document of which more than ``most_coverage`` of the words are hits is dropped:
    it is a copy of the benchmark. Documents without hits stay as they are.
    """
    # Renamed meanwhile, so that no column of docs can clash with those of the search.
    names = {c: "text" if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    plain = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()))
    columns = list(names.values())

    def cut(batches):
        for batch in batches:
            starts, ends = (batch.column(n).to_pylist() for n in ("hit_from", "hit_to"))
            counts = batch.column("n_words").to_pylist()
            hit = [i for i, s in enumerate(starts) if s]
            texts = batch.column("text").take(pa.array(hit, pa.int64())).to_pylist()
            cut = {i: cut_words(t, starts[i], ends[i]) for i, t in zip(hit, texts)}
            keep = [sum(ends[i]) - sum(starts[i]) <= most_coverage * n for i, n in enumerate(counts)]
            if cut:
                whole = batch.column("text").to_pylist()
                text = pa.array([cut.get(i, t) for i, t in enumerate(whole)], batch.column("text").type)
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", text)
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    return find_benchmark(plain, benchmark, window, finish=cut, schema=plain.schema).select(*(F.col(n).alias(c) for c, n in names.items()))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, hit words, and the benchmark items found, as a count and a digest."""
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, window)
    n_hit = F.expr("aggregate(zip_with(hit_to, hit_from, (e, s) -> e - s), 0L, (a, n) -> a + n)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found_items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))

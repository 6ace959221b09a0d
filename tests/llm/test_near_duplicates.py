"""The n-gram join against all pairs."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tarmac.llm import near_duplicates as module
from tarmac.llm.near_duplicates import Similarity, drop_near_duplicates, near_duplicates
from tarmac.sources.workspace import checkpoint_root


def brute(docs, like):
    sets = {}
    for i, text in docs:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + like.n]) for k in range(len(w) - like.n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= like.least * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


@pytest.mark.parametrize("like", [Similarity(3, Fraction(9, 10)), Similarity(5, Fraction(4, 5)), Similarity(1, Fraction(1, 2))])
def test_same_as_all_pairs(spark, like):
    rng = random.Random(7)
    docs = [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "One"), (505, "one two"), (506, "one two")]
    for base in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([6, 12, 40, 90, 200]))]
        for copy in range(10):
            edited = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = rng.choice(["x", "y", f"n{copy}"])
            docs.append((base * 10 + copy, rng.choice([" ", "\t"]).join(edited)))
    rng.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates(table, like).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(docs, like)


def test_turns_lose_no_link_and_leave_no_large_tables(spark, monkeypatch):
    monkeypatch.setattr(module, "TURN_ROWS", 10)
    monkeypatch.setattr(module, "MOST_IDS", 5)
    docs = [(10 * base + copy, " ".join(f"n{copy}" if k == 7 * copy else f"w{base}-{k}" for k in range(60)))
            for base in range(8) for copy in range(4)]
    folder = Path(urlparse(checkpoint_root(spark)).path, "tarmac")
    before = set(folder.glob("*"))
    found = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(docs, Similarity())
    left = {path.name.split("-")[0] for path in set(folder.glob("*")) - before}
    assert "classes" in left and not left & {"signatures", "sketch", "grams"}


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, 1), (2, text + " end", 2), (9, "other", 3), (None, text, 4), (7, None, 5),
                                  (8, None, 5)], "doc_id long, text string, component_id int")
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {(r.doc_id, r.component_id) for r in kept.collect()} == {(2, 2), (9, 3), (7, 5), (8, 5)}
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_copies_go_by_row_whatever_their_ids(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(50)) for c in "vw")
    docs = spark.createDataFrame([(1, text), (1, text), (5, text), (5, other), (None, text), (None, "alone")],
                                 "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [(1, text), (5, other), (None, "alone")]

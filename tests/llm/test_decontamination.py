"""Benchmark decontamination against a brute-force search for every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tarmac.llm import decontamination as D

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute(docs, items, window):
    out = {}
    for doc_id, text in docs:
        w = words(text)
        hit, found = set(), set()
        for item_id, item in items:
            v = words(item)
            size = min(len(v), window)
            for k in range(len(v) - size + 1) if size else ():
                for i in range(len(w) - size + 1):
                    if w[i:i + size] == v[k:k + size]:
                        hit.update(range(i, i + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc_id] = (len(w), len(hit), len(found), digest, bool(hit))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    vocabulary = ["ab", "ba", "ß", "c3"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(2, 25)]
    items += [(100, None), (101, ""), (102, "..."), (103, items[0][1])]
    docs = [(i, rng.choice([" ", ". ", "\n"]).join(rng.choices([*vocabulary, "X", "Ab"], k=rng.randint(0, 60))))
            for i in range(60)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, docs[3][1])]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("window, most_words", [(4, 10**6), (4, 12), (1, 10**6)])
def test_same_as_brute_force(tables, window, most_words):
    docs, items, doc_table, item_table = tables
    found = D.find_benchmark(doc_table, item_table, window, most_words).collect()
    want = brute(docs, items, window)
    for r in found:
        n_hit = sum(r.hit_to) - sum(r.hit_from)
        assert (r.n_words, n_hit, len(r.found_items)) == want[r.doc_id][:3]
    report = {r.doc_id: tuple(r)[1:] for r in D.contamination_report(doc_table, item_table, window).collect()}
    assert report == want


def test_removal_and_odd_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    clean = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, f"{clean}, One two-three four five six seven eight nine ten ELEVEN. {clean}", 7), (2, item, 7),
         (3, clean, None), (4, None, 7), (None, "", 7)], "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in D.decontaminate(docs, benchmark).collect()}
    assert D.decontaminate(docs, benchmark).schema == docs.schema
    assert kept == {1: f"{clean}, . {clean}", 3: clean, 4: None, None: ""}
    assert D.decontaminate(docs.limit(0), benchmark).collect() == []
    assert D.decontaminate(docs, benchmark.limit(0)).count() == 5


def test_items_without_an_id_are_searched_too(spark):
    docs = spark.createDataFrame([(1, "x one two three y z q"), (2, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (7, "y z")], "item_id long, text string")
    rows = {r.doc_id: (r.n_hit, r.n_items, r.contaminated) for r in D.contamination_report(docs, items, 3).collect()}
    assert rows == {1: (5, 1, True), 2: (0, 0, False)}
    assert D.decontaminate(docs, items.where("item_id is null"), 3).where("doc_id = 1").first().text == "x  y z q"

"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

from tarmac.llm.ranked_search import search

_TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text):
    return _TERM.findall((text or "").translate(_LOWER))


def _score_all(docs, items, k=10):
    texts = [(doc_id, _terms(text)) for doc_id, text in docs]
    texts = [(doc_id, terms) for doc_id, terms in texts if terms]
    total, words = len(texts), sum(len(t) for _, t in texts)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in texts:
            m = 25 + 75 * len(terms) * total // words
            score = 0
            for term in _terms(text):
                df = sum(term in t for _, t in texts)
                tf = terms.count(term)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        ranked = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(ranked, 1)]
    return sorted(out, key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_search_matches_scoring_every_document(spark):
    rng = random.Random(3)
    words = ["the"] * 30 + ["of"] * 20 + [f"w{i}" for i in range(60)] + ["Été", "été", "ÀB", "x-y", "_"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, "!? -"), (None, "w1 w2 w3"), (7, docs[3][1]), (8, docs[3][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(25)]
    items += [(90, None), (91, ""), (92, "unknown"), (None, "w5 THE w5")]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = _score_all(docs, items)
    assert _rows(search(docs_df, items_df)) == expected
    assert _rows(search(docs_df, items_df, block_characters=40)) == expected
    assert _rows(search(docs_df, items_df, k=2)) == _score_all(docs, items, 2)


def test_search_of_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, item_id string, score int")
    full = spark.createDataFrame([(1, "a b", "i", 5)], empty.schema)
    assert search(empty, full).collect() == []
    assert search(full, empty).collect() == []
    assert search(full, empty).columns == ["item_id", "rank", "doc_id", "score"]

"""Toxicity network, language model and quality selection on small made-up texts."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_model, quality, toxicity

WORDS = "the of and river stone walk quiet green lamp over under seven table window paper".split()


def sentence(rng, size, extra=()):
    words = rng.choices(WORDS, k=size)
    for word in extra:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: insults mark the toxic ones, symbols behind every word the bad ones."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        toxic, good = i % 4 == 0, i % 5 != 0
        text = sentence(rng, rng.choice([30, 60, 200]), rng.choices(["stupid", "moron"], k=6) if toxic else ())
        docs.append((i, text if good else text.replace(" ", "### ") + "###"))
        labels.append((i, int(good), int(toxic)))
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, docs[0][1])]
    return (spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("kept apart")),
            spark.createDataFrame([*labels, (2000, None, None)], "doc_id long, quality int, toxic int"), docs)


def test_gradients_match_differences():
    network, words = toxicity.Network(), toxicity.Words(["a stupid lamp", "the green river of the lamp"])
    labels = np.array([1.0, 0.0])

    def loss():
        z = network.window_logits(words).astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, grad in network.gradients(words, words.windows, words.filled, labels).items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        value = network.p[name][at]
        network.p[name][at] = value + 0.01
        high = loss()
        network.p[name][at] = value - 0.01
        assert grad[at] == pytest.approx((high - loss()) / 0.02, rel=0.02)
        network.p[name][at] = value


def test_toxicity_on_held_out_texts(labelled):
    docs, labels, texts = labelled
    rows = {r.doc_id: r for r in toxicity.toxicity_report(docs, labels).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    held_out = [r for i, r in rows.items() if r.held_out and i < 400]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held_out]) > 0.9
    assert rows[1000].score == rows[1001].score == rows[1002].score and rows[0].score == rows[1003].score


def test_toxicity_without_both_labels(spark, labelled):
    docs, labels, _ = labelled
    none = toxicity.toxicity_report(docs, labels.where("toxic = 0")).agg(F.max("score")).first()[0]
    assert none < 0.05
    assert toxicity.toxicity_report(docs.limit(0), labels).collect() == []


def test_quality_keeps_good_and_drops_bad(labelled):
    docs, labels, _ = labelled
    rows = {r.doc_id: r.selected for r in quality.select_documents(docs, labels).collect()}
    assert all(rows[i] == (i % 5 != 0) for i in range(400)) and rows[1000] and rows[1001]
    assert quality.keep_good(docs, labels).dtypes == docs.dtypes
    assert quality.select_documents(docs, labels, keep=50).where("selected").count() == 50
    assert quality.keep_good(docs.limit(0), labels).collect() == []


def test_kth_largest_with_ties(spark):
    values = [random.Random(2).choice([0.0, 1.5, 1e-9, -3.0, 7e5]) * k for k in range(300)]
    table = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 17, 150, 300):
        assert quality.kth_largest(table, k, bins=7) == sorted(values, reverse=True)[k - 1]


def test_language_model_counts_and_probabilities(labelled, monkeypatch):
    docs, _, texts = labelled
    monkeypatch.setattr(language_model, "HELD_WORDS", 5)  # most counts are joined
    monkeypatch.setattr(language_model, "HELD_CONTEXTS", 20)
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    tokens = {i: [*(t or "").lower().split(), "\0"] for i, t in texts}
    counts: dict[str, int] = {}
    for i, words in tokens.items():
        for word in words if i % 4 != 1 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(w in counts for w in words))
        assert rows[i].score < 0 and rows[i].held_out == (i % 4 == 1)
    assert rows[1000].score == rows[1001].score
    nothing = context_table([])
    usual, odd = rows[1], language_model.text_bits(["zq" * 200], nothing, nothing)
    assert -usual.score / len(texts[1][1]) < 0.5 * odd[0] * math.log10(2) / 401
    assert language_model.score_texts(docs.limit(0), F.lit(False)).collect() == []


def context_table(texts):
    stream = language_model.Stream(texts)
    return language_model.ContextTable(*np.unique(
        np.concatenate([c | stream.bytes for c in stream.contexts]), return_counts=True))


def test_every_context_has_its_own_counts(spark, monkeypatch):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=4000)) for _ in range(60)]
    table = context_table(texts)
    stream = language_model.Stream(texts)
    assert len(table.odds) == len(np.unique(np.concatenate(stream.contexts))) > 200_000
    assert all((table.find(c) >= 0).all() for c in stream.contexts)
    expected = -language_model.text_bits(texts, table, context_table([])) * math.log10(2)
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for held in (0, 1000):  # the same, whichever contexts are joined
        monkeypatch.setattr(language_model, "HELD_CONTEXTS", held)
        scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.lit(False)).collect()}
        assert [scores[i] for i in range(60)] == pytest.approx(list(expected))


def test_texts_share_one_unit_of_probability():
    table, nothing = context_table(["the cat", "a dog"]), context_table([])
    costs = np.array([language_model.text_bits([chr(b)], table, nothing)[0] for b in range(1, 128)])
    assert np.exp2(-costs).sum() < 1


def test_quality_selection_keeps_all_columns(labelled):
    docs, labels, _ = labelled
    named = docs.withColumns({"selected": F.lit("a"), "draw": F.lit("b"), "log_weight": F.lit("c"), "with.dot": F.lit(1)})
    kept = quality.keep_good(named, labels)
    assert kept.dtypes == named.dtypes
    assert kept.select("selected", "draw", "log_weight", "`with.dot`").distinct().collect() == [("a", "b", "c", 1)]

"""Periodic runs against a plain search over all periods and places."""

from __future__ import annotations

import random

import numpy as np

from tarmac.llm.periodic_runs import find_runs, run_report, runs_of


def _plain(words, repeats=4, least=6):
    out, seen = [], set()
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, repeats * period) and (start, length) not in seen:
                seen.add((start, length))  # a longer period of the same stretch is no run
                out.append((start, length, period))
            start = end + 1
    return sorted(out)


def _sequence(rng):
    letters, n = rng.choice([1, 2, 2, 3]), rng.randint(0, 60)
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 8 and rng.random() < 0.6:
        start, period = rng.randrange(n), rng.randint(1, 8)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = _sequence(rng)
        assert [tuple(r) for r in runs_of(np.array(words, np.int64)).tolist()] == _plain(words)


def test_texts_are_collapsed(spark):
    rng = random.Random(6)
    texts = {i: _sequence(rng) for i in range(200)}
    rows = [(i, "\t ".join(f"w{w}" for w in words) + " \n", "kept") for i, words in texts.items()]
    rows += [(900, None, None), (901, "", "x"), (902, " \x0b ", "x"), (903, "É é É é É é É é", "x"), (904, "A a " * 4, "x"),
             (None, "go " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    for i, words in texts.items():
        runs = _plain(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(f"w{w}" for k, w in enumerate(words) if k not in dropped)
        assert found[i].n_words == len(words)
    assert [found[i].collapsed for i in (900, 901, 902, 903, 904, None)] == ["", "", "", "É é", "A a", "go"]
    assert tuple(found[None].runs[0]) == (0, 50_000, 1)


def test_report_names_the_run_with_most_repeats(spark):
    text = "a b " * 4 + "x " + "c " * 7 + "y " + "d e " * 7 + "z"
    docs = spark.createDataFrame([(1, text), (2, "a plain text"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (3, 9, 7, 1, 7000)  # as many repeats as the last run, but earlier
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)

"""Text statistics against plain counting, and which texts stand out from their group."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tarmac.llm.text_outliers import quality_report, text_counts

SCHEMA = "doc_id long, text string, lang string, source string, kept int, x0 string"


def _plain(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def test_counts_match_plain_counting():
    rng = random.Random(2)
    texts = [None, "", " \n\n\t", "É é 漢字", "a\r\na\na\r\n a", "one two three four five six seven eight " * 2]
    for _ in range(300):
        words = rng.choices(["a", "b", "Ab", "x#", "$1,", "été"], k=rng.randint(0, 80))
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\n\n", "\t"]) for w in words))
    counts = text_counts(texts)
    got = zip(*(counts[n].tolist() for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))
    assert list(got) == [_plain(t) for t in texts]


def _text(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=max(2, round(rng.gauss(5, 1.5))))) for _ in range(n)) + "."


def test_junk_stands_out_from_its_group(spark):
    """Made-up texts: plain ones in two groups, and a quarter of junk full of symbols in one of them."""
    rng = random.Random(4)
    rows = [(i, _text(rng, "abcdefgh", rng.randint(30, 200)), "en", "web", 1, "x") for i in range(300)]
    rows += [(1000 + i, _text(rng, "abc#$%", rng.randint(60, 200)), "en", "web", 1, "x") for i in range(90)]
    rows += [(2000 + i, _text(rng, "abc#$%", rng.randint(60, 200)), None, "code", 1, "x") for i in range(200)]
    rows += [(3000, None, "en", "web", 1, "x"), (3001, "", None, None, None, None), (3002, "too short", "en", "web", 1, "x"),
             (3003, "the same words come again and again here " * 9, "en", "web", 1, "x"), (3004, rows[0][1], "xx", None, 1, "x")]
    report = {r.doc_id: r for r in quality_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(report) == len(rows)
    assert all(report[i].kept for i in range(300))
    assert not any(report[1000 + i].kept for i in range(90))
    assert all(report[2000 + i].kept for i in range(200))  # symbols are usual there
    assert [report[i].base_failed for i in range(3000, 3005)] == [True, True, True, True, False]
    assert report[3004].kept  # alone in its group


def test_report_of_an_empty_table(spark):
    assert quality_report(spark.createDataFrame([], SCHEMA)).collect() == []
    short = spark.createDataFrame([(1, "few words", "en", "a", 0, "")], SCHEMA)
    assert [(r.base_failed, r.kept) for r in quality_report(short).collect()] == [(True, False)]


def test_distances_shrink_for_short_texts(spark):
    rng = random.Random(9)
    rows = [(i, _text(rng, "abcdefgh", 100), "en", "web", 1, "x") for i in range(100)]
    rows += [(500, _text(rng, "abc#", 25), "en", "web", 1, "x"), (501, _text(rng, "abc#", 2000), "en", "web", 1, "x")]
    report = {r.doc_id: r.distance for r in quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert np.median([report[i] for i in range(100)]) < report[500] < report[501]

"""Metrics on small known cases, against brute force, and binned against exact AUC."""

from __future__ import annotations

import random

import pytest

from tarmac.operators import evaluation as E
from tarmac.plans import batch

TEN = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.55), (0, 0.55), (0, 0.4), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.05)]


def frame(spark, pairs, group="g"):
    return spark.createDataFrame([(group, l, s) for l, s in pairs], "grp string, Is_Delayed int, score double")


def brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_known_case(spark):
    df = frame(spark, TEN)
    auc = E.roc_auc_exact(df, ["grp"]).collect()[0]
    assert (auc["positives"], auc["negatives"]) == (4, 6)
    assert auc["auc"] == pytest.approx(18.5 / 24)
    at = E.apply_threshold(df, 0.55, ["grp"]).collect()[0]
    assert (at["tp"], at["fp"], at["fn"], at["tn"]) == (3, 2, 1, 4) and at["accuracy"] == pytest.approx(0.7)
    best = E.best_threshold(E.threshold_sweep(df, ["grp"]), ["grp"]).collect()[0]
    assert best["threshold"] == pytest.approx(0.45)


def test_ungrouped_metrics(spark):
    df = frame(spark, TEN).drop("grp")
    assert E.roc_auc_exact(df, []).collect()[0]["auc"] == pytest.approx(18.5 / 24)
    assert E.roc_curve(df, []).count() == 1 + len({s for _, s in TEN})


def test_grid_is_exact_hundredths():
    grid = E.threshold_grid(hi=0.95)
    assert len(grid) == 18 and grid[9] == 0.55 and grid[-1] == 0.95
    assert len(E.threshold_grid(hi=0.90)) == 17


def test_prefix_sums_across_many_ranges(spark):
    rng = random.Random(7)
    groups = {"big": 3000, "small": 40, "one_class": 25}
    rows = []
    for g, n in groups.items():
        for _ in range(n):
            label = 1 if (g != "one_class" and rng.random() < 0.3) else 0
            rows.append((g, label, round(rng.gauss(label * 0.4, 1.0), 2)))
    df = spark.createDataFrame(rows, "grp string, Is_Delayed int, score double")
    counts = E.score_counts(df, ["grp"])
    cum = {(r["grp"], r["score"]): (r["cum_pos"], r["cum_neg"])
           for r in E.cumulative_by_score(counts, ["grp"], partitions=13).collect()}
    for (g, s), (cp, cn) in list(cum.items())[:400]:
        exp_p = sum(1 for gg, l, ss in rows if gg == g and l == 1 and ss >= s)
        exp_n = sum(1 for gg, l, ss in rows if gg == g and l == 0 and ss >= s)
        assert (cp, cn) == (exp_p, exp_n)
    got = {r["grp"]: r["auc"] for r in E.roc_auc_exact(df, ["grp"]).collect()}
    for g in groups:
        exp = brute_auc([(l, s) for gg, l, s in rows if gg == g])
        assert (got[g] is None and exp is None) or got[g] == pytest.approx(exp)


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r["MODEL"], r["SPLIT"]): r["auc"] for r in batch.roc_auc_exact(spark, sf001).collect()}
    binned = {(r["MODEL"], r["SPLIT"]): r["auc"] for r in batch.auc_binned(spark, sf001).collect()}
    assert set(exact) == set(binned)
    for k, v in exact.items():
        assert v is None and binned[k] is None or abs(binned[k] - v) <= 0.005


def test_binned_auc_on_continuous_scores(spark):
    rng = random.Random(3)
    pairs = [(l, rng.gauss(l * 0.5, 1.0)) for l in (rng.randint(0, 1) for _ in range(5000))]
    df = frame(spark, pairs)
    b = E.auc_binned(df, ["grp"]).collect()[0]["auc"]
    assert abs(b - brute_auc(pairs)) <= 0.005


def test_curves_monotone(spark, sf001):
    roc = batch.roc_curve(spark, sf001).filter("threshold is not null").orderBy("MODEL", "SPLIT", "threshold")
    prev = {}
    for r in roc.collect()[::-1]:
        k = (r["MODEL"], r["SPLIT"])
        if k in prev:
            assert r["fpr"] >= prev[k][0] and r["tpr"] >= prev[k][1]
        prev[k] = (r["fpr"], r["tpr"])
    assert all(v == (1.0, 1.0) for v in prev.values())

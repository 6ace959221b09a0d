"""The experiment runner on a small configuration: laws that every experiment must satisfy."""

from __future__ import annotations

from tarmac.operators import features
from tarmac.plans import modeling
from tarmac.sources import tables


def test_cross_validated_experiment_laws(spark, sf001):
    spec = modeling.Spec(rebalance={"cap": 2000, "ratio": 2.0}, encode="index", nums=features.NUMS_B,
                         model="gbt", model_args={"iters": 3, "depth": 3}, grid={"maxIter": [3]}, folds=2,
                         sweep_hi=0.95, final_threshold=0.55)
    result = modeling.run_experiment(tables.read_flights(spark, sf001), spec)
    m = result.metrics.first()
    assert 0 <= m["auc_exact"] <= 1 and 0 <= m["cv_auc"] <= 1
    assert abs(m["auc_binned"] - m["auc_exact"]) <= 0.01
    assert m["scored_rows"] <= m["test_rows"]
    assert m["tp"] + m["fp"] + m["fn"] + m["tn"] == m["scored_rows"]
    assert m["best_accuracy"] >= m["accuracy_at_threshold"]
    assert {r["actual"] * 2 + r["predicted"] for r in result.report("confusion_matrix").collect()} == {0, 1, 2, 3}
    assert result.report("threshold_sweep").count() == 18
    assert result.report("roc_curve").filter("threshold is null").count() == 1


def test_comparison_experiment_laws(spark, sf001):
    spec = modeling.Spec(profile="basic", compare={
        "GBT": ("gbt", {"iters": 3, "depth": 3}),
        "LinearSVC": ("linear_svc", {"iters": 3}),
    })
    rows = modeling.run_experiment(tables.read_flights(spark, sf001), spec).metrics.collect()
    assert [r["Model"] for r in rows] == ["GBT", "LinearSVC"]
    assert all(0 <= r["AUC"] <= 1 and 0 <= r["Accuracy"] <= 1 and r["Seconds"] > 0 for r in rows)

"""Scrambled inputs: values are only dealt anew, and only inputs that matter cost AUC."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.ml.classification import DecisionTreeClassifier

from tarmac.operators import features, importance, models

SCHEMA = "FLIGHT_ID long, Is_Delayed int, a double, b double, c double"


def _rows(n: int = 600):
    rng = random.Random(4)
    return [(i, int(rng.random() < 0.2 + 0.6 * (i % 2)), float(i % 2), rng.random(), 1.0) for i in range(n)]


def test_values_are_dealt_anew(spark, monkeypatch):
    monkeypatch.setattr(importance, "NUMBERED_TOGETHER", 100)
    rows = _rows() + [(7, 1, 2.0, 0.5, 1.0)] * 50
    df = spark.createDataFrame(rows, SCHEMA)
    dealt = importance.dealt_anew(df, ["a", "b"]).collect()
    assert Counter(tuple(r)[:5] for r in dealt) == Counter(rows)
    assert Counter((r["_new_a"], r["_new_b"]) for r in dealt) == Counter((r[2], r[3]) for r in rows)
    assert sum(r["b"] == r["_new_b"] for r in dealt) < 30
    again = importance.dealt_anew(df.repartition(5, "b"), ["a", "b"]).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, dealt))
    assert importance.dealt_anew(df.limit(0), ["a"]).count() == 0


def test_only_inputs_that_matter_cost_auc(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    tree = DecisionTreeClassifier(labelCol="Is_Delayed", featuresCol="features", maxDepth=1)
    model = models.fit([features.assemble(["a", "b", "c"])], tree, df)
    found = {r["feature"]: r for r in importance.scrambled_auc(model, df, ["a", "b", "c"]).collect()}
    assert {r["scored_rows"] for r in found.values()} == {600}
    assert found["a"]["auc_loss"] > 0.2 and found["b"]["auc_loss"] == 0 == found["c"]["auc_loss"]
    one_class = importance.scrambled_auc(model, df.where("Is_Delayed = 1"), ["a", "b", "c"]).first()
    assert one_class["scored_rows"] > 0 and one_class["base_auc"] is None and one_class["auc_loss"] is None
    empty = importance.scrambled_auc(model, df.limit(0), ["a", "b", "c"]).first()
    assert tuple(empty) == ("a", 0, None, None, None)

"""Boosted trees and factorization machines against MLlib's, and on features too wide for dense rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tarmac.operators import boosted_trees, equal_rows, features, models


def _rows(spark, rows: int, slots: int):
    """Made-up rows: two ones among ``slots``, and a number behind them."""
    draw = np.random.default_rng(3)
    data = []
    for i in range(rows):
        a, b, x = int(draw.integers(0, 6)), int(draw.integers(6, 12)), float(draw.integers(0, 20))
        late = int(draw.random() < 0.15 + 0.1 * a * (b > 8) + 0.01 * x)
        data.append((i, late, Vectors.sparse(slots, {a: 1.0, b: 1.0, slots - 1: x / 20})))
    return spark.createDataFrame(data, ["FLIGHT_ID", "Is_Delayed", "features"])


def _probabilities(model, df):
    return np.array([r[1] for r in model.transform(df).select("FLIGHT_ID", vector_to_array("probability")[1]).orderBy("FLIGHT_ID").collect()])


def test_trees_give_the_probabilities_of_mllib(spark):
    df = _rows(spark, 600, 13).cache()
    theirs = GBTClassifier(labelCol=models.LABEL, maxIter=4, maxDepth=3, stepSize=0.1)
    assert np.allclose(_probabilities(models.gbt(4, 3).fit(df), df), _probabilities(theirs.fit(df), df), atol=1e-5)


def test_machine_gives_the_probabilities_of_mllib(spark):
    df = _rows(spark, 600, 13).withColumn("features", array_to_vector(vector_to_array("features"))).cache()
    theirs = FMClassifier(labelCol=models.LABEL, maxIter=8, factorSize=4, stepSize=0.1, seed=models.SEED)
    ours = models.factorization_machine(0.1, 4, 8)
    assert np.allclose(_probabilities(ours.fit(df), df), _probabilities(theirs.fit(df), df), atol=1e-5)


def test_cost_follows_the_entries_and_not_the_slots(spark):
    df = _rows(spark, 4000, 1 << 20).cache()  # dense bins of these rows would take 16 GB
    found = _probabilities(models.gbt(2, 2).fit(df), df)
    assert len(found) == 4000 and found.std() > 0.01


def test_rows_that_exceed_the_memory_wait_on_disk(spark, monkeypatch):
    levels, deal, grow = [], boosted_trees.equal_rows, boosted_trees.grow_tree

    def dealt(*args):
        rows = deal(*args)
        levels.append(rows.getStorageLevel())
        return rows

    def grown(rows, *args):
        levels.append(rows.getStorageLevel())
        return grow(rows, *args)

    monkeypatch.setattr(boosted_trees, "equal_rows", dealt)
    monkeypatch.setattr(boosted_trees, "grow_tree", grown)
    models.gbt(3, 2).fit(_rows(spark, 600, 13))
    first, _, *others = levels  # the first tree's rows are the dealt ones, with nothing to keep yet
    assert len(others) == 2 and all(level.useDisk for level in (first, *others))


def _serialized(df) -> int:
    """Bytes of the plan that aggregating and sorting tasks carry with them."""
    out = df.sparkSession._jvm.java.io.ByteArrayOutputStream()
    df.sparkSession._jvm.java.io.ObjectOutputStream(out).writeObject(df._jdf.queryExecution().sparkPlan())
    return out.size()


def test_grouping_tasks_do_not_carry_the_categories(spark, monkeypatch):
    df = spark.range(3000).select("id", (F.col("id") % 2).alias("Is_Delayed"), F.lpad(F.col("id").cast("string"), 200, "x").alias("ORIGIN"))
    coded = Pipeline(stages=features.feature_pipeline(["ORIGIN"], ["id"])).fit(df).transform(df)
    sizes, cached = [], equal_rows.materialized

    def watched(table):
        sizes.append(_serialized(table))
        return cached(table)

    monkeypatch.setattr(equal_rows, "materialized", watched)
    bins = boosted_trees.find_bins(coded, "features", 32)
    rows = equal_rows.equal_rows(coded, "features", "Is_Delayed", np.int32, bins.cells)
    assert sum(r.counts.sum() for r in rows.collect()) == 3000
    assert max(sizes) > 600_000 and sizes[-1] < 100_000


def test_sums_of_a_node_name_only_the_cells_that_occur():
    draw = np.random.default_rng(4)
    dense = np.zeros((2, 1000))
    parts = []
    for size in (3, 40, 90, 600, 5):
        cells = np.sort(draw.choice(1000, size, replace=False))
        sums = draw.integers(1, 9, (2, size)).astype(float)
        dense[:, cells] += sums
        parts.append((cells, sums))
    few = boosted_trees.add_sums(*parts[:2], 1000)
    assert len(few[0]) == few[1].shape[1] <= 43
    for order in (parts, parts[::-1]):
        total = order[0]
        for part in order[1:]:
            total = boosted_trees.add_sums(total, part, 1000)
        assert (boosted_trees.all_cells(total, 1000) == dense).all()

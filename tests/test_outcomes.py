"""Calibration, the history of outcomes and the backtest, against plain computations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
from conftest import rows_of
from pyspark.sql import functions as F

from tarmac.operators import cleaning, models, records
from tarmac.operators.calibration import calibrate_scores
from tarmac.operators.outcomes import outcome_history
from tarmac.plans.backtest import walk_forward
from tarmac.sources import tables


def _isotonic(scores, labels):
    """Pool-adjacent-violators over sorted distinct scores."""
    x, where, counts = np.unique(scores, return_inverse=True, return_counts=True)
    blocks = []
    for mean, n in zip(np.bincount(where, labels) / counts, counts):
        width = 1
        while blocks and blocks[-1][0] >= mean:
            m, k, w = blocks.pop()
            mean, n, width = (mean * n + m * k) / (n + k), n + k, width + w
        blocks.append((mean, n, width))
    return x, np.concatenate([[m] * w for m, _, w in blocks])


def test_calibration_matches_plain_isotonic_regression(spark):
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        model, score = rng.choice(["a", "b"]), rng.choice([round(rng.random(), 2), rng.random(), 0.5])
        rows.append((i, model, rng.choice(["train", "test"]), int(rng.random() < score**2), [1 - score, score], None))
    rows += [(9000, "a", "test", 1, None, None), (9001, "only tests", "test", 0, [0.1, 0.9], None),
             (9002, "a", "train", 1, [0.5, float("nan")], None), (9003, "a", "test", 1, None, [-7.0, 7.0]), rows[0]]
    table = spark.createDataFrame(rows, "SCORE_ID long, MODEL string, SPLIT string, Is_Delayed int, "
                                        "probability array<double>, rawPrediction array<double>")
    for ranges in (None, 5):
        found = {r.SCORE_ID: r for r in calibrate_scores(table, ranges).collect()}
        assert 9000 not in found and 9001 not in found
        for model in "ab":
            train = [r for r in rows[:4000] if r[1] == model and r[2] == "train"]
            tests = [r for r in rows[:4000] if r[1] == model and r[2] == "test"]
            line = _isotonic(np.array([r[4][1] for r in train]), np.array([r[3] for r in train]))
            np.testing.assert_allclose([found[r[0]].calibrated for r in tests], np.interp([r[4][1] for r in tests], *line))
    assert len(found) == sum(r[2] == "test" for r in rows[:4000]) + 1


def test_history_gives_back_every_past_state(spark):
    """Made-up deliveries and corrections; the history must agree with merging only what was known at each time."""
    rng, start = random.Random(2), datetime(2023, 1, 1)
    def time():
        return start + timedelta(days=rng.randrange(12))
    def value(*options):
        return rng.choice(options)
    flights = {(i % 40, time()): value(1.0, 2.0, None, float("nan")) for i in range(90)}
    flights = [(f, at, delay, 0.0, 0.0) for (f, at), delay in flights.items()]
    corrections = [(i, rng.randrange(45), time(), value(None, 1.0, 5.0), value(None, None, 1.0), None) for i in range(120)]
    flights_df = spark.createDataFrame(
        flights + flights[:9], "FLIGHT_ID long, LOADED_AT timestamp, ARR_DELAY double, CANCELLED double, DIVERTED double")
    corrections_df = spark.createDataFrame(
        corrections + corrections[:9], "CORRECTION_ID long, FLIGHT_ID long, REVISED_AT timestamp, ARR_DELAY double, "
                                       "CANCELLED double, DIVERTED double")
    history = outcome_history(flights_df, corrections_df).cache()
    for day in (0, 3, 7, 11):
        at = F.lit(start + timedelta(days=day, hours=1))
        known = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        merged = records.apply_corrections(records.latest_flight_records(flights_df.where(F.col("LOADED_AT") <= at)),
                                           corrections_df.where(F.col("REVISED_AT") <= at))
        columns = ["FLIGHT_ID", "ARR_DELAY", "CANCELLED", "DIVERTED"]
        assert rows_of(known.select(columns).collect()) == rows_of(merged.select(columns).collect())
    periods = [(r.FLIGHT_ID, r.valid_from, r.valid_to, repr(r[3:])) for r in history.orderBy("FLIGHT_ID", "valid_from").collect()]
    for a, b in zip(periods, periods[1:]):
        assert a[2] == b[1] and a[3] != b[3] if a[0] == b[0] else a[2] is None


def test_backtest_saves_scores_and_the_latest_model(spark, sf0001, tmp_path):
    clean = cleaning.clean_strict(tables.read_flights(spark, sf0001))
    result = walk_forward(clean, str(tmp_path / "backtest"), iters=2, depth=3)
    years = {r.test_year: r for r in result.years.collect()}
    assert sorted(years) == [2020, 2021, 2022, 2023]
    for year, row in years.items():
        assert row.train_rows == clean.where(F.year("FL_DATE") < year).count()
    again = models.score(result.latest_model(), clean.where(F.year("FL_DATE") == 2023))
    stored = spark.read.parquet(result.scores).where("test_year = 2023").drop("test_year")
    assert rows_of(again.collect()) == rows_of(stored.collect())
    assert stored.count() == years[2023].scored_rows


def test_a_year_after_one_class_only_is_not_scored(spark, sf0001, tmp_path):
    clean = cleaning.clean_strict(tables.read_flights(spark, sf0001)).where("year(FL_DATE) > 2021 or Is_Delayed = 0")
    rows = walk_forward(clean.where("year(FL_DATE) between 2020 and 2021"), str(tmp_path / "b"), iters=1, depth=1).years.collect()
    assert [(r.test_year, r.scored_rows, r.auc, r.accuracy) for r in rows] == [(2021, 0, None, None)]


def test_forest_does_not_depend_on_the_layout(spark, sf0001):
    from tarmac.operators import features
    clean = cleaning.clean_strict(tables.read_flights(spark, sf0001))
    forests = [models.fit(features.feature_pipeline(), models.random_forest(3, 3), clean.repartition(n)).stages[-1].toDebugString
               for n in (1, 5)]
    assert forests[0].split("\n", 1)[1] == forests[1].split("\n", 1)[1]

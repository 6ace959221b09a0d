"""Gaps between models against a plain computation, and the published forecast."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from tarmac.operators.monitoring import auc_gaps
from tarmac.plans.forecast import publish_forecast, scheduled_in
from tarmac.sources import tables
from tarmac.sources.published import read_published


def _plain_gap(labels, a, b):
    labels = np.array(labels)
    wins = []
    for scores in (np.array(a), np.array(b)):
        ahead = (np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]) + 1) / 2
        wins.append((ahead.mean(axis=1), ahead.mean(axis=0)))
    (pos_a, neg_a), (pos_b, neg_b) = wins
    error = np.sqrt((pos_a - pos_b).var(ddof=1) / len(pos_a) + (neg_a - neg_b).var(ddof=1) / len(neg_a))
    gap = pos_a.mean() - pos_b.mean()
    return pos_a.mean(), pos_b.mean(), gap, gap - 1.96 * error, gap + 1.96 * error


def test_gaps_match_a_plain_computation(spark):
    rng, start = random.Random(8), datetime(2023, 1, 1)
    rows, flights = [], {i: rng.randint(0, 1) for i in range(150)}
    for model, skill in (("a", 0.5), ("b", 0.2), ("c", 0.0)):
        for flight, label in flights.items():
            for again in range(rng.choice([0, 1, 1, 1, 2])):
                p = round(min(max(rng.random() * (1 - skill) + skill * label, 0), 1), 1)
                rows.append((len(rows), flight, model, "test", label, [1 - p, p], None, start + timedelta(days=again)))
    table = spark.createDataFrame(rows + rows[:9], "SCORE_ID long, FLIGHT_ID long, MODEL string, SPLIT string, Is_Delayed int, "
                                                   "probability array<double>, rawPrediction array<double>, SCORED_AT timestamp")
    last = {(r[2], r[1]): r[5][1] for r in rows}  # later scores replace earlier ones
    found = {(r.model_a, r.model_b): r for r in auc_gaps(table).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    for (a, b), row in found.items():
        shared = [f for f in flights if (a, f) in last and (b, f) in last]
        labels = [flights[f] for f in shared]
        assert (row.positives, row.negatives) == (sum(labels), len(labels) - sum(labels))
        expected = _plain_gap(labels, [last[a, f] for f in shared], [last[b, f] for f in shared])
        np.testing.assert_allclose(tuple(row)[5:], expected, atol=1e-12)


@pytest.fixture(scope="module")
def flights(spark, sf0001):
    return tables.read_flights(spark, sf0001).where("FL_DATE < '2020-07-01' or FL_DATE is null").cache()


def test_forecast_knows_nothing_from_later(spark, flights, tmp_path):
    """What was delivered after the cutoff may change the list of flights, but neither model nor scores."""
    late = F.col("LOADED_AT") >= F.lit("2020-05-01").cast("timestamp")
    changed = flights.withColumns({
        "ARR_DELAY": F.when(late, 500.0).otherwise(F.col("ARR_DELAY")), "CANCELLED": F.when(late, 1.0).otherwise(F.col("CANCELLED"))})
    forecasts = [read_published(spark, publish_forecast(spark, df, str(tmp_path / name), date(2020, 5, 17), iters=2, depth=3), "forecast")
                 for name, df in (("as-is", flights), ("changed", changed))]
    assert rows_of(forecasts[0].collect()) == rows_of(forecasts[1].collect())
    assert forecasts[0].count() == scheduled_in(flights, date(2020, 5, 1)).count() > 0
    assert forecasts[0].where("score between 0 and 1").count() > 0


def test_a_rerun_replaces_only_its_month(spark, flights, tmp_path):
    folder = str(tmp_path / "forecasts")
    may = publish_forecast(spark, flights, folder, date(2020, 5, 1), iters=1, depth=1)
    before = rows_of(read_published(spark, may, "forecast").collect())
    june = publish_forecast(spark, flights, folder, iters=1, depth=1)
    assert publish_forecast(spark, flights, folder, date(2020, 6, 9), iters=1, depth=1) == june
    assert june.endswith("month=2020-06") and rows_of(read_published(spark, may, "forecast").collect()) == before
    forecast = read_published(spark, june, "forecast")
    assert forecast.count() == forecast.select("FLIGHT_ID").distinct().count() > 0


def test_without_past_flights_nothing_is_scored(spark, flights, tmp_path):
    first = publish_forecast(spark, flights, str(tmp_path / "first"), date(2019, 1, 1))
    assert read_published(spark, first, "forecast").where("score is not null").isEmpty()
    assert publish_forecast(spark, flights.limit(0), str(tmp_path / "none")) is None

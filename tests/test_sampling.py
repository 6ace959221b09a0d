"""Sampling, splitting and rebalancing: tolerances, reproducibility, disjointness, errors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.operators import sampling as S
from tarmac.plans import batch


def within(count, n, p):
    return abs(count - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


@pytest.fixture(scope="module")
def strict(spark, sf001):
    return batch.clean_flights_strict(spark, sf001).cache()


def test_sample_size_and_airlines(strict):
    n = strict.count()
    got = S.sample(strict, 0.1, 42)
    assert within(got.count(), n, 0.1)
    per_in = {r[0]: r[1] for r in strict.groupBy("AIRLINE").count().collect()}
    for airline, c in got.groupBy("AIRLINE").count().collect():
        assert within(c, per_in[airline], 0.1)


def test_sample_independent_of_partitioning(strict):
    a = sorted(S.sample(strict, 0.3, 7).collect())
    b = sorted(S.sample(strict.repartition(13), 0.3, 7).collect())
    c = sorted(S.sample(strict, 0.3, 8).collect())
    assert a == b and a != c


def test_sample_edges(strict):
    assert S.sample(strict, 1.0).count() == strict.count()
    assert S.sample(strict, 0.0).count() == 0
    with pytest.raises(ValueError):
        S.sample(strict, 1.5)


def test_sample_keeps_flights_together(strict):
    kept = S.sample(strict, 0.5, 1).groupBy("FLIGHT_ID").count()
    total = strict.groupBy("FLIGHT_ID").count()
    assert kept.join(total, ["FLIGHT_ID", "count"], "left_anti").count() == 0


def test_split_disjoint_and_sized(strict):
    split = S.train_test_split(strict)
    assert split.count() == strict.count()
    both = split.groupBy("FLIGHT_ID").agg(F.countDistinct("split").alias("k")).filter("k > 1")
    assert both.count() == 0
    flights = strict.select("FLIGHT_ID").distinct().count()
    train_flights = split.filter("split = 'train'").select("FLIGHT_ID").distinct().count()
    assert within(train_flights, flights, 0.8)
    again = sorted(S.train_test_split(strict.repartition(5)).collect())
    assert again == sorted(split.collect())


def test_downsample_balanced(strict):
    d, n = S.class_counts(strict)
    out = S.downsample(strict)
    got_d = out.filter("Is_Delayed = 1").count()
    got_n = out.filter("Is_Delayed = 0").count()
    assert got_d == d and within(got_n, n, min(1.0, d / n))
    assert sorted(out.collect()) == sorted(S.downsample(strict.repartition(3)).collect())


def test_downsample_integer_ratio(strict):
    d, n = S.class_counts(strict)
    q = 1 / (n // d) if n // d >= 1 else 1.0
    out = S.downsample(strict, integer_ratio=True)
    assert out.filter("Is_Delayed = 1").count() == d
    assert within(out.filter("Is_Delayed = 0").count(), n, q)


def test_downsample_capped_small_cap(strict):
    d, n = S.class_counts(strict)
    cap = 500
    out = S.downsample(strict, cap=cap, ratio=2.0)
    assert within(out.filter("Is_Delayed = 1").count(), d, min(1.0, cap / d))
    assert within(out.filter("Is_Delayed = 0").count(), n, min(1.0, 2 * cap / n))


def test_repeated_rows_drawn_independently(spark):
    rows = [(1, 0)] * 400 + [(2, 1)] * 50
    df = spark.createDataFrame(rows, "FLIGHT_ID bigint, Is_Delayed int")
    out = S.downsample(df)
    kept = out.filter("Is_Delayed = 0").count()
    assert 0 < kept < 400 and within(kept, 400, 50 / 400)


def test_empty_class_fails(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "FLIGHT_ID bigint, Is_Delayed int")
    with pytest.raises(ValueError):
        S.downsample(df)
    with pytest.raises(ValueError):
        S.downsample(df, integer_ratio=True)


def test_balanced_split_laws(strict):
    out = S.balanced_split(strict)
    split = S.train_test_split(strict)
    test_rows = sorted(out.filter("split = 'test'").collect())
    assert test_rows == sorted(split.filter("split = 'test'").collect())
    train = out.filter("split = 'train'").drop("split")
    src = split.filter("split = 'train'").drop("split")
    assert train.join(src.select("FLIGHT_ID").distinct(), "FLIGHT_ID", "left_anti").count() == 0
    test_ids = out.filter("split = 'test'").select("FLIGHT_ID")
    assert train.join(test_ids, "FLIGHT_ID", "left_semi").count() == 0


def test_heavily_repeated_row_is_chunked(spark, monkeypatch):
    monkeypatch.setattr(S, "COPY_CHUNK", 7)
    rows = [(1, 0)] * 100 + [(2, 1)] * 30 + [(3, 0)] * 3
    df = spark.createDataFrame(rows, "FLIGHT_ID bigint, Is_Delayed int")
    drawn = S.row_draw(df, "balance", 42, "FLIGHT_ID")
    assert drawn.count() == len(rows)
    assert drawn.select("_u").distinct().count() == len(rows)
    out = S.downsample(df)
    kept = out.filter("Is_Delayed = 0").count()
    assert within(kept, 103, 30 / 103)

"""Feature stages against their definitions, and laws that every fitted model must satisfy."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline

from tarmac.operators import evaluation, features, models, sampling
from tarmac.plans import batch, modeling


def test_small_category_case(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "c"), (4, "c"), (5, None)], "FLIGHT_ID bigint, X string")
    table = {r["category"]: r["idx"] for r in features.category_index_table(df, ["X"]).collect()}
    assert table == {"c": 0.0, "a": 1.0, "b": 2.0}
    layout = {r["category"]: (r["size"], r["hot"]) for r in
              features.one_hot_layout(features.category_index_table(df, ["X"])).collect()}
    assert layout == {"c": (2, 0), "a": (2, 1), "b": (2, None)}
    enc = {r["FLIGHT_ID"]: (r["X_idx"], r["X_hot"]) for r in features.encode_categories(df, ["X"]).collect()}
    assert enc == {1: (2.0, None), 2: (1.0, 1), 3: (0.0, 0), 4: (0.0, 0)}


def test_single_category_fails(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a")], "FLIGHT_ID bigint, X string")
    with pytest.raises(Exception):
        features.one_hot_layout(features.category_index_table(df, ["X"])).collect()


def test_empty_string_is_a_category(spark):
    df = spark.createDataFrame([(1, ""), (2, "a"), (3, "a")], "FLIGHT_ID bigint, X string")
    enc = {r["FLIGHT_ID"]: r["X_idx"] for r in features.encode_categories(df, ["X"]).collect()}
    assert enc == {1: 1.0, 2: 0.0, 3: 0.0}


def test_scaling_case(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "FLIGHT_ID bigint, a double, b double")
    stages = [features.assemble(["a", "b"], "raw_features"), features.scale_min_max("raw_features", "s")]
    model = Pipeline(stages=stages).fit(df)
    new = spark.createDataFrame([(3, 5.0, 9.0)], "FLIGHT_ID bigint, a double, b double")
    from pyspark.ml.functions import vector_to_array

    got = model.transform(new).select(vector_to_array("s").alias("v")).first()["v"]
    assert got == [2.0, 0.5]


def test_time_bins_edges(spark):
    df = spark.createDataFrame([(i, h) for i, h in enumerate([0, 5, 6, 11, 12, 17, 18, 23, 24])],
                               "FLIGHT_ID bigint, DepHour int")
    got = [r["TimeBin"] for r in features.time_bin_table(df).orderBy("FLIGHT_ID").collect()]
    assert got == [0, 0, 1, 1, 2, 2, 3, 3, 3]
    bad = spark.createDataFrame([(1, 25)], "FLIGHT_ID bigint, DepHour int")
    with pytest.raises(Exception):
        features.time_bin_table(bad).collect()


def test_assembled_width_constant(spark, sf001):
    table = modeling.assemble_feature_table(spark, sf001)
    layout = modeling.one_hot_encode(spark, sf001)
    width = sum(r["size"] for r in layout.select("column_name", "size").distinct().collect()) + 3
    widths = {r[0] for r in table.selectExpr("size(features)").distinct().collect()}
    assert widths == {width}
    assert table.count() == batch.clean_flights_strict(spark, sf001).count()


@pytest.fixture(scope="module")
def split001(spark, sf001):
    clean = batch.clean_flights_strict(spark, sf001)
    train, test = sampling.train_and_test(clean)
    return train.cache(), test.cache()


def test_gbt_indexed_laws(spark, split001):
    train, test = split001
    stages, bins = modeling.indexed_stages(train)
    assert bins >= 400
    scored = models.train_and_score(train, test, stages, models.gbt(20, 5, max_bins=bins)).cache()
    assert scored.join(train.select("FLIGHT_ID"), "FLIGHT_ID", "left_semi").count() == 0
    assert scored.filter("score < 0 or score > 1").count() == 0
    assert scored.filter("(score > 0.5) != (prediction = 1.0)").count() == 0
    n = scored.count()
    auc = evaluation.roc_auc_exact(scored, []).first()["auc"]
    assert n <= test.count()
    if n >= 10_000:
        assert auc > 0.55
    assert auc > 0.5
    again = models.train_and_score(train, test, stages, models.gbt(20, 5, max_bins=bins))
    assert sorted(again.collect()) == sorted(scored.collect())


def test_scoring_counts_dropped_flights(spark, sf0001):
    scored, dropped = modeling.score_clean_flights(spark, sf0001)
    assert dropped > 0
    assert scored.count() + dropped == batch.clean_flights_strict(spark, sf0001).count()


def test_no_training_partition_grows_with_the_rows():
    assert [models.training_partitions(n) for n in (0, 4_999, 80_000, 320_000, 3_200_000)] == [1, 1, 16, 64, 64]
    assert all(n / models.training_partitions(n) < 51_000 for n in (10**7, 6 * 10**7, 10**9))


def test_linear_svc_margin(spark, split001):
    train, test = split001
    scored = models.train_and_score(train, test, features.feature_pipeline(), models.linear_svc(10))
    assert scored.filter("(score > 0) != (prediction = 1.0)").count() == 0
    assert evaluation.roc_auc_exact(scored, []).first()["auc"] > 0.5


def test_holdout_parts_are_both_used(spark, split001):
    train, _ = split001
    from tarmac.operators import sampling as S

    side = S.split_column((0.8, 0.2), ("fit", "validate"), 42, purpose="holdout")
    counts = {r[0]: r[1] for r in train.groupBy(side.alias("s")).count().collect()}
    n = train.count()
    assert set(counts) == {"fit", "validate"} and abs(counts["validate"] - 0.2 * n) < 0.05 * n

"""The delay model as it would be used: trained on all past years, tried on the next one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, evaluation, models
from tarmac.plans.modeling import indexed_stages
from tarmac.sources.io import materialized
from tarmac.sources.tables import read_flights
from tarmac.sources.workspace import run_folder

SCHEMA = ("test_year int, train_rows bigint, test_rows bigint, scored_rows bigint, test_delay_rate double, "
          "auc double, accuracy double")


@dataclass
class Backtest:
    """A row per test year, and where each year's scores and the latest model are stored."""

    years: DataFrame
    scores: str
    model: str | None

    def latest_model(self) -> PipelineModel | None:
        return PipelineModel.load(self.model) if self.model else None


def walk_forward(clean: DataFrame, folder: str, iters: int = 20, depth: int = 5) -> Backtest:
    """Train on the years before, score the year, for every year but the first.

    Writes ``scores/test_year=...`` and the latest year's ``model`` to ``folder``. Flights with a
    category that training didn't know aren't scored, and none is if training knows one class only.
    """
    spark = clean.sparkSession
    by_year = clean.withColumn("_year", F.year("FL_DATE"))
    rows, saved_model = [], None
    with materialized(by_year) as flights:
        counts = {r["_year"]: r for r in flights.groupBy("_year").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("Is_Delayed").alias("delayed")).collect()}  # one row per year
        years = sorted(counts)
        for year in years[1:]:
            past = [counts[y] for y in years if y < year]
            train_rows, delayed = sum(r["rows"] for r in past), sum(r["delayed"] for r in past)
            result = [0, None, None]
            if 0 < delayed < train_rows:
                train = flights.where(F.col("_year") < year).drop("_year")
                stages, bins = indexed_stages(train)
                model = models.fit(stages, models.gbt(iters, depth, max_bins=bins), train)
                path = f"{folder}/scores/test_year={year}"
                models.score(model, flights.where(F.col("_year") == year)).write.parquet(path)
                scored = spark.read.parquet(path)
                if year == years[-1]:
                    saved_model = f"{folder}/model"
                    model.save(saved_model)
                correct = scored.agg(F.count(F.lit(1)), F.avg((F.col("prediction") == F.col("Is_Delayed")).cast("int"))).first()
                auc = evaluation.roc_auc_exact(scored, []).first()
                result = [correct[0], auc and auc["auc"], correct[1]]
            tested = counts[year]
            rows.append((year, train_rows, tested["rows"], result[0], tested["delayed"] / tested["rows"], *result[1:]))
    return Backtest(spark.createDataFrame(rows, SCHEMA), f"{folder}/scores", saved_model)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the delay model hold over time? One row per test year."""
    clean = cleaning.clean_strict(read_flights(spark, data_dir))
    return walk_forward(clean, run_folder(spark, "backtest")).years

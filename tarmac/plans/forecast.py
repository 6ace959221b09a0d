"""The monthly forecast: a delay probability for every scheduled flight, from what was known before the month."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, models, records
from tarmac.plans.modeling import indexed_stages
from tarmac.sources.io import materialized
from tarmac.sources.published import publish, read_published
from tarmac.sources.tables import read_flights
from tarmac.sources.workspace import store_folder

COLUMNS = ("FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "DepHour")


def known_before(flights: DataFrame, cutoff: date) -> DataFrame:
    """Labelled clean flights before ``cutoff``, as delivered by then."""
    moment = F.lit(f"{cutoff} 00:00:00+00:00").cast("timestamp")
    delivered = records.latest_flight_records(flights.where(F.col("LOADED_AT") < moment))
    return cleaning.clean_strict(delivered.where(F.col("FL_DATE") < F.lit(cutoff)))


def scheduled_in(flights: DataFrame, month: date) -> DataFrame:
    """Valid flights scheduled in a month, whether they flew or not: nobody knows that in advance."""
    planned = records.latest_flight_records(flights).where(F.trunc("FL_DATE", "month") == F.lit(month))
    unknown = {c: F.lit(0.0) for c in ("CANCELLED", "DIVERTED", "ARR_DELAY")}
    return cleaning.clean_strict(planned.withColumns(unknown))


def train_forecaster(known: DataFrame, iters: int = 20, depth: int = 5) -> PipelineModel | None:
    """The delay model on indexed categories, or None if the flights known lack a class."""
    if known.select("Is_Delayed").distinct().count() < 2:
        return None
    stages, bins = indexed_stages(known)
    return models.fit(stages, models.gbt(iters, depth, max_bins=bins), known)


def publish_forecast(spark: SparkSession, flights: DataFrame, folder: str, month: date | None = None, **model_args) -> str | None:
    """Forecast ``month`` (any day of it, by default the latest month) and publish it in a folder of its own, which is returned.

    A rerun replaces the forecast of that month and touches no other. The model is published with it.
    """
    month = month or flights.agg(F.max("FL_DATE")).first()[0]
    if month is None:
        return None
    month = month.replace(day=1)
    with materialized(known_before(flights, month)) as known:
        model = train_forecaster(known, **model_args)
    planned = scheduled_in(flights, month)
    scores = models.score(model, planned).select("FLIGHT_ID", "score") if model else \
        planned.select("FLIGHT_ID", F.lit(None).cast("double").alias("score")).limit(0)
    folder = f"{folder}/month={month:%Y-%m}"
    number = publish(spark, folder, {"forecast": planned.select(*COLUMNS).join(scores, "FLIGHT_ID", "left")})
    if model:
        model.save(f"{folder}/model-{number}")
    return folder


def publish_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the forecast of the latest month."""
    flights = read_flights(spark, data_dir)
    folder = publish_forecast(spark, flights, store_folder(spark, "forecast", data_dir))
    if folder is None:
        raise ValueError("there are no dated flights to forecast")
    return read_published(spark, folder, "forecast")

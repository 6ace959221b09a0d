"""Jobs that keep stored tables: the nightly delay mart and the history of flight outcomes.

Each run publishes its tables anew, in a folder that belongs to the data folder, and returns the main one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import delay_mart, outcomes
from tarmac.sources import tables
from tarmac.sources.published import publish, read_published
from tarmac.sources.workspace import store_folder


def refresh_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily delay facts with the quarantine beside them; returns the facts."""
    folder = store_folder(spark, "delay-mart", data_dir)
    delay_mart.refresh_delay_mart(spark, tables.read_flights(spark, data_dir),
                                  tables.read_table(spark, data_dir, "flight_corrections"), folder)
    return read_published(spark, folder, "facts")


def flight_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish what was known of each flight's outcome from when to when."""
    folder = store_folder(spark, "outcome-history", data_dir)
    history = outcomes.outcome_history(tables.read_flights(spark, data_dir),
                                       tables.read_table(spark, data_dir, "flight_corrections"))
    publish(spark, folder, {"history": history})
    return read_published(spark, folder, "history")

"""Daily delay facts per carrier and origin, and the records and corrections that don't enter them.

Every flight record is one of: not operated (cancelled or diverted, or a flag is missing),
clean (kept by the strict rules) or rejected. The facts count all three per day, so they add
up to the records. Rejected and undated records go into quarantine with the rules that they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import columns as C
from tarmac.operators import cleaning, records
from tarmac.sources.io import materialized
from tarmac.sources.published import publish

FACT_KEYS = ("FL_DATE", "AIRLINE_CODE", "ORIGIN")


def classify_records(flights: DataFrame) -> DataFrame:
    """Adds ``kind``: ``not_operated``, ``clean`` or ``rejected``."""
    kind = F.when(~F.coalesce(C.operated(), F.lit(False)), "not_operated") \
        .when(cleaning.keep_predicate("strict"), "clean").otherwise("rejected")
    return flights.withColumn("kind", kind)


def daily_facts(classified: DataFrame) -> DataFrame:
    """Counts per day, carrier and origin; undated records are in no row."""
    clean = F.col("kind") == "clean"
    counts = classified.where("FL_DATE is not null").groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("kind") == "not_operated").alias("not_operated"),
        F.count_if(F.col("kind") == "rejected").alias("rejected"),
        F.count_if(clean).alias("clean"),
        F.count_if(clean & (C.is_delayed() == 1)).alias("delayed"))
    return counts.withColumn("Delay_Rate", F.when(F.col("clean") > 0, F.col("delayed") / F.col("clean")))


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected and undated records, with ``broken_rules``."""
    broken = F.array_compact(F.array(*(F.when(check, F.lit(rule))
                                       for rule, check in cleaning.strict_rule_violations().items())))
    return classified.where((F.col("kind") == "rejected") | F.col("FL_DATE").isNull()) \
        .withColumn("broken_rules", broken)


def refresh_delay_mart(spark: SparkSession, flights: DataFrame, corrections: DataFrame, folder: str) -> int:
    """Merge deliveries and corrections and publish ``facts``, ``quarantine`` and ``orphan_corrections`` in ``folder``.

    The new tables replace the old ones together, when all are written.
    """
    latest = records.latest_flight_records(flights)
    with materialized(classify_records(records.corrected_records(latest, corrections))) as classified:
        return publish(spark, folder, {
            "facts": daily_facts(classified),
            "quarantine": quarantined(classified),
            "orphan_corrections": records.orphan_corrections(classified, corrections),
        })


# Reference SQL (DuckDB): facts from the latest records with all corrections applied.
DELAY_MART_SQL = f"""
WITH merged AS (
  SELECT l.* REPLACE (c.ARR_DELAY AS ARR_DELAY, c.CANCELLED AS CANCELLED, c.DIVERTED AS DIVERTED)
  FROM ({records.LATEST_FLIGHT_RECORDS_SQL}) l JOIN ({records.APPLY_FLIGHT_CORRECTIONS_SQL}) c USING (FLIGHT_ID)
), kept AS (
  SELECT FLIGHT_ID, Is_Delayed FROM ({cleaning.CLEAN_FLIGHTS_STRICT_SQL.replace("FROM flights", "FROM merged")}) s
)
SELECT FL_DATE, AIRLINE_CODE, ORIGIN, count(*) AS flights,
       count(*) FILTER (WHERE NOT coalesce(CANCELLED = 0 AND DIVERTED = 0, false)) AS not_operated,
       count(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0 AND k.FLIGHT_ID IS NULL) AS rejected,
       count(k.FLIGHT_ID) AS clean, CAST(coalesce(sum(Is_Delayed), 0) AS BIGINT) AS delayed,
       sum(Is_Delayed) / count(k.FLIGHT_ID) AS Delay_Rate
FROM merged LEFT JOIN kept k USING (FLIGHT_ID)
WHERE FL_DATE IS NOT NULL GROUP BY FL_DATE, AIRLINE_CODE, ORIGIN
"""

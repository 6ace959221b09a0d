"""The recent delay record of a flight's carrier, origin and route, as model inputs free of leakage.

Only days before the flight's own count. Flights are first counted per day, so the windows
run over days and not over flights, and a hub or a large carrier costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning, records
from tarmac.operators.joins import join_small
from tarmac.sources.workspace import checkpoint_root

#: What each pair of columns looks back on.
GROUPS = {"airline": ("AIRLINE",), "origin": ("ORIGIN",), "route": ("ORIGIN", "DEST")}


def record_before(daily: DataFrame, keys, name: str, days: int) -> DataFrame:
    """Per key and day: flights and delay rate of the ``days`` days before it."""
    per_day = daily.groupBy(*keys, "FL_DATE").agg(F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"))
    before = Window.partitionBy(*keys).orderBy(F.unix_date("FL_DATE")).rangeBetween(-days, -1)
    flights = F.coalesce(F.sum("flights").over(before), F.lit(0))
    return per_day.select(*keys, "FL_DATE", flights.alias(f"{name}_flights"),
                          F.try_divide(F.sum("delayed").over(before), flights).alias(f"{name}_delay_rate"))


def prior_delay_features(flights: DataFrame, days: int = 28) -> DataFrame:
    """One row per labelled clean flight, with counts and delay rates over the ``days`` days before it.

    Without earlier flights a count is 0 and a rate null. The labelled flights are checkpointed,
    because the counts and the result both read them.
    """
    if days < 1:
        raise ValueError(f"days must be 1 or more, got {days}")
    checkpoint_root(flights.sparkSession)
    labelled = cleaning.clean_strict(records.latest_flight_records(flights)) \
        .select("FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "Is_Delayed").checkpoint(eager=True)
    daily = labelled.groupBy("FL_DATE", "AIRLINE", "ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("flights"), F.sum("Is_Delayed").alias("delayed"))
    out = labelled
    for name, keys in GROUPS.items():
        out = join_small(out, record_before(daily, keys, name, days), [*keys, "FL_DATE"])
    return out.select("FLIGHT_ID", "FL_DATE", *(f"{name}_{what}" for name in GROUPS for what in ("flights", "delay_rate")))


def _before_sql(keys: str, name: str) -> str:
    return (f"SELECT {keys}, FL_DATE, coalesce(sum(n) OVER w, 0) AS {name}_flights, sum(late) OVER w / sum(n) OVER w AS {name}_delay_rate "
            f"FROM (SELECT {keys}, FL_DATE, count(*) AS n, sum(Is_Delayed) AS late FROM labelled GROUP BY ALL) d "
            f"WINDOW w AS (PARTITION BY {keys} ORDER BY FL_DATE RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)")


# Reference SQL (DuckDB): counts and delay rates over the 28 days before each flight.
PRIOR_DELAY_FEATURES_SQL = f"""
WITH latest AS ({records.LATEST_FLIGHT_RECORDS_SQL}),
labelled AS ({cleaning.CLEAN_FLIGHTS_STRICT_SQL.replace("FROM flights", "FROM latest")})
SELECT FLIGHT_ID, FL_DATE, CAST(airline_flights AS BIGINT) AS airline_flights, airline_delay_rate,
       CAST(origin_flights AS BIGINT) AS origin_flights, origin_delay_rate,
       CAST(route_flights AS BIGINT) AS route_flights, route_delay_rate
FROM labelled JOIN ({_before_sql("AIRLINE", "airline")}) a USING (AIRLINE, FL_DATE)
JOIN ({_before_sql("ORIGIN", "origin")}) o USING (ORIGIN, FL_DATE)
JOIN ({_before_sql("ORIGIN, DEST", "route")}) r USING (ORIGIN, DEST, FL_DATE)
"""

"""Operational reports: delay causes, cancellations, taxi-out, late deliveries, route delay quartiles,
departure-bank congestion and knock-on delay.

All are single hash aggregations, over the latest record of each flight or
over strict clean flights, keyed by carrier code, airport, hour or month, so a busy
carrier or hub airport is folded map-side before the shuffle. Percentiles
use Spark's bounded-memory approximate percentile, never a per-group list
of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import columns as C
from tarmac.operators.cleaning import CLEAN_FLIGHTS_STRICT_SQL, STRICT_IS_DELAYED_SQL, STRICT_WHERE_SQL
from tarmac.operators.records import LATEST_FLIGHT_RECORDS_SQL

# Delay-cause columns of the feed, in feed order, with the report's short names.
DELAY_CAUSES = (
    ("DELAY_DUE_CARRIER", "carrier"),
    ("DELAY_DUE_WEATHER", "weather"),
    ("DELAY_DUE_NAS", "nas"),
    ("DELAY_DUE_SECURITY", "security"),
    ("DELAY_DUE_LATE_AIRCRAFT", "late_aircraft"),
)

# Cancellation codes of the feed: carrier, weather, national air system, security.
CANCELLATION_CODES = ("A", "B", "C", "D")


def delay_cause_minutes(latest: DataFrame) -> DataFrame:
    """Per carrier code and flight month: flights 15+ minutes late and their delay minutes by cause."""
    # NaN sorts above every number, so it has to be excluded by name.
    late = latest.filter(C.operated() & (F.col("ARR_DELAY") >= 15) & ~F.isnan("ARR_DELAY"))
    aggs = [F.count(F.lit(1)).alias("late_flights")]
    for col, name in DELAY_CAUSES:
        aggs.append(F.sum(col).cast("double").alias(f"{name}_minutes"))
    out = late.groupBy("AIRLINE_CODE", C.year_of().alias("Year"), C.month_of().alias("Month")).agg(*aggs)
    total = sum((F.coalesce(F.col(f"{n}_minutes"), F.lit(0.0)) for _, n in DELAY_CAUSES), F.lit(0.0))
    return out.select(
        "*",
        *[F.when(total > 0, F.coalesce(F.col(f"{n}_minutes"), F.lit(0.0)) / total).alias(f"{n}_share")
          for _, n in DELAY_CAUSES],
    )


def cancellation_rate_by_code(latest: DataFrame) -> DataFrame:
    """Per carrier code and flight month: flights, cancellations, their rate and count per code."""
    known = latest.filter(F.col("CANCELLED").isNotNull())
    cancelled = F.col("CANCELLED") == 1
    return known.groupBy("AIRLINE_CODE", C.year_of().alias("Year"), C.month_of().alias("Month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(cancelled).alias("cancelled"),
        (F.count_if(cancelled) / F.count(F.lit(1))).alias("cancel_rate"),
        *[F.count_if(cancelled & (F.col("CANCELLATION_CODE") == c)).alias(f"code_{c}")
          for c in CANCELLATION_CODES],
    )


def taxi_out_by_origin_hour(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin and scheduled departure hour: mean and approximate 90th percentile of taxi-out minutes."""
    rows = latest.filter(C.operated() & F.col("TAXI_OUT").isNotNull() & ~F.isnan("TAXI_OUT")
                         & C.valid_hhmm("CRS_DEP_TIME"))
    return rows.groupBy("ORIGIN", C.dep_hour().alias("DepHour")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("TAXI_OUT").alias("mean_taxi_out"),
        F.percentile_approx("TAXI_OUT", 0.9, accuracy).cast("double").alias("p90_taxi_out"),
    )


def late_delivery_report(records: DataFrame, usual_days: int = 31) -> DataFrame:
    """Per carrier code and delivery month: flights first delivered then, those delivered more than
    ``usual_days`` after the end of the flight's month, and the longest such lag in days.

    ``records`` are all deliveries. A later revision of a flight doesn't make its delivery late.
    """
    latest = records.groupBy("FLIGHT_ID").agg(
        F.min_by(F.struct("AIRLINE_CODE", "FL_DATE", "LOADED_AT"), "LOADED_AT").alias("first")).select("first.*")
    lag = F.datediff(F.to_date("LOADED_AT"), F.last_day("FL_DATE"))
    rows = latest.filter(F.col("FL_DATE").isNotNull()).withColumn("_lag", lag)
    return rows.groupBy(
        "AIRLINE_CODE",
        F.year("LOADED_AT").cast("int").alias("Load_Year"),
        F.month("LOADED_AT").cast("int").alias("Load_Month"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_lag") > usual_days).alias("late_records"),
        F.max(F.when(F.col("_lag") > usual_days, F.col("_lag"))).alias("max_late_days"),
    )


def route_delay_distribution(clean_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per directed route: flights, mean arrival delay and approximate quartiles of it.

    Uses strict clean flights with a known, non-NaN arrival delay. Quartiles
    come from Spark's bounded-memory approximate percentile, so a busy
    route costs no more memory than a quiet one.
    """
    rows = clean_rows.filter(F.col("ARR_DELAY").isNotNull() & ~F.isnan("ARR_DELAY"))
    q = F.percentile_approx("ARR_DELAY", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy(C.route_key().alias("Route")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("ARR_DELAY").alias("mean_delay"),
        q.alias("_q"),
    )
    return out.select(
        "Route", "flights", "mean_delay",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p25_delay", "median_delay", "p75_delay"))],
    )


def departure_slot(hhmm: str = "CRS_DEP_TIME", minutes: int = 30):
    """Scheduled departure slot of ``minutes`` length, numbered from midnight (0 = 00:00-00:29)."""
    t = F.col(hhmm)
    return ((F.floor(t / 100) * 60 + t % 100) / minutes).cast("int")


def bank_congestion_by_origin(clean_rows: DataFrame, minutes: int = 30) -> DataFrame:
    """Per origin and scheduled departure slot: clean flights and their delay rate.

    Shows which departure banks of an airport are overloaded. One hash
    aggregation; a hub's many slots are folded map-side before the shuffle.
    """
    slot = departure_slot("CRS_DEP_TIME", minutes)
    return clean_rows.groupBy("ORIGIN", slot.alias("Slot")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("Is_Delayed").alias("Delay_Rate"),
    ).select(
        "ORIGIN", "Slot",
        F.format_string("%02d:%02d", (F.col("Slot") * minutes / 60).cast("int"),
                        (F.col("Slot") * minutes % 60).cast("int")).alias("Slot_Start"),
        "flights", "Delay_Rate",
    )


def delay_propagation_by_origin(clean_rows: DataFrame, morning_before: int = 12,
                                evening_from: int = 15) -> DataFrame:
    """Knock-on delay per origin: how evening delay rates follow morning ones, day by day.

    First one row per (origin, day) with the delay rate of morning
    departures (hour below ``morning_before``) and of evening departures
    (hour ``evening_from`` or later); then, per origin over the days that
    have both, the mean of each rate and their Pearson correlation (null
    when either rate never varies). Two hash aggregations; the second runs
    over days, not flights.
    """
    hour = F.col("DepHour")
    morning = hour < morning_before
    evening = hour >= evening_from
    days = clean_rows.groupBy("ORIGIN", "FL_DATE").agg(
        F.count_if(morning).alias("_mn"),
        F.avg(F.when(morning, F.col("Is_Delayed"))).alias("x"),
        F.count_if(evening).alias("_en"),
        F.avg(F.when(evening, F.col("Is_Delayed"))).alias("y"),
    ).filter((F.col("_mn") > 0) & (F.col("_en") > 0))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return days.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("x").alias("morning_delay_rate"),
        F.avg("y").alias("evening_delay_rate"),
        # The built-in correlation divides by zero when a rate is constant.
        F.when(varies, F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))).alias("correlation"),
    )


# Reference SQL (DuckDB): delay minutes by cause per carrier and month.
DELAY_CAUSE_MINUTES_SQL = f"""
WITH late AS (SELECT * FROM ({LATEST_FLIGHT_RECORDS_SQL}) l
              WHERE CANCELLED = 0 AND DIVERTED = 0 AND ARR_DELAY >= 15 AND NOT isnan(ARR_DELAY)),
agg AS (
  SELECT AIRLINE_CODE, CAST(year(FL_DATE) AS INTEGER) AS Year, CAST(month(FL_DATE) AS INTEGER) AS Month,
         count(*) AS late_flights,
         CAST(sum(DELAY_DUE_CARRIER) AS DOUBLE) AS carrier_minutes,
         CAST(sum(DELAY_DUE_WEATHER) AS DOUBLE) AS weather_minutes,
         CAST(sum(DELAY_DUE_NAS) AS DOUBLE) AS nas_minutes,
         CAST(sum(DELAY_DUE_SECURITY) AS DOUBLE) AS security_minutes,
         CAST(sum(DELAY_DUE_LATE_AIRCRAFT) AS DOUBLE) AS late_aircraft_minutes
  FROM late GROUP BY ALL
), t AS (
  SELECT *, coalesce(carrier_minutes, 0) + coalesce(weather_minutes, 0) + coalesce(nas_minutes, 0)
            + coalesce(security_minutes, 0) + coalesce(late_aircraft_minutes, 0) AS total FROM agg
)
SELECT AIRLINE_CODE, Year, Month, late_flights, carrier_minutes, weather_minutes, nas_minutes, security_minutes,
       late_aircraft_minutes,
       CASE WHEN total > 0 THEN coalesce(carrier_minutes, 0) / total END AS carrier_share,
       CASE WHEN total > 0 THEN coalesce(weather_minutes, 0) / total END AS weather_share,
       CASE WHEN total > 0 THEN coalesce(nas_minutes, 0) / total END AS nas_share,
       CASE WHEN total > 0 THEN coalesce(security_minutes, 0) / total END AS security_share,
       CASE WHEN total > 0 THEN coalesce(late_aircraft_minutes, 0) / total END AS late_aircraft_share
FROM t
"""

# Reference SQL (DuckDB): cancellations per carrier and month, by code.
CANCELLATION_RATE_BY_CODE_SQL = f"""
SELECT AIRLINE_CODE, CAST(year(FL_DATE) AS INTEGER) AS Year, CAST(month(FL_DATE) AS INTEGER) AS Month,
       count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       (count(*) FILTER (WHERE CANCELLED = 1)) / count(*) AS cancel_rate,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'A') AS code_A,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'B') AS code_B,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'C') AS code_C,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_CODE = 'D') AS code_D
FROM ({LATEST_FLIGHT_RECORDS_SQL}) l WHERE CANCELLED IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): records delivered late per carrier and delivery month.
LATE_DELIVERY_REPORT_SQL = """
WITH l AS (
  SELECT *, date_diff('day', last_day(FL_DATE), CAST(LOADED_AT AS DATE)) AS lag
  FROM (SELECT DISTINCT ON (FLIGHT_ID) * FROM flights ORDER BY FLIGHT_ID, LOADED_AT) x WHERE FL_DATE IS NOT NULL
)
SELECT AIRLINE_CODE, CAST(year(LOADED_AT) AS INTEGER) AS Load_Year, CAST(month(LOADED_AT) AS INTEGER) AS Load_Month,
       count(*) AS records, count(*) FILTER (WHERE lag > 31) AS late_records,
       CAST(max(CASE WHEN lag > 31 THEN lag END) AS INTEGER) AS max_late_days
FROM l GROUP BY ALL
"""

# Reference SQL (DuckDB): strict clean flights and delay rate per origin and 30-minute departure slot.
BANK_CONGESTION_BY_ORIGIN_SQL = f"""
WITH s AS (
  SELECT ORIGIN, {STRICT_IS_DELAYED_SQL} AS Is_Delayed,
         CAST(floor((floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100) / 30) AS INTEGER) AS Slot
  FROM flights
  {STRICT_WHERE_SQL}
)
SELECT ORIGIN, Slot, printf('%02d:%02d', CAST(floor(Slot * 30 / 60) AS INTEGER), CAST(Slot * 30 % 60 AS INTEGER)) AS Slot_Start,
       count(*) AS flights, avg(Is_Delayed) AS Delay_Rate
FROM s GROUP BY ALL
"""

# Reference SQL (DuckDB): morning-to-evening delay correlation per origin over days with both.
DELAY_PROPAGATION_BY_ORIGIN_SQL = f"""
WITH s AS ({CLEAN_FLIGHTS_STRICT_SQL}),
d AS (
  SELECT ORIGIN, FL_DATE,
         count(*) FILTER (WHERE DepHour < 12) AS mn, avg(CASE WHEN DepHour < 12 THEN Is_Delayed END) AS x,
         count(*) FILTER (WHERE DepHour >= 15) AS en, avg(CASE WHEN DepHour >= 15 THEN Is_Delayed END) AS y
  FROM s GROUP BY ORIGIN, FL_DATE
)
SELECT ORIGIN, count(*) AS days, avg(x) AS morning_delay_rate, avg(y) AS evening_delay_rate,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM d WHERE mn > 0 AND en > 0 GROUP BY ORIGIN
"""

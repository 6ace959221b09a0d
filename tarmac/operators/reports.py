"""Delay-rate reports over clean flights, and the raw-feed workload aggregates.

Every report is a hash aggregation: Spark computes partial aggregates in each
task before the shuffle, so a hub airport or a dominant carrier adds only one
partial row per task to the exchange, however many flights it has. Reports
never collect rows; the caller decides whether a (small) result is brought
to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import columns as C
from tarmac.operators import cleaning
from tarmac.operators.joins import join_small

DELAY_RATE = "Delay_Rate"
TOTAL = "Total_Flights"


def delay_rate(df: DataFrame, by, more_than: int | None = None, top: int | None = None,
               label: str = "Is_Delayed", with_total: bool = True) -> DataFrame:
    """Mean of the label and row count per group.

    ``by`` is a list of column names or ``(name, Column)`` pairs. With
    ``more_than`` only groups with strictly more rows are kept; with ``top``
    the result is the ``top`` highest rates, ties broken by the group keys
    ascending, which Spark plans as a bounded top-k rather than a full sort.
    """
    keys = []
    for k in by:
        keys.append(F.col(k) if isinstance(k, str) else k[1].alias(k[0]))
    names = [k if isinstance(k, str) else k[0] for k in by]
    aggs = [F.count(F.lit(1)).alias(TOTAL), F.avg(label).cast("double").alias(DELAY_RATE)]
    out = df.groupBy(*keys).agg(*aggs)
    if more_than is not None:
        out = out.filter(F.col(TOTAL) > more_than)
    if top is not None:
        out = top_k(out, DELAY_RATE, top, names)
    if not with_total:
        out = out.drop(TOTAL)
    return out


def order_report(df: DataFrame, by, desc: bool = False) -> DataFrame:
    cols = [F.col(c).desc() if desc else F.col(c).asc() for c in ([by] if isinstance(by, str) else by)]
    return df.orderBy(*cols)


def top_k(df: DataFrame, metric: str, k: int, keys, more_than: int | None = None,
          count_col: str = TOTAL) -> DataFrame:
    """Minimum-support filter, then the ``k`` highest ``metric`` values, ties by ``keys``."""
    if more_than is not None:
        df = df.filter(F.col(count_col) > more_than)
    return df.orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def delay_by_weekday(clean_rows: DataFrame) -> DataFrame:
    """Delay rate per ISO weekday (Monday = 1), with the day's short name."""
    out = delay_rate(
        clean_rows,
        [("Day_Num", C.weekday_iso()), ("Day_Of_Week", C.weekday_name())],
        with_total=False,
    )
    return out.select("Day_Num", "Day_Of_Week", DELAY_RATE).orderBy("Day_Num")


def delay_by_weekday_name(clean_rows: DataFrame) -> DataFrame:
    """The weekday report keyed by day name, with a Monday-first sort number."""
    return (
        delay_by_weekday(clean_rows)
        .select(
            F.col("Day_Of_Week").alias("DayOfWeek"),
            F.col(DELAY_RATE),
            F.col("Day_Num").alias("DayOfWeekSort"),
        )
        .orderBy("DayOfWeekSort")
    )


def worst_routes(clean_rows: DataFrame, more_than: int = 500, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest delay rate among routes with over ``more_than`` flights."""
    out = delay_rate(clean_rows, [("Route", C.route_label())], more_than=more_than, top=k)
    return out.select("Route", TOTAL, DELAY_RATE)


def worst_origins(clean_rows: DataFrame, more_than: int = 1000, k: int = 5) -> DataFrame:
    """The ``k`` origins with the highest delay rate among those with over ``more_than`` departures."""
    out = delay_rate(clean_rows, ["ORIGIN"], more_than=more_than, top=k)
    return out.select("ORIGIN", TOTAL, DELAY_RATE)


def delay_by_distance(clean_rows: DataFrame, scheme: str = "fine") -> DataFrame:
    """Delay rate per distance band; ``fine`` also reports the flight count."""
    out = delay_rate(clean_rows, [("Distance_Bin", C.distance_band("DISTANCE", scheme))])
    cols = ["Distance_Bin", DELAY_RATE] + ([TOTAL] if scheme == "fine" else [])
    return out.select(*cols).orderBy("Distance_Bin")


def delay_by_airline(clean_rows: DataFrame) -> DataFrame:
    """Every airline string with its flight count and delay rate, worst first."""
    out = delay_rate(clean_rows, ["AIRLINE"])
    return out.select("AIRLINE", TOTAL, DELAY_RATE).orderBy(F.col(DELAY_RATE).desc(), "AIRLINE")


def delay_by_hour(clean_rows: DataFrame) -> DataFrame:
    """Delay rate and flight count per scheduled departure hour."""
    return delay_rate(clean_rows, ["DepHour"]).select("DepHour", DELAY_RATE, TOTAL).orderBy("DepHour")


def delay_by_month(clean_rows: DataFrame) -> DataFrame:
    """Delay rate and flight count per calendar month of the flight date."""
    out = delay_rate(clean_rows, [("Year", C.year_of()), ("Month", C.month_of())])
    return out.select("Year", "Month", TOTAL, DELAY_RATE).orderBy("Year", "Month")


def delay_by_airline_hour(clean_rows: DataFrame) -> DataFrame:
    """Delay rate and count per (airline, departure hour) pair, unordered."""
    return delay_rate(clean_rows, ["AIRLINE", "DepHour"]).select(
        "AIRLINE", "DepHour", DELAY_RATE, TOTAL
    )


def airline_hour_matrix(clean_rows: DataFrame, hours=range(24)) -> DataFrame:
    """Airline-by-hour delay rates made wide: one column ``hNN`` per hour.

    One aggregation with a conditional mean per hour; a cell is null when the
    airline has no flight in that hour. The hour list is fixed, so there is
    no extra pass to discover pivot values.
    """
    cells = [
        F.avg(F.when(F.col("DepHour") == h, F.col("Is_Delayed"))).cast("double").alias(f"h{h:02d}")
        for h in hours
    ]
    return clean_rows.groupBy("AIRLINE").agg(*cells)


def delay_by_origin_state(clean_rows: DataFrame, airports: DataFrame,
                          max_broadcast_rows: int = 100_000) -> DataFrame:
    """Delay rate per state of the origin airport; unknown origins form a null-state group.

    Flights are first reduced to one row per origin (partial aggregation, so
    the hub costs nothing extra); only that small table is joined to the
    airport list, which is broadcast when its checked size allows.
    """
    per_origin = clean_rows.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Is_Delayed").alias("delayed")
    )
    codes = airports.select(F.col("AIRPORT_CODE").alias("ORIGIN"), "STATE")
    joined = join_small(per_origin, codes, on="ORIGIN", how="left", max_rows=max_broadcast_rows)
    return joined.groupBy("STATE").agg(
        F.sum("n").cast("bigint").alias(TOTAL),
        F.count(F.lit(1)).alias("Airports"),
        (F.sum("delayed") / F.sum("n")).cast("double").alias(DELAY_RATE),
    )


def flights_per_origin(raw: DataFrame) -> DataFrame:
    """Operated rows per origin code on the raw feed (empty string included)."""
    return raw.filter(C.operated()).groupBy("ORIGIN").agg(F.count(F.lit(1)).alias("count"))


def airline_distance_stats(raw: DataFrame) -> DataFrame:
    """Per airline value: operated rows, mean and longest distance on the raw feed."""
    return raw.filter(C.operated()).groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias(TOTAL),
        F.avg("DISTANCE").cast("double").alias("Avg_Distance"),
        F.max("DISTANCE").cast("double").alias("Max_Distance"),
    )


def class_balance(clean_rows: DataFrame, label: str = "Is_Delayed") -> DataFrame:
    """Delayed and on-time counts and their ratio, from one conditional aggregation."""
    counts = clean_rows.agg(
        F.count_if(F.col(label) == 1).alias("delayed"),
        F.count_if(F.col(label) == 0).alias("on_time"),
        F.count(F.lit(1)).alias("total"),
    )
    ratio = F.when(F.col("delayed") > 0, F.col("on_time") / F.col("delayed"))
    return counts.select(
        "delayed", "on_time", "total",
        ratio.cast("double").alias("ratio"),
        F.floor(ratio).cast("int").alias("ratio_int"),
    )


def class_weights(clean_rows: DataFrame, label: str = "Is_Delayed", power: float = 0.5) -> DataFrame:
    """Per present class: (total / (2 * count)) ** power; ``power=1`` is the unsoftened weight."""
    from pyspark.sql import Window

    per_class = clean_rows.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # Window over the two-row aggregate only: at most one row per class.
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return per_class.select(
        F.col(label).cast("int").alias(label),
        "count",
        F.pow(total / (F.lit(2.0) * F.col("count")), F.lit(power)).alias("weight"),
    )


def same_day_origin_pair_count(raw: DataFrame) -> DataFrame:
    """Number of same-day, same-origin pairs of operated rows, without listing them.

    A (day, origin) group of n rows yields n * n ordered pairs (self-pairs
    included), so the count is the sum of squared group sizes: one aggregation
    whose size is independent of how busy the busiest airport is.
    """
    groups = (
        raw.filter(C.operated())
        .filter(F.col("FL_DATE").isNotNull() & F.col("ORIGIN").isNotNull())
        .groupBy("FL_DATE", "ORIGIN")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return groups.agg(F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).cast("bigint").alias("pairs"))


# ---------------------------------------------------------------- reference SQL
_STRICT = f"({cleaning.CLEAN_FLIGHTS_STRICT_SQL}) s"

# Reference SQL (DuckDB): delay rate per ISO weekday.
DELAY_BY_WEEKDAY_SQL = f"""
SELECT CAST(isodow(FL_DATE) AS INTEGER) AS Day_Num, strftime(FL_DATE, '%a') AS Day_Of_Week,
       avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1, 2 ORDER BY 1
"""

# Reference SQL (DuckDB): weekday report keyed by day name.
DELAY_BY_WEEKDAY_NAME_SQL = f"""
SELECT strftime(FL_DATE, '%a') AS DayOfWeek, avg(Is_Delayed) AS Delay_Rate,
       CAST(isodow(FL_DATE) AS INTEGER) AS DayOfWeekSort
FROM {_STRICT} GROUP BY 1, 3 ORDER BY 3
"""

# Reference SQL (DuckDB): ten worst busy routes.
WORST_ROUTES_SQL = f"""
SELECT ORIGIN || ' -> ' || DEST AS Route, count(*) AS Total_Flights, avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1 HAVING count(*) > 500 ORDER BY Delay_Rate DESC, Route LIMIT 10
"""

# Reference SQL (DuckDB): five worst busy origins.
WORST_ORIGINS_SQL = f"""
SELECT ORIGIN, count(*) AS Total_Flights, avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1 HAVING count(*) > 1000 ORDER BY Delay_Rate DESC, ORIGIN LIMIT 5
"""

# Reference SQL (DuckDB): delay rate per fine distance band.
DELAY_BY_DISTANCE_FINE_SQL = f"""
SELECT CASE WHEN DISTANCE <= 250 THEN '1. (0-250 mi)' WHEN DISTANCE <= 500 THEN '2. (251-500 mi)'
            WHEN DISTANCE <= 750 THEN '3. (501-750 mi)' WHEN DISTANCE <= 1000 THEN '4. (751-1000 mi)'
            WHEN DISTANCE <= 1500 THEN '5. (1001-1500 mi)' WHEN DISTANCE <= 2500 THEN '6. (1501-2500 mi)'
            ELSE '7. (2501+ mi)' END AS Distance_Bin,
       avg(Is_Delayed) AS Delay_Rate, count(*) AS Total_Flights
FROM {_STRICT} GROUP BY 1 ORDER BY 1
"""

# Reference SQL (DuckDB): delay rate per coarse distance band.
DELAY_BY_DISTANCE_COARSE_SQL = f"""
SELECT CASE WHEN DISTANCE <= 500 THEN '1. Short (<500 mi)' WHEN DISTANCE <= 1000 THEN '2. Medium (501-1000 mi)'
            WHEN DISTANCE <= 2000 THEN '3. Long (1001-2000 mi)' ELSE '4. Very Long (>2000 mi)' END AS Distance_Bin,
       avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1 ORDER BY 1
"""

# Reference SQL (DuckDB): every airline, worst first.
DELAY_BY_AIRLINE_SQL = f"""
SELECT AIRLINE, count(*) AS Total_Flights, avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1 ORDER BY Delay_Rate DESC, AIRLINE
"""

# Reference SQL (DuckDB): delay rate per departure hour.
DELAY_BY_HOUR_SQL = f"""
SELECT DepHour, avg(Is_Delayed) AS Delay_Rate, count(*) AS Total_Flights
FROM {_STRICT} GROUP BY 1 ORDER BY 1
"""

# Reference SQL (DuckDB): delay rate per calendar month.
DELAY_BY_MONTH_SQL = f"""
SELECT CAST(year(FL_DATE) AS INTEGER) AS Year, CAST(month(FL_DATE) AS INTEGER) AS Month,
       count(*) AS Total_Flights, avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} GROUP BY 1, 2 ORDER BY 1, 2
"""

# Reference SQL (DuckDB): delay rate per airline and hour.
DELAY_BY_AIRLINE_HOUR_SQL = f"""
SELECT AIRLINE, DepHour, avg(Is_Delayed) AS Delay_Rate, count(*) AS Total_Flights
FROM {_STRICT} GROUP BY 1, 2
"""

# Reference SQL (DuckDB): airline-by-hour matrix, one column per hour.
AIRLINE_HOUR_MATRIX_SQL = (
    "SELECT AIRLINE, "
    + ", ".join(
        f"avg(CASE WHEN DepHour = {h} THEN Is_Delayed END) AS h{h:02d}" for h in range(24)
    )
    + f" FROM {_STRICT} GROUP BY AIRLINE"
)

# Reference SQL (DuckDB): delay rate per origin state via the airport list.
DELAY_BY_ORIGIN_STATE_SQL = f"""
SELECT a.STATE, count(*) AS Total_Flights, count(DISTINCT s.ORIGIN) AS Airports,
       avg(Is_Delayed) AS Delay_Rate
FROM {_STRICT} LEFT JOIN airports a ON a.AIRPORT_CODE = s.ORIGIN
GROUP BY a.STATE
"""

# Reference SQL (DuckDB): operated rows per origin.
FLIGHTS_PER_ORIGIN_SQL = """
SELECT ORIGIN, count(*) AS count FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0 GROUP BY ORIGIN
"""

# Reference SQL (DuckDB): operated rows and distance statistics per airline.
AIRLINE_DISTANCE_STATS_SQL = """
SELECT AIRLINE, count(*) AS Total_Flights, avg(DISTANCE) AS Avg_Distance, max(DISTANCE) AS Max_Distance
FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0 GROUP BY AIRLINE
"""

# Reference SQL (DuckDB): class counts and ratio of strict clean flights.
CLASS_BALANCE_SQL = f"""
SELECT count(*) FILTER (WHERE Is_Delayed = 1) AS delayed, count(*) FILTER (WHERE Is_Delayed = 0) AS on_time,
       count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE Is_Delayed = 1) > 0
            THEN (count(*) FILTER (WHERE Is_Delayed = 0)) / (count(*) FILTER (WHERE Is_Delayed = 1)) END AS ratio,
       CAST(trunc(CASE WHEN count(*) FILTER (WHERE Is_Delayed = 1) > 0
            THEN (count(*) FILTER (WHERE Is_Delayed = 0)) / (count(*) FILTER (WHERE Is_Delayed = 1)) END) AS INTEGER) AS ratio_int
FROM {_STRICT}
"""

# Reference SQL (DuckDB): square-root-softened class weights.
CLASS_WEIGHTS_SQL = f"""
SELECT Is_Delayed, count(*) AS count,
       pow((SELECT count(*) FROM {_STRICT}) / (2.0 * count(*)), 0.5) AS weight
FROM {_STRICT} GROUP BY Is_Delayed
"""

# Reference SQL (DuckDB): sum of squared (day, origin) group sizes of operated rows.
SAME_DAY_ORIGIN_PAIR_COUNT_SQL = """
SELECT CAST(coalesce(sum(n * n), 0) AS BIGINT) AS pairs FROM (
  SELECT count(*) AS n FROM flights
  WHERE CANCELLED = 0 AND DIVERTED = 0 AND FL_DATE IS NOT NULL AND ORIGIN IS NOT NULL
  GROUP BY FL_DATE, ORIGIN
) g
"""

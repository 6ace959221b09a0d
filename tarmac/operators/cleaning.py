"""Validation and labelling of raw flight records.

Four rule sets ("profiles") are in use, one per modelling phase:

============ ======= ======= ======= =======
rule         strict  basic   relaxed minimal
============ ======= ======= ======= =======
operated     yes     yes     yes     yes
dep 0..2359  yes     yes     yes     no
minutes<60,
arrival time yes     no      no      no
dist>10,
dur>10       yes     yes     yes     no
dist<10000   yes     no      no      no
speed<700    yes     yes     no      no
speed>50     yes     no      no      no
orig != dest yes     yes     yes     no
non-empty    yes     no      no      no
============ ======= ======= ======= =======

Each profile is one filter and one projection over the raw rows: a narrow
transformation with no shuffle, whose simple comparisons reach the Parquet
scan as pushed filters. A null in a tested column fails the row. After the
rules, rows with a null or NaN in any output column are dropped, so a null
``ARR_DELAY`` survives as "on time" (the column is not an output) while a
null ``FL_DATE`` drops a strict row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import columns as C

# Output column name -> (expression over raw columns, type).
_OUTPUTS = {
    "FLIGHT_ID": (lambda: F.col("FLIGHT_ID"), "bigint"),
    "FL_DATE": (lambda: F.col("FL_DATE"), "date"),
    "AIRLINE": (lambda: F.col("AIRLINE"), "string"),
    "ORIGIN": (lambda: F.col("ORIGIN"), "string"),
    "DEST": (lambda: F.col("DEST"), "string"),
    "Route": (lambda: C.route_key(), "string"),
    "Month": (lambda: C.month_of(), "int"),
    "DayOfWeek": (lambda: C.weekday_sunday_first(), "int"),
    "DepHour": (lambda: C.dep_hour(), "int"),
    "CRS_ARR_TIME": (lambda: F.col("CRS_ARR_TIME"), "int"),
    "CRS_ELAPSED_TIME": (lambda: F.col("CRS_ELAPSED_TIME"), "double"),
    "DISTANCE": (lambda: F.col("DISTANCE"), "double"),
    "Is_Delayed": (lambda: C.is_delayed(), "int"),
}


@dataclass(frozen=True)
class Profile:
    name: str
    dep_range: bool
    dep_minutes_and_arrival: bool
    leg_minimums: bool
    max_distance: bool
    max_speed: bool
    min_speed: bool
    distinct_endpoints: bool
    non_empty_keys: bool
    outputs: tuple


PROFILES = {
    "strict": Profile(
        "strict", True, True, True, True, True, True, True, True,
        ("FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "DepHour", "CRS_ARR_TIME",
         "CRS_ELAPSED_TIME", "DISTANCE", "Is_Delayed"),
    ),
    "strict_route": Profile(
        "strict_route", True, True, True, True, True, True, True, True,
        ("FLIGHT_ID", "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "Route", "DepHour", "CRS_ARR_TIME",
         "CRS_ELAPSED_TIME", "DISTANCE", "Is_Delayed"),
    ),
    "basic": Profile(
        "basic", True, False, True, False, True, False, True, False,
        ("FLIGHT_ID", "AIRLINE", "ORIGIN", "DEST", "DepHour", "CRS_ELAPSED_TIME", "DISTANCE",
         "Is_Delayed"),
    ),
    "relaxed": Profile(
        "relaxed", True, False, True, False, False, False, True, False,
        ("FLIGHT_ID", "AIRLINE", "ORIGIN", "DEST", "DepHour", "CRS_ELAPSED_TIME", "DISTANCE",
         "Is_Delayed"),
    ),
    "minimal": Profile(
        "minimal", False, False, False, False, False, False, False, False,
        ("FLIGHT_ID", "AIRLINE", "ORIGIN", "DEST", "Route", "Month", "DayOfWeek", "DepHour",
         "CRS_ELAPSED_TIME", "DISTANCE", "Is_Delayed"),
    ),
}

AUDITED_PROFILES = ("strict", "basic", "relaxed", "minimal")


def _all(preds) -> Column:
    return reduce(lambda a, b: a & b, preds)


def rule_predicates(profile: Profile) -> list[Column]:
    """The validation rules of a profile, each a Column over raw columns."""
    dep, arr = F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME")
    dist, dur = F.col("DISTANCE"), F.col("CRS_ELAPSED_TIME")
    speed = C.speed_mph()
    rules = [C.operated()]
    if profile.dep_range:
        rules.append(C.valid_hhmm(dep, check_minutes=profile.dep_minutes_and_arrival))
    if profile.dep_minutes_and_arrival:
        rules.append(C.valid_hhmm(arr))
    if profile.leg_minimums:
        rules += [dist > 10, dur > 10]
    if profile.max_distance:
        rules.append(dist < 10000)
    if profile.max_speed:
        rules.append(speed < 700)
    if profile.min_speed:
        rules.append(speed > 50)
    if profile.distinct_endpoints:
        rules.append(F.col("ORIGIN") != F.col("DEST"))
    if profile.non_empty_keys:
        rules += [F.col(c) != "" for c in ("AIRLINE", "ORIGIN", "DEST")]
    return rules


def output_columns(profile: Profile) -> list[Column]:
    return [_OUTPUTS[n][0]().alias(n) for n in profile.outputs]


def keep_predicate(profile: str | Profile) -> Column:
    """True for a raw row the profile keeps: rules pass and no output is null or NaN.

    A null anywhere in a rule makes the predicate null, which filters and
    ``count_if`` treat as false. It stays a plain conjunction of comparisons
    so that Spark pushes the simple ones into the Parquet scan.
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    outputs_present = [C.present(_OUTPUTS[n][0](), _OUTPUTS[n][1]) for n in p.outputs]
    return _all(rule_predicates(p) + outputs_present)


def clean(df: DataFrame, profile: str = "strict", keep: tuple = ()) -> DataFrame:
    """Validate and label raw flights with one profile.

    ``keep`` names extra raw columns to carry through unchanged (for example
    ``LOADED_AT``); they take no part in the null check.
    """
    p = PROFILES[profile]
    extra = [F.col(c) for c in keep if c not in p.outputs]
    return df.filter(keep_predicate(p)).select(*output_columns(p), *extra)


def clean_strict(df: DataFrame) -> DataFrame:
    return clean(df, "strict")


def clean_strict_route(df: DataFrame) -> DataFrame:
    return clean(df, "strict_route")


def clean_basic(df: DataFrame) -> DataFrame:
    return clean(df, "basic")


def clean_relaxed(df: DataFrame) -> DataFrame:
    return clean(df, "relaxed")


def clean_minimal(df: DataFrame) -> DataFrame:
    return clean(df, "minimal")


def operated_flights(df: DataFrame) -> DataFrame:
    """Rows that flew: not cancelled and not diverted (a null flag drops the row)."""
    return df.filter(C.operated())


def by_class(df: DataFrame, label: str = "Is_Delayed") -> tuple[DataFrame, DataFrame]:
    """(delayed, on-time) rows of a labelled table."""
    return df.filter(F.col(label) == 1), df.filter(F.col(label) == 0)


def cleaning_audit(flights: DataFrame, profiles=AUDITED_PROFILES) -> DataFrame:
    """Rows in, operated, kept and delayed per profile, from one pass over the input.

    All counts come from a single aggregation of conditional counts, then the
    one-row result is unpivoted into a row per profile.
    """
    aggs = [F.count(F.lit(1)).alias("rows_in"), F.count_if(C.operated()).alias("rows_operated")]
    for name in profiles:
        kept = keep_predicate(name)
        aggs.append(F.count_if(kept).alias(f"{name}_clean"))
        aggs.append(F.count_if(kept & (C.is_delayed() == 1)).alias(f"{name}_delayed"))
    totals = flights.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("profile"),
            F.col(f"{name}_clean").alias("rows_clean"),
            F.col(f"{name}_delayed").alias("rows_delayed"),
        )
        for name in profiles
    ])
    return (
        totals.select("rows_in", "rows_operated", F.inline(rows))
        .select("profile", "rows_in", "rows_operated", "rows_clean", "rows_delayed")
    )


# Strict rules that the feed-quality report counts, in report order.
STRICT_RULE_NAMES = (
    "dep_time", "arr_time", "distance", "duration", "speed", "same_endpoints", "empty_key",
    "null_value",
)

_TESTED_COLUMNS = (
    "FL_DATE", "AIRLINE", "ORIGIN", "DEST", "CRS_DEP_TIME", "CRS_ARR_TIME", "CRS_ELAPSED_TIME",
    "DISTANCE",
)


def strict_rule_violations() -> dict[str, Column]:
    """Per strict rule, a boolean Column that is true when a row breaks it.

    A null input breaks only the ``null_value`` rule, except for ``speed``,
    which also counts a speed that cannot be computed.
    """
    dep, arr = F.col("CRS_DEP_TIME"), F.col("CRS_ARR_TIME")
    dist, dur = F.col("DISTANCE"), F.col("CRS_ELAPSED_TIME")
    speed = C.speed_mph()

    def broken(ok: Column) -> Column:
        return F.coalesce(~ok, F.lit(False))

    return {
        "dep_time": broken(C.valid_hhmm(dep)),
        "arr_time": broken(C.valid_hhmm(arr)),
        "distance": broken((dist > 10) & (dist < 10000)),
        "duration": broken(dur > 10),
        "speed": ~F.coalesce((speed > 50) & (speed < 700), F.lit(False)),
        "same_endpoints": F.coalesce(F.col("ORIGIN") == F.col("DEST"), F.lit(False)),
        "empty_key": F.coalesce(
            (F.col("AIRLINE") == "") | (F.col("ORIGIN") == "") | (F.col("DEST") == ""),
            F.lit(False),
        ),
        "null_value": _any_null(_TESTED_COLUMNS),
    }


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rule_violation_counts(flights: DataFrame) -> DataFrame:
    """How many operated rows break each strict rule, and their share.

    One aggregation of conditional counts over the operated rows, unpivoted
    into eight rows; a row breaking several rules counts under each.
    """
    checks = strict_rule_violations()
    totals = flights.filter(C.operated()).agg(
        F.count(F.lit(1)).alias("operated"),
        *[F.count_if(checks[r]).alias(r) for r in STRICT_RULE_NAMES],
    )
    rows = F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in STRICT_RULE_NAMES
    ])
    return totals.select("operated", F.inline(rows)).select(
        "rule",
        "violations",
        F.when(F.col("operated") > 0, F.col("violations") / F.col("operated")).alias("share"),
    )


def derive_flight_features(clean_rows: DataFrame) -> DataFrame:
    """Calendar, route, distance-band and time-of-day columns for strict clean flights."""
    return clean_rows.select(
        "FLIGHT_ID",
        C.month_of().alias("Month"),
        C.weekday_iso().alias("Day_Num"),
        C.weekday_sunday_first().alias("DayOfWeek"),
        C.weekday_name().alias("Day_Name"),
        C.route_key().alias("Route"),
        C.route_label().alias("Route_Label"),
        C.distance_band("DISTANCE", "fine").alias("Fine_Band"),
        C.distance_band("DISTANCE", "coarse").alias("Coarse_Band"),
        C.time_bin("DepHour").alias("TimeBin"),
    )


def _profile_sql(rules: str, outputs: str, present: str) -> str:
    return f"SELECT {outputs} FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0{rules} AND {present}"


_DEP_HOUR = "CAST(floor(CRS_DEP_TIME / 100) AS INTEGER)"
_IS_DELAYED = "CAST(CASE WHEN ARR_DELAY > 15 OR isnan(ARR_DELAY) THEN 1 ELSE 0 END AS INTEGER)"
_SPEED = "(DISTANCE / (CRS_ELAPSED_TIME / 60))"

# Reference SQL (DuckDB): the strict profile's row filter over the raw flights table.
STRICT_WHERE_SQL = f"""
WHERE CANCELLED = 0 AND DIVERTED = 0
  AND CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60
  AND CRS_ARR_TIME BETWEEN 0 AND 2359 AND CRS_ARR_TIME % 100 < 60
  AND DISTANCE > 10 AND DISTANCE < 10000 AND CRS_ELAPSED_TIME > 10
  AND {_SPEED} > 50 AND {_SPEED} < 700
  AND ORIGIN <> DEST AND AIRLINE <> '' AND ORIGIN <> '' AND DEST <> ''
  AND FLIGHT_ID IS NOT NULL AND FL_DATE IS NOT NULL
  AND NOT isnan(CRS_ELAPSED_TIME) AND NOT isnan(DISTANCE)
"""

# Reference SQL (DuckDB) for the strict profile over the raw flights table.
CLEAN_FLIGHTS_STRICT_SQL = f"""
SELECT FLIGHT_ID, FL_DATE, AIRLINE, ORIGIN, DEST, {_DEP_HOUR} AS DepHour, CRS_ARR_TIME,
       CRS_ELAPSED_TIME, DISTANCE, {_IS_DELAYED} AS Is_Delayed
FROM flights
{STRICT_WHERE_SQL}
"""

STRICT_IS_DELAYED_SQL = _IS_DELAYED

# Reference SQL (DuckDB): strict profile plus the directed route key.
CLEAN_FLIGHTS_STRICT_ROUTE_SQL = f"""
SELECT FLIGHT_ID, FL_DATE, AIRLINE, ORIGIN, DEST, ORIGIN || '-' || DEST AS Route, DepHour,
       CRS_ARR_TIME, CRS_ELAPSED_TIME, DISTANCE, Is_Delayed
FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
"""

_BASIC_WHERE = """
WHERE CANCELLED = 0 AND DIVERTED = 0
  AND CRS_DEP_TIME BETWEEN 0 AND 2359
  AND DISTANCE > 10 AND CRS_ELAPSED_TIME > 10
  AND ORIGIN <> DEST
  AND FLIGHT_ID IS NOT NULL AND AIRLINE IS NOT NULL
  AND NOT isnan(CRS_ELAPSED_TIME) AND NOT isnan(DISTANCE)
"""

_BASIC_SELECT = f"""
SELECT FLIGHT_ID, AIRLINE, ORIGIN, DEST, {_DEP_HOUR} AS DepHour, CRS_ELAPSED_TIME, DISTANCE,
       {_IS_DELAYED} AS Is_Delayed
FROM flights
"""

# Reference SQL (DuckDB) for the first-phase (basic) profile.
CLEAN_FLIGHTS_BASIC_SQL = _BASIC_SELECT + _BASIC_WHERE + f"  AND {_SPEED} < 700\n"

# Reference SQL (DuckDB) for the second-phase (relaxed) profile: basic without the speed rule.
CLEAN_FLIGHTS_RELAXED_SQL = _BASIC_SELECT + _BASIC_WHERE

# Reference SQL (DuckDB) for the third-phase (minimal) profile.
CLEAN_FLIGHTS_MINIMAL_SQL = f"""
SELECT FLIGHT_ID, AIRLINE, ORIGIN, DEST, ORIGIN || '-' || DEST AS Route,
       CAST(month(FL_DATE) AS INTEGER) AS Month, CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS DayOfWeek,
       {_DEP_HOUR} AS DepHour, CRS_ELAPSED_TIME, DISTANCE, {_IS_DELAYED} AS Is_Delayed
FROM flights
WHERE CANCELLED = 0 AND DIVERTED = 0
  AND FLIGHT_ID IS NOT NULL AND AIRLINE IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
  AND FL_DATE IS NOT NULL AND CRS_DEP_TIME IS NOT NULL
  AND CRS_ELAPSED_TIME IS NOT NULL AND NOT isnan(CRS_ELAPSED_TIME)
  AND DISTANCE IS NOT NULL AND NOT isnan(DISTANCE)
"""

# Reference SQL (DuckDB): rows kept and delayed per profile against rows in and operated.
CLEANING_AUDIT_SQL = f"""
WITH totals AS (
  SELECT count(*) AS rows_in, count(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0) AS rows_operated
  FROM flights
), kept AS (
  SELECT 'strict' AS profile, count(*) AS rows_clean, sum(Is_Delayed) AS rows_delayed
  FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
  UNION ALL SELECT 'basic', count(*), sum(Is_Delayed) FROM ({CLEAN_FLIGHTS_BASIC_SQL}) b
  UNION ALL SELECT 'relaxed', count(*), sum(Is_Delayed) FROM ({CLEAN_FLIGHTS_RELAXED_SQL}) r
  UNION ALL SELECT 'minimal', count(*), sum(Is_Delayed) FROM ({CLEAN_FLIGHTS_MINIMAL_SQL}) m
)
SELECT profile, rows_in, rows_operated, CAST(rows_clean AS BIGINT) AS rows_clean,
       CAST(coalesce(rows_delayed, 0) AS BIGINT) AS rows_delayed
FROM kept CROSS JOIN totals
"""

# Reference SQL (DuckDB): operated rows breaking each strict rule.
RULE_VIOLATION_COUNTS_SQL = """
WITH op AS (
  SELECT *, DISTANCE / (CRS_ELAPSED_TIME / 60) AS speed FROM flights
  WHERE CANCELLED = 0 AND DIVERTED = 0
), c AS (
  SELECT count(*) AS operated,
    count(*) FILTER (WHERE NOT (CRS_DEP_TIME BETWEEN 0 AND 2359 AND CRS_DEP_TIME % 100 < 60)) AS dep_time,
    count(*) FILTER (WHERE NOT (CRS_ARR_TIME BETWEEN 0 AND 2359 AND CRS_ARR_TIME % 100 < 60)) AS arr_time,
    count(*) FILTER (WHERE NOT (DISTANCE > 10 AND DISTANCE < 10000)) AS distance,
    count(*) FILTER (WHERE NOT (CRS_ELAPSED_TIME > 10)) AS duration,
    count(*) FILTER (WHERE NOT coalesce(CRS_ELAPSED_TIME <> 0 AND speed > 50 AND speed < 700, false)) AS speed,
    count(*) FILTER (WHERE ORIGIN = DEST) AS same_endpoints,
    count(*) FILTER (WHERE AIRLINE = '' OR ORIGIN = '' OR DEST = '') AS empty_key,
    count(*) FILTER (WHERE FL_DATE IS NULL OR AIRLINE IS NULL OR ORIGIN IS NULL OR DEST IS NULL
                     OR CRS_DEP_TIME IS NULL OR CRS_ARR_TIME IS NULL OR CRS_ELAPSED_TIME IS NULL
                     OR DISTANCE IS NULL) AS null_value
  FROM op
)
SELECT rule, CAST(violations AS BIGINT) AS violations,
       CASE WHEN operated > 0 THEN violations / operated END AS share
FROM c UNPIVOT (violations FOR rule IN (dep_time, arr_time, distance, duration, speed,
                                        same_endpoints, empty_key, null_value))
"""

# Reference SQL (DuckDB): calendar, route and band columns of strict clean flights.
DERIVE_FLIGHT_FEATURES_SQL = f"""
SELECT FLIGHT_ID, CAST(month(FL_DATE) AS INTEGER) AS Month, CAST(isodow(FL_DATE) AS INTEGER) AS Day_Num,
       CAST(dayofweek(FL_DATE) + 1 AS INTEGER) AS DayOfWeek, strftime(FL_DATE, '%a') AS Day_Name,
       ORIGIN || '-' || DEST AS Route, ORIGIN || ' -> ' || DEST AS Route_Label,
       CASE WHEN DISTANCE <= 250 THEN '1. (0-250 mi)' WHEN DISTANCE <= 500 THEN '2. (251-500 mi)'
            WHEN DISTANCE <= 750 THEN '3. (501-750 mi)' WHEN DISTANCE <= 1000 THEN '4. (751-1000 mi)'
            WHEN DISTANCE <= 1500 THEN '5. (1001-1500 mi)' WHEN DISTANCE <= 2500 THEN '6. (1501-2500 mi)'
            ELSE '7. (2501+ mi)' END AS Fine_Band,
       CASE WHEN DISTANCE <= 500 THEN '1. Short (<500 mi)' WHEN DISTANCE <= 1000 THEN '2. Medium (501-1000 mi)'
            WHEN DISTANCE <= 2000 THEN '3. Long (1001-2000 mi)' ELSE '4. Very Long (>2000 mi)' END AS Coarse_Band,
       CAST(floor(DepHour / 6) AS DOUBLE) AS TimeBin
FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
"""

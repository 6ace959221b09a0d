"""Keeping the flight table current: latest delivery per flight, corrections, reference checks.

* ``latest_flight_records``: one row per ``FLIGHT_ID``, the greatest
  ``LOADED_AT``. Planned as a ranked window limited to one row per key;
  Spark inserts a group limit before the shuffle as well as after it, so each
  task ships at most one row per flight however often it was redelivered.
* ``apply_corrections``: replays carrier and airport corrections over the
  latest records. Corrections are aggregated per flight first (partial
  aggregation, skew-safe), then joined by ``FLIGHT_ID``; both sides are
  hash-partitioned on that key, so the join adds no further shuffle.
* ``unknown_airport_flights``: rows whose origin or destination code is not
  in the airport list, via two map-side lookups against the (size-checked,
  broadcast) code list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import fits_broadcast

CORRECTED_FIELDS = ("ARR_DELAY", "CANCELLED", "DIVERTED")


def latest_by(df: DataFrame, keys, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (a ranked window limited to 1)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_flight_records(flights: DataFrame, key: str = "FLIGHT_ID",
                          version: str = "LOADED_AT") -> DataFrame:
    """Latest delivered version of each flight; repeated and superseded rows removed.

    Rows equal in key and version are identical copies, so keeping any one
    of them is exact.
    """
    return latest_by(flights, [key], version)


def distinct_corrections(corrections: DataFrame) -> DataFrame:
    """One row per ``CORRECTION_ID`` (repeats of a correction are copies)."""
    return corrections.dropDuplicates(["CORRECTION_ID"])


def corrections_per_flight(corrections: DataFrame) -> DataFrame:
    """Per flight: the last non-null value of each corrected field, in (REVISED_AT, CORRECTION_ID) order.

    ``max_by`` skips rows whose ordering key is null, so a correction that
    leaves a field unset never wins that field.
    """
    order = F.struct("REVISED_AT", "CORRECTION_ID")
    last = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f"_new_{f}")
        for f in CORRECTED_FIELDS
    ]
    return distinct_corrections(corrections).groupBy("FLIGHT_ID").agg(
        *last,
        F.max("REVISED_AT").alias("last_revised_at"),
        F.count(F.lit(1)).alias("corrections_applied"),
    )


def apply_corrections(latest: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the latest flight records.

    A field ends with the value of the last correction that sets it, else the
    delivered value. Corrections naming unknown flights change nothing.
    Recomputing from the delivered values makes a rerun with the same
    corrections give the same table.
    """
    per_flight = corrections_per_flight(corrections)
    merged = latest.join(per_flight, on="FLIGHT_ID", how="left")
    return merged.select(
        "FLIGHT_ID",
        *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in CORRECTED_FIELDS],
        "LOADED_AT",
        "last_revised_at",
        F.coalesce(F.col("corrections_applied"), F.lit(0)).cast("bigint").alias("corrections_applied"),
    )


def corrected_records(latest: DataFrame, corrections: DataFrame) -> DataFrame:
    """The latest flight records, whole, with corrected delay, cancellation and diversion in place."""
    per_flight = corrections_per_flight(corrections)
    merged = latest.join(per_flight, on="FLIGHT_ID", how="left")
    return merged.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in CORRECTED_FIELDS else c for c in latest.columns])


def orphan_corrections(latest: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections naming a flight the table does not have, set aside for the sender."""
    return distinct_corrections(corrections).join(
        latest.select("FLIGHT_ID"), on="FLIGHT_ID", how="left_anti"
    )


def unknown_airport_flights(flights: DataFrame, airports: DataFrame,
                            max_broadcast_rows: int = 100_000) -> DataFrame:
    """Flight rows whose ORIGIN or DEST is not an exact AIRPORT_CODE of the airport list."""
    codes = airports.select(F.col("AIRPORT_CODE").alias("_code")).distinct()
    if fits_broadcast(codes, max_broadcast_rows):
        codes = F.broadcast(codes)
    o = codes.select(F.col("_code").alias("_o"))
    d = codes.select(F.col("_code").alias("_d"))
    flagged = (
        flights.select("FLIGHT_ID", "LOADED_AT", "ORIGIN", "DEST")
        .join(o, F.col("ORIGIN") == F.col("_o"), "left")
        .join(d, F.col("DEST") == F.col("_d"), "left")
        .select(
            "FLIGHT_ID", "LOADED_AT", "ORIGIN", "DEST",
            F.col("_o").isNull().alias("unknown_origin"),
            F.col("_d").isNull().alias("unknown_dest"),
        )
    )
    return flagged.filter(F.col("unknown_origin") | F.col("unknown_dest"))


# Reference SQL (DuckDB): latest delivered row per flight.
LATEST_FLIGHT_RECORDS_SQL = """
SELECT * EXCLUDE (rn, LOADED_AT), CAST(LOADED_AT AS TIMESTAMP) AS LOADED_AT FROM (
  SELECT *, row_number() OVER (PARTITION BY FLIGHT_ID ORDER BY LOADED_AT DESC) AS rn FROM flights
) t WHERE rn = 1
"""

# Reference SQL (DuckDB): corrections replayed over the latest flight rows.
APPLY_FLIGHT_CORRECTIONS_SQL = f"""
WITH latest AS ({LATEST_FLIGHT_RECORDS_SQL}),
corr AS (SELECT DISTINCT ON (CORRECTION_ID) * FROM flight_corrections),
agg AS (
  SELECT FLIGHT_ID,
    arg_max(ARR_DELAY, (REVISED_AT, CORRECTION_ID)) FILTER (WHERE ARR_DELAY IS NOT NULL) AS a,
    arg_max(CANCELLED, (REVISED_AT, CORRECTION_ID)) FILTER (WHERE CANCELLED IS NOT NULL) AS c,
    arg_max(DIVERTED, (REVISED_AT, CORRECTION_ID)) FILTER (WHERE DIVERTED IS NOT NULL) AS d,
    max(REVISED_AT) AS last_revised_at, count(*) AS n
  FROM corr GROUP BY FLIGHT_ID
)
SELECT l.FLIGHT_ID, coalesce(agg.a, l.ARR_DELAY) AS ARR_DELAY, coalesce(agg.c, l.CANCELLED) AS CANCELLED,
       coalesce(agg.d, l.DIVERTED) AS DIVERTED, l.LOADED_AT, CAST(agg.last_revised_at AS TIMESTAMP) AS last_revised_at,
       CAST(coalesce(agg.n, 0) AS BIGINT) AS corrections_applied
FROM latest l LEFT JOIN agg USING (FLIGHT_ID)
"""

# Reference SQL (DuckDB): flight rows with an origin or destination missing from airports.
UNKNOWN_AIRPORT_FLIGHTS_SQL = """
SELECT FLIGHT_ID, CAST(LOADED_AT AS TIMESTAMP) AS LOADED_AT, ORIGIN, DEST,
       ORIGIN NOT IN (SELECT AIRPORT_CODE FROM airports) AS unknown_origin,
       DEST NOT IN (SELECT AIRPORT_CODE FROM airports) AS unknown_dest
FROM flights
WHERE ORIGIN NOT IN (SELECT AIRPORT_CODE FROM airports) OR DEST NOT IN (SELECT AIRPORT_CODE FROM airports)
"""

"""What late arrivals cost: missed onward connections, and delay that an aircraft carries on.

Connections are pairs of legs, an arrival and a later departure of the same carrier at the
same airport. They are counted, not listed. Departures are dealt out by airport, carrier
and stretch of time, and each arrival visits the one or two stretches in which it connects.
There, sorting tells how many departures lie in its window, and how many of them left too early
to be caught, in steps that grow with the legs and not with the pairs. A hub's legs spread over
as many tasks as it has stretches of time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIMES = ("CRS_DEP_AT", "CRS_ARR_AT", "DEP_AT", "ARR_AT")


def flown_legs(legs: DataFrame) -> DataFrame:
    """Distinct legs that weren't cancelled and whose four times are known."""
    return legs.dropDuplicates(["LEG_ID"]).where(F.col("CANCELLED") == 0).dropna(subset=list(TIMES))


# ---------------------------------------------------------------- connections
def count_below(values: np.ndarray, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, how many of ``values[lo:hi]`` are below ``limit``.

    Works on the ranks of the values, one binary digit after another: those with digit 0
    move to the front, and each query follows its limit's digits into one of the halves.
    """
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values))
    limit = np.searchsorted(values[order], limit)
    found = np.zeros(len(lo), np.int64)
    for digit in reversed(range(len(values).bit_length())):
        one = (ranks >> digit) & 1 == 1
        zeros = np.concatenate([[0], np.cumsum(~one)])
        above = (limit >> digit) & 1 == 1
        found += np.where(above, zeros[hi] - zeros[lo], 0)
        lo = np.where(above, zeros[-1] + lo - zeros[lo], zeros[lo])
        hi = np.where(above, zeros[-1] + hi - zeros[hi], zeros[hi])
        ranks = np.concatenate([ranks[~one], ranks[one]])
    return found


def whole_groups(batches, keys: list[str]):
    """Tables of whole groups from batches that are sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in keys]
        other = np.zeros(batch.num_rows, bool)
        for k, value in zip(keys, last):
            other |= pc.not_equal(batch.column(k), value).to_numpy(zero_copy_only=False)
        start = int(np.flatnonzero(other)[-1]) + 1 if other.any() else 0
        if start or (held and [held[-1].column(k)[-1] for k in keys] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


_PLACE = ["AIRPORT", "AIRLINE_CODE", "stretch"]


def _count_connections(batches):
    """Connections and missed ones for each arrival's place; ``opens`` is null for departures."""
    for table in whole_groups(batches, _PLACE):
        change = np.zeros(table.num_rows, bool)
        for key in _PLACE:
            column = table.column(key).combine_chunks()
            change[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        group = np.cumsum(change)
        far = np.unique(table.column("far_end").to_numpy(), return_inverse=True)[1]
        pair = group * (far.max() + 1) + far
        departs = table.column("opens").combine_chunks().is_null().to_numpy(zero_copy_only=False)
        opens, closes, at, actual = (table.column(c).combine_chunks().fill_null(0).to_numpy() for c in
                                     ("opens", "closes", "at", "actual"))
        span = int(max(at.max(), closes.max())) + 1
        arrives = ~departs
        counts = []
        for owner in (group, pair):  # all departures in the window, less those back to where the arrival came from
            order = np.lexsort((at[departs], owner[departs]))
            places = (owner[departs] * span + at[departs])[order]
            lo = np.searchsorted(places, owner[arrives] * span + opens[arrives], side="left")
            hi = np.searchsorted(places, owner[arrives] * span + closes[arrives], side="right")
            counts.append((hi - lo, count_below(actual[departs][order], lo, hi, actual[arrives])))
        yield pa.RecordBatch.from_arrays([
            *(table.column(k).combine_chunks().filter(pa.array(arrives)) for k in _PLACE[:2]),
            pa.array(counts[0][0] - counts[1][0]), pa.array(counts[0][1] - counts[1][1])],
            names=[*_PLACE[:2], "connections", "missed"])


def missed_connections(legs: DataFrame, min_gap: int = 30, max_gap: int = 240) -> DataFrame:
    """Planned and missed connections per airport and carrier.

    A departure connects if it is planned ``min_gap`` to ``max_gap`` minutes after the planned
    arrival and doesn't go back to where the arrival came from. It is missed if less than ``min_gap``
    minutes remain between the actual times.
    """
    if not 0 <= min_gap <= max_gap:
        raise ValueError(f"gaps must be in order and not negative, got {min_gap} and {max_gap}")
    legs = flown_legs(legs)
    minute = 60_000_000
    width = (max_gap + 1) * minute
    arrival, departure = F.unix_micros("CRS_ARR_AT"), F.unix_micros("CRS_DEP_AT")
    first, last = arrival + min_gap * minute, arrival + max_gap * minute

    def stretch(time):
        return F.floor(time / width)

    departures = legs.select(
        F.col("ORIGIN").alias("AIRPORT"), "AIRLINE_CODE", stretch(departure).alias("stretch"), F.col("DEST").alias("far_end"),
        F.pmod(departure, F.lit(width)).alias("at"), F.unix_micros("DEP_AT").alias("actual"))
    arrivals = legs.select(
        F.col("DEST").alias("AIRPORT"), "AIRLINE_CODE", F.col("ORIGIN").alias("far_end"),
        F.explode(F.sequence(stretch(first), stretch(last))).alias("stretch"), first.alias("first"), last.alias("last"),
        (F.unix_micros("ARR_AT") + min_gap * minute).alias("actual")
    ).withColumn("opens", F.greatest(F.col("first") - F.col("stretch") * width, F.lit(0))) \
        .withColumn("closes", F.least(F.col("last") - F.col("stretch") * width, F.lit(width - 1))).drop("first", "last")
    placed = departures.unionByName(arrivals, allowMissingColumns=True).dropna(subset=["AIRPORT", "AIRLINE_CODE", "far_end"])
    counted = placed.repartition(*_PLACE).sortWithinPartitions(*_PLACE).mapInArrow(
        _count_connections, "AIRPORT string, AIRLINE_CODE string, connections bigint, missed bigint")
    total = counted.groupBy("AIRPORT", "AIRLINE_CODE").agg(
        F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return total.where("connections > 0").withColumn("missed_rate", F.col("missed") / F.col("connections"))


# ---------------------------------------------------------------- rotations
def rotation_delays(legs: DataFrame, turn_minutes: float = 30) -> DataFrame:
    """Delay that each leg takes over from the aircraft's leg before it, and how many legs in a row do so.

    An aircraft's legs are taken in planned order. Legs that start elsewhere than the last one
    ended have no row and end a chain, as does a leg that takes over no delay. ``carried_delay`` is the part
    of the departure delay for which the aircraft wasn't ready, ``turn_minutes`` after its arrival.
    """
    legs = flown_legs(legs).where(F.col("TAIL_NUMBER") != "")
    in_order = Window.partitionBy("TAIL_NUMBER").orderBy("CRS_DEP_AT", "LEG_ID")

    def minutes(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / 60_000_000

    inbound = F.lag(F.struct("LEG_ID", "DEST", "CRS_ARR_AT", "ARR_AT")).over(in_order)
    turned = legs.select("LEG_ID", "TAIL_NUMBER", "ORIGIN", "CRS_DEP_AT", "DEP_AT", inbound.alias("inbound"))
    late = minutes("DEP_AT", "CRS_DEP_AT")
    carried = F.greatest(F.lit(0.0), F.least(minutes("inbound.ARR_AT", "CRS_DEP_AT") + turn_minutes, late))
    follows = F.coalesce(F.col("ORIGIN") == F.col("inbound.DEST"), F.lit(False))
    delays = turned.select(
        "LEG_ID", "TAIL_NUMBER", "CRS_DEP_AT", follows.alias("follows"), F.col("inbound.LEG_ID").alias("inbound_leg_id"),
        minutes("inbound.ARR_AT", "inbound.CRS_ARR_AT").alias("inbound_delay"), late.alias("departure_delay"),
        F.when(follows, carried).otherwise(0.0).alias("carried_delay"))
    # A leg without carried delay opens a new chain, and is its place 0.
    chain = F.count_if(F.col("carried_delay") == 0).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    chained = delays.withColumn("chain", chain)
    place = F.count_if(F.col("carried_delay") > 0).over(
        Window.partitionBy("TAIL_NUMBER", "chain").orderBy("CRS_DEP_AT", "LEG_ID").rowsBetween(Window.unboundedPreceding, 0))
    return chained.withColumn("chain_legs", place).where("follows").select(
        "LEG_ID", "TAIL_NUMBER", "inbound_leg_id", "inbound_delay", "departure_delay", "carried_delay", "chain_legs")


_FLOWN_SQL = """
SELECT * FROM (SELECT DISTINCT ON (LEG_ID) * FROM aircraft_legs) d
WHERE CANCELLED = 0 AND CRS_DEP_AT IS NOT NULL AND CRS_ARR_AT IS NOT NULL AND DEP_AT IS NOT NULL AND ARR_AT IS NOT NULL
"""

# Reference SQL (DuckDB): every connecting pair of legs, counted.
MISSED_CONNECTIONS_SQL = f"""
WITH legs AS ({_FLOWN_SQL})
SELECT a.DEST AS AIRPORT, a.AIRLINE_CODE, count(*) AS connections,
       count(*) FILTER (WHERE d.DEP_AT - a.ARR_AT < INTERVAL 30 MINUTES) AS missed,
       count(*) FILTER (WHERE d.DEP_AT - a.ARR_AT < INTERVAL 30 MINUTES) / count(*) AS missed_rate
FROM legs a JOIN legs d ON d.AIRLINE_CODE = a.AIRLINE_CODE AND d.ORIGIN = a.DEST AND d.DEST <> a.ORIGIN
  AND d.CRS_DEP_AT BETWEEN a.CRS_ARR_AT + INTERVAL 30 MINUTES AND a.CRS_ARR_AT + INTERVAL 240 MINUTES
GROUP BY a.DEST, a.AIRLINE_CODE
"""

# Reference SQL (DuckDB): each leg with the one before it, and the chain of carried delays it stands in.
ROTATION_DELAYS_SQL = f"""
WITH legs AS (SELECT * FROM ({_FLOWN_SQL}) f WHERE TAIL_NUMBER <> ''),
turned AS (
  SELECT LEG_ID, TAIL_NUMBER, CRS_DEP_AT, coalesce(ORIGIN = lag(DEST) OVER w, false) AS follows, lag(LEG_ID) OVER w AS inbound_leg_id,
         (epoch_us(lag(ARR_AT) OVER w) - epoch_us(lag(CRS_ARR_AT) OVER w)) / 60000000 AS inbound_delay,
         (epoch_us(DEP_AT) - epoch_us(CRS_DEP_AT)) / 60000000 AS departure_delay,
         (epoch_us(lag(ARR_AT) OVER w) - epoch_us(CRS_DEP_AT)) / 60000000 + 30 AS unready
  FROM legs WINDOW w AS (PARTITION BY TAIL_NUMBER ORDER BY CRS_DEP_AT, LEG_ID)
), carried AS (
  SELECT *, CASE WHEN follows THEN greatest(0, least(unready, departure_delay)) ELSE 0 END AS carried_delay,
         row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY CRS_DEP_AT, LEG_ID) AS place
  FROM turned
), chained AS (
  SELECT *, place - coalesce(max(CASE WHEN carried_delay = 0 THEN place END)
                             OVER (PARTITION BY TAIL_NUMBER ORDER BY place), 0) AS chain_legs FROM carried
)
SELECT LEG_ID, TAIL_NUMBER, inbound_leg_id, inbound_delay, departure_delay, carried_delay, chain_legs
FROM chained WHERE follows
"""

"""Connections and rotations against plain loops, on made-up legs with a crowded hub and ties."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from conftest import rows_of

from tarmac.operators.connections import count_below, missed_connections, rotation_delays, whole_groups

SCHEMA = ("LEG_ID long, TAIL_NUMBER string, AIRLINE_CODE string, ORIGIN string, DEST string, CRS_DEP_AT timestamp, "
          "CRS_ARR_AT timestamp, DEP_AT timestamp, ARR_AT timestamp, CANCELLED double")


def _legs(seed: int, n: int):
    """Legs that mostly start or end at HUB, on round minutes so that many times are equal."""
    rng, start = random.Random(seed), datetime(2023, 7, 1)
    rows = []
    for i in range(n):
        ends = ["HUB", rng.choice("ABCD")]
        rng.shuffle(ends)
        planned = start + timedelta(minutes=10 * rng.randrange(300))
        lands = planned + timedelta(minutes=10 * rng.randint(3, 20))
        left, landed = (t + timedelta(minutes=rng.choice([-5, 0, 0, 10, 45, 120])) for t in (planned, lands))
        rows.append((i, rng.choice(["T1", "T2", "", None, "T3"]), rng.choice("XXXY"), *ends, planned, lands, left, landed,
                     rng.choice([0.0] * 9 + [1.0, None])))
    return rows + rows[:20]


def _flown(rows):
    return [r for r in dict((r[0], r) for r in rows).values() if r[9] == 0.0]


def test_connections_match_listing_all_pairs(spark):
    rows = _legs(1, 900)
    counts = defaultdict(lambda: [0, 0])
    for a in _flown(rows):
        for d in _flown(rows):
            gap = (d[5] - a[6]).total_seconds() / 60
            if a[2] == d[2] and d[3] == a[4] and d[4] != a[3] and 30 <= gap <= 240:
                counts[a[4], a[2]][0] += 1
                counts[a[4], a[2]][1] += (d[7] - a[8]).total_seconds() < 30 * 60
    expected = [(*place, n, missed, missed / n) for place, (n, missed) in counts.items()]
    assert rows_of(missed_connections(spark.createDataFrame(rows, SCHEMA)).collect()) == rows_of(expected)
    assert missed_connections(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rotations_match_a_plain_loop(spark):
    rows = _legs(2, 600)
    expected, last, chains = [], {}, defaultdict(int)
    for leg in sorted((r for r in _flown(rows) if r[1]), key=lambda r: (r[1], r[5], r[0])):
        inbound, last[leg[1]] = last.get(leg[1]), leg
        if inbound is None or inbound[4] != leg[3]:
            chains[leg[1]] = 0
            continue
        late, unready = ((a - b).total_seconds() / 60 for a, b in ((leg[7], leg[5]), (inbound[8], leg[5])))
        carried = max(0.0, min(unready + 30, late))
        chains[leg[1]] = chains[leg[1]] + 1 if carried > 0 else 0
        expected.append((leg[0], leg[1], inbound[0], (inbound[8] - inbound[6]).total_seconds() / 60, late, carried, chains[leg[1]]))
    assert max(r[-1] for r in expected) >= 2
    assert rows_of(rotation_delays(spark.createDataFrame(rows, SCHEMA)).collect()) == rows_of(expected)


def test_counting_below_limits():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 64, 200):
        values, ends = rng.integers(0, 20, n), np.sort(rng.integers(0, n + 1, (2, 50)), axis=0)
        limit = rng.integers(-1, 22, 50)
        expected = [(values[lo:hi] < x).sum() for lo, hi, x in zip(*ends, limit)]
        assert count_below(values, *ends, limit).tolist() == expected


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 4]
    for size in range(1, 12):
        batches = [pa.RecordBatch.from_pydict({"k": keys[i:i + size]}) for i in range(0, len(keys), size)]
        tables = [t.column("k").to_pylist() for t in whole_groups(batches, ["k"])]
        assert sum(tables, []) == keys
        assert sum(len(set(t)) for t in tables) == 4

"""Joins against small reference tables, with the broadcast decision checked.

A side is broadcast only after counting it with a bounded query
(``limit(max_rows + 1).count()`` reads at most ``max_rows + 1`` rows), so a
reference table that unexpectedly grows falls back to a shuffle join instead
of exhausting executor memory. Adaptive execution stays free to split skewed
partitions of that shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = 100_000) -> DataFrame:
    """Join ``big`` to a reference table, broadcasting it only when its size is proven small."""
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)

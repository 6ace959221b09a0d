"""Column expressions shared by cleaning, reports and features.

Every helper returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter day names, Monday first (ISO order).
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Fine distance bands: inclusive upper edge in miles, and the band label.
FINE_BANDS = (
    (250, "1. (0-250 mi)"),
    (500, "2. (251-500 mi)"),
    (750, "3. (501-750 mi)"),
    (1000, "4. (751-1000 mi)"),
    (1500, "5. (1001-1500 mi)"),
    (2500, "6. (1501-2500 mi)"),
    (None, "7. (2501+ mi)"),
)

# Coarse distance bands: inclusive upper edge in miles, and the band label.
# The first label says "<500" but 500 itself falls in it.
COARSE_BANDS = (
    (500, "1. Short (<500 mi)"),
    (1000, "2. Medium (501-1000 mi)"),
    (2000, "3. Long (1001-2000 mi)"),
    (None, "4. Very Long (>2000 mi)"),
)

DISTANCE_SCHEMES = {"fine": FINE_BANDS, "coarse": COARSE_BANDS}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def operated(cancelled: str | Column = "CANCELLED", diverted: str | Column = "DIVERTED") -> Column:
    """Flight actually flew to its destination.

    A null flag makes the predicate null, which filters and conditional
    counts treat as false; keeping it a plain conjunction lets Spark push
    both comparisons into the Parquet scan.
    """
    return (col(cancelled) == 0) & (col(diverted) == 0)


def valid_hhmm(c: str | Column, check_minutes: bool = True) -> Column:
    """HHMM clock value in 0..2359, optionally with minutes below 60."""
    c = col(c)
    ok = (c >= 0) & (c <= 2359)
    if check_minutes:
        ok = ok & (c % 100 < 60)
    return ok


def speed_mph(distance: str | Column = "DISTANCE", minutes: str | Column = "CRS_ELAPSED_TIME") -> Column:
    """Miles / (minutes / 60), null instead of an error when minutes is 0.

    The operation order matches the validation rule so boundary rows agree.
    """
    return F.try_divide(col(distance), F.try_divide(col(minutes), F.lit(60.0)))


def is_delayed(delay: str | Column = "ARR_DELAY", minutes: float = 15) -> Column:
    """1 when the arrival delay is above ``minutes`` or NaN, else 0 (null included)."""
    d = col(delay)
    return F.when((d > minutes) | F.isnan(d), F.lit(1)).otherwise(F.lit(0)).cast("int")


def dep_hour(hhmm: str | Column = "CRS_DEP_TIME") -> Column:
    """Hour of a packed HHMM time: floor(HHMM / 100)."""
    return F.floor(col(hhmm) / 100).cast("int")


def route_key(origin: str | Column = "ORIGIN", dest: str | Column = "DEST") -> Column:
    """Directed route key such as ``JFK-LAX``; null when an end is null."""
    return F.concat(col(origin), F.lit("-"), col(dest))


def route_label(origin: str | Column = "ORIGIN", dest: str | Column = "DEST") -> Column:
    """Display form of a route, ``JFK -> LAX``."""
    return F.concat(col(origin), F.lit(" -> "), col(dest))


def month_of(date: str | Column = "FL_DATE") -> Column:
    return F.month(col(date)).cast("int")


def year_of(date: str | Column = "FL_DATE") -> Column:
    return F.year(col(date)).cast("int")


def weekday_sunday_first(date: str | Column = "FL_DATE") -> Column:
    """Sunday = 1 to Saturday = 7."""
    return F.dayofweek(col(date)).cast("int")


def weekday_iso(date: str | Column = "FL_DATE") -> Column:
    """Monday = 1 to Sunday = 7."""
    return (F.weekday(col(date)) + 1).cast("int")


def weekday_name(date: str | Column = "FL_DATE") -> Column:
    """'Mon' to 'Sun', independent of the JVM locale."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.element_at(names, weekday_iso(date))


def distance_band(miles: str | Column = "DISTANCE", scheme: str = "fine") -> Column:
    """Labelled distance band with inclusive upper edges."""
    bands = DISTANCE_SCHEMES[scheme]
    m = col(miles)
    expr = None
    for edge, label in bands:
        if edge is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(m <= edge, F.lit(label))
        else:
            expr = expr.when(m <= edge, F.lit(label))
    return F.when(m.isNull(), F.lit(None).cast("string")).otherwise(expr)


def time_bin(hour: str | Column = "DepHour") -> Column:
    """Part of the day for hours 0..23: 0 night, 1 morning, 2 afternoon, 3 evening."""
    return F.floor(col(hour) / 6).cast("double")


def positive_score(probability: str | Column = "probability") -> Column:
    """Probability of the positive class from an ML vector or an array column."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(col(probability))[1]


def present(c: str | Column, dtype: str) -> Column:
    """True when a value is neither null nor, for floating types, NaN."""
    c = col(c)
    ok = c.isNotNull()
    if dtype in ("double", "float"):
        ok = ok & ~F.isnan(c)
    return ok

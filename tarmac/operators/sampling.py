"""Reproducible sampling, splitting and class rebalancing.

Every random choice is a uniform draw computed from text
``<purpose>:<seed>:<key>`` with md5: ``first 8 hex digits / 2**32``. The
draw depends only on the row's key, never on partitioning or task order, so
results repeat exactly on any cluster size and survive executor loss and
recomputation. Each purpose (``sample``, ``split``, ``holdout``, ``balance``, ``fold``)
has its own prefix so draws are independent of one another.

* Sampling and splitting draw by ``FLIGHT_ID``: all rows of one flight go
  the same way and no flight lands on both sides of a split.
* Rebalancing draws each row of a sampled class independently: the key is the flight, a hash
  of the row's content and its copy number among identical rows, so
  identical copies get different draws while the result stays
  deterministic. Copies are counted with an aggregation, never gathered
  into one task.

Class counts for the rebalancing fractions come from one conditional
aggregation (two numbers reach the driver).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators import reports
from tarmac.operators.cleaning import CLEAN_FLIGHTS_STRICT_SQL

KEY = "FLIGHT_ID"
LABEL = "Is_Delayed"


def uniform_draw(purpose: str, seed: int, *keys: str | Column) -> Column:
    """Uniform value in [0, 1) from md5 of ``purpose:seed:key[:key...]``."""
    parts = [F.lit(f"{purpose}:{seed}")]
    for k in keys:
        parts += [F.lit(":"), (F.col(k) if isinstance(k, str) else k).cast("string")]
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def sample(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str = KEY) -> DataFrame:
    """Bernoulli sample: each flight kept with probability ``fraction``, all its rows together."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return df.filter(uniform_draw("sample", seed, key) < F.lit(float(fraction)))


def split_column(weights=(0.8, 0.2), names=("train", "test"), seed: int = 42, key: str = KEY,
                 purpose: str = "split") -> Column:
    """Name of the side each flight falls on, from normalised cumulative weights.

    A split nested inside another one (such as a validation part of the
    training rows) must use its own ``purpose``; reusing the outer draw would
    send every row to the same side.
    """
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights) or len(weights) != len(names):
        raise ValueError("weights must be non-negative, not all zero, one per name")
    u = uniform_draw(purpose, seed, key)
    bound = 0.0
    expr = None
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < bound, F.lit(name)) if expr is None else expr.when(u < bound, F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str = KEY) -> DataFrame:
    """Every row once with ``split`` 'train' or 'test'; a flight's rows share one side."""
    return df.withColumn("split", split_column(weights, ("train", "test"), seed, key))


def train_and_test(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str = KEY):
    """The two sides of ``train_test_split`` as separate frames, without the split column."""
    side = split_column(weights, ("train", "test"), seed, key)
    return df.filter(side == "train"), df.filter(side == "test")


def fold_column(k: int, seed: int = 42, key: str = KEY) -> Column:
    """Fold number 0..k-1 per flight, for cross-validation by flight."""
    return F.least(F.floor(uniform_draw("fold", seed, key) * k), F.lit(k - 1)).cast("int")


def class_counts(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """(delayed, on-time) row counts, from one aggregation."""
    row = reports.class_balance(df, label).select("delayed", "on_time").first()
    return int(row["delayed"]), int(row["on_time"])


# Copies of one row beyond this many are expanded in chunks spread over tasks.
COPY_CHUNK = 100_000


def row_draw(df: DataFrame, purpose: str, seed: int, key: str) -> DataFrame:
    """Adds ``_u``, an independent draw per row, even for identical copies.

    Identical rows are first counted (a hash aggregation, folded map-side, so
    a row repeated a billion times costs one partial row per task), then
    expanded back to one row per copy. Each copy is drawn from its key, a
    hash of its content and its copy number, so the result is exact and does
    not depend on partitioning. A row with more than ``COPY_CHUNK`` copies is
    cut into chunks that are spread over tasks before expanding, so no single
    task has to emit all of a heavily repeated row.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).withColumn("_h", F.xxhash64(*cols))
    light = counted.filter(F.col("_m") <= COPY_CHUNK).select(
        *cols, "_h", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_m"))).alias("_copy")
    )
    last_chunk = F.floor((F.col("_m") - 1) / COPY_CHUNK)
    heavy = (
        counted.filter(F.col("_m") > COPY_CHUNK)
        .select(*cols, "_h", "_m", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)).alias("_chunk"))
        .repartition("_h", "_chunk")
        .select(
            *cols, "_h",
            F.explode(F.sequence(
                F.col("_chunk") * COPY_CHUNK + 1,
                F.least(F.col("_m"), (F.col("_chunk") + 1) * COPY_CHUNK),
            )).alias("_copy"),
        )
    )
    copies = light.unionByName(heavy)
    return copies.withColumn("_u", uniform_draw(purpose, seed, key, "_h", "_copy")).drop("_h", "_copy")


def _rebalance(df: DataFrame, p_delayed: float, p_on_time: float, seed: int, label: str,
               key: str) -> DataFrame:
    """Rows of each class kept with its probability; a class that is kept whole is passed on as it is."""
    delayed = F.col(label).eqNullSafe(1)
    parts = []
    for side, probability in ((delayed, p_delayed), (~delayed, p_on_time)):
        rows = df.filter(side)
        if probability < 1:
            rows = row_draw(rows, "balance", seed, key).filter(F.col("_u") < F.lit(probability)).select(*df.columns)
        parts.append(rows)
    return combine(*parts)


def _require_both(delayed: int, on_time: int, need_on_time: bool = True) -> None:
    if delayed == 0:
        raise ValueError("cannot rebalance: there are no delayed rows")
    if need_on_time and on_time == 0:
        raise ValueError("cannot rebalance: there are no on-time rows")


def downsample(df: DataFrame, label: str = LABEL, seed: int = 42, key: str = KEY,
               integer_ratio: bool = False, cap: int | None = None, ratio: float = 1.0) -> DataFrame:
    """Rebalance classes by sampling rows.

    * default: every delayed row; on-time rows with probability min(1, D / N);
    * ``integer_ratio``: on-time rows with probability 1 / floor(N / D), or all
      when that ratio is below 1;
    * ``cap``: delayed target T = min(D, cap), kept with min(1, T / D);
      on-time rows with min(1, ratio * T / N).

    An empty class raises ``ValueError`` instead of returning rows.
    """
    delayed, on_time = class_counts(df, label)
    if integer_ratio:
        _require_both(delayed, on_time, need_on_time=False)
        r = on_time // delayed
        p_d, p_n = 1.0, (1.0 / r if r >= 1 else 1.0)
    elif cap is not None:
        _require_both(delayed, on_time)
        target = min(delayed, cap)
        p_d, p_n = min(1.0, target / delayed), min(1.0, ratio * target / on_time)
    else:
        _require_both(delayed, on_time)
        p_d, p_n = 1.0, min(1.0, delayed / on_time)
    return _rebalance(df, p_d, p_n, seed, label, key)


def balanced_split(df: DataFrame, label: str = LABEL, seed: int = 42, weights=(0.8, 0.2),
                   key: str = KEY, **downsample_args) -> DataFrame:
    """Split by flight first, then rebalance the train side only; test keeps the natural mix."""
    train, test = train_and_test(df, weights, seed, key)
    balanced = downsample(train, label, seed, key, **downsample_args)
    return combine(balanced.withColumn("split", F.lit("train")), test.withColumn("split", F.lit("test")))


def combine(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return a.unionByName(b)


def order_by_date(df: DataFrame, date: str = "FL_DATE") -> DataFrame:
    """Global sort by flight date (costs a range shuffle; use only when order matters)."""
    return df.orderBy(date)


def _duck_draw(purpose: str, seed: int, key: str = "FLIGHT_ID") -> str:
    """The md5 draw written in DuckDB SQL, for reference queries."""
    return (f"CAST(('0x' || substr(md5('{purpose}:{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT)"
            " / 4294967296.0")


# Reference SQL (DuckDB): 10% sample of strict clean flights, seed 42.
SAMPLE_FLIGHTS_SQL = f"SELECT * FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s WHERE {_duck_draw('sample', 42)} < 0.1"

# Reference SQL (DuckDB): 80/20 split of strict clean flights by flight, seed 42.
TRAIN_TEST_SPLIT_SQL = (
    f"SELECT *, CASE WHEN {_duck_draw('split', 42)} < 0.8 THEN 'train' ELSE 'test' END AS split "
    f"FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s"
)

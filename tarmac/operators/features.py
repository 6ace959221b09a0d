"""Feature preparation for the delay models, built from MLlib stages.

The stages are plain MLlib transformers and estimators (fitting is a
distributed aggregation; transforming is a narrow map), composed into a
``Pipeline`` that is fitted on training rows only and applied to both sides:

* ``index_categories``: one multi-column ``StringIndexer``; the most frequent
  value gets index 0, ties alphabetically; null and unseen values drop the
  row (``handleInvalid="skip"``).
* ``one_hot``: ``OneHotEncoder`` with the last category as the all-zero
  vector (size k - 1).
* ``time_bins``: ``Bucketizer`` over the departure hour.
* ``assemble``: ``VectorAssembler`` in the order given.
* ``scale_min_max``: ``MinMaxScaler``; a constant slot maps to 0.5.

The report functions (``category_index_table``, ``one_hot_layout``) describe a
fitted index as a small DataFrame computed with aggregations, so it can be
inspected and checked without vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Bucketizer,
    MinMaxScaler,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.cleaning import CLEAN_FLIGHTS_RELAXED_SQL, CLEAN_FLIGHTS_STRICT_SQL

CATEGORIES = ("AIRLINE", "ORIGIN", "DEST")
NUMS_A = ("DepHour", "CRS_ELAPSED_TIME", "DISTANCE")
NUMS_B = ("DepHour", "DISTANCE", "CRS_ELAPSED_TIME")
DAY_SPLITS = (0.0, 6.0, 12.0, 18.0, 24.0)
DAY_SPLITS_25 = (0.0, 6.0, 12.0, 18.0, 25.0)


# MLlib attribute metadata cannot name a category by the empty string, so an
# empty value is indexed under this stand-in label instead.
EMPTY_LABEL = "\u2205"


def category_labels(cols=CATEGORIES) -> SQLTransformer:
    """``<col>_label``: the category as it is, with the empty string replaced by ``EMPTY_LABEL``."""
    exprs = ", ".join(
        f"CASE WHEN `{c}` = '' THEN '{EMPTY_LABEL}' ELSE `{c}` END AS `{c}_label`" for c in cols
    )
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def index_categories(cols=CATEGORIES, invalid: str = "skip") -> StringIndexer:
    """``<col>_idx`` from ``<col>_label`` by descending frequency from 0, ties alphabetical."""
    return StringIndexer(
        inputCols=[f"{c}_label" for c in cols], outputCols=[f"{c}_idx" for c in cols],
        handleInvalid=invalid, stringOrderType="frequencyDesc",
    )


def one_hot(cols=CATEGORIES) -> OneHotEncoder:
    """``<col>_vec`` of size k - 1 from ``<col>_idx``; the last category is all zeros."""
    return OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols], outputCols=[f"{c}_vec" for c in cols], dropLast=True
    )


def time_bins(splits=DAY_SPLITS, input_col: str = "DepHour", output_col: str = "TimeBin") -> Bucketizer:
    """Part of the day; lower edges inclusive, the last edge inclusive, out of range fails."""
    return Bucketizer(splits=list(splits), inputCol=input_col, outputCol=output_col, handleInvalid="error")


def assemble(cols, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error")


def scale_min_max(in_col: str = "raw_features", out_col: str = "features") -> MinMaxScaler:
    return MinMaxScaler(inputCol=in_col, outputCol=out_col)


def feature_pipeline(cats=CATEGORIES, nums=NUMS_A, encode: str = "onehot", splits=None,
                     scale: bool = False, extra=()) -> list:
    """Stages that turn clean flights into ``features``.

    ``encode`` is ``onehot`` (vectors) or ``index`` (category indexes used
    directly, carrying nominal metadata for tree models). ``splits`` adds a
    ``TimeBin`` after the numeric columns; ``extra`` appends more numeric
    columns; ``scale`` min-max scales every slot. One-hot slots already run
    from 0 to 1, so only the numeric columns pass through the scaler, and the
    feature vector stays sparse.
    """
    stages = [category_labels(cats), index_categories(cats)]
    if encode == "onehot":
        stages.append(one_hot(cats))
        cat_cols = [f"{c}_vec" for c in cats]
    elif encode == "index":
        cat_cols = [f"{c}_idx" for c in cats]
    else:
        raise ValueError(f"unknown encoding {encode!r}")
    numeric = list(nums)
    if splits is not None:
        stages.append(time_bins(splits))
        numeric.append("TimeBin")
    numeric += list(extra)
    if scale:
        to_scale = numeric if encode == "onehot" else cat_cols + numeric
        stages += [assemble(to_scale, "raw_features"), scale_min_max("raw_features", "scaled")]
        cols = (cat_cols if encode == "onehot" else []) + ["scaled"]
    else:
        cols = cat_cols + numeric
    stages.append(assemble(cols, "features"))
    return stages


def hot_position(vec: str | Column) -> Column:
    """Index of the 1.0 in a one-hot vector, null for the all-zero vector."""
    arr = vector_to_array(F.col(vec) if isinstance(vec, str) else vec)
    pos = F.array_position(arr, 1.0)
    return F.when(pos > 0, (pos - 1).cast("int"))


# ------------------------------------------------------------ reports on a fitted index
def category_index_table(df: DataFrame, cols=CATEGORIES) -> DataFrame:
    """(column_name, category, count, idx) for every non-null value: the indexer's ordering.

    One pass unpivots the columns and counts values (partial aggregation);
    the ranking window then runs over the per-category counts only, whose
    size is the number of categories, not of rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in cols])
    counts = (
        df.select(F.inline(pairs))
        .filter(F.col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("category").asc())
    return counts.withColumn("idx", (F.row_number().over(order) - 1).cast("double"))


def one_hot_layout(index_table: DataFrame) -> DataFrame:
    """(column_name, category, size, hot): size k - 1, hot = idx except for the last category.

    A column with a single category cannot be one-hot encoded and fails the job.
    """
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    with_k = index_table.withColumn("_k", k)
    size = F.when(F.col("_k") > 1, (F.col("_k") - 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("one-hot encoding needs two categories: "), F.col("column_name")))
        .cast("int")
    )
    return with_k.select(
        "column_name", "category", size.alias("size"),
        F.when(F.col("idx") < F.col("_k") - 1, F.col("idx").cast("int")).alias("hot"),
    )


def encode_categories(df: DataFrame, cols=CATEGORIES, key: str = "FLIGHT_ID") -> DataFrame:
    """Fit index and one-hot stages on ``df`` and apply them to the same rows.

    Returns the key, ``<col>_idx`` and ``<col>_hot`` (the one-hot position,
    null for the all-zero last category) for every row. The position comes
    from the index and the fitted encoder's vector sizes, so no per-row
    vector is built just to find its hot slot.
    """
    model = Pipeline(stages=[category_labels(cols), index_categories(cols), one_hot(cols)]).fit(df)
    sizes = model.stages[-1].categorySizes
    out = model.stages[1].transform(model.stages[0].transform(df))
    hot = []
    for c, k in zip(cols, sizes):
        idx = F.col(f"{c}_idx")
        hot.append(F.when(idx < k - 1, idx.cast("int")).alias(f"{c}_hot"))
    return out.select(key, *[F.col(f"{c}_idx") for c in cols], *hot)


def time_bin_table(df: DataFrame, key: str = "FLIGHT_ID") -> DataFrame:
    """Key, departure hour and its four-part-of-day bin."""
    return time_bins().transform(df).select(key, "DepHour", "TimeBin")


def min_max_scaled(df: DataFrame, cols=("DepHour", "DISTANCE", "CRS_ELAPSED_TIME"),
                   key: str = "FLIGHT_ID") -> DataFrame:
    """Each column rescaled to [0, 1] with its minimum and maximum over ``df`` (constant gives 0.5)."""
    stages = [assemble(cols, "raw_features"), scale_min_max("raw_features", "scaled")]
    out = Pipeline(stages=stages).fit(df).transform(df)
    arr = vector_to_array(F.col("scaled"))
    return out.select(key, *[arr[i].alias(f"{c}_scaled") for i, c in enumerate(cols)])


def assembled_features(df: DataFrame, cats=CATEGORIES, nums=NUMS_A, key: str = "FLIGHT_ID",
                       label: str = "Is_Delayed") -> DataFrame:
    """Key, label and the one-hot-plus-numeric feature vector as an array of doubles."""
    model = Pipeline(stages=feature_pipeline(cats, nums)).fit(df)
    out = model.transform(df)
    return out.select(key, label, vector_to_array(F.col("features")).alias("features"))


def largest_category_count(df: DataFrame, cols=CATEGORIES) -> int:
    """Most distinct values among the columns (one aggregation), for tree split bins."""
    row = df.agg(*[F.countDistinct(c).alias(c) for c in cols]).first()
    return max(int(row[c]) for c in cols)


# ---------------------------------------------------------------- reference SQL
_INDEX = f"""
SELECT column_name, category, count(*) AS count FROM (
  SELECT 'AIRLINE' AS column_name, AIRLINE AS category FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
  UNION ALL SELECT 'ORIGIN', ORIGIN FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
  UNION ALL SELECT 'DEST', DEST FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
) u WHERE category IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB): category index per column, by count then value.
INDEX_CATEGORIES_SQL = f"""
SELECT column_name, category, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, category) - 1 AS DOUBLE) AS idx
FROM ({_INDEX}) c
"""

# Reference SQL (DuckDB): one-hot size and hot position per category.
ONE_HOT_ENCODE_SQL = f"""
SELECT column_name, category, CAST(count(*) OVER (PARTITION BY column_name) - 1 AS INTEGER) AS size,
       CASE WHEN idx < count(*) OVER (PARTITION BY column_name) - 1 THEN CAST(idx AS INTEGER) END AS hot
FROM ({INDEX_CATEGORIES_SQL}) i
"""

# Reference SQL (DuckDB): index and hot position of every strict clean row.
ENCODE_CATEGORIES_SQL = f"""
WITH oh AS ({ONE_HOT_ENCODE_SQL}), ix AS ({INDEX_CATEGORIES_SQL})
SELECT s.FLIGHT_ID, a.idx AS AIRLINE_idx, o.idx AS ORIGIN_idx, d.idx AS DEST_idx,
       ah.hot AS AIRLINE_hot, oh2.hot AS ORIGIN_hot, dh.hot AS DEST_hot
FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
JOIN ix a ON a.column_name = 'AIRLINE' AND a.category = s.AIRLINE
JOIN ix o ON o.column_name = 'ORIGIN' AND o.category = s.ORIGIN
JOIN ix d ON d.column_name = 'DEST' AND d.category = s.DEST
JOIN oh ah ON ah.column_name = 'AIRLINE' AND ah.category = s.AIRLINE
JOIN oh oh2 ON oh2.column_name = 'ORIGIN' AND oh2.category = s.ORIGIN
JOIN oh dh ON dh.column_name = 'DEST' AND dh.category = s.DEST
"""


# Reference SQL (DuckDB): four-part-of-day bins of relaxed clean flights.
TIME_BINS_SQL = f"""
SELECT FLIGHT_ID, DepHour, CAST(CASE WHEN DepHour < 6 THEN 0 WHEN DepHour < 12 THEN 1
                                     WHEN DepHour < 18 THEN 2 ELSE 3 END AS DOUBLE) AS TimeBin
FROM ({CLEAN_FLIGHTS_RELAXED_SQL}) r
"""

# Reference SQL (DuckDB): min-max scaling of three numeric columns of strict clean flights.
MIN_MAX_SCALE_FEATURES_SQL = f"""
WITH s AS ({CLEAN_FLIGHTS_STRICT_SQL}),
m AS (SELECT min(DepHour) AS h0, max(DepHour) AS h1, min(DISTANCE) AS d0, max(DISTANCE) AS d1,
             min(CRS_ELAPSED_TIME) AS e0, max(CRS_ELAPSED_TIME) AS e1 FROM s)
SELECT FLIGHT_ID,
       CASE WHEN h1 = h0 THEN 0.5 ELSE (DepHour - h0) / (h1 - h0) END AS DepHour_scaled,
       CASE WHEN d1 = d0 THEN 0.5 ELSE (DISTANCE - d0) / (d1 - d0) END AS DISTANCE_scaled,
       CASE WHEN e1 = e0 THEN 0.5 ELSE (CRS_ELAPSED_TIME - e0) / (e1 - e0) END AS CRS_ELAPSED_TIME_scaled
FROM s, m
"""

# Reference SQL (DuckDB): one-hot blocks of airline, origin and destination, then three numeric columns.
ASSEMBLE_FEATURE_TABLE_SQL = f"""
WITH oh AS ({ONE_HOT_ENCODE_SQL}),
z AS (SELECT max(size) FILTER (WHERE column_name = 'AIRLINE') AS sa,
             max(size) FILTER (WHERE column_name = 'ORIGIN') AS so,
             max(size) FILTER (WHERE column_name = 'DEST') AS sd FROM oh)
SELECT s.FLIGHT_ID, s.Is_Delayed,
       list_concat(
         list_transform(range(z.sa), lambda i: CASE WHEN i = a.hot THEN 1.0 ELSE 0.0 END),
         list_transform(range(z.so), lambda i: CASE WHEN i = o.hot THEN 1.0 ELSE 0.0 END),
         list_transform(range(z.sd), lambda i: CASE WHEN i = d.hot THEN 1.0 ELSE 0.0 END),
         [CAST(s.DepHour AS DOUBLE), s.CRS_ELAPSED_TIME, s.DISTANCE]
       ) AS features
FROM ({CLEAN_FLIGHTS_STRICT_SQL}) s
JOIN oh a ON a.column_name = 'AIRLINE' AND a.category = s.AIRLINE
JOIN oh o ON o.column_name = 'ORIGIN' AND o.category = s.ORIGIN
JOIN oh d ON d.column_name = 'DEST' AND d.category = s.DEST
CROSS JOIN z
"""

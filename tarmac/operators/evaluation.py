"""Evaluation of scored flights: AUC, ROC and PR curves, accuracy, confusion counts, thresholds.

All metrics take a table with group columns, a 0/1 label and a score (and,
where needed, a prediction), so they apply to stored model scores and to
fresh predictions alike. Everything runs as Spark aggregations and windows;
no scored row is collected.

Exact curves need, for every distinct score of a group, the positives and
negatives scoring at or above it: a running sum in score order. A single
window over a group would put all of that group's distinct scores in one
task, so ``cumulative_by_score`` range-partitions the per-score counts on
(group, score) instead, takes running sums inside each range, and adds the
totals of the earlier ranges from a small table with one row per (range,
group). Work is balanced by Spark's range partitioner however skewed the
groups are. The range assignment is checkpointed (to the session's
checkpoint folder) so every branch of the plan sees the same one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_small
from tarmac.sources.workspace import checkpoint_root

LABEL = "Is_Delayed"
SCORE = "score"
SCORE_GROUPS = ("MODEL", "SPLIT")


# ---------------------------------------------------------------- inputs
def distinct_scores(model_scores: DataFrame) -> DataFrame:
    """Stored scores with repeated rows (same SCORE_ID, exact copies) counted once."""
    return model_scores.dropDuplicates(["SCORE_ID"])


def with_score(model_scores: DataFrame) -> DataFrame:
    """Adds ``score``: the positive-class probability, else the positive raw margin."""
    prob = F.get(F.col("probability"), 1)
    raw = F.get(F.col("rawPrediction"), 1)
    return model_scores.withColumn(
        SCORE, F.when(F.col("probability").isNotNull(), prob).otherwise(raw)
    )


def scored_rows(model_scores: DataFrame) -> DataFrame:
    """Distinct stored rows with a non-null score."""
    return with_score(distinct_scores(model_scores)).filter(F.col(SCORE).isNotNull())


def probability_rows(model_scores: DataFrame) -> DataFrame:
    """Distinct stored rows that carry a probability, scored by it."""
    return (
        distinct_scores(model_scores)
        .filter(F.col("probability").isNotNull())
        .withColumn(SCORE, F.get(F.col("probability"), 1))
    )


# ---------------------------------------------------------------- running sums
def score_counts(df: DataFrame, groups, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Positives and negatives per (group, distinct score); partial aggregation before the shuffle."""
    return df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def cumulative_by_score(counts: DataFrame, groups, score: str = SCORE, partitions: int | None = None,
                        max_broadcast_rows: int = 200_000) -> DataFrame:
    """Adds ``cum_pos``/``cum_neg``: positives/negatives with score >= this score, per group.

    Range-partitioned prefix sums: ranges of (group, score descending), a
    running sum within each (range, group), plus the totals of the earlier
    ranges of the same group.
    """
    groups = list(groups)
    checkpoint_root(counts.sparkSession)
    n = partitions or _shuffle_partitions(counts.sparkSession)
    # The range id is stamped once and the lineage cut with a reliable
    # checkpoint, so the running sums and the range totals below read the
    # same assignment even if a stage is recomputed or re-planned.
    ranged = (
        counts.repartitionByRange(n, *[F.col(g) for g in groups], F.col(score).desc())
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    keys = ["_range", *groups]
    running = Window.partitionBy(*keys).orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = ranged.select(
        "*",
        F.sum("pos").over(running).alias("_in_pos"),
        F.sum("neg").over(running).alias("_in_neg"),
    )
    totals = ranged.groupBy(*keys).agg(F.sum("pos").alias("_t_pos"), F.sum("neg").alias("_t_neg"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("_t_pos").over(earlier), F.lit(0)).alias("_off_pos"),
        F.coalesce(F.sum("_t_neg").over(earlier), F.lit(0)).alias("_off_neg"),
    )
    joined = join_small(within, offsets, on=keys, how="inner", max_rows=max_broadcast_rows)
    return joined.select(
        *groups, score, "pos", "neg",
        (F.col("_in_pos") + F.col("_off_pos")).alias("cum_pos"),
        (F.col("_in_neg") + F.col("_off_neg")).alias("cum_neg"),
    )


def _shuffle_partitions(spark) -> int:
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def class_totals(counts: DataFrame, groups) -> DataFrame:
    """Positives P and negatives N per group."""
    return counts.groupBy(*groups).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")
    )


def _with_totals(cum: DataFrame, totals: DataFrame, groups) -> DataFrame:
    return join_small(cum, totals, on=list(groups), how="inner")


WHOLE = "_whole"


def _drop(df: DataFrame, tmp) -> DataFrame:
    return df.drop(*tmp) if tmp else df


def _keyed(df: DataFrame, groups):
    """Group columns to use; an ungrouped table gets one constant group, dropped afterwards."""
    groups = list(groups)
    if groups:
        return df, groups, []
    return df.withColumn(WHOLE, F.lit(0)), [WHOLE], [WHOLE]


# ---------------------------------------------------------------- metrics
def roc_auc_exact(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Exact ROC AUC per group, ties counted half: sum(neg * (cum_pos - pos / 2)) / (P * N)."""
    df, groups, tmp = _keyed(df, groups)
    return _drop(auc_of_counts(score_counts(df, groups, label, score), groups, score), tmp)


def auc_of_counts(counts: DataFrame, groups, score: str = SCORE) -> DataFrame:
    """The exact AUC from ``pos`` and ``neg``, the rows of each class per group and distinct score."""
    cum = cumulative_by_score(counts, groups, score)
    area = cum.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )
    return area.select(
        *groups, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_area") / (F.col("positives") * F.col("negatives"))).cast("double").alias("auc"),
    )


def roc_curve(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """ROC points per distinct score (positive means score >= threshold), plus the (0, 0) start.

    Groups lacking a class have no rows. Collinear points are kept.
    """
    df, groups, tmp = _keyed(df, groups)
    counts = score_counts(df, groups, label, score)
    cum = cumulative_by_score(counts, groups, score)
    totals = class_totals(cum, groups).filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    points = _with_totals(cum, totals, groups).select(
        *groups,
        F.col(score).cast("double").alias("threshold"),
        (F.col("cum_neg") / F.col("negatives")).alias("fpr"),
        (F.col("cum_pos") / F.col("positives")).alias("tpr"),
    )
    start = totals.select(*groups, F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    out = start.unionByName(points)
    return _drop(out, tmp)


def pr_curve(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL, score: str = SCORE) -> DataFrame:
    """Precision and recall per distinct score, plus the (recall 0, precision 1) end point."""
    df, groups, tmp = _keyed(df, groups)
    counts = score_counts(df, groups, label, score)
    cum = cumulative_by_score(counts, groups, score)
    totals = class_totals(cum, groups).filter(F.col("positives") > 0)
    points = _with_totals(cum, totals, groups).select(
        *groups,
        F.col(score).cast("double").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        (F.col("cum_pos") / F.col("positives")).alias("recall"),
    )
    end = totals.select(*groups, F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    out = end.unionByName(points)
    return _drop(out, tmp)


def auc_binned(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL, score: str = SCORE,
               bins: int = 1000) -> DataFrame:
    """ROC AUC from a curve reduced to at most ``bins`` + 1 points taken in score order.

    Distinct scores are grouped by their cumulative share of the group's
    rows; the last point of each bin is kept and the trapezoid rule applied
    over those points and (0, 0).
    """
    df, groups, tmp = _keyed(df, groups)
    counts = score_counts(df, groups, label, score)
    cum = cumulative_by_score(counts, groups, score)
    totals = class_totals(cum, groups)
    both = _with_totals(cum, totals, groups).filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    share = (F.col("cum_pos") + F.col("cum_neg")) / (F.col("positives") + F.col("negatives"))
    binned = both.withColumn("_bin", F.ceil(share * bins)).groupBy(*groups, "_bin").agg(
        F.max("cum_pos").alias("cum_pos"), F.max("cum_neg").alias("cum_neg"),
        F.first("positives").alias("positives"), F.first("negatives").alias("negatives"),
    )
    order = Window.partitionBy(*groups).orderBy("_bin")
    pts = binned.select(
        *groups, "_bin", "positives", "negatives",
        (F.col("cum_neg") / F.col("negatives")).alias("x"),
        (F.col("cum_pos") / F.col("positives")).alias("y"),
    )
    seg = pts.select(
        *groups, "positives", "negatives", "x", "y",
        F.coalesce(F.lag("x").over(order), F.lit(0.0)).alias("x0"),
        F.coalesce(F.lag("y").over(order), F.lit(0.0)).alias("y0"),
    )
    area = seg.groupBy(*groups).agg(
        F.sum((F.col("x") - F.col("x0")) * (F.col("y") + F.col("y0")) / 2.0).alias("auc")
    )
    out = totals.join(area, on=groups, how="left")
    out = out.select(
        *groups, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0), F.col("auc")).cast("double").alias("auc"),
    )
    return _drop(out, tmp)


def accuracy_report(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL,
                    prediction: str = "prediction") -> DataFrame:
    """Correct predictions over scored rows and over all rows, per group."""
    df, groups, tmp = _keyed(df, groups)
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows_input"),
        F.count(prediction).alias("rows_scored"),
        F.count_if(F.col(prediction) == F.col(label)).alias("correct"),
    )
    out = agg.select(
        *groups, "rows_input", "rows_scored", "correct",
        F.when(F.col("rows_scored") > 0, F.col("correct") / F.col("rows_scored")).alias("accuracy_scored"),
        (F.col("correct") / F.col("rows_input")).alias("accuracy_input"),
    )
    return _drop(out, tmp)


def confusion_matrix(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL,
                     prediction: str = "prediction") -> DataFrame:
    """Counts for every (actual, predicted) cell per group; all four cells always present."""
    df, groups, tmp = _keyed(df, groups)
    p = F.col(prediction).cast("int")
    a = F.col(label)
    cells = [(1, 1), (0, 1), (1, 0), (0, 0)]
    agg = df.filter(F.col(prediction).isNotNull()).groupBy(*groups).agg(
        *[F.count_if((a == x) & (p == y)).alias(f"c{x}{y}") for x, y in cells]
    )
    rows = F.array(*[
        F.struct(F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"c{x}{y}").alias("count"))
        for x, y in cells
    ])
    out = agg.select(*groups, F.inline(rows))
    return _drop(out, tmp)


def threshold_grid(lo: float = 0.10, hi: float = 0.90, step: float = 0.05) -> list[float]:
    """Thresholds as exact hundredths: k / 100 for k from lo to hi in steps of ``step``."""
    k_lo, k_hi, k_step = round(lo * 100), round(hi * 100), round(step * 100)
    return [k / 100 for k in range(k_lo, k_hi + 1, k_step)]


def threshold_sweep(df: DataFrame, groups=SCORE_GROUPS, label: str = LABEL, score: str = SCORE,
                    hi: float = 0.90) -> DataFrame:
    """Accuracy of (score >= t) at each grid threshold, from one pass of conditional counts."""
    df, groups, tmp = _keyed(df, groups)
    grid = threshold_grid(hi=hi)

    def hit(t: float) -> Column:
        return F.when(F.col(score) >= F.lit(t), 1).otherwise(0) == F.col(label)

    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(hit(t)).alias(f"k{round(t * 100)}") for t in grid],
    )
    rows = F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"k{round(t * 100)}").alias("correct"))
        for t in grid
    ])
    out = agg.select(*groups, "rows", F.inline(rows)).select(
        *groups, "threshold", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy")
    )
    return _drop(out, tmp)


def best_threshold(sweep: DataFrame, groups=SCORE_GROUPS) -> DataFrame:
    """Highest-accuracy threshold per group, lowest on ties; 0.5 when every accuracy is 0.

    Ties are decided on the exact correct counts (rows are equal within a group).
    """
    groups = list(groups)
    order = Window.partitionBy(*groups).orderBy(F.col("correct").desc(), F.col("threshold").asc())
    best = sweep.withColumn("_r", F.row_number().over(order)).filter("_r = 1")
    return best.select(
        *groups,
        F.when(F.col("correct") > 0, F.col("threshold")).otherwise(F.lit(0.5)).alias("threshold"),
        F.when(F.col("correct") > 0, F.col("accuracy")).otherwise(F.lit(0.0)).alias("accuracy"),
    )


def apply_threshold(df: DataFrame, t: float = 0.55, groups=SCORE_GROUPS, label: str = LABEL,
                    score: str = SCORE) -> DataFrame:
    """Relabel with score >= t and report the confusion counts and accuracy per group."""
    df, groups, tmp = _keyed(df, groups)
    p = F.col(score) >= F.lit(t)
    a = F.col(label) == 1
    agg = df.groupBy(*groups).agg(
        F.count_if(a & p).alias("tp"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(~a & ~p).alias("tn"),
        F.count(F.lit(1)).alias("_rows"),
    )
    out = agg.select(
        *groups, "tp", "fp", "fn", "tn",
        ((F.col("tp") + F.col("tn")) / F.col("_rows")).alias("accuracy"),
    )
    return _drop(out, tmp)


def model_evaluation_summary(model_scores: DataFrame, hi: float = 0.90) -> DataFrame:
    """One row per (MODEL, RUN_ID, SPLIT): rows, exact AUC, accuracy, best threshold, rank in split."""
    groups = ["MODEL", "RUN_ID", "SPLIT"]
    rows = distinct_scores(model_scores)
    base = accuracy_report(rows, groups).select(*groups, F.col("rows_input").alias("rows"),
                                                F.col("accuracy_scored").alias("accuracy"))
    auc = roc_auc_exact(scored_rows(model_scores), groups).select(*groups, "auc")
    best = best_threshold(threshold_sweep(probability_rows(model_scores), groups, hi=hi), groups).select(
        *groups, F.col("threshold").alias("best_threshold"), F.col("accuracy").alias("best_accuracy")
    )
    joined = base.join(auc, groups, "left").join(best, groups, "left")
    order = Window.partitionBy("SPLIT").orderBy(
        F.col("auc").desc_nulls_last(), F.col("MODEL").asc(), F.col("RUN_ID").asc()
    )
    return joined.select(
        "MODEL", "RUN_ID", "SPLIT", "rows", "auc", "accuracy", "best_threshold", "best_accuracy",
        F.row_number().over(order).alias("rank"),
    )


# ---------------------------------------------------------------- reference SQL
_DISTINCT = "(SELECT DISTINCT ON (SCORE_ID) * FROM model_scores)"
_SCORED = f"""(SELECT *, CASE WHEN probability IS NOT NULL THEN probability[2] ELSE rawPrediction[2] END AS score
  FROM {_DISTINCT} d) s"""
_PROB = f"(SELECT *, probability[2] AS score FROM {_DISTINCT} d WHERE probability IS NOT NULL) s"
_CUM = f"""
counts AS (
  SELECT MODEL, SPLIT, score, count(*) FILTER (WHERE Is_Delayed = 1) AS pos,
         count(*) FILTER (WHERE Is_Delayed = 0) AS neg
  FROM {_SCORED} WHERE score IS NOT NULL GROUP BY MODEL, SPLIT, score
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER g AS P, sum(neg) OVER g AS N
  FROM counts
  WINDOW w AS (PARTITION BY MODEL, SPLIT ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
         g AS (PARTITION BY MODEL, SPLIT)
)"""

# Reference SQL (DuckDB): exact ROC AUC per model and split, ties half.
ROC_AUC_EXACT_SQL = f"""
WITH {_CUM}
SELECT MODEL, SPLIT, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY MODEL, SPLIT
"""

# Reference SQL (DuckDB): exact ROC curve per model and split.
ROC_CURVE_SQL = f"""
WITH {_CUM}
SELECT MODEL, SPLIT, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
FROM cum WHERE P > 0 AND N > 0 GROUP BY MODEL, SPLIT
UNION ALL
SELECT MODEL, SPLIT, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr
FROM cum WHERE P > 0 AND N > 0
"""

# Reference SQL (DuckDB): exact precision-recall curve per model and split.
PR_CURVE_SQL = f"""
WITH {_CUM}
SELECT MODEL, SPLIT, CAST(NULL AS DOUBLE) AS threshold, 1.0 AS precision, 0.0 AS recall
FROM cum WHERE P > 0 GROUP BY MODEL, SPLIT
UNION ALL
SELECT MODEL, SPLIT, score AS threshold, cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / P AS recall
FROM cum WHERE P > 0
"""

# Reference SQL (DuckDB): accuracy over scored and over all rows.
ACCURACY_REPORT_SQL = f"""
SELECT MODEL, SPLIT, count(*) AS rows_input, count(prediction) AS rows_scored,
       count(*) FILTER (WHERE prediction = Is_Delayed) AS correct,
       CASE WHEN count(prediction) > 0 THEN (count(*) FILTER (WHERE prediction = Is_Delayed)) / count(prediction) END
         AS accuracy_scored,
       (count(*) FILTER (WHERE prediction = Is_Delayed)) / count(*) AS accuracy_input
FROM {_DISTINCT} d GROUP BY MODEL, SPLIT
"""

# Reference SQL (DuckDB): four confusion cells per model and split.
CONFUSION_MATRIX_SQL = f"""
WITH g AS (SELECT DISTINCT MODEL, SPLIT FROM {_DISTINCT} d WHERE prediction IS NOT NULL),
cells AS (SELECT * FROM (VALUES (1, 1), (0, 1), (1, 0), (0, 0)) v(actual, predicted))
SELECT g.MODEL, g.SPLIT, cells.actual, cells.predicted,
       (SELECT count(*) FROM {_DISTINCT} d WHERE d.MODEL = g.MODEL AND d.SPLIT = g.SPLIT
          AND d.prediction IS NOT NULL AND d.Is_Delayed = cells.actual
          AND CAST(d.prediction AS INTEGER) = cells.predicted) AS count
FROM g, cells
"""

_GRID_090 = "SELECT k / 100.0 AS threshold FROM range(10, 91, 5) t(k)"

# Reference SQL (DuckDB): accuracy at thresholds 0.10 to 0.90.
THRESHOLD_SWEEP_SQL = f"""
SELECT MODEL, SPLIT, g.threshold, count(*) AS rows,
       count(*) FILTER (WHERE (CASE WHEN score >= g.threshold THEN 1 ELSE 0 END) = Is_Delayed) AS correct,
       (count(*) FILTER (WHERE (CASE WHEN score >= g.threshold THEN 1 ELSE 0 END) = Is_Delayed)) / count(*) AS accuracy
FROM {_PROB}, ({_GRID_090}) g
GROUP BY MODEL, SPLIT, g.threshold
"""

# Reference SQL (DuckDB): best threshold per model and split, lowest on ties.
BEST_THRESHOLD_SQL = f"""
WITH sweep AS ({THRESHOLD_SWEEP_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY MODEL, SPLIT ORDER BY correct DESC, threshold) AS r FROM sweep)
SELECT MODEL, SPLIT, CASE WHEN correct > 0 THEN threshold ELSE 0.5 END AS threshold,
       CASE WHEN correct > 0 THEN accuracy ELSE 0.0 END AS accuracy
FROM ranked WHERE r = 1
"""

# Reference SQL (DuckDB): confusion counts and accuracy at threshold 0.55.
APPLY_THRESHOLD_SQL = f"""
SELECT MODEL, SPLIT,
  count(*) FILTER (WHERE Is_Delayed = 1 AND score >= 0.55) AS tp,
  count(*) FILTER (WHERE Is_Delayed = 0 AND score >= 0.55) AS fp,
  count(*) FILTER (WHERE Is_Delayed = 1 AND score < 0.55) AS fn,
  count(*) FILTER (WHERE Is_Delayed = 0 AND score < 0.55) AS tn,
  (count(*) FILTER (WHERE (Is_Delayed = 1) = (score >= 0.55))) / count(*) AS accuracy
FROM {_PROB} GROUP BY MODEL, SPLIT
"""

# Reference SQL (DuckDB): per model run and split, AUC, accuracy, best threshold and rank.
MODEL_EVALUATION_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM {_DISTINCT} x),
base AS (
  SELECT MODEL, RUN_ID, SPLIT, count(*) AS rows,
         CASE WHEN count(prediction) > 0 THEN (count(*) FILTER (WHERE prediction = Is_Delayed)) / count(prediction) END AS accuracy
  FROM d GROUP BY ALL
), counts AS (
  SELECT MODEL, RUN_ID, SPLIT, score, count(*) FILTER (WHERE Is_Delayed = 1) AS pos,
         count(*) FILTER (WHERE Is_Delayed = 0) AS neg
  FROM (SELECT *, CASE WHEN probability IS NOT NULL THEN probability[2] ELSE rawPrediction[2] END AS score FROM d) s
  WHERE score IS NOT NULL GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY MODEL, RUN_ID, SPLIT ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cum_pos
  FROM counts
), auc AS (
  SELECT MODEL, RUN_ID, SPLIT,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (cum_pos - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY ALL
), sweep AS (
  SELECT MODEL, RUN_ID, SPLIT, g.threshold, count(*) AS rows,
         count(*) FILTER (WHERE (CASE WHEN probability[2] >= g.threshold THEN 1 ELSE 0 END) = Is_Delayed) AS correct
  FROM d, ({_GRID_090}) g WHERE probability IS NOT NULL GROUP BY ALL
), best AS (
  SELECT MODEL, RUN_ID, SPLIT, CASE WHEN correct > 0 THEN threshold ELSE 0.5 END AS best_threshold,
         CASE WHEN correct > 0 THEN correct / rows ELSE 0.0 END AS best_accuracy
  FROM (SELECT *, row_number() OVER (PARTITION BY MODEL, RUN_ID, SPLIT ORDER BY correct DESC, threshold) AS r FROM sweep) x
  WHERE r = 1
)
SELECT base.MODEL, base.RUN_ID, base.SPLIT, base.rows, auc.auc, base.accuracy, best.best_threshold, best.best_accuracy,
       CAST(row_number() OVER (PARTITION BY base.SPLIT ORDER BY auc.auc DESC NULLS LAST, base.MODEL, base.RUN_ID) AS INTEGER) AS rank
FROM base LEFT JOIN auc USING (MODEL, RUN_ID, SPLIT) LEFT JOIN best USING (MODEL, RUN_ID, SPLIT)
"""

"""Watching delay models in use: drift of their inputs, and whether one really ranks better than another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import cleaning, evaluation
from tarmac.operators.joins import join_small
from tarmac.sources.workspace import checkpoint_root

TEXT_INPUTS = ("AIRLINE", "ORIGIN", "DEST")
NUMBER_INPUTS = ("DepHour", "DISTANCE", "CRS_ELAPSED_TIME")
MONTH = ["Year", "Month", "feature"]


# ---------------------------------------------------------------- drift
def _value_counts(clean: DataFrame, inputs, kind: str, base_year: int) -> DataFrame:
    """(Year, Month, feature, value, n): how often each value occurs per month; the base year is one period, month 0."""
    month = F.when(F.year("FL_DATE") == base_year, 0).otherwise(F.month("FL_DATE"))
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in inputs)))
    return clean.where(F.year("FL_DATE") >= base_year).select(F.year("FL_DATE").alias("Year"), month.alias("Month"), values.alias("v")) \
        .groupBy("Year", "Month", "v.feature", "v.value").agg(F.count(F.lit(1)).alias("n"))


def _against_base(counts: DataFrame) -> DataFrame:
    """Monthly counts with the month's ``rows`` and each value's ``share`` in month and base."""
    rows = F.sum("n").over(Window.partitionBy(*MONTH))
    shares = counts.withColumn("rows", rows).withColumn("share", F.col("n") / F.col("rows"))
    base = shares.where("Month = 0").select("feature", "value", F.col("share").alias("base_share"))
    return join_small(shares.where("Month > 0"), base, ["feature", "value"], "left")


def input_drift(clean: DataFrame, base_year: int | None = None) -> DataFrame:
    """How far each month after ``base_year`` (by default the first) is from it, per model input.

    For text inputs, drift is the share of flights that would have to change their value; for
    numbers, the greatest gap between the two cumulative distributions. Flights are counted by value
    first, so what follows grows with the distinct values only.
    """
    if base_year is None:
        base_year = clean.agg(F.min(F.year("FL_DATE"))).first()[0] or 0
    checkpoint_root(clean.sparkSession)
    texts = _against_base(_value_counts(clean, TEXT_INPUTS, "string", base_year).checkpoint(eager=True))
    known = F.coalesce("base_share", F.lit(0.0))
    # Base values that the month lacks differ by their whole share.
    apart = F.sum(F.abs(F.col("share") - known)) + 1 - F.sum(known)
    by_text = texts.groupBy(*MONTH).agg(
        F.max("rows").alias("flights"), F.least(apart / 2, F.lit(1.0)).alias("drift"),
        F.coalesce(F.sum(F.when(F.col("base_share").isNull(), F.col("share"))), F.lit(0.0)).alias("unseen_share"))

    counts = _value_counts(clean, NUMBER_INPUTS, "double", base_year).checkpoint(eager=True)
    upto = Window.partitionBy("feature").orderBy("value")
    base = counts.groupBy("feature", "value").agg(F.sum(F.when(F.col("Month") == 0, F.col("n")).otherwise(0)).alias("base_n"))
    total = F.sum("base_n").over(Window.partitionBy("feature"))
    base = base.select("feature", "value", (F.sum("base_n").over(upto) / total).alias("base_upto"), (F.col("base_n") / total).alias("base_at"))
    rows = F.sum("n").over(Window.partitionBy(*MONTH))
    months = counts.where("Month > 0").select(
        *MONTH, "value", rows.alias("rows"), (F.col("n") / rows).alias("at"),
        (F.sum("n").over(Window.partitionBy(*MONTH).orderBy("value")) / rows).alias("upto"))
    # Between two values of the month its distribution is flat, so the gap is greatest at one of them or just below.
    gap = F.greatest(F.abs(F.col("upto") - F.col("base_upto")),
                     F.abs(F.col("upto") - F.col("at") - F.col("base_upto") + F.col("base_at")))
    by_number = join_small(months, base, ["feature", "value"]).groupBy(*MONTH).agg(
        F.max("rows").alias("flights"), F.max(gap).alias("drift"), F.lit(None).cast("double").alias("unseen_share"))
    return by_text.unionByName(by_number)


# ---------------------------------------------------------------- gaps between models
PAIR = ["SPLIT", "model_a", "model_b"]


def auc_gaps(model_scores: DataFrame) -> DataFrame:
    """The AUC gap of every two models on the flights that both scored, with a 95 % confidence interval.

    A flight's win share is the share of the other class that the model ranks on the right side of it.
    The variance of the two models' difference in win shares tells how far the gap may be chance.
    """
    checkpoint_root(model_scores.sparkSession)
    last = Window.partitionBy("SPLIT", "MODEL", "FLIGHT_ID").orderBy(F.desc("SCORED_AT"), F.desc("SCORE_ID"))
    scored = evaluation.scored_rows(model_scores).where(~F.isnan("score")) \
        .withColumn("place", F.row_number().over(last)).where("place = 1").select("SPLIT", "FLIGHT_ID", "Is_Delayed", "MODEL", "score")
    a, b = (scored.withColumnsRenamed({"MODEL": f"model_{side}", "score": f"score_{side}"}) for side in "ab")
    both = a.join(b, ["SPLIT", "FLIGHT_ID", "Is_Delayed"]).where("model_a < model_b") \
        .select(*PAIR, "Is_Delayed", "score_a", "score_b").checkpoint(eager=True)  # as many rows as flights and pairs of models
    out = both
    for side in "ab":
        counts = evaluation.score_counts(both, PAIR, score=f"score_{side}")
        cum = evaluation.cumulative_by_score(counts, PAIR, f"score_{side}")
        totals = evaluation.class_totals(cum, PAIR)
        below = F.try_divide(F.col("negatives") - F.col("cum_neg") + F.col("neg") / 2, F.col("negatives"))
        above = F.try_divide(F.col("cum_pos") - F.col("pos") / 2, F.col("positives"))
        wins = join_small(cum, totals, PAIR).select(*PAIR, f"score_{side}", below.alias(f"pos_{side}"), above.alias(f"neg_{side}"))
        out = join_small(out, wins, [*PAIR, f"score_{side}"])
    positive = F.col("Is_Delayed") == 1
    apart = F.when(positive, F.col("pos_a") - F.col("pos_b")).otherwise(F.col("neg_a") - F.col("neg_b"))
    sums = out.groupBy(*PAIR).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        F.avg(F.when(positive, F.col("pos_a"))).alias("auc_a"), F.avg(F.when(positive, F.col("pos_b"))).alias("auc_b"),
        F.var_samp(F.when(positive, apart)).alias("var_pos"), F.var_samp(F.when(~positive, apart)).alias("var_neg"))
    gap = F.col("auc_a") - F.col("auc_b")
    margin = F.when((F.col("positives") > 1) & (F.col("negatives") > 1),
                    1.96 * F.sqrt(F.col("var_pos") / F.col("positives") + F.col("var_neg") / F.col("negatives")))
    return sums.select(*PAIR, "positives", "negatives", "auc_a", "auc_b", gap.alias("gap"),
                       (gap - margin).alias("gap_low"), (gap + margin).alias("gap_high"))


def _text_drift_sql(column: str) -> str:
    return f"""
SELECT m.Year, m.Month, '{column}' AS feature, any_value(m.flights) AS flights,
       sum(abs(coalesce(v.n, 0) / m.flights - coalesce(b.share, 0))) / 2 AS drift,
       coalesce(sum(v.n) FILTER (WHERE b.share IS NULL), 0) / any_value(m.flights) AS unseen_share
FROM months m CROSS JOIN (SELECT DISTINCT {column} AS value FROM clean) x
LEFT JOIN (SELECT Year, Month, {column} AS value, count(*) AS n FROM clean GROUP BY ALL) v USING (Year, Month, value)
LEFT JOIN (SELECT {column} AS value, count(*) / (SELECT count(*) FROM base) AS share FROM base GROUP BY ALL) b USING (value)
GROUP BY m.Year, m.Month"""


def _number_drift_sql(column: str) -> str:
    return f"""
SELECT m.Year, m.Month, '{column}' AS feature, any_value(m.flights), max(abs(coalesce(v.upto, 0) / m.flights - b.upto)), NULL
FROM months m CROSS JOIN (
  SELECT value, (SELECT count(*) FROM base WHERE {column} <= value) / (SELECT count(*) FROM base) AS upto
  FROM (SELECT DISTINCT {column} AS value FROM clean) d) b
LEFT JOIN (
  SELECT m.Year, m.Month, d.value, count(*) AS upto FROM (SELECT DISTINCT {column} AS value FROM clean) d, clean m
  WHERE m.{column} <= d.value GROUP BY ALL) v USING (Year, Month, value)
GROUP BY m.Year, m.Month"""


# Reference SQL (DuckDB): every month against the first year, over all values that occur anywhere.
INPUT_DRIFT_SQL = f"""
WITH clean AS (SELECT *, CAST(year(FL_DATE) AS INTEGER) AS Year, CAST(month(FL_DATE) AS INTEGER) AS Month
               FROM ({cleaning.CLEAN_FLIGHTS_STRICT_SQL}) s),
base AS (SELECT * FROM clean WHERE Year = (SELECT min(Year) FROM clean)),
months AS (SELECT Year, Month, count(*) AS flights FROM clean WHERE Year > (SELECT min(Year) FROM clean) GROUP BY ALL)
{" UNION ALL ".join([*map(_text_drift_sql, TEXT_INPUTS), *map(_number_drift_sql, NUMBER_INPUTS)])}
"""

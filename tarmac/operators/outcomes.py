"""What became of a flight, as known at different times: revised labels for stored scores, and the history itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import columns as C
from tarmac.operators import evaluation, records
from tarmac.sources.workspace import checkpoint_root

STATE = records.CORRECTED_FIELDS


def revised_labels(merged: DataFrame) -> DataFrame:
    """(FLIGHT_ID, revised_label) of the flights that flew, from records with corrections merged in."""
    return merged.where(C.operated()).select("FLIGHT_ID", C.is_delayed().alias("revised_label"))


def rescore_revised_outcomes(model_scores: DataFrame, merged: DataFrame) -> DataFrame:
    """Accuracy and AUC of stored scores against what is known of the flights by now.

    Rows without a prediction are left out, and those without a revised outcome only counted.
    """
    checkpoint_root(model_scores.sparkSession)
    groups = list(evaluation.SCORE_GROUPS)
    scores = evaluation.with_score(evaluation.distinct_scores(model_scores)) \
        .select(*groups, "FLIGHT_ID", "Is_Delayed", "prediction", "score")
    judged = scores.join(revised_labels(merged), "FLIGHT_ID", "left").checkpoint(eager=True)
    scored, known = F.col("prediction").isNotNull(), F.col("revised_label").isNotNull()
    rest = F.count_if(scored & known)

    def share(label: str):
        return F.try_divide(F.count_if(scored & known & (F.col("prediction") == F.col(label))), rest)

    report = judged.groupBy(*groups).agg(
        F.count("prediction").alias("rows_scored"), F.count_if(scored & ~known).alias("no_outcome"),
        F.count_if(scored & (F.col("revised_label") != F.col("Is_Delayed"))).alias("label_changed"),
        share("Is_Delayed").alias("recorded_accuracy"), share("revised_label").alias("revised_accuracy"))
    aucs = evaluation.roc_auc_exact(judged.where(scored & known & F.col("score").isNotNull()), groups, "revised_label")
    return report.join(aucs.select(*groups, F.col("auc").alias("revised_auc")), groups, "left")


def outcome_history(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per flight and longest period with the same known delay, cancellation and diversion.

    Deliveries and corrections are events in a flight's life. At each event every field has the
    value of the last correction so far that sets it, else that of the last delivery. Corrections
    dated before a flight's first delivery count from then on. The last period has no ``valid_to``.
    """
    # A flight's delivered state, and a correction's fields, each with its place in the order of corrections.
    delivered = flights.groupBy("FLIGHT_ID", F.col("LOADED_AT").alias("at")).agg(F.first(F.struct(*STATE)).alias("delivered"))
    first = F.min("at").over(Window.partitionBy("FLIGHT_ID"))
    known = delivered.withColumn("known_from", first)
    revised = records.distinct_corrections(corrections).select(
        "FLIGHT_ID", F.col("REVISED_AT").alias("at"), "CORRECTION_ID", F.struct(*STATE).alias("revised"))
    events = known.unionByName(revised, allowMissingColumns=True)
    life = Window.partitionBy("FLIGHT_ID")
    events = events.withColumn("known_from", F.max("known_from").over(life)).where("known_from is not null")
    # Corrections come in the order of their time and number; deliveries only replace the delivered state.
    so_far = life.orderBy("at", F.col("CORRECTION_ID").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("delivered", ignorenulls=True).over(so_far)
    values = [F.coalesce(F.last(F.col(f"revised.{c}"), ignorenulls=True).over(so_far), last[c]).alias(c) for c in STATE]
    moments = events.select("FLIGHT_ID", F.greatest("at", "known_from").alias("valid_from"), "at", "CORRECTION_ID",
                            last.alias("last"), *values)
    # Of several events at one moment the last one holds.
    latest = Window.partitionBy("FLIGHT_ID", "valid_from").orderBy(F.desc("at"), F.col("CORRECTION_ID").desc_nulls_last())
    states = moments.withColumn("place", F.row_number().over(latest)).where("place = 1")
    in_time = life.orderBy("valid_from")
    state = F.struct(*STATE)
    changed = states.withColumn("before", F.lag(state).over(in_time)) \
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    return changed.select("FLIGHT_ID", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), *STATE)


# Reference SQL (DuckDB): stored predictions against revised labels; the AUC comes from mean ranks.
RESCORE_SQL = f"""
WITH scores AS (
  SELECT MODEL, SPLIT, FLIGHT_ID, Is_Delayed, prediction,
         CASE WHEN probability IS NOT NULL THEN probability[2] ELSE "rawPrediction"[2] END AS score
  FROM (SELECT DISTINCT ON (SCORE_ID) * FROM model_scores) d
), revised AS (
  SELECT FLIGHT_ID, CASE WHEN ARR_DELAY > 15 OR isnan(ARR_DELAY) THEN 1 ELSE 0 END AS label
  FROM ({records.APPLY_FLIGHT_CORRECTIONS_SQL}) m WHERE CANCELLED = 0 AND DIVERTED = 0
), judged AS (
  SELECT s.*, label FROM scores s LEFT JOIN revised USING (FLIGHT_ID)
), ranked AS (
  SELECT MODEL, SPLIT, label, rank() OVER (PARTITION BY MODEL, SPLIT ORDER BY score)
         + (count(*) OVER (PARTITION BY MODEL, SPLIT, score) - 1) / 2 AS place
  FROM judged WHERE prediction IS NOT NULL AND label IS NOT NULL AND score IS NOT NULL
), areas AS (
  SELECT MODEL, SPLIT, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
         sum(place) FILTER (WHERE label = 1) AS places FROM ranked GROUP BY MODEL, SPLIT
), counts AS (
  SELECT MODEL, SPLIT, count(prediction) AS rows_scored, count(prediction) FILTER (WHERE label IS NULL) AS no_outcome,
         count(prediction) FILTER (WHERE label <> Is_Delayed) AS label_changed, count(prediction) FILTER (WHERE label IS NOT NULL) AS rest,
         count(*) FILTER (WHERE prediction = Is_Delayed AND label IS NOT NULL) AS recorded,
         count(*) FILTER (WHERE prediction = label) AS agreed
  FROM judged GROUP BY MODEL, SPLIT
)
SELECT MODEL, SPLIT, rows_scored, no_outcome, label_changed, recorded / nullif(rest, 0) AS recorded_accuracy,
       agreed / nullif(rest, 0) AS revised_accuracy,
       CASE WHEN p > 0 AND n > 0 THEN (places - p * (p + 1) / 2) / (p * n) END AS revised_auc
FROM counts LEFT JOIN areas USING (MODEL, SPLIT)
"""

"""Which inputs a fitted model relies on: the AUC it loses when one input is scrambled.

Scrambling deals a column's values out anew among the rows, each as often as before.
The rows are put in a random order that is spread over tasks, and every row takes the
value of its successor; the last takes that of the first. All scrambled copies of a row
are scored in one pass, so the data is shuffled once whatever the number of inputs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import evaluation, models
from tarmac.operators.joins import join_small
from tarmac.operators.sampling import row_draw
from tarmac.sources.workspace import checkpoint_root

#: Rows of the random order that one task numbers, on average.
NUMBERED_TOGETHER = 1_000_000


def numbered_at_random(df: DataFrame, seed: int, key: str) -> DataFrame:
    """Adds ``_place``: 0, 1, 2 and so on in a random order, the same however ``df`` is laid out."""
    checkpoint_root(df.sparkSession)
    drawn = row_draw(df, "scramble", seed, key)
    parts = df.count() // NUMBERED_TOGETHER + 1
    drawn = drawn.withColumn("_part", F.floor(F.col("_u") * parts)).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    before = drawn.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy("_u", F.xxhash64(*df.columns)))
    return join_small(drawn.withColumn("_row", within), before, "_part").select(
        *df.columns, (F.col("_before") + F.col("_row") - 1).alias("_place"))


def dealt_anew(df: DataFrame, columns, seed: int = models.SEED, key: str = models.KEY) -> DataFrame:
    """``df`` with ``_new_<column>`` for each of ``columns``: the same values, dealt to other rows."""
    rows = numbered_at_random(df, seed, key).checkpoint()
    taken = rows.select(F.pmod(F.col("_place") - 1, F.lit(max(rows.count(), 1))).alias("_place"),
                        *(F.col(c).alias(f"_new_{c}") for c in columns))
    return rows.join(taken, "_place").drop("_place")


def scrambled_auc(model: PipelineModel, df: DataFrame, inputs, seed: int = models.SEED,
                  key: str = models.KEY, label: str = models.LABEL) -> DataFrame:
    """Per column that the model reads: ``feature``, ``scored_rows``, ``base_auc``, ``scrambled_auc``, ``auc_loss``.

    Only rows that the model can score take part. Without rows of both classes the AUCs
    are null.
    """
    spark, inputs = df.sparkSession, list(inputs)
    known = model.transform(df).select(key, label, *inputs)
    rows = dealt_anew(known, inputs, seed, key)
    copies = [F.struct(F.lit(name).alias("feature"), *(F.col(f"_new_{c}" if c == name else c).alias(c) for c in inputs))
              for name in ["", *inputs]]  # no name: nothing scrambled
    variants = rows.select(label, F.explode(F.array(*copies)).alias("copy")).select(label, "copy.*")
    scored = models.score(model, variants, margin=not model.stages[-1].hasParam("probabilityCol"), key="feature", label=label)
    scored = scored.groupBy("feature", label, "score").agg(F.count("*").alias("rows")).checkpoint()
    counts = scored.groupBy("feature", "score").agg(
        F.sum(F.when(F.col(label) == 1, F.col("rows")).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 0, F.col("rows")).otherwise(0)).alias("neg"))
    auc = {r["feature"]: r["auc"] for r in evaluation.auc_of_counts(counts, ["feature"]).collect()}
    total = scored.where("feature = ''").agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    base = auc.get("")
    out = [(c, total, base, auc.get(c), None if base is None else base - auc[c]) for c in inputs]
    return spark.createDataFrame(out, "feature string, scored_rows long, base_auc double, scrambled_auc double, auc_loss double")

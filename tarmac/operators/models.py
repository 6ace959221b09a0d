"""Delay classifiers: estimators with the experiment presets, fitting and scoring.

Models are fitted on the executors (tree learners aggregate split statistics
per partition; linear and factorization models run distributed gradient
passes), so training scales with the cluster. Random forests and linear models
are MLlib's; boosted trees and factorization machines follow MLlib's methods
but visit only the features that are not zero. Scoring is a narrow
``transform``. The scored output is always ``key, label, score,
prediction``: ``score`` is the positive-class probability, or the signed
margin for a model without probabilities.
"""

from __future__ import annotations

import time
from contextlib import ExitStack, contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import positive_score
from tarmac.operators import evaluation
from tarmac.operators.boosted_trees import BoostedTrees
from tarmac.operators.factorization import FactorizationMachine
from tarmac.sources.io import materialized
from tarmac.sources.workspace import checkpoint_root

LABEL = "Is_Delayed"
KEY = "FLIGHT_ID"
SEED = 42
#: Training rows are dealt to one partition for this many rows, up to ``FEW_PARTITIONS`` of them,
SMALL_PARTITION = 5_000
FEW_PARTITIONS = 64
#: and beyond that to partitions of this many: tree learners hold every feature of every row.
LARGE_PARTITION = 50_000


def random_forest(trees: int = 20, depth: int = 5, seed: int = SEED, max_bins: int = 32):
    return RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=trees,
                                  maxDepth=depth, maxBins=max_bins, seed=seed)


def gbt(iters: int = 10, depth: int = 5, step: float = 0.1, max_bins: int = 32):
    return BoostedTrees(labelCol=LABEL, featuresCol="features", maxIter=iters, maxDepth=depth,
                        stepSize=step, maxBins=max_bins)


def linear_svc(iters: int = 10, reg: float = 0.0):
    return LinearSVC(labelCol=LABEL, featuresCol="features", maxIter=iters, regParam=reg)


def factorization_machine(step: float = 0.1, factors: int = 4, iters: int = 100, seed: int = SEED):
    return FactorizationMachine(labelCol=LABEL, featuresCol="features", stepSize=step, factorSize=factors,
                                maxIter=iters, seed=seed)


def has_probability(estimator) -> bool:
    return not isinstance(estimator, LinearSVC)


def training_partitions(rows: int) -> int:
    """How many partitions suit ``rows`` training rows; it depends on nothing else."""
    return max(1, min(FEW_PARTITIONS, rows // SMALL_PARTITION), rows // LARGE_PARTITION)


def spread(df: DataFrame, key: str = KEY, partitions: int | None = None) -> DataFrame:
    """Training rows in partitions by their number, each in a fixed order.

    Bagging and split sampling draw by partition and row position, so the same
    rows and seed give the same model however the input was laid out and on any
    cluster. Another number of ``partitions`` can give another, equally good model.
    """
    partitions = partitions or training_partitions(df.count())
    return df.repartition(partitions, key).sortWithinPartitions(key, F.xxhash64(*df.columns))


@contextmanager
def training_rows(df: DataFrame, key: str = KEY):
    """``spread`` rows, cached for the block: every stage and iteration reads them again."""
    with ExitStack() as block:
        with materialized(df) as rows:  # only until they are dealt, to leave the memory to the learner
            dealt = block.enter_context(materialized(spread(rows, key)))
        yield dealt


def any_order(estimator) -> bool:
    """Whether the estimator gives the same model however its rows are laid out: it draws nothing, and orders them itself."""
    return isinstance(estimator, (BoostedTrees, FactorizationMachine))


def fit(stages, estimator, train: DataFrame, params=None) -> PipelineModel:
    """Fit feature stages and the estimator on training rows only."""
    with materialized(train) if any_order(estimator) else training_rows(train) as rows:
        return Pipeline(stages=list(stages) + [estimator]).fit(rows, params or {})


def score(model: PipelineModel, df: DataFrame, margin: bool = False, key: str = KEY,
          label: str = LABEL) -> DataFrame:
    """Score rows: key, label, score and prediction (score > 0.5, or > 0 for a margin).

    Rows with a category never seen in training are dropped by the indexer.
    """
    s = positive_score("rawPrediction" if margin else "probability")
    cut = 0.0 if margin else 0.5
    return model.transform(df).select(
        key, label, s.alias("score"),
        F.when(s > cut, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def score_with_drops(model: PipelineModel, df: DataFrame, margin: bool = False):
    """Scored rows, plus how many input rows were dropped for unseen categories.

    The scored rows are checkpointed, so counting them doesn't score them again.
    """
    checkpoint_root(df.sparkSession)
    scored = score(model, df, margin).checkpoint(eager=True)
    return scored, df.count() - scored.count()


def train_and_score(train: DataFrame, test: DataFrame, stages, estimator) -> DataFrame:
    """Fit on ``train`` and score ``test`` (rows with unseen categories dropped)."""
    model = fit(stages, estimator, train)
    return score(model, test, margin=not has_probability(estimator))


def compare_models(train: DataFrame, test: DataFrame, stages, models: dict) -> DataFrame:
    """A row per model: exact AUC and accuracy on the scored test rows, and wall seconds.

    Seconds cover fitting, scoring and evaluating. Each model's scored test
    rows are checkpointed once and both metrics read from them.
    """
    spark = train.sparkSession
    checkpoint_root(spark)
    rows = []
    for name, est in models.items():
        started = time.perf_counter()
        scored = train_and_score(train, test, stages, est).checkpoint(eager=True)
        auc = evaluation.roc_auc_exact(scored, []).first()["auc"]
        acc = evaluation.accuracy_report(scored, []).first()["accuracy_scored"]
        rows.append((name, auc, acc, time.perf_counter() - started))
    return spark.createDataFrame(rows, "Model string, AUC double, Accuracy double, Seconds double")

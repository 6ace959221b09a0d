"""Feature, model, tuning and experiment jobs over a data folder.

Each experiment is a configuration of one runner, ``run_experiment``: pick a
cleaning profile, split 80/20 by flight, optionally sample or rebalance the
training side only (the test side keeps the natural class mix, and no flight
is on both sides), build the feature stages, then either compare several
models or cross-validate / tune one and refit it. Scored test rows are
checkpointed once; every metric and curve is derived from them on Spark.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cleaning, evaluation, features, importance, models, reports, sampling, tuning
from tarmac.sources import tables
from tarmac.sources.workspace import checkpoint_root

logger = logging.getLogger(__name__)

ROUTE_CATS = ("AIRLINE", "ORIGIN", "DEST", "Route")


def _clean(spark: SparkSession, data_dir: str, profile: str) -> DataFrame:
    return cleaning.clean(tables.read_flights(spark, data_dir), profile)


def _split(spark: SparkSession, data_dir: str, profile: str = "strict"):
    return sampling.train_and_test(_clean(spark, data_dir, profile))


def indexed_stages(train: DataFrame, cats=features.CATEGORIES, nums=features.NUMS_B):
    """Stages for trees on category indexes, and the split bins they need (>= 400)."""
    bins = max(400, features.largest_category_count(train, cats))
    return features.feature_pipeline(cats, nums, encode="index"), bins


# ---------------------------------------------------------------- feature queries
def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category indexes of airline, origin and destination on strict clean flights."""
    return features.category_index_table(_clean(spark, data_dir, "strict"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot size and hot position per category."""
    return features.one_hot_layout(features.category_index_table(_clean(spark, data_dir, "strict")))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot positions of every strict clean flight, fitted on the same rows."""
    return features.encode_categories(_clean(spark, data_dir, "strict"))


def time_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-day bins of relaxed clean flights."""
    return features.time_bin_table(_clean(spark, data_dir, "relaxed"))


def min_max_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of strict clean flights rescaled to the unit range."""
    return features.min_max_scaled(_clean(spark, data_dir, "strict"))


def assemble_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input: one-hot carrier and airports plus three numeric columns."""
    return features.assembled_features(_clean(spark, data_dir, "strict"))


# ---------------------------------------------------------------- single models
def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 trees, depth 5) on one-hot features; scored test flights."""
    train, test = _split(spark, data_dir)
    return models.train_and_score(train, test, features.feature_pipeline(), models.random_forest(20, 5))


def train_gbt_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (10 iterations, depth 5) on one-hot features; scored test flights."""
    train, test = _split(spark, data_dir)
    return models.train_and_score(train, test, features.feature_pipeline(), models.gbt(10, 5))


def train_gbt_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (20 iterations, depth 5) directly on category indexes."""
    train, test = _split(spark, data_dir)
    stages, bins = indexed_stages(train)
    return models.train_and_score(train, test, stages, models.gbt(20, 5, max_bins=bins))


def train_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised linear SVM (10 iterations); score is the signed margin."""
    train, test = _split(spark, data_dir)
    return models.train_and_score(train, test, features.feature_pipeline(), models.linear_svc(10))


def _fm_stages():
    return features.feature_pipeline(ROUTE_CATS, features.NUMS_B, scale=True)


def train_factorization_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machine (4 factors, step 0.1, 100 iterations) on scaled one-hot features."""
    train, test = _split(spark, data_dir, "strict_route")
    return models.train_and_score(train, test, _fm_stages(), models.factorization_machine(0.1, 4, 100))


def score_clean_flights(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """All strict clean flights scored by the indexed GBT fitted on the train rows.

    Also returns how many flights were dropped, because their carrier or an
    airport of theirs does not occur in the train rows.
    """
    clean = _clean(spark, data_dir, "strict")
    train, _ = sampling.train_and_test(clean)
    stages, bins = indexed_stages(train)
    model = models.fit(stages, models.gbt(20, 5, max_bins=bins), train)
    return models.score_with_drops(model, clean)


def score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored flights; the number of flights that could not be scored is logged."""
    scored, dropped = score_clean_flights(spark, data_dir)
    logger.info("%d flights dropped for categories that the model has not seen", dropped)
    return scored


def explain_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The AUC that the indexed GBT loses on test flights when one of its inputs is scrambled."""
    train, test = _split(spark, data_dir)
    stages, bins = indexed_stages(train)
    model = models.fit(stages, models.gbt(20, 5, max_bins=bins), train)
    return importance.scrambled_auc(model, test, features.CATEGORIES + features.NUMS_B)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest, GBT and linear SVM on the same split and features."""
    train, test = _split(spark, data_dir)
    return models.compare_models(train, test, features.feature_pipeline(), {
        "RandomForest": models.random_forest(20, 5),
        "GBT": models.gbt(10, 5),
        "LinearSVC": models.linear_svc(10),
    })


# ---------------------------------------------------------------- tuning
def cross_validate_gbt(spark: SparkSession, data_dir: str, folds: int = 2) -> DataFrame:
    """Depth 5 or 8 at 20 iterations by 2-fold cross-validated AUC on the train flights."""
    train, _ = _split(spark, data_dir)
    stages, bins = indexed_stages(train)
    est = models.gbt(20, 5, max_bins=bins)
    grid = tuning.param_grid(est, maxDepth=[5, 8], maxIter=[20])
    _, rows = tuning.cross_validate(stages, est, grid, train, folds)
    return tuning.metrics_frame(spark, rows, [
        ("max_depth", "maxDepth", "int"), ("max_iter", "maxIter", "int"),
        ("avg_auc", "avg_auc", "double"), ("chosen", "chosen", "boolean"),
    ])


def _calendar_stages():
    return features.feature_pipeline(
        ROUTE_CATS, (), splits=features.DAY_SPLITS_25,
        extra=("CRS_ELAPSED_TIME", "DISTANCE", "Month", "DayOfWeek"),
    )


def holdout_tune_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth 5 or 8 chosen on one 80/20 by-flight validation split of the minimal train rows."""
    train, _ = _split(spark, data_dir, "minimal")
    est = models.gbt(20, 5)
    grid = tuning.param_grid(est, maxDepth=[5, 8], maxIter=[20])
    _, rows = tuning.holdout_tune(_calendar_stages(), est, grid, train)
    return tuning.metrics_frame(spark, rows, [
        ("max_depth", "maxDepth", "int"), ("max_iter", "maxIter", "int"),
        ("val_auc", "val_auc", "double"), ("chosen", "chosen", "boolean"),
    ])


def _tune_refit_row(stages, est, options: dict, train: DataFrame, test: DataFrame, fraction: float) -> DataFrame:
    """The tuned values (``options`` lists those to try), with the AUC of the refitted model."""
    spark = train.sparkSession
    checkpoint_root(spark)
    model, chosen = tuning.tune_then_refit(stages, est, tuning.param_grid(est, **options), train, fraction,
                                           names=tuple(options))
    scored = models.score(model, test, margin=not models.has_probability(est)).checkpoint(eager=True)
    auc = evaluation.roc_auc_exact(scored, []).first()["auc"]
    best = {TUNED_COLUMNS.get(name, name): value for name, value in chosen.items()}
    return _row(spark, best | {"test_auc": auc, "test_rows": scored.count()})


def tune_then_refit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth on a 20% sample of the minimal train rows, refit on all, test."""
    train, test = _split(spark, data_dir, "minimal")
    return _tune_refit_row(_calendar_stages(), models.gbt(20, 5), {"maxDepth": [5, 8], "maxIter": [20]},
                           train, test, fraction=0.2)


# ---------------------------------------------------------------- experiments
@dataclass
class Spec:
    """One experiment: data preparation, features and model or tuning choice."""

    profile: str = "strict"
    sample_fraction: float | None = None
    rebalance: dict | None = None
    encode: str = "onehot"
    cats: tuple = features.CATEGORIES
    nums: tuple = features.NUMS_A
    splits: tuple | None = None
    extra: tuple = ()
    scale: bool = False
    compare: dict | None = None
    model: str | None = None
    model_args: dict = field(default_factory=dict)
    grid: dict | None = None
    folds: int = 0
    parallelism: int = 1
    sweep_hi: float | None = None
    final_threshold: float | None = None
    tune_fraction: float | None = None


@dataclass
class ExperimentResult:
    """The metrics row, and reports on the scored test rows that are built when asked for."""

    metrics: DataFrame
    predictions: DataFrame | None = None
    reports: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def report(self, name: str) -> DataFrame:
        return self.reports[name]()


def _estimator(name: str, args: dict, bins: int | None):
    if name == "gbt":
        return models.gbt(max_bins=bins or 32, **args)
    if name == "fm":
        return models.factorization_machine(**args)
    if name == "random_forest":
        return models.random_forest(max_bins=bins or 32, **args)
    if name == "linear_svc":
        return models.linear_svc(**args)
    raise ValueError(f"unknown model {name!r}")


def run_experiment(raw: DataFrame, spec: Spec) -> ExperimentResult:
    """Run one experiment configuration over raw flights."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    clean = cleaning.clean(raw, spec.profile)
    if spec.sample_fraction is not None:
        clean = sampling.sample(clean, spec.sample_fraction)
    train, test = sampling.train_and_test(clean)
    if spec.rebalance is not None:
        train = sampling.downsample(train, **spec.rebalance)
    train = train.persist()
    test = test.persist()
    try:
        return _run(spark, spec, train, test)
    finally:
        train.unpersist()
        test.unpersist()


def _run(spark, spec: Spec, train: DataFrame, test: DataFrame) -> ExperimentResult:
    stages = features.feature_pipeline(spec.cats, spec.nums, spec.encode, spec.splits, spec.scale, spec.extra)
    bins = None
    if spec.encode == "index":
        bins = max(400, features.largest_category_count(train, spec.cats))
    if spec.compare is not None:
        ests = {name: _estimator(m, dict(a), bins) for name, (m, a) in spec.compare.items()}
        return ExperimentResult(models.compare_models(train, test, stages, ests))
    est = _estimator(spec.model, dict(spec.model_args), bins)
    if spec.tune_fraction is not None:
        return ExperimentResult(_tune_refit_row(stages, est, spec.grid or {}, train, test, spec.tune_fraction))
    started = time.perf_counter()
    grid = tuning.param_grid(est, **(spec.grid or {}))
    names = tuple((spec.grid or {}).keys())
    model, rows = tuning.cross_validate(stages, est, grid, train, spec.folds, spec.parallelism, names=names)
    margin = not models.has_probability(est)
    scored = models.score(model, test, margin).checkpoint(eager=True)
    test_rows = test.count()
    exact = evaluation.roc_auc_exact(scored, []).first()["auc"]
    binned = evaluation.auc_binned(scored, []).first()["auc"]
    acc = evaluation.accuracy_report(scored, []).first()
    scored_rows = acc["rows_scored"]
    correct = acc["correct"]
    out = {
        "cv_auc": float(next(r["avg_auc"] for r in rows if r["chosen"])),
        "auc_binned": binned,
        "auc_exact": exact,
        "accuracy_scored": correct / scored_rows if scored_rows else None,
        "accuracy_input": correct / test_rows if test_rows else None,
        "test_rows": int(test_rows),
        "scored_rows": int(scored_rows),
        "seconds": time.perf_counter() - started,
    }
    for n in names:
        out[n] = next(r[n] for r in rows if r["chosen"])
    rep = {
        "confusion_matrix": lambda: evaluation.confusion_matrix(scored, []),
        "roc_curve": lambda: evaluation.roc_curve(scored, []),
        "pr_curve": lambda: evaluation.pr_curve(scored, []),
        "class_weights": lambda: reports.class_weights(train),
    }
    if spec.sweep_hi is not None:
        sweep = evaluation.threshold_sweep(scored, [], hi=spec.sweep_hi).checkpoint(eager=True)
        best = evaluation.best_threshold(sweep, []).first()
        out["best_threshold"], out["best_accuracy"] = best["threshold"], best["accuracy"]
        rep["threshold_sweep"] = lambda: sweep
    if spec.final_threshold is not None:
        at = evaluation.apply_threshold(scored, spec.final_threshold, []).first()
        out.update(tp=at["tp"], fp=at["fp"], fn=at["fn"], tn=at["tn"], accuracy_at_threshold=at["accuracy"])
    return ExperimentResult(_row(spark, out), scored, rep)


_TYPES = {
    "cv_auc": "double", "auc_binned": "double", "auc_exact": "double", "accuracy_scored": "double",
    "accuracy_input": "double", "test_rows": "bigint", "scored_rows": "bigint", "seconds": "double",
    "best_threshold": "double", "best_accuracy": "double", "tp": "bigint", "fp": "bigint",
    "fn": "bigint", "tn": "bigint", "accuracy_at_threshold": "double", "stepSize": "double",
    "maxDepth": "int", "maxIter": "int", "regParam": "double", "best_depth": "int", "best_iter": "int",
    "best_step": "double", "test_auc": "double",
}
#: Output columns for tuned parameters.
TUNED_COLUMNS = {"maxDepth": "best_depth", "maxIter": "best_iter", "stepSize": "best_step"}


def _row(spark, values: dict) -> DataFrame:
    names = list(values)
    schema = ", ".join(f"{n} {_TYPES[n]}" for n in names)
    return spark.createDataFrame([tuple(values[n] for n in names)], schema)


CV_COLUMNS = ["cv_auc", "auc_binned", "auc_exact", "accuracy_scored", "accuracy_input", "test_rows",
              "scored_rows"]

PRESETS = {
    "unbalanced_compare": Spec(profile="basic", compare={
        "RandomForest": ("random_forest", {"trees": 20, "depth": 5}),
        "GBT": ("gbt", {"iters": 10, "depth": 5}),
        "LinearSVC": ("linear_svc", {"iters": 10}),
    }),
    "downsampled_compare": Spec(profile="relaxed", rebalance={}, splits=features.DAY_SPLITS, compare={
        "RandomForest": ("random_forest", {"trees": 50, "depth": 10}),
        "GBT": ("gbt", {"iters": 20, "depth": 5}),
        "LinearSVC": ("linear_svc", {"iters": 10}),
    }),
    "tuned_gbt_calendar": Spec(profile="minimal", rebalance={}, cats=ROUTE_CATS, nums=(),
                               splits=features.DAY_SPLITS_25,
                               extra=("CRS_ELAPSED_TIME", "DISTANCE", "Month", "DayOfWeek"),
                               model="gbt", model_args={"iters": 20, "depth": 5},
                               grid={"maxDepth": [5, 8], "maxIter": [20]}, tune_fraction=0.2),
    "fm_crossval": Spec(profile="strict_route", cats=ROUTE_CATS, nums=features.NUMS_B, scale=True,
                        model="fm", model_args={"factors": 4, "iters": 100},
                        grid={"stepSize": [0.01, 0.1]}, folds=3, parallelism=4),
    "gbt_sampled_crossval": Spec(sample_fraction=0.1, encode="index", nums=features.NUMS_B, model="gbt",
                                 model_args={"iters": 20, "depth": 5}, grid={"maxIter": [20]}, folds=2),
    "gbt_downsampled_crossval": Spec(rebalance={}, encode="index", nums=features.NUMS_B, model="gbt",
                                     model_args={"iters": 20, "depth": 5}, grid={"maxIter": [20]}, folds=2),
    "gbt_capped_crossval": Spec(rebalance={"cap": 100_000, "ratio": 2.0}, encode="index",
                                nums=features.NUMS_B, model="gbt", model_args={"iters": 20, "depth": 5},
                                grid={"maxIter": [20]}, folds=2),
    "gbt_threshold_search": Spec(rebalance={"cap": 100_000, "ratio": 2.0}, encode="index",
                                 nums=features.NUMS_B, model="gbt", model_args={"iters": 20, "depth": 5},
                                 grid={"maxIter": [20]}, folds=2, sweep_hi=0.90),
    "gbt_fixed_threshold": Spec(rebalance={"cap": 100_000, "ratio": 2.0}, encode="index",
                                nums=features.NUMS_B, model="gbt", model_args={"iters": 10, "depth": 5},
                                grid={"maxIter": [10]}, folds=2, sweep_hi=0.95, final_threshold=0.55),
    "fm_balanced_crossval": Spec(profile="strict_route", rebalance={"cap": 100_000, "ratio": 1.0},
                                 cats=ROUTE_CATS, nums=features.NUMS_B, scale=True, model="fm",
                                 model_args={"factors": 4, "iters": 20, "step": 0.05},
                                 grid={"stepSize": [0.05]}, folds=3, parallelism=4),
}


def experiment(spark: SparkSession, data_dir: str, preset: str) -> ExperimentResult:
    return run_experiment(tables.read_flights(spark, data_dir), PRESETS[preset])


def experiment_unbalanced_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 1: basic cleaning, natural class mix, three models compared."""
    return experiment(spark, data_dir, "unbalanced_compare").metrics


def experiment_downsampled_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 2: relaxed cleaning, rebalanced train side, time-of-day bins, three larger models."""
    return experiment(spark, data_dir, "downsampled_compare").metrics


def experiment_tuned_gbt_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase 3: route, month and weekday features, rebalanced, depth tuned on a sample."""
    return experiment(spark, data_dir, "tuned_gbt_calendar").metrics


def experiment_fm_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machine, step size chosen by 3-fold cross-validation."""
    m = experiment(spark, data_dir, "fm_crossval").metrics
    return m.select(F.col("stepSize").alias("best_step"), *CV_COLUMNS[1:])


def experiment_gbt_sampled_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed GBT on a 10% sample, 2-fold cross-validation."""
    return experiment(spark, data_dir, "gbt_sampled_crossval").metrics.select(*CV_COLUMNS)


def experiment_gbt_downsampled_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed GBT, train side rebalanced 1:1, 2-fold cross-validation."""
    return experiment(spark, data_dir, "gbt_downsampled_crossval").metrics.select(*CV_COLUMNS)


def experiment_gbt_capped_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed GBT, train side rebalanced with a cap at 1:2."""
    return experiment(spark, data_dir, "gbt_capped_crossval").metrics.select(*CV_COLUMNS)


def experiment_gbt_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped experiment plus the test-set accuracy-optimal threshold up to 0.90."""
    m = experiment(spark, data_dir, "gbt_threshold_search").metrics
    return m.select("cv_auc", "auc_exact", "accuracy_scored", "test_rows", "scored_rows",
                    "best_threshold", "best_accuracy")


def experiment_gbt_fixed_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-iteration capped GBT, threshold search to 0.95, final report at 0.55."""
    m = experiment(spark, data_dir, "gbt_fixed_threshold").metrics
    return m.select("auc_exact", "scored_rows", "best_threshold", "best_accuracy",
                    F.col("accuracy_at_threshold").alias("accuracy_at_055"), "tp", "fp", "fn", "tn")


def experiment_fm_balanced_crossval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factorization machine on the capped 1:1 train side, 3-fold cross-validation."""
    return experiment(spark, data_dir, "fm_balanced_crossval").metrics.select(*CV_COLUMNS)

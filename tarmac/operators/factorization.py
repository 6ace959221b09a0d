"""A factorization machine for two classes whose cost follows the entries that are not zero.

The method is that of MLlib's ``FMClassifier`` with its AdamW solver: every step takes the mean
gradient of the log loss over all training rows. MLlib builds a dense gradient of all
coefficients for each row; here a task sums those of its rows' own entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.equal_rows import Rows, add_predictions, equal_rows, nonzeros, side_by_side

_ENTRY = np.dtype([("slot", "<i4"), ("value", "<f8")])
#: Rows whose gradients are computed together, few enough for the processor's cache.
_TOGETHER = 8192
_MEAN_DECAY, _SQUARE_DECAY, _TINY = 0.9, 0.999, 1e-8


def _entries(row: np.ndarray, slot: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    entries = np.empty(len(row), _ENTRY)
    entries["slot"], entries["value"] = slot, value
    return row, entries


def _margin(entries: np.ndarray, weights: np.ndarray, intercept: float):
    """Margin per row; its slots and values; each entry's share of the factors and the linear weight, and their sums.

    ``weights`` has a row for each factor of all slots, then one for their linear weights.
    """
    slots = np.maximum(entries["slot"], 0).astype(np.int64)
    values = np.where(entries["slot"] < 0, 0.0, entries["value"])
    shares = weights.T.copy()[slots] * values[..., None]
    sums = shares.sum(axis=0)
    pairs = (sums[:, :-1] ** 2).sum(axis=1) - (shares[..., :-1] ** 2).sum(axis=(0, 2))
    return intercept + sums[:, -1] + pairs / 2, slots, values, shares, sums


def gradient(rows: Rows, weights: np.ndarray, intercept: float) -> np.ndarray:
    """The summed gradient of all weights and the intercept; the number of rows stands last."""
    size = weights.shape[1]
    total, slopes = np.zeros_like(weights), 0.0
    for start in range(0, len(rows.labels), _TOGETHER):
        entries, labels, counts = rows.entries[:, start:start + _TOGETHER], *(a[start:start + _TOGETHER] for a in rows[1:])
        margin, slots, values, shares, sums = _margin(entries, weights, intercept)
        slope = (1 / (1 + np.exp(-margin)) - labels) * counts
        at, steep = slots.ravel(), slope * values
        for k in range(len(weights) - 1):
            total[k] += np.bincount(at, (steep * (sums[:, k] - shares[..., k])).ravel(), size)
        total[-1] += np.bincount(at, steep.ravel(), size)
        slopes += slope.sum()
    return np.concatenate([total.ravel(), [slopes, rows.counts.sum()]])


class _MachineParams(HasFeaturesCol, HasLabelCol, HasMaxIter, HasStepSize, HasSeed, HasTol, HasPredictionCol, HasProbabilityCol,
                     HasRawPredictionCol):
    factorSize = Param(Params._dummy(), "factorSize", "factors per slot", TypeConverters.toInt)


class FactorizationMachine(Estimator, _MachineParams, DefaultParamsReadable, DefaultParamsWritable):
    """``maxIter`` steps of ``stepSize``, or fewer once a step changes the weights by less than ``tol``."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", factorSize=8, maxIter=100, stepSize=1.0, tol=1e-6, seed=42):
        super().__init__()
        self._setDefault(factorSize=8, maxIter=100, stepSize=1.0, tol=1e-6, seed=42)
        self._set(**self._input_kwargs)

    def _start(self, df: DataFrame, size: int) -> np.ndarray:
        """MLlib's own first coefficients for this seed: small random factors, all else 0."""
        none = Vectors.sparse(size, {})
        blank = df.sparkSession.createDataFrame([(0.0, none), (1.0, none)], ["label", "features"])
        fresh = FMClassifier(factorSize=self.getOrDefault(self.factorSize), maxIter=0, seed=self.getSeed()).fit(blank)
        return np.concatenate([fresh.factors.toArray().T.ravel(), fresh.linear.toArray(), [fresh.intercept]])

    def _fit(self, df: DataFrame) -> FactorizationMachineModel:
        features = self.getFeaturesCol()
        size = df.select(features).first()[0].size
        rows = equal_rows(df, features, self.getLabelCol(), _ENTRY, _entries)
        weights = self._start(df, size)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for i in range(1, self.getMaxIter() + 1):
            factors, intercept = weights[:-1].reshape(-1, size), weights[-1]
            total = rows.map(lambda r, w=factors, b=intercept: gradient(r, w, b)).reduce(np.add)
            slope = total[:-1] / total[-1]
            mean = _MEAN_DECAY * mean + (1 - _MEAN_DECAY) * slope
            square = _SQUARE_DECAY * square + (1 - _SQUARE_DECAY) * slope ** 2
            step = self.getStepSize() * mean / (1 - _MEAN_DECAY ** i) / (np.sqrt(square / (1 - _SQUARE_DECAY ** i)) + _TINY)
            weights = weights - step
            if np.linalg.norm(step) < self.getTol() * max(np.linalg.norm(weights), 1):
                break
        rows.unpersist()
        return self._copyValues(FactorizationMachineModel()._set(coefficients=weights.tolist()))


class FactorizationMachineModel(Model, _MachineParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the margin (``rawPrediction``), the probability and the predicted class."""

    coefficients = Param(Params._dummy(), "coefficients", "each factor of all slots, their linear weights, the intercept")

    def _transform(self, df: DataFrame) -> DataFrame:
        coefficients = np.array(self.getOrDefault(self.coefficients))
        weights, intercept = coefficients[:-1].reshape(self.getOrDefault(self.factorSize) + 1, -1), coefficients[-1]

        @F.arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            return pa.array(_margin(side_by_side(*_entries(*nonzeros(vectors)), len(vectors)), weights, intercept)[0])

        m = margin(F.unwrap_udt(self.getFeaturesCol()))
        return add_predictions(self, df, m, 1 / (1 + F.exp(-m)))

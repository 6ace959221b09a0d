"""Gradient-boosted trees for two classes whose cost follows the entries that are not zero.

A one-hot flight has a handful of ones among thousands of slots. Per tree node the learner sums
the residuals of the non-zero entries alone; what a slot lacks to the node's total belongs to its
zeros. So a pass over the flights costs the same with ten airports as with ten thousand, and no
dense copy of the features is made.

The method is that of MLlib's ``GBTClassifier``: log loss, regression trees on the residuals
with up to ``maxBins`` bins per numeric slot, category indexes split into two sets after their
mean residual, and a first tree of full weight. Residuals are rounded to multiples of 2**-20,
which makes their sums exact: the same rows give the same trees in whatever order they are added.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasProbabilityCol,
    HasRawPredictionCol,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.equal_rows import Rows, add_predictions, equal_rows, nonzeros, side_by_side
from tarmac.sources.io import materialized

_EXACT = float(1 << 20)
#: Significant bits of the values among which bin edges are chosen: whole numbers up to 16,384 are exact.
_EDGE_BITS = 14
_LEAST_GAIN = 1e-9


class Bins(NamedTuple):
    """How values become cells: those of slot ``s`` are ``first[s]`` up to ``first[s + 1]``, one per bin."""

    first: np.ndarray
    zero: np.ndarray  # the bin of the value 0
    nominal: np.ndarray
    edges: dict  # of numeric slots with more than one edge
    edge: np.ndarray  # of all others

    def cells(self, row: np.ndarray, slot: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells of the entries outside the bin of zero."""
        bins = np.where(self.nominal[slot], value, value > self.edge[slot]).astype(np.int32)
        for s, edges in self.edges.items():
            here = slot == s
            bins[here] = np.searchsorted(edges, value[here])
        kept = bins != self.zero[slot]
        return row[kept], (self.first[slot] + bins)[kept].astype(np.int32)


class Tree(NamedTuple):
    """Nodes in heap order. A node asks for the bin of one slot; ``right[start + bin]`` says where to go."""

    first: np.ndarray
    size: np.ndarray  # bins of the slot; 0 for a leaf
    zero: np.ndarray
    start: np.ndarray
    value: np.ndarray
    right: np.ndarray

    def node_of(self, cells: np.ndarray) -> np.ndarray:
        """The last node that each row (a column of ``cells``) comes to."""
        node = np.zeros(cells.shape[1], np.int64)
        for _ in range(len(self.size).bit_length() - 1):
            first, size, bins = self.first[node], self.size[node], self.zero[node]
            if not size.any():
                break
            for column in cells:
                at = column - first
                np.copyto(bins, at, where=(at >= 0) & (at < size))
            node = np.where(size > 0, 2 * node + 1 + self.right[self.start[node] + bins], node)
        return node


def _edges(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Edges between neighbouring values: all of them, or those nearest to equal shares of the rows."""
    between = (values[:-1] + values[1:]) / 2
    if len(between) < bins:
        return between
    share = counts.sum() / bins
    chosen, target, seen = [], share, np.cumsum(counts)
    for i in range(len(between)):
        if abs(seen[i] - target) < abs(seen[i + 1] - target):
            chosen.append(between[i])
            target += share
    return np.array(chosen)


def find_bins(df: DataFrame, features: str, max_bins: int) -> Bins:
    """Bins of every slot, from the values of all rows."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, slot, value = nonzeros(batch.column(0))
            slot, value = np.append(slot, np.full(batch.num_rows, -1)), np.append(value, np.ones(batch.num_rows))  # counts the rows
            part, power = np.frexp(value)
            value = np.ldexp(np.rint(np.ldexp(part, _EDGE_BITS)), power - _EDGE_BITS)
            pairs, counts = np.unique(slot + 1j * value, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (pairs.real.astype(np.int64), pairs.imag.copy(), counts)],
                                             ["slot", "value", "n"])

    field = df.schema[features].metadata.get("ml_attr", {})
    known = field.get("attrs", {})
    vectors = df.select(F.unwrap_udt(features).alias("features"))
    size = field.get("num_attrs") or sum(map(len, known.values())) or df.select(features).first()[0].size
    categories = {a["idx"]: a.get("num_vals") or len(a["vals"]) for a in known.get("nominal", []) if "vals" in a or "num_vals" in a}
    with materialized(vectors.mapInArrow(counted, "slot long, value double, n long")) as parts:
        found = parts.groupBy("slot", "value").agg(F.sum("n").alias("n")).toPandas()
    rows = int(found.n[found.slot < 0].sum())
    found = found[~found.slot.isin([-1, *categories])].sort_values(["slot", "value"])
    widths, zero, edge, edges = np.ones(size, np.int64), np.zeros(size, np.int32), np.full(size, np.inf), {}
    nominal = np.zeros(size, bool)
    for s, n in categories.items():
        widths[s], nominal[s] = n, True
    for s, part in found.groupby("slot"):
        values, counts = part.value.to_numpy(), part.n.to_numpy()
        if counts.sum() < rows:
            at = np.searchsorted(values, 0.0)
            values, counts = np.insert(values, at, 0.0), np.insert(counts, at, rows - counts.sum())
        chosen = _edges(values, counts, min(max_bins, rows))
        widths[s], zero[s] = len(chosen) + 1, np.searchsorted(chosen, 0.0)
        if len(chosen) == 1:
            edge[s] = chosen[0]
        elif len(chosen):
            edges[int(s)] = chosen
    return Bins(np.concatenate([[0], np.cumsum(widths)]).astype(np.int32), zero, nominal, edges, edge)


def residuals(signs: np.ndarray, margin: np.ndarray | None) -> np.ndarray:
    """What the next tree is to explain; the labels themselves for the first."""
    if margin is None:
        return signs
    return np.rint(4 * signs / (1 + np.exp(2 * signs * margin)) * _EXACT) / _EXACT


def best_split(bins: Bins, sums: np.ndarray):
    """(slot, bins that go right, mean residual left and right), or None, for a node's ``sums``.

    ``sums`` has the rows and their residuals per cell, and in its last column those of the node.
    """
    cells, (rows, total) = sums[:, :-1].copy(), sums[:, -1]
    first = bins.first[:-1]
    cells[:, first + bins.zero] += sums[:, -1:] - np.add.reduceat(cells, first, axis=1)
    widths = np.diff(bins.first)
    left = np.zeros_like(cells)  # per cell: what goes left if the slot is cut behind it
    orders = {}
    left[:, first[widths == 2]] = cells[:, first[widths == 2]]
    for s in np.flatnonzero((widths > 2) | bins.nominal & (widths > 1)):
        mine = cells[:, first[s]:first[s] + widths[s]]
        if bins.nominal[s]:
            mean = np.divide(mine[1], mine[0], out=np.full(widths[s], np.inf), where=mine[0] > 0)
            orders[s] = np.argsort(mean, kind="stable")
            mine = mine[:, orders[s]]
        left[:, first[s]:first[s] + widths[s] - 1] = np.cumsum(mine, axis=1)[:, :-1]
    n, s = left
    cuts = (n > 0) & (n < rows)
    gain = np.full(len(n), -np.inf)
    gain[cuts] = s[cuts] ** 2 / n[cuts] + (total - s[cuts]) ** 2 / (rows - n[cuts]) - total ** 2 / rows
    best = int(np.argmax(gain))
    if not gain[best] > _LEAST_GAIN * rows:
        return None
    slot = int(np.searchsorted(bins.first, best, side="right")) - 1
    right = np.ones(widths[slot], bool)
    right[orders.get(slot, np.arange(widths[slot]))[:best - first[slot] + 1]] = False
    return slot, right, s[best] / n[best], (total - s[best]) / (rows - n[best])


def all_cells(part: tuple, width: int) -> np.ndarray:
    """A node's sums in every cell, from the cells that occur and their sums."""
    cells, sums = part
    if cells is None:
        return sums
    out = np.zeros((2, width))
    out[:, cells] = sums
    return out


def add_sums(a: tuple, b: tuple, width: int) -> tuple:
    """The sums of two parts of a node's rows: (cells, sums), or (None, sums) once most cells occur."""
    if a[0] is not None and b[0] is not None and 4 * (len(a[0]) + len(b[0])) < width:
        cells, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
        return cells, np.stack([np.bincount(at, v, len(cells)) for v in np.hstack([a[1], b[1]])])
    if a[0] is not None:
        a, b = b, a
    total = all_cells(a, width)
    total[:, slice(None) if b[0] is None else b[0]] += b[1]
    return None, total


def grow_tree(rows: RDD, bins: Bins, depth: int) -> Tree:
    """A regression tree on the residuals of ``rows`` (pairs of ``Rows`` and their margin), level by level.

    Tasks sum the residuals of their rows, and the sums of a node meet in one place, where
    its split is chosen; only the splits reach the driver.
    """
    nodes = (2 << depth) - 1
    tree = Tree(*(np.zeros(nodes, np.int32) for _ in range(4)), np.zeros(nodes), np.zeros(1, bool))
    level = np.array([0])
    width = int(bins.first[-1]) + 1

    for _ in range(depth):
        def node_sums(part, tree=tree, level=level):
            place = np.full(nodes, -1)
            place[level] = np.arange(len(level))
            for (cells, signs, counts), margin in part:
                at = place[tree.node_of(cells)]
                inside = at >= 0
                if not inside.all():
                    at, cells, signs, counts = at[inside], cells[:, inside], signs[inside], counts[inside]
                    margin = None if margin is None else margin[inside]
                weighted, size = counts * residuals(signs, margin), len(level) * width
                if size > cells.size:  # a node's few rows meet few of the cells: only those are summed
                    cells = np.vstack([cells, np.full(len(at), width - 1, np.int32)])
                    known = cells >= 0
                    places, where = np.unique((at * width + cells)[known], return_inverse=True)
                    sums = np.stack([np.bincount(where, np.broadcast_to(v, cells.shape)[known], len(places)) for v in (counts, weighted)])
                else:
                    # One place more per node takes the filling; it stands before the node's cells.
                    sums, first = np.zeros((2, len(level) * (width + 1))), at * (width + 1) + 1
                    for column in (*cells, width - 1):
                        where = first + column
                        sums += [np.bincount(where, v, sums.shape[1]) for v in (counts, weighted)]
                    sums = sums.reshape(2, len(level), width + 1)[:, :, 1:].reshape(2, size)
                    places = np.flatnonzero(sums[0])
                    sums = sums[:, places]
                edges = np.searchsorted(places, np.arange(len(level) + 1) * width)
                yield from ((int(level[k]), (places[a:b] - k * width, sums[:, a:b]))
                            for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b)

        def split(part):
            sums = all_cells(part, width)
            return sums[1, -1] / sums[0, -1], best_split(bins, sums)

        found = rows.mapPartitions(node_sums).reduceByKey(
            lambda a, b: add_sums(a, b, width), min(len(level), rows.getNumPartitions())).mapValues(split).collect()
        right, following = [tree.right], []
        for node, (value, split) in sorted(found, key=lambda f: f[0]):
            tree.value[node] = value
            if split is not None:
                slot, goes_right, tree.value[2 * node + 1], tree.value[2 * node + 2] = split
                tree.first[node], tree.size[node], tree.zero[node] = bins.first[slot], len(goes_right), bins.zero[slot]
                tree.start[node] = sum(map(len, right))
                right.append(goes_right)
                following += [2 * node + 1, 2 * node + 2]
        tree = tree._replace(right=np.concatenate(right))
        level = np.array(following)
        if not following:
            break
    return tree


class _TreeParams(HasFeaturesCol, HasLabelCol, HasMaxIter, HasStepSize, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol):
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits in a tree", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a numeric slot, at most", TypeConverters.toInt)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getMaxBins(self) -> int:
        return self.getOrDefault(self.maxBins)


class BoostedTrees(Estimator, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """``maxIter`` trees of ``maxDepth`` levels; all but the first count ``stepSize``."""

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1):
        super().__init__()
        self._setDefault(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        features, rate = self.getFeaturesCol(), self.getStepSize()
        bins = find_bins(df, features, self.getMaxBins())
        distinct = equal_rows(df, features, self.getLabelCol(), np.int32, bins.cells)
        rows = distinct.map(lambda r: (Rows(r.entries, 2 * r.labels - 1, r.counts), None))
        before, trees = distinct, []
        for i in range(self.getMaxIter()):
            tree = grow_tree(rows, bins, self.getMaxDepth())
            if i:
                before.unpersist()
                tree = tree._replace(value=tree.value * rate)
            trees.append(tree)

            def add(row, tree=tree):
                known, margin = row
                step = tree.value[tree.node_of(known.entries)]
                return known, step if margin is None else margin + step

            before, rows = rows if i else distinct, rows.map(add).persist(StorageLevel.MEMORY_AND_DISK)
        before.unpersist()
        model = BoostedTreesModel()._set(ensemble={
            "bins": {"first": bins.first.tolist(), "zero": bins.zero.tolist(), "nominal": np.flatnonzero(bins.nominal).tolist(),
                     "edges": [[s, e.tolist()] for s, e in bins.edges.items()],
                     "edge": [[int(s), bins.edge[s]] for s in np.flatnonzero(np.isfinite(bins.edge))]},
            "trees": [{k: a.astype(int).tolist() if a.dtype == bool else a.tolist() for k, a in t._asdict().items()} for t in trees]})
        return self._copyValues(model)


class BoostedTreesModel(Model, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the margin (``rawPrediction``), the probability and the predicted class."""

    ensemble = Param(Params._dummy(), "ensemble", "the bins of all slots, and the trees")

    def _transform(self, df: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.ensemble)
        b = kept["bins"]
        zero, nominal, edge = np.array(b["zero"], np.int32), np.zeros(len(b["zero"]), bool), np.full(len(b["zero"]), np.inf)
        nominal[b["nominal"]] = True
        for s, e in b["edge"]:
            edge[s] = e
        bins = Bins(np.array(b["first"], np.int32), zero, nominal, {s: np.array(e) for s, e in b["edges"]}, edge)
        trees = [Tree(*(np.array(t[k], np.int32) for k in ("first", "size", "zero", "start")), np.array(t["value"]),
                      np.array(t["right"], bool)) for t in kept["trees"]]

        @F.arrow_udf("double")
        def margin(vectors: pa.Array) -> pa.Array:
            cells = side_by_side(*bins.cells(*nonzeros(vectors)), len(vectors))
            return pa.array(sum((t.value[t.node_of(cells)] for t in trees), np.zeros(len(vectors))))

        m = margin(F.unwrap_udt(self.getFeaturesCol()))
        return add_predictions(self, df, m, 1 / (1 + F.exp(-2 * m)))

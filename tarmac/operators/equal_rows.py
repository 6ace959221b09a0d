"""Training rows for learners that pass over them many times: equal rows once, with their number.

Flight schedules repeat, so many flights have the same features and differ in their outcome at
most. A learner without random draws treats such rows alike, and needs each only once with its
count. The rows of a partition lie in arrays, so one pass costs a few array operations.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.sources.io import materialized

#: Distinct rows of one partition, until every core has one, and at most.
SMALL_PARTITION = 20_000
LARGE_PARTITION = 500_000


class Rows(NamedTuple):
    """Distinct rows: their entries (one column per row, filled up with ``-1``), label and number."""

    entries: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


def nonzeros(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every entry other than zero of ML vectors, sparse or dense, in this order."""
    lists = vectors.field("values")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    slot = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
    slot[sparse[row]] = vectors.field("indices").flatten().to_numpy(zero_copy_only=False)
    kept = values != 0
    return row[kept], slot[kept], values[kept]


def side_by_side(row: np.ndarray, entries: np.ndarray, rows: int) -> np.ndarray:
    """The entries of each row as one column, filled up with ``-1``; those of a row stand together."""
    lengths = np.bincount(row, minlength=rows)
    out = np.full((lengths.max(initial=0), rows), np.array(-1).astype(entries.dtype))
    out[np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = entries
    return out


def _packed(rows: int, row: np.ndarray, entries: np.ndarray) -> pa.Array:
    """The bytes of each row's entries."""
    ends = np.zeros(rows + 1, np.int32)
    np.cumsum(np.bincount(row, minlength=rows) * entries.dtype.itemsize, out=ends[1:])
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(entries))])


def _unpacked(packed: list[bytes], dtype: np.dtype) -> np.ndarray:
    lengths = np.array([len(p) for p in packed], np.int64) // dtype.itemsize
    return side_by_side(np.repeat(np.arange(len(packed)), lengths), np.frombuffer(b"".join(packed), dtype), len(packed))


def equal_rows(df: DataFrame, features: str, label: str, dtype: np.dtype,
               entries: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> RDD:
    """``Rows`` per partition. ``entries`` turns ``nonzeros`` into rows and their entries of type ``dtype``.

    On one cluster the same rows give the same partitions in the same order, however ``df`` is laid out.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [_packed(batch.num_rows, *entries(*nonzeros(batch.column(0)))), batch.column(1)], ["entries", "label"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := [batch for batch in batches if batch.num_rows]:
            table = pa.Table.from_batches(found)
            rows = Rows(_unpacked(table["entries"].to_pylist(), dtype),
                        table["label"].to_numpy(), table["count"].to_numpy().astype(float))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(rows)], pa.binary())], ["rows"])

    dtype = np.dtype(dtype)
    coded = df.select(F.unwrap_udt(features).alias("features"), F.col(label).cast("double").alias("label")).mapInArrow(
        code, "entries binary, label double")
    # Grouping the cached codes keeps the feature stages, which name every category, out of the many small tasks that follow.
    with materialized(coded) as codes, materialized(codes.groupBy("entries", "label").count()) as distinct:
        n = distinct.count()
        partitions = max(1, min(df.sparkSession.sparkContext.defaultParallelism, n // SMALL_PARTITION), n // LARGE_PARTITION)
        dealt = distinct.repartition(partitions, "entries").sortWithinPartitions("entries", "label")
        rows = dealt.mapInArrow(gather, "rows binary").rdd.map(lambda r: pickle.loads(r["rows"])).persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
    return rows


def add_predictions(model, df: DataFrame, margin: Column, probability: Column) -> DataFrame:
    """``df`` with the columns of an MLlib classifier of two classes, from the second class's margin and probability."""
    return df.withColumns({
        model.getRawPredictionCol(): array_to_vector(F.array(-margin, margin)),
        model.getProbabilityCol(): array_to_vector(F.array(1 - probability, probability)),
        model.getPredictionCol(): (margin > 0).cast("double"),
    })

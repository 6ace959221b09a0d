"""Quality rules: plain limits on a text's statistics, and robust outliers among the rest.

Six statistics describe how a text is written. For the texts of each language and source
a centre and a scatter matrix are estimated by minimum covariance determinant: of the
three quarters of the texts that lie closest together, so that junk can't pull them its way.
From several starts, each step measures all texts by the last estimate and takes a new one
from the closest three quarters, until the determinants stop falling; the smallest one wins.
A text whose Mahalanobis distance from its group's centre is too large is rejected.

Estimates cover all texts that pass the plain limits. They take a few aggregations
over a table of statistics; only a single number of each step reaches the driver.

Edge cases: a null or empty text has no words and fails the plain limits; texts without a
language or source form groups of their own; in a group of very few texts the centre lies
amid them and only the spread that is always allowed counts, so hardly any is rejected;
repeated rows are judged alike, each counting on its own; texts are read whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import saved
from tarmac.llm.words import SPACED, WordBatch, byte_class, mix, range_hashes, slices
from tarmac.operators.joins import join_small

LEAST_WORDS = 20
MOST_REPEATED = 0.3
WINDOW = 8
#: What each number of the vector says, and the spread (one standard deviation) that is always allowed.
FEATURES = {
    "log of characters per word": 0.05,
    "root of the share of symbols": 0.03,
    "root of the share of capitals": 0.03,
    "root of the share of punctuation": 0.03,
    "root of the share of repeated lines": 0.2,
    "root of the share of words in repeated windows": 0.2,
}
SIZE = len(FEATURES)
#: Share of a group's texts that its estimate rests on, and what makes their scatter that of all (for six numbers).
CORE = 0.75
CORE_TO_ALL = 1.36
#: Squared distance that one in a thousand regular texts exceeds: chi-square with six degrees of freedom.
CUT = 22.46
#: A text of this many words has half the say of a very long one: the shares of short texts vary by chance.
DOUBT_WORDS = 50
MOST_STEPS = 10

_BYTES = mix(np.arange(7001, 7257, dtype=np.uint64))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")


def _only(letters: bytes) -> np.ndarray:
    return byte_class(letters=letters) & (np.arange(256) < 128)


_SYMBOLS, _MARKS, _CAPITALS = _only(b"#*$%&|<>"), _only(b".,;:!?"), _only(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them occurred before."""
    _, first, inverse, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return counts[inverse] > 1, first[inverse] < np.arange(len(keys))


def text_counts(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, words in repeated windows, and more."""
    batch = WordBatch(texts, SPACED)
    n_texts, buffer = len(texts), batch.buffer

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[batch.text_starts])

    text_of = np.repeat(np.arange(n_texts), batch.counts())
    words = mix(range_hashes(buffer, batch.starts, batch.ends, _BYTES))
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= WINDOW:
        n_windows = len(words) - WINDOW + 1
        windows = text_of[:n_windows].astype(np.uint64)
        for k in range(WINDOW):
            windows = mix(windows) + words[k:k + n_windows]
        inside = np.flatnonzero(text_of[:n_windows] == text_of[WINDOW - 1:])
        again = inside[_repeated(windows[inside])[0]]
        covered[again] += 1
        np.subtract.at(covered, again + WINDOW, 1)
    in_window = np.cumsum(covered[:-1]) > 0

    line_ends = np.flatnonzero(buffer == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    filled = np.searchsorted(batch.starts, line_starts) < np.searchsorted(batch.starts, line_ends)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(batch.text_starts, line_starts, side="right") - 1
    lines = mix(range_hashes(buffer, line_starts, line_ends, _BYTES)) + mix(line_text.astype(np.uint64))

    def per_owner(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=n_texts)

    return dict(zip(_COUNTS, (
        batch.counts(), per_text(SPACED[buffer] & ((buffer & 0xC0) != 0x80)), per_text(_SYMBOLS[buffer]),
        per_owner(line_text[_repeated(lines)[1]]), per_owner(text_of[in_window]), per_owner(line_text),
        per_text(_CAPITALS[buffer]), per_text(_MARKS[buffer]))))


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the counts of each text."""
    rows = docs.select(*keep, "text")
    schema = rows.drop("text").select("*", *(F.lit(0).cast("long").alias(name) for name in _COUNTS)).schema

    def count(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in slices(texts, 1 << 19):
                counts = text_counts(texts[lo:hi])
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(lo, hi - lo) for name in keep),
                     *(pa.array(counts[name], pa.int64()) for name in _COUNTS)], names=schema.names)

    return rows.mapInArrow(count, schema)


def _vector() -> list[Column]:
    def root_share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
            root_share("n_symbols", "word_chars"), root_share("n_capitals", "word_chars"),
            root_share("n_marks", "word_chars"), root_share("n_dup_lines", "n_lines"),
            root_share("n_repeat_words", "n_words")]


def _squared_distance() -> Column:
    """Of the vector x0, x1, ... from ``center`` by ``inverse``, less for short texts."""
    away = [F.col(f"x{i}") - F.col("center")[i] for i in range(SIZE)]
    total = sum((F.col("inverse")[i * SIZE + j] * away[i] * away[j] * (1 if i == j else 2)
                 for i in range(SIZE) for j in range(i, SIZE)), F.lit(0.0))
    return total * F.col("n_words") / (F.col("n_words") + DOUBT_WORDS)


def _sums() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(SIZE)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i in range(SIZE) for j in range(i, SIZE))]


_ESTIMATE = "grp string, start int, n long, log_det double, center array<double>, inverse array<double>"


def _estimates(sums: DataFrame, factor: float) -> DataFrame:
    """Centre and scatter from the sums of each (grp, start)."""
    floor = np.diag(np.square(list(FEATURES.values())))

    def estimate(frames):
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                center = np.array([row[f"s{i}"] for i in range(SIZE)]) / row["n"]
                scatter = np.array([[row[f"s{min(i, j)}_{max(i, j)}"] for j in range(SIZE)] for i in range(SIZE)])
                scatter = factor * (scatter / row["n"] - np.outer(center, center)) + floor
                rows.append((row["grp"], row["start"], row["n"], np.linalg.slogdet(scatter)[1],
                             center.tolist(), np.linalg.inv(scatter).ravel().tolist()))
            yield pd.DataFrame(rows, columns=["grp", "start", "n", "log_det", "center", "inverse"])

    return sums.mapInPandas(estimate, _ESTIMATE)


def _starts(rows: DataFrame) -> DataFrame:
    """Two first estimates per group: the medians with the allowed spread, and the moments of all texts."""
    widths = list(FEATURES.values())
    placed = rows.select("grp", F.posexplode(F.array(*(F.floor(F.col(f"x{i}") * 4 / w) for i, w in enumerate(widths))))
                         .alias("i", "bin")).groupBy("grp", "i", "bin").count()
    upto = Window.partitionBy("grp", "i").orderBy("bin")
    half = F.sum("count").over(Window.partitionBy("grp", "i")) / 2
    medians = placed.withColumn("passed", F.sum("count").over(upto) >= half).where("passed") \
        .groupBy("grp", "i").agg(F.min("bin").alias("bin")) \
        .select("grp", "i", ((F.col("bin") + 0.5) * F.element_at(F.array(*map(F.lit, widths)), F.col("i") + 1) / 4).alias("x"))
    center = F.transform(F.array_sort(F.collect_list(F.struct("i", "x"))), lambda s: s["x"])  # six numbers
    inverse = np.diag(1 / np.square(widths)).ravel().tolist()
    middle = medians.groupBy("grp").agg(center.alias("center")).select(
        "grp", F.lit(0).alias("start"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("log_det"), "center",
        F.array(*map(F.lit, inverse)).alias("inverse"))
    return middle.unionByName(_estimates(rows.groupBy("grp").agg(F.lit(1).alias("start"), *_sums()), 1.0))


def _concentrated(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """New estimates from the ``CORE`` share of each group's texts that lie closest by the old ones."""
    near = join_small(rows, estimates.select("grp", "start", "center", "inverse"), "grp") \
        .withColumn("ring", F.floor(4 * F.log2(_squared_distance() + 2.0**-6)).cast("int"))
    sizes = near.groupBy("grp", "start", "ring").count()
    upto = F.sum("count").over(Window.partitionBy("grp", "start").orderBy("ring"))
    total = F.sum("count").over(Window.partitionBy("grp", "start"))
    edges = sizes.withColumn("enough", upto >= CORE * total).where("enough") \
        .groupBy("grp", "start").agg(F.min("ring").alias("edge"))
    core = join_small(near, edges, ["grp", "start"]).where("ring <= edge")
    return _estimates(core.groupBy("grp", "start").agg(*_sums()), CORE_TO_ALL)


def robust_estimates(rows: DataFrame) -> DataFrame:
    """(grp, center, inverse): the estimate with the smallest determinant for each group of vectors."""
    estimates, last = saved(_starts(rows), "estimates"), np.inf
    for _ in range(MOST_STEPS):
        estimates = saved(_concentrated(rows, estimates), "estimates")
        total = estimates.agg(F.avg("log_det")).first()[0]
        if total is None or total > last - 0.001:
            break
        last = total
    best = F.row_number().over(Window.partitionBy("grp").orderBy("log_det", "start"))
    return estimates.withColumn("place", best).where("place = 1").select("grp", "center", "inverse")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts, ``base_failed`` by the plain limits, ``distance``, and whether it is ``kept``."""
    counted = text_statistics(docs, ["doc_id", "lang", "source"])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))
    group = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    rows = saved(counted.select("doc_id", *_COUNTS[:5], failed.alias("base_failed"), group.alias("grp"),
                                *(x.alias(f"x{i}") for i, x in enumerate(_vector()))), "statistics")
    judged = join_small(rows, robust_estimates(rows.where("not base_failed")), "grp", "left") \
        .withColumn("distance", F.sqrt(F.greatest(_squared_distance(), F.lit(0.0))))
    return judged.select("doc_id", *_COUNTS[:5], "base_failed",
                         (~F.col("base_failed") & (F.col("distance") <= CUT**0.5)).alias("kept"), "distance")

"""Best-fit packing of tokenized documents into fixed-length sequences.

Planning works on the histogram of piece lengths, which has at most one entry per
length however many documents there are: best-fit decreasing places counts of equal
pieces into groups of equally filled sequences. Pieces then take the planned slots
by their rank within their length.

Edge cases: a null or empty text is one end token; a document longer than a sequence
is cut into full pieces behind a first, shorter one; repeated and null ids are packed
like any other row; an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import saved
from tarmac.llm.tokens import piece_tokenizer
from tarmac.llm.words import slices

SEQUENCE = 1024
#: Pieces ranked together in one task, on average.
RANKED_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """Documents as pieces of at most ``sequence`` tokens, with their ids."""
    def run(batches):
        encoder = piece_tokenizer(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for lo, hi in slices(texts, 1 << 20):
                ids, offsets = encoder.encode(texts[lo:hi])
                rows, parts = [], []
                for i in range(hi - lo):
                    own = np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(own) % sequence or sequence, len(own) + 1, sequence)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append((lo + i, piece, a, b - a, zlib.crc32(own[a:b].tobytes())))
                        parts.append(own[a:b].astype(np.int32))
                at, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(at)), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:]), pa.array(parts, pa.list_(pa.int32()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")


def plan_slots(histogram: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``histogram[length]`` pieces of each length: best fit, longest first.

    A row (length, from_rank, to_rank, first_sequence, per_sequence, offset) sends the piece
    of rank r to sequence ``first_sequence + (r - from_rank) // per_sequence``.
    """
    slots, made = [], 0
    spaces: list[int] = []  # free spaces that occur, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # free space: (first sequence, how many)

    def keep(space: int, first: int, count: int) -> None:
        if count and space:
            if space not in groups:
                insort(spaces, space)
            groups.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = groups[space].pop()
                if not groups[space]:
                    del groups[space], spaces[at]
            else:
                space, first, count = sequence, made, -(-left // (sequence // length))
                made += count
            each = space // length
            filled, rest = min(count, left // each), 0
            if filled:
                slots.append((length, rank, rank + filled * each, first, each, sequence - space))
                keep(space - each * length, first, filled)
                rank, left = rank + filled * each, left - filled * each
            if filled < count and left:  # fewer are left than one sequence takes
                rest = left
                slots.append((length, rank, rank + rest, first + filled, rest, sequence - space))
                keep(space - rest * length, first + filled, 1)
                rank, left = rank + rest, 0
            keep(space, first + filled + bool(rest), count - filled - bool(rest))
    return slots


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. They need ``doc_id``, ``piece`` and ``length``.

    The table is read several times and must give the same rows each time, so save it first.
    """
    spark = pieces.sparkSession
    parts = 16 + pieces.count() // RANKED_PIECES
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "counts")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}  # one row per length
    slots = spark.createDataFrame(
        plan_slots(histogram, sequence),
        "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, slot_offset long")
    before = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("within", within).join(before, ["length", "part"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within") - 1)
    # The plan depends on the lengths alone, never on how many documents there are.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= from_rank and rank < to_rank")
    return placed.withColumn("nth", F.col("rank") - F.col("from_rank")).select(
        *(c for c in pieces.columns if c != "part"),
        F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
        F.expr("slot_offset + nth % per_sequence * length").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE,
                   with_ids: bool = True) -> DataFrame:
    """Pieces of all documents with their place in the packed sequences, and their ids on request."""
    pieces = token_pieces(docs, tokenizer, end_id, sequence)
    return pack(saved(pieces if with_ids else pieces.drop("ids"), "pieces"), sequence)

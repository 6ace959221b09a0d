"""Compressed token files: ids under an adaptive context-mixing range coder.

A block holds whole documents and is coded on its own: its models start empty and a
checksum covers its contents. Three predictors are mixed for every id. The order-2 and
order-1 contexts each name the id that last followed them, and the order-0 model has
a share for every id. How much of the range a named id gets depends on how often
names with the same record were right so far. All of it adapts while coding.

The ids of a block run in parallel lanes that share these models, so one step codes
an id of every lane with array arithmetic. Blocks are rows of a Parquet table, which
Spark commits as a whole and reads from any store.

Edge cases: a null or empty text is one end token; null ids sort first and come back
as null; an empty table gives a table without blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import run_folder
from tarmac.llm.tokens import piece_tokenizer
from tarmac.llm.words import slices

BLOCK_TOKENS = 1 << 20
LANE_TOKENS = 512
_HEAD = struct.Struct("<4sIIII")  # mark, documents, ids, lanes, checksum
_MARK = b"TOK1"
_TOTAL = 24  # bits of the range that predictions share
_NO_ID = -(1 << 63)
_LOW48, _LOW32 = np.uint64((1 << 48) - 1), np.uint64((1 << 32) - 1)


class _Mixer:
    """The adaptive models of one block."""

    def __init__(self, ids: int):
        self.seen = np.ones(ids, np.int64)
        self.steps = 0
        self.named1, self.sure1 = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.named2, self.sure2 = np.zeros(1 << 20, np.int64), np.zeros(1 << 20, np.int64)
        self.right = np.full((2, 64), 1, np.int64)
        self.tried = np.full(64, 4, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        scaled = np.cumsum(1 + self.seen * ((1 << 20) - len(self.seen)) // self.seen.sum())
        self.shares = np.concatenate([[0], scaled])
        self.shares[-1] = 1 << 20

    def predict(self, before: np.ndarray, last: np.ndarray):
        """Named ids of both contexts and the range that each gets."""
        self.at1 = last & 0xFFFF
        self.at2 = ((before * 0x9E3779B1 ^ last * 0x85EBCA6B) >> 7) & 0xFFFFF
        self.id1, self.id2 = self.named1[self.at1], self.named2[self.at2]
        self.gate = self.sure2[self.at2] * 8 + self.sure1[self.at1]
        room = (1 << _TOTAL) - (1 << 21)
        return room * self.right[1][self.gate] // self.tried[self.gate], \
            room * self.right[0][self.gate] // self.tried[self.gate]

    def learn(self, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.id2, ids == self.id1
        self.right[1] += np.bincount(self.gate[hit2], minlength=64)
        self.right[0] += np.bincount(self.gate[hit1 & ~hit2], minlength=64)
        self.tried += np.bincount(self.gate, minlength=64)
        for named, sure, at, hit in ((self.named1, self.sure1, self.at1, hit1), (self.named2, self.sure2, self.at2, hit2)):
            trust = sure[at]
            named[at] = np.where(hit | (trust > 1), named[at], ids)
            sure[at] = np.where(hit, np.minimum(trust + 1, 7), trust >> 1)
        np.add.at(self.seen, ids, 32)
        self.steps += 1
        if self.steps & (self.steps - 1) == 0 or self.steps % 64 == 0:
            self._refresh()


def _settle(low: np.ndarray, width: np.ndarray):
    """Lanes whose top 16 bits are fixed, or whose range is too narrow; that range is cut to end before a carry."""
    fixed = (low ^ (low + width)) <= _LOW48
    narrow = ~fixed & (width <= _LOW32)
    width[narrow] = (~low[narrow] + np.uint64(1)) & _LOW32
    width[narrow & (width == 0)] = _LOW32
    return np.flatnonzero(fixed | narrow)


def encode_ids(ids: np.ndarray, vocabulary: int) -> tuple[int, bytes]:
    """Lanes, and their coded ids."""
    lanes = max(1, len(ids) // LANE_TOKENS)
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:len(ids)] = ids
    grid = grid.reshape(lanes, steps)
    mixer = _Mixer(vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, filled = np.zeros((lanes, 2 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    before = last = np.zeros(lanes, np.int64)
    for step in range(steps):
        own = grid[:, step]
        part2, part1 = mixer.predict(before, last)
        rest = (1 << _TOTAL) - part2 - part1
        from0 = rest * mixer.shares[own] >> 20
        start = part2 + part1 + from0
        size = (rest * mixer.shares[own + 1] >> 20) - from0
        for hit, a, b in ((own == mixer.id1, part2, part1), (own == mixer.id2, np.zeros_like(part2), part2)):
            hit = hit & (b > 0)
            start, size = np.where(hit, a, start), np.where(hit, b, size)
        unit = width >> np.uint64(_TOTAL)
        low = low + unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        while len(out := _settle(low, width)):
            words[out, filled[out]] = (low[out] >> np.uint64(48)).astype(np.uint16)
            filled[out] += 1
            low[out] <<= np.uint64(16)
            width[out] <<= np.uint64(16)
        mixer.learn(own)
        before, last = last, own
    for _ in range(4):
        words[np.arange(lanes), filled] = (low >> np.uint64(48)).astype(np.uint16)
        filled += 1
        low <<= np.uint64(16)
    used = np.arange(words.shape[1]) < filled[:, None]
    return lanes, filled.astype("<u4").tobytes() + words[used].astype("<u2").tobytes()


def decode_ids(data: bytes, count: int, lanes: int, vocabulary: int) -> np.ndarray:
    steps = -(-count // lanes)
    sizes = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    code = np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << np.uint64(16)) | words[at]
        at += 1
    mixer = _Mixer(vocabulary)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    grid = np.zeros((lanes, steps), np.int64)
    before = last = np.zeros(lanes, np.int64)
    for step in range(steps):
        part2, part1 = mixer.predict(before, last)
        rest = (1 << _TOTAL) - part2 - part1
        unit = width >> np.uint64(_TOTAL)
        value = ((code - low) // unit).astype(np.int64)
        value0 = np.maximum(value - part2 - part1, 0)
        slot = ((value0 + 1 << 20) - 1) // rest
        own = np.searchsorted(mixer.shares, slot, side="right") - 1
        own = np.where(value < part2, mixer.id2, np.where(value < part2 + part1, mixer.id1, own))
        from0 = rest * mixer.shares[own] >> 20
        start = np.where(value < part2, 0, np.where(value < part2 + part1, part2, part2 + part1 + from0))
        size = np.where(value < part2, part2, np.where(
            value < part2 + part1, part1, (rest * mixer.shares[own + 1] >> 20) - from0))
        low = low + unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        while len(out := _settle(low, width)):
            code[out] = (code[out] << np.uint64(16)) | words[at[out]]
            at[out] += 1
            low[out] <<= np.uint64(16)
            width[out] <<= np.uint64(16)
        mixer.learn(own)
        grid[:, step] = own
        before, last = last, own
    return grid.ravel()[:count].astype("<u4")


def encode_block(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, vocabulary: int) -> bytes:
    index = np.array([[_NO_ID if i is None else i for i in doc_ids], lengths], "<i8")
    index[0, 1:] -= index[0, :-1].copy()
    packed = zlib.compress(index.tobytes())
    lanes, coded = encode_ids(ids, vocabulary)
    checksum = zlib.crc32(coded, zlib.crc32(packed))
    return _HEAD.pack(_MARK, len(doc_ids), len(ids), lanes, checksum) + struct.pack("<II", vocabulary, len(packed)) + packed + coded


def decode_block(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, their lengths, and all token ids; a damaged block raises ValueError."""
    mark, documents, count, lanes, checksum = _HEAD.unpack_from(data)
    vocabulary, size = struct.unpack_from("<II", data, _HEAD.size)
    body = _HEAD.size + 8
    packed = data[body:body + size]
    if mark != _MARK or zlib.crc32(data[body:]) != checksum:
        raise ValueError("not a token block, or a damaged one")
    ids = decode_ids(data[body + size:], count, lanes, vocabulary)
    doc_ids, lengths = np.frombuffer(zlib.decompress(packed), "<i8").reshape(2, documents)
    return [None if i == _NO_ID else int(i) for i in np.cumsum(doc_ids)], lengths, ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of all texts to a new folder, in ascending ``doc_id`` order."""
    def run(batches):
        from pyspark import TaskContext

        encoder = piece_tokenizer(tokenizer)
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, total = [], [], [], 0

        def block():
            data = encode_block(doc_ids, lengths, np.concatenate(held), vocabulary)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()),
                 "n_tokens": pa.array([total], pa.int64()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            batch_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lo, hi in slices(texts):
                ids, offsets = encoder.encode(texts[lo:hi])
                for i in range(hi - lo):
                    held.append(np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)))
                    doc_ids.append(batch_ids[lo + i])
                    lengths.append(len(held[-1]))
                    total += lengths[-1]
                    if total >= block_tokens:
                        yield block()
                        number += 1
                        doc_ids, lengths, held, total = [], [], [], 0
        if doc_ids:
            yield block()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        run, "part int, block int, n_tokens long, data binary").write.parquet(path)


def read_tokens(spark, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``, ``ids``."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written partition: small, whatever the number of documents.
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = blocks.select("part", "block", within.alias("within"), "n_tokens").join(parts, "part")
    starts = starts.select("part", "block", (F.col("within") + F.col("before")).alias("start"))

    def run(batches):
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, ids = decode_block(data.as_py())
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                columns = {"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(start + ends - lengths, pa.int64()),
                           "n_tokens": pa.array(lengths, pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return blocks.join(starts, ["part", "block"]).select("start", "data").mapInArrow(run, schema)


def token_round_trip(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` under the checkpoint folder and list what they hold."""
    path = run_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, end_id)
    return read_tokens(docs.sparkSession, path, with_ids=False)

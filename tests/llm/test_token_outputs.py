"""Packing and token files: exact ids, valid packings, round trips and damaged blocks."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import packing, token_files, tokens

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "  ", "a  b\n\n c \n", "x    y  z", "<|endoftext|> a", "don't I'LL  go\t\tto 12,5 $%& ", "\n",
       "é ́x", "ẞ İstanbul ΣΑΣ", "a\x0b \x0cb", "日本語 \U0001f600", "x" * 5000]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i * 3, " ".join(rng.choices(["the", "of", "Tion", "quelle", "ñandú,", "\n", "x9"], k=rng.choice([3, 40, 400, 3000]))))
            for i in range(80)]
    rows += [(1000 - i, t) for i, t in enumerate(ODD)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_give_the_ids_of_whole_texts(path, docs):
    texts = [t for _, t in docs[0]]
    ids, offsets = tokens.PieceTokenizer(path).encode(texts)
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_close_to_the_bound(docs):
    rows = packing.pack_documents(docs[1], BYTES, end_id=2).collect()
    whole = Tokenizer.from_file(BYTES)
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in docs[0]}
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and len(r.ids) == r.length <= 1024
        assert r.ids_crc32 == crc(r.ids) and (r.piece == 0 or r.length == 1024)
        got[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == want
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024
    assert len(sequences) <= 1 + 1.05 * sum(map(len, want.values())) / 1024


def test_plan_has_a_slot_for_every_rank():
    rng = random.Random(3)
    histogram = {length: rng.choice([1, 2, 7, 5000]) for length in rng.sample(range(1, 101), 60)}
    used = {}
    for length, lo, hi, first, each, offset in packing.plan_slots(histogram, 100):
        for r in range(lo, hi):
            used.setdefault(first + (r - lo) // each, []).append((offset + (r - lo) % each * length, length))
    assert sum(map(len, used.values())) == sum(histogram.values())
    for places in used.values():
        end = 0
        for at, length in sorted(places):
            assert at == end
            end += length
        assert end <= 100


def test_token_files_round_trip(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs[1], path, WORDS, end_id=1, block_tokens=5000)
    whole, start = Tokenizer.from_file(WORDS), 0
    got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
    for i, text in sorted(docs[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert (got[i].start, got[i].n_tokens, got[i].ids, got[i].ids_crc32) == (start, len(ids), ids, crc(ids))
        start += len(ids)


def test_blocks_compress_and_notice_damage():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.zipf(1.3, 3000) % 49000, 10).astype(np.uint32)
    data = token_files.encode_block([None, 5], [10000, 20000], ids, 49408)
    assert len(data) < 1.2 * len(ids)
    doc_ids, lengths, back = token_files.decode_block(data)
    assert doc_ids == [None, 5] and lengths.tolist() == [10000, 20000] and (back == ids).all()
    damaged = bytearray(data)
    damaged[-500] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_block(bytes(damaged))


def test_empty_tables(spark, docs, tmp_path):
    assert packing.pack_documents(docs[1].limit(0), BYTES, 2).collect() == []
    token_files.write_tokens(docs[1].limit(0), str(tmp_path / "none"), WORDS, 1)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []

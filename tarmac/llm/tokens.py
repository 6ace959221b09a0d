"""Token ids of whole texts from a public tokenizer file, tokenizing each distinct word once.

Pre-tokenizers that start a new piece at every white-space run let a text be cut
there without changing its ids. Each distinct piece is tokenized once per worker
and looked up after that, which is several times cheaper than tokenizing running
text. Texts with characters that could break the rule (special tokens, unusual
white space) are tokenized whole.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

from tarmac.llm.words import WordBatch, byte_class, mix, range_hashes

_PIECE = byte_class(separators=b" \t\n\r")
_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))
_WHOLE = re.compile("<\\||[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f\u3000\ufeff]")
CACHED_PIECES = 600_000


class PieceTokenizer:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        # Spark gives every core its own task; threads here would only hold more memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cached_pieces = cached_pieces
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)  # of the piece's ids in offsets
        self.ids = np.zeros(0, np.uint32)
        self.offsets = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        flat = np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(counts.sum()))
        return flat, counts

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        flat, counts = self._encode(pieces)
        rows = len(self.offsets) - 1 + np.arange(len(pieces))
        self.ids = np.concatenate([self.ids, flat])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(counts)])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all texts, and the offsets of each text in them (one more than texts)."""
        texts = [t or "" for t in texts]
        odd = [i for i, t in enumerate(texts) if _WHOLE.search(t)]
        apart = set(odd)
        batch = WordBatch(["" if i in apart else t for i, t in enumerate(texts)], _PIECE)
        text_ends = batch.text_starts[1:] - 1
        # A piece runs from the end of the word before it (or the text's start) to its own word's end.
        starts = np.concatenate([[0], batch.ends[:-1]]) if len(batch) else np.zeros(0, np.int64)
        filled = batch.counts() > 0
        starts[batch.first[:-1][filled]] = batch.text_starts[:-1][filled]
        last = batch.text_starts[:-1].copy()
        last[filled] = batch.ends[batch.first[1:][filled] - 1]
        rest = last < text_ends  # white space after the last word
        starts = np.concatenate([starts, last[rest]])
        ends = np.concatenate([batch.ends, text_ends[rest]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]

        keys = mix(range_hashes(batch.buffer, starts, ends, _VALUES) + (ends - starts).astype(np.uint64))
        distinct, example, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > self.cached_pieces:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            new = example[~known]
            self._learn(distinct[~known], [batch.data[s:e].decode("utf-8", "surrogatepass")
                                           for s, e in zip(starts[new], ends[new])])
        rows = self.rows[np.searchsorted(self.keys, distinct)][inverse]
        lo = self.offsets[rows]
        counts = self.offsets[rows + 1] - lo
        total = np.concatenate([[0], np.cumsum(counts)])
        flat = self.ids[np.repeat(lo - total[:-1], counts) + np.arange(total[-1])]
        offsets = total[np.searchsorted(starts, batch.text_starts)]
        if not odd:
            return flat, offsets
        parts = np.split(flat, offsets[1:-1])
        for i in odd:
            parts[i] = self._encode([texts[i]])[0]
        sizes = [len(p) for p in parts]
        return np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])


@functools.lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per file and worker process, kept between tasks."""
    return PieceTokenizer(path)

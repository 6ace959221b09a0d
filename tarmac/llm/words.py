"""Word splitting and 64-bit word hashes over whole batches of texts.

Texts are joined into one UTF-8 buffer and cut by a byte class, so the cost is a
few passes of array arithmetic per byte whatever the length of a text. Hashes
come from prefix sums of a random polynomial over the bytes of a word: equal
words have equal hashes in every batch, and different words collide with a
chance of about one in 2**60 per pair.
"""

from __future__ import annotations

import numpy as np

SLICE_BYTES = 2 << 20
_HASH_BYTES = 1 << 20
_ROOT = np.uint64(0x9E3779B97F4A7C15 | 1)
_ROOT_INVERSE = np.uint64(pow(int(_ROOT), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one map)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_class(separators: bytes = b"", letters: bytes | None = None) -> np.ndarray:
    """256 flags: bytes that belong to words, given the separators or else the ASCII word bytes."""
    flags = np.ones(256, dtype=bool)
    if letters is not None:
        flags[:128] = False
        flags[list(letters)] = True
    flags[list(separators)] = False
    return flags


#: Words are whatever stands between ASCII white space.
SPACED = byte_class(separators=b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALNUM = byte_class(letters=b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    values[65:91] = values[97:123]  # A-Z hash like a-z
    return values


_VALUES = _byte_values()
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for root in (_ROOT, _ROOT_INVERSE):
            steps = np.full(n, root, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if n > 4 * _HASH_BYTES:  # one giant word: not kept
            return tuple(tables)
        _powers = tuple(tables)
    return _powers


def hashes_so_far(buffer: np.ndarray, at: np.ndarray, is_word: np.ndarray) -> np.ndarray:
    """For each position in ``at``, a hash of the bytes of the word that runs up to it (A-Z as a-z)."""
    power, inverse = _power_tables(len(buffer) + 1)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_VALUES[buffer] * power[:len(buffer)], out=sums[1:])
    starts = np.where(is_word[buffer], 0, np.arange(1, len(buffer) + 1))
    starts = np.concatenate([[0], np.maximum.accumulate(starts)])[at]
    return mix((sums[at] - sums[starts]) * inverse[starts])


class WordBatch:
    """The words of several texts: where they stand, and which text has which."""

    def __init__(self, texts: list[str | None], is_word: np.ndarray):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = b"\n".join(parts) + b"\n"
        self.buffer = np.frombuffer(self.data, dtype=np.uint8)
        sizes = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
        self.text_starts = np.concatenate([[0], np.cumsum(sizes)])
        inside = np.zeros(len(self.buffer) + 2, dtype=bool)
        inside[1:-1] = is_word[self.buffer]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[0::2], edges[1::2]
        #: Words of text i are first[i] .. first[i + 1].
        self.first = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word, A-Z taken as a-z."""
        return mix(range_hashes(self.buffer, self.starts, self.ends, _VALUES))


def range_hashes(buffer, starts, ends, values) -> np.ndarray:
    """Polynomial hash of each byte range; ranges ascend and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        lo = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + _HASH_BYTES, side="right")))
        hi = ends[j - 1]
        power, inverse = _power_tables(max(int(hi - lo), _HASH_BYTES))
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[buffer[lo:hi]] * power[: hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * inverse[starts[i:j] - lo]
        i = j
    return out


def slices(texts, limit: int = SLICE_BYTES):
    """Row ranges holding about ``limit`` characters each, one row at least."""
    lo, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > lo and total + size > limit:
            yield lo, i
            lo, total = i, 0
        total += size
    if lo < len(texts):
        yield lo, len(texts)

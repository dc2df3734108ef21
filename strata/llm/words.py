"""Words and word hashes of whole Arrow batches of texts, without a Python loop over words.

A word is a run of bytes other than space and the controls 9 to 13. Its hash is a polynomial over
its bytes modulo 2**64, read from running sums, so all words of a batch are hashed at once. Equal
words hash alike everywhere; different words share a 64-bit hash with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # texts are handled in slices of about this size; a longer text is one slice
BLOCK_BYTES = 1 << 20  # running sums are taken over blocks of about this size

_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n - 1 and their inverses, modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    out = []
    for step in (_BASE, inverse):
        powers = np.full(n, step, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True


@dataclass
class Words:
    """Words of several texts in order; text i holds words first[i] to first[i + 1] - 1."""

    data: np.ndarray  # the texts' bytes
    start: np.ndarray  # each word's first byte
    end: np.ndarray  # the byte after each word
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies in one text."""
        return windows_of(self.hashes, self.first, size)


def windows_of(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First item and hash of every run of ``size`` items that lies in one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    rolled = hashes[:n].copy()
    for i in range(1, size):
        rolled *= _GRAM
        rolled += hashes[i : i + n]
    fits = np.zeros(len(hashes) + 1, dtype=np.int32)
    counts = np.diff(first)
    long = counts >= size
    np.add.at(fits, first[:-1][long], 1)
    np.add.at(fits, first[1:][long] - size + 1, -1)
    at = np.flatnonzero(np.cumsum(fits)[:n] > 0)
    return at, mix(rolled[at])


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and the texts' offsets in them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each slice's texts hold about ``size`` bytes; no text is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` treats A-Z as a-z."""
    data, offsets = text_buffers(texts)
    n = len(data)
    inside = ~_SPACE[data]
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), dtype=np.uint64)
    values = _byte_values(lower)
    w = 0
    while w < len(start):
        last = max(w + 1, int(np.searchsorted(end, start[w] + BLOCK_BYTES, side="right")))
        low, high = int(start[w]), int(end[last - 1])
        if high - low <= BLOCK_BYTES:
            powers, inverses = _powers(BLOCK_BYTES)
        else:  # one word longer than a block
            powers, inverses = _powers.__wrapped__(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * powers[: high - low], out=sums[1:])
        hashes[w:last] = (sums[end[w:last] - low] - sums[start[w:last] - low]) * inverses[start[w:last] - low]
        w = last
    return Words(data, start, end, np.searchsorted(start, offsets), mix(hashes))

"""Words and word n-grams of Arrow text columns, as numpy arrays.

Texts are handled as UTF-8 bytes: every separator is an ASCII byte, which never occurs inside a
multi-byte character, so a byte table finds the same words as a character class would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are taken in runs of about this many bytes, so that the 8-byte work arrays stay small.
SLICE_BYTES = 1 << 19

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE_MULTIPLIER = pow(_ODD_MULTIPLIER, -1, 1 << 64)
_GRAM_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

# Letters, digits and every non-ASCII character make a word.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[_low:_high + 1] = True

# Everything but ASCII white space makes a word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, np.uint64(base), dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _PowerTable:
    """Powers of the multiplier and of its inverse, grown as longer runs of text come."""

    up = _powers(_ODD_MULTIPLIER, 1)
    down = _powers(_INVERSE_MULTIPLIER, 1)

    @classmethod
    def at_least(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_ODD_MULTIPLIER, count), _powers(_INVERSE_MULTIPLIER, count)
        return cls.up, cls.down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(bounds) == 0 or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes each; a longer text makes a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


@dataclass
class Words:
    """Words of a run of texts: lower-cased bytes, the span of each word, and the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, start: int, end: int) -> str:
        """The words `start` to `end`, one space apart."""
        return " ".join(self.data[self.starts[i]:self.ends[i]].tobytes().decode("utf-8", "replace")
                        for i in range(start, end))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words wherever they stand."""
        up, down = _PowerTable.at_least(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[:len(self.data)], dtype=np.uint64, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def gram_hashes(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words inside one text, and where each run starts."""
        count = len(hashes) - size + 1
        if count <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(size):
            total = total * _GRAM_MULTIPLIER + hashes[i:i + count]
        stop = np.repeat(self.first[1:], self.counts())[:count]
        at = np.flatnonzero(np.arange(count) + size <= stop)
        return mix(total[at]), at


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Words of the texts whose bytes lie between `offsets`, A-Z lower-cased."""
    base = offsets[0]
    data = _LOWER[data[base:offsets[-1]]]
    bounds = offsets - base
    inside = word_bytes[data]
    after = np.zeros(len(data) + 1, dtype=bool)
    after[1:] = inside
    after[bounds] = False
    starts = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[:-1] = inside
    before[bounds] = False
    ends = np.flatnonzero(inside & ~before[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))

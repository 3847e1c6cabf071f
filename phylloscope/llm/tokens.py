"""Words of many texts at once: positions and 64-bit hashes, computed on the UTF-8 bytes of an Arrow column.

All functions work on plain arrays, a bounded block of rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
# Splitting into words takes some forty times the memory of the texts that are split at once.
WORDS_BLOCK_BYTES = 512 << 10

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that belong to a word; all bytes of non-ASCII characters do.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that they can be ordered or dealt out by value."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return values ^ (values >> np.uint64(29))


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row offsets of successive blocks of a string column; NULL counts as empty.

    A block holds whole rows of together at most ``most`` bytes, or one longer row.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        last = min(last, len(column))
        yield first, raw[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


@dataclass
class Words:
    """Words of a block of rows: ``first[r]`` to ``first[r + 1]`` are the words of row r."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = NOT_SPACE,
          lower: bool = True) -> Words:
    """Split a block into maximal runs of ``member`` bytes; A-Z are lowered first if asked."""
    inside = member[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[rows] = inside[rows]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, first)
    at = np.flatnonzero(inside)
    heads = np.flatnonzero(begins[at])
    lengths = np.diff(np.append(heads, len(at)))
    place = np.arange(len(at)) - np.repeat(heads, lengths)
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    value = (_BYTE_VALUE[LOWER] if lower else _BYTE_VALUE)[data[at]]
    return Words(mix(np.add.reduceat(value * powers[place], heads)), starts, lengths, first)


def fits(found: Words, size: int) -> np.ndarray:
    """Whether the ``size`` words from each word on lie within its row."""
    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(len(found.hashes))
    return left >= size


def grams(found: Words, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; only entries that fit their row have a meaning."""
    n = len(found.hashes)
    total = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        total[:n - k] = total[:n - k] * _GRAM_STEP + found.hashes[k:]
    return mix(total + np.uint64(size))

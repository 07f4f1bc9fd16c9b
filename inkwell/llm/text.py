"""Vectorised word and shingle hashing over Arrow string columns.

Texts stay in Arrow's UTF-8 buffer: words, their hashes and their shingles
are computed for many documents at once with numpy, in slices of bounded
size, so memory does not depend on the size of a record batch.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 12
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240501)
_BYTE_VALUE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHECK_VALUE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_WORD_FACTORS = _rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = max(length, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """Some consecutive rows of a string column: their bytes and row boundaries."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def text(self, row: int) -> str:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().decode()


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of at most ``limit`` bytes (or one row); NULL reads as ''."""
    if len(column) == 0:
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, positions, content = column.buffers()
    offsets = np.frombuffer(positions, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1
        high = min(max(high, low + 1), low + SLICE_ROWS, len(column))
        yield Texts(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


@dataclass
class Words:
    """Words of a slice: byte spans, and per row the range of its words."""

    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(texts: Texts) -> Words:
    inside = ~_IS_SPACE[texts.data]
    size = len(inside)
    begins, ends = inside.copy(), inside.copy()
    if size:
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        bounds = texts.offsets[(texts.offsets > 0) & (texts.offsets < size)]
        begins[bounds] = inside[bounds]
        ends[bounds - 1] = inside[bounds - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


def prefix_hashes(data: np.ndarray, lower: bool = False, check: bool = False) -> np.ndarray:
    """Prefix sums of a polynomial hash; ``span_hashes`` turns them into hashes of spans.

    ``check`` selects a second hash, independent of the first.
    """
    table = _CHECK_VALUE if check else _BYTE_VALUE
    table = table[_LOWER] if lower else table
    up, _ = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[:len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Position-independent 64-bit hashes of the byte spans ``starts`` to ``stops``."""
    _, down = powers(len(total))
    return mix((total[stops] - total[starts]) * down[starts] + (stops - starts).astype(np.uint64))


def word_hashes(texts: Texts, found: Words, lower: bool = True) -> np.ndarray:
    return span_hashes(prefix_hashes(texts.data, lower), found.starts, found.stops)


def shingles(found: Words, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words; return (hashes, rows), both in text order.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    rows = found.rows
    place = np.arange(len(hashes))
    end = found.first[1:][rows]
    short = (place == found.first[:-1][rows]) & (found.counts[rows] < size)
    at = place[(place + size <= end) | short]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    end, total = end[at], np.zeros(len(at), np.uint64)
    for k in range(size):
        total += np.where(at + k < end, padded[at + k], np.uint64(k + 1)) * _WORD_FACTORS[k]
    return mix(total), rows[at]


ROW_HASH_BITS = 52


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct (row, hash) pairs of a slice; hashes keep their upper 52 bits."""
    low = np.uint64(ROW_HASH_BITS)
    packed = np.unique((rows.astype(np.uint64) << low) | (hashes >> np.uint64(64 - ROW_HASH_BITS)))
    return packed & np.uint64((1 << ROW_HASH_BITS) - 1), (packed >> low).astype(np.int64)


def binary_column(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    matrix = np.ascontiguousarray(matrix)
    width = matrix.itemsize * (matrix.shape[1] if matrix.ndim > 1 else 1)
    offsets = (np.arange(len(matrix) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())])


def ragged_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary values holding ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    made = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values).tobytes())])
    return made.cast(pa.binary())


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def runs(marked: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of equal ``values`` at ``marked`` places."""
    same = np.zeros(len(marked) + 1, bool)
    same[1:-1] = marked[1:] & marked[:-1] & (values[1:] == values[:-1])
    return np.flatnonzero(marked & ~same[:-1]), np.flatnonzero(marked & ~same[1:])

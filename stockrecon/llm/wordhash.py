"""Word and phrase fingerprints of whole Arrow text columns.

Works on the UTF-8 bytes of a column with numpy, some kilobytes at a time, so no Python
string is made per word and memory stays bounded for texts of any length. Words are runs of
characters other than blanks (space, tab, line feed, vertical tab, form feed, carriage
return). Fingerprints are 64-bit polynomial hashes, the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 16

def is_blank(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, tab, line feed, vertical tab, form feed or carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + (data - np.uint8(65) < 26) * np.uint8(32)


_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(32)
    return out


def _segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each segment ``values[start:end]``, independent of where it lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """The words of some consecutive rows.

    ``first`` and ``last`` are their row numbers in the column (last exclusive); ``offsets``
    holds, for each of these rows and the end, the number of its first word in ``hashes``.
    ``starts`` and ``ends`` are byte positions in ``data``; ``rows`` those of the texts.
    """

    first: int
    last: int
    data: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.last - self.first), self.counts)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the first words and hashes of all phrases of ``size`` words that
        lie within one row."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        row = self.row_of_word()
        at = np.flatnonzero(row[:n] == row[size - 1 :])
        return at, self.passages(at, at + size)

    def passages(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hashes of the passages from word ``first`` to word ``last`` (exclusive)."""
        return _segment_hashes(self.hashes, first, last)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the position of each row in them (null: no text)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data, offsets


def slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows of at most ``SLICE_BYTES`` bytes together, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def words(column: pa.Array, lower: bool) -> Iterator[Words]:
    """The words of a text column, in slices of rows; ``lower`` folds A-Z before hashing."""
    data, offsets = column_bytes(column)
    for first, last in slices(offsets):
        text = data[offsets[first] : offsets[last]]
        rows = offsets[first : last + 1] - offsets[first]
        if lower:
            text = lower_ascii(text)
        inside = ~is_blank(text)
        before, after = np.zeros(len(text) + 1, dtype=bool), np.zeros(len(text) + 1, dtype=bool)
        before[1:] = inside
        before[rows] = False
        after[:-1] = inside
        after[rows] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        hashes = _segment_hashes(text.astype(np.uint64) + np.uint64(1), starts, ends)
        yield Words(first, last, text, rows, starts, ends, hashes, np.searchsorted(starts, rows))

"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period: words that far apart are equal. Runs are
found by synchronising positions. At each dyadic scale, positions are selected by the smallest
hash among the windows around them, so equal surroundings are selected alike wherever they
stand. Two selected positions with equal surroundings propose their distance as a period, and
the stretch around them is extended as far as that period holds.

Windows that are highly periodic themselves are never selected. The short periods that this
leaves out come from other places: periods below ``DIRECT`` from comparing the words directly,
and the longer periods around the place where two highly periodic stretches of the same period
meet from these two stretches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockrecon.llm.wordhash import mix

MIN_LENGTH = 12
DIRECT = 6
BLOCK_WORDS = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _powers(base: np.uint64, size: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


class _Sequence:
    """Word numbers whose stretches are compared by hash."""

    def __init__(self, words: np.ndarray):
        self.words, self.size = words, len(words)
        self.back = _powers(_INVERSE, self.size + 1)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, self.size + 1)[:-1], out=self.sums[1:])

    def stretch(self, at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.back[at]

    def _common(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, sign: int) -> np.ndarray:
        found = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(room.max(initial=0)).bit_length()
        while step:
            longer = found + step
            fits = np.flatnonzero(longer <= room)
            n = longer[fits]
            left, right = (a[fits], b[fits]) if sign > 0 else (a[fits] - n, b[fits] - n)
            equal = fits[self.stretch(left, n) == self.stretch(right, n)]
            found[equal] = longer[equal]
            step >>= 1
        return found

    def extend(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Start, end and period of the stretches around ``a`` that have the period ``b - a``."""
        start = a - self._common(a, b, a, -1)
        end = b + self._common(a, b, self.size - b, 1)
        return np.stack([start, end, b - a], axis=1)

    def direct(self, period: int) -> np.ndarray:
        """All stretches of at least two periods, by comparing words."""
        return self._stretches(0, self.size, period)

    def _stretches(self, start: int, end: int, period: int) -> np.ndarray:
        same = np.zeros(max(end - start - period, 0) + 2, dtype=np.int8)
        same[1:-1] = self.words[start + period : end] == self.words[start : max(end - period, start)]
        edges = np.flatnonzero(np.diff(same)).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] >= period]
        return np.stack(
            [edges[:, 0] + start, edges[:, 1] + start + period, np.full(len(edges), period)], axis=1
        )

    def confirmed(self, run: np.ndarray) -> np.ndarray:
        """The run itself if its words bear it out, else the runs that are really there."""
        start, end, period = (int(v) for v in run)
        if np.array_equal(self.words[start : end - period], self.words[start + period : end]):
            return run[None]
        return self._stretches(start, end, period)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _proposed(text: _Sequence, scale: int, known: np.ndarray) -> np.ndarray:
    """Stretches whose period is 3 to 6 times ``scale``, from pairs of selected positions."""
    at = np.arange(text.size - scale + 1)
    rank = mix(text.stretch(at, scale))
    regular = known[(known[:, 2] * 3 <= scale) & (known[:, 1] - known[:, 0] >= scale)]
    change = np.zeros(len(at) + 1, dtype=np.int64)
    np.add.at(change, regular[:, 0], 1)
    np.add.at(change, regular[:, 1] - scale + 1, -1)
    rank[np.cumsum(change[:-1]) > 0] = _NEVER
    least = _sliding_min(rank, scale + 1)
    chosen = (least == rank[: len(least)]) | (least == rank[scale:])
    at = np.flatnonzero(chosen & (least != _NEVER))
    around = text.stretch(at, 2 * scale)
    order = np.argsort(around, kind="stable")
    at, around = at[order], around[order]
    first, second = [], []
    for k in range(1, len(at)):
        distance = at[k:] - at[:-k]
        near = (around[k:] == around[:-k]) & (distance < 6 * scale)
        if not near.any():
            break
        pair = np.flatnonzero(near & (distance >= 3 * scale))
        first.append(at[pair])
        second.append(at[pair + k])
    if not first:
        return np.zeros((0, 3), dtype=np.int64)
    return text.extend(np.concatenate(first), np.concatenate(second))


def _at_junctions(text: _Sequence, known: np.ndarray) -> np.ndarray:
    """Stretches around places where two highly periodic ones of the same period meet."""
    long = known[known[:, 1] - known[:, 0] >= 6 * known[:, 2]]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    meet = (long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1])
    first, second = [], []
    for k in np.flatnonzero(meet):
        (start, end, period), (next_start, next_end, _) = long[k], long[k + 1]
        reach = min(end - start, next_end - next_start, (next_end - start) // 2)
        root = text.words[next_start : next_start + period]
        for shift in range(period, 2 * period):
            if np.array_equal(root, text.words[next_start - shift : next_start - shift + period]):
                shifts = np.arange(shift % period or period, reach + 1, period)
                first.append(np.maximum(next_start - shifts, start))
                second.append(first[-1] + shifts)
                break
    if not first:
        return np.zeros((0, 3), dtype=np.int64)
    return text.extend(np.concatenate(first), np.concatenate(second))


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Runs of two periods or more, each stretch once with its smallest period."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 2 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """Start, end and smallest period of every run, ordered by start, then period.

    ``words`` holds one number for each word. ``longest`` is the length of the longest text in
    it, if it holds several texts with a number of its own after each, which no run can cross.
    """
    text, longest = _Sequence(words), longest or len(words)
    known = [text.direct(period) for period in range(1, min(DIRECT, longest // 2 + 1))]
    runs = _distinct(np.concatenate([*known, np.zeros((0, 3), dtype=np.int64)]))
    scale = DIRECT // 3
    while 6 * scale <= longest:
        runs = _distinct(np.concatenate([runs, _proposed(text, scale, runs)]))
        scale *= 2
    runs = _distinct(np.concatenate([runs, _at_junctions(text, runs)]))
    runs = runs[runs[:, 1] - runs[:, 0] >= MIN_LENGTH]
    if len(runs):
        runs = np.concatenate([text.confirmed(run) for run in runs])
        runs = _distinct(runs[runs[:, 1] - runs[:, 0] >= MIN_LENGTH])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of consecutive texts, about ``BLOCK_WORDS`` together or one longer text."""
    block, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats after its first period."""
    kept, at = [], 0
    for first, last in sorted((int(start + period), int(end)) for start, end, period in runs):
        kept += words[at:first]
        at = max(at, last)
    return b" ".join(kept + words[at:])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        row = 0
        for block in _blocks(value.as_py() for value in texts):
            numbers: dict[bytes, int] = {}
            sizes = np.array([len(words) for words in block])
            sequence = np.empty(int(sizes.sum()) + len(block), dtype=np.int64)
            starts = np.concatenate([[0], np.cumsum(sizes + 1)])
            for k, words in enumerate(block):
                sequence[starts[k] : starts[k + 1] - 1] = [
                    numbers.setdefault(word, len(numbers)) for word in words
                ]
                sequence[starts[k + 1] - 1] = -2 - k
            runs = find_runs(sequence, int(sizes.max()))
            cuts = np.searchsorted(runs[:, 0], starts)
            found, collapsed = [], []
            for k, words in enumerate(block):
                own = runs[cuts[k] : cuts[k + 1]] - [starts[k], starts[k], 0]
                found.append([{"start": s, "length": e - s, "period": p} for s, e, p in own.tolist()])
                collapsed.append(_collapse(words, own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(block)),
                    pa.array(sizes, pa.int64()),
                    pa.array(found, pa.list_(_RUN)),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )
            row += len(block)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the stretches of each text that repeat the same words, and write them out once.

    A run has at least ``MIN_LENGTH`` words and two periods, and no word beside it continues the
    period. Returns one row per input row: ``doc_id`` as given, ``n_words``, ``runs`` (start,
    length and period in words, ordered by start, then period) and ``collapsed``, the text's words
    joined by blanks without those that a run repeats after its first period.

    Null, empty and short texts have no runs; a null text collapses to an empty one. Rows without
    a doc_id and repeated rows are searched like any other. Other columns are left out. Each text
    is searched as a whole in the task that reads it; nothing is shuffled.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _search,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )

"""Distributed merge sort of suffixes that never compares a known common prefix again.

Every task sorts its suffixes into a run and writes it front-coded: of each suffix only what its
predecessor does not begin with, and the length that both share. The runs are cut at splitters,
exchanged, and merged by a loser tree. The tree keeps for every loser how much it shares with the
winner it lost to, so most matches are decided by these lengths alone and the others go on
comparing where the known prefix ends. The lengths shared with the neighbours in the final order
are the longest that a suffix shares with any other.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_BYTES = 1 << 25
PIECE_BYTES = 1 << 24

Suffix = tuple[bytes, bytes, int]
_RUNS = "piece int, run long, place int, shared int, rest binary, text_id binary, at int"
_SHARED = "text_id binary, at int, shared int"


def common_length(a: bytes, b: bytes, known: int = 0) -> int:
    """How many bytes ``a`` and ``b`` begin with alike, given that the first ``known`` are."""
    end = min(len(a), len(b))
    rest = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (rest.bit_length() + 7) // 8


def _runs(suffixes: Iterable[Suffix], splitters: list[bytes]) -> Iterator[dict[str, list]]:
    """Sorted runs of bounded size. Suffixes that occur several times in a run are settled: they
    come out with a piece below zero, and one of them goes on to meet those of other runs."""
    run, size = [], 0
    for suffix in suffixes:
        run.append(suffix)
        size += len(suffix[0]) + 100
        if size > RUN_BYTES:
            yield _run(run, splitters)
            run, size = [], 0
    if run:
        yield _run(run, splitters)


def _run(suffixes: list[Suffix], splitters: list[bytes]) -> dict[str, list]:
    suffixes.sort()
    out = {name: [] for name in ("piece", "place", "shared", "rest", "text_id", "at")}

    def add(*values: object) -> None:
        for column, value in zip(out.values(), values, strict=True):
            column.append(value)

    single = []
    for k, suffix in enumerate(suffixes):
        before = k > 0 and suffixes[k - 1][0] == suffix[0]
        if before or (k + 1 < len(suffixes) and suffixes[k + 1][0] == suffix[0]):
            spread = int.from_bytes(suffix[1][:4], "big") % (4 * len(splitters) + 4)
            add(-1 - spread, 0, len(suffix[0]), b"", *suffix[1:])
        if not before:
            single.append(suffix)
    texts = [suffix[0] for suffix in single]
    shared = [0, *(common_length(a, b) for a, b in zip(texts, texts[1:], strict=False))]
    # A splitter is itself a suffix. It belongs to both pieces that it separates, so every suffix
    # meets its neighbours in the whole order.
    bounds = [0, *(bisect_left(texts, s) for s in splitters)]
    ends = [*(bisect_right(texts, s) for s in splitters), len(texts)]
    for piece, (first, last) in enumerate(zip(bounds, ends, strict=True)):
        for k in range(first, last):
            known = shared[k] if k > first else 0
            add(piece, k - first, known, texts[k][known:], *single[k][1:])
    return out


def merge(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs; yields run, place in the run and length shared with the last one."""
    count = len(runs)
    texts, places = [run[0][1] for run in runs], [0] * count
    known = [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. ``known`` is what both share with the last suffix that came out."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        alike = common_length(texts[a], texts[b], known[a])
        if texts[a][alike : alike + 1] > texts[b][alike : alike + 1]:
            a, b = b, a
        known[b] = alike
        return a, b

    losers = [0] * count
    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if count > 1 else 0
    while known[winner] >= 0:
        yield winner, places[winner], known[winner]
        places[winner] += 1
        if places[winner] < len(runs[winner]):
            known[winner], rest = runs[winner][places[winner]]
            texts[winner] = texts[winner][: known[winner]] + rest
        else:
            known[winner] = -1
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _merged(rows: pa.Table, least: int) -> pa.Table:
    """The suffixes of a piece that share at least ``least`` bytes with another one."""
    if rows["piece"][0].as_py() < 0:
        return rows.filter(pc.greater_equal(rows["shared"], least)).select(["text_id", "at", "shared"])
    run, place = rows["run"].to_numpy(), rows["place"].to_numpy()
    order = np.lexsort((place, run))
    rows = rows.take(pa.array(order))
    starts = np.flatnonzero(np.diff(run[order], prepend=run[order][0] - 1))
    entries = list(zip(rows["shared"].to_pylist(), rows["rest"].to_pylist(), strict=True))
    runs = [entries[a:b] for a, b in zip(starts, [*starts[1:], len(entries)], strict=True)]
    merged = np.array([(starts[r] + p, shared) for r, p, shared in merge(runs)], dtype=np.int64)
    shared = merged[:, 1].copy()
    shared[:-1] = np.maximum(shared[:-1], merged[1:, 1])
    found = shared >= least
    result = rows.select(["text_id", "at"]).take(pa.array(merged[found, 0]))
    return result.append_column("shared", pa.array(shared[found], pa.int32()))


def longest_shared(
    texts: DataFrame,
    suffixes: Callable[[pa.RecordBatch], Iterable[Suffix]],
    total_bytes: int,
    least: int,
) -> DataFrame:
    """For every suffix that shares ``least`` bytes or more with another, the longest such length.

    ``suffixes`` makes the suffixes of a batch of ``texts``, each with the id of its text and a
    number that tells it from the text's other ones. ``total_bytes`` is about how long all are
    together; it decides on the number of pieces. The splitters, one suffix for every
    ``PIECE_BYTES``, pass through the driver. Returns ``text_id``, ``at`` and ``shared``; a suffix
    can come several times.
    """
    pieces = max(1, -(-total_bytes // PIECE_BYTES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                some = list(suffixes(batch.slice(k, 1)))
                if some:
                    chosen = some[int.from_bytes(some[0][1][:4], "big") % len(some)][0]
                    yield pa.RecordBatch.from_pydict({"suffix": pa.array([chosen], pa.binary())})

    splitters = []
    if pieces > 1:
        wanted = 16 * pieces
        share = min(1.0, wanted / max(texts.count(), 1))
        chosen = texts.where(F.pmod(F.xxhash64("text_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        drawn = sorted({row[0] for row in chosen.mapInArrow(sample, "suffix binary").toLocalIterator()})
        splitters = sorted({bytes(drawn[k * len(drawn) // pieces]) for k in range(1, pieces)}) if drawn else []

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (suffix for batch in batches for suffix in suffixes(batch))
        for k, columns in enumerate(_runs(every, splitters)):
            run = (TaskContext.get().partitionId() << 32) + k
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(columns["piece"], pa.int32()),
                    pa.array(np.full(len(columns["at"]), run), pa.int64()),
                    pa.array(columns["place"], pa.int32()),
                    pa.array(columns["shared"], pa.int32()),
                    pa.array(columns["rest"], pa.binary()),
                    pa.array(columns["text_id"], pa.binary()),
                    pa.array(columns["at"], pa.int32()),
                ],
                ["piece", "run", "place", "shared", "rest", "text_id", "at"],
            )

    return texts.mapInArrow(sort, _RUNS).groupBy("piece").applyInArrow(lambda rows: _merged(rows, least), _SHARED)

"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import random

import numpy as np

from stockrecon.llm.periodic_runs import MIN_LENGTH, find_runs, periodic_runs
from tests.llm.corpus import frame, odd_documents


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(MIN_LENGTH, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def words_with_runs(rng: random.Random) -> list[int]:
    """Random words of a tiny vocabulary: plain, repeated blocks, or periods inside of periods."""
    letters, kind = rng.choice([1, 2, 2, 3, 5]), rng.random()
    words = [rng.randrange(letters) for _ in range(rng.randint(0, 150))]
    if kind < 0.3:
        return words
    if kind < 0.6:
        return [w for _ in range(4) for w in words[: rng.randint(1, 30)] * rng.randint(1, 4)]
    inner = (words[: rng.randint(1, 3)] or [0]) * 40
    return words[:4] + inner[: rng.randint(5, 50)] * rng.randint(2, 4) + words[-3:]


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = words_with_runs(rng)
        found = [(s, e - s, p) for s, e, p in find_runs(np.array(words, dtype=np.int64)).tolist()]
        assert sorted(found) == plain_runs(words), words


def test_texts_are_searched_one_by_one_and_written_once(spark):
    rng = random.Random(6)
    rows = [(k, " ".join(f"w{w}" for w in words_with_runs(rng))) for k in range(60)]
    rows += [(100, "a b " * 8 + "c"), (101, "x"), (102, "x " * 11), (103, "x\t" * 12)] + odd_documents()
    result = periodic_runs(frame(spark, rows)).collect()
    assert sorted((r.doc_id or -1) for r in result) == sorted((i or -1) for i, _ in rows)
    expected = {}
    for doc_id, text in rows:
        words = (text or "").split()
        if len(words) > 1000:
            continue
        runs = plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected[doc_id] = (len(words), runs, kept)
    for row in result:
        if row.doc_id in expected:
            found = sorted((r.start, r.length, r.period) for r in row.runs)
            assert (row.n_words, found, row.collapsed) == expected[row.doc_id]
    long = next(r for r in result if r.doc_id == 907)
    assert [tuple(r) for r in long.runs] == [(0, 30_000, 1)] and long.collapsed == "solo"


def test_an_empty_table_has_no_rows(spark):
    assert periodic_runs(frame(spark, [], extra=False)).collect() == []

"""Repeated byte strings against a plain search of every string, and the merge of sorted runs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from stockrecon.llm import repeated_bytes as portions
from stockrecon.llm import suffix_sort
from stockrecon.llm.repeated_bytes import LENGTH, repeated_bytes
from tests.llm.corpus import frame, odd_documents, sentence


def texts_with_passages(seed: int) -> list[tuple[int, str]]:
    """Made-up texts that share passages a little shorter, a little longer and much longer than
    ``LENGTH`` bytes, some of them cut from one another or inside one text."""
    rng = random.Random(seed)
    source = sentence(rng, 600)
    rows = []
    for k in range(60):
        parts = []
        for _ in range(rng.randint(0, 3)):
            size = rng.choice([LENGTH - 1, LENGTH, LENGTH + 1, LENGTH + rng.randint(2, 300), 1500])
            at = rng.randrange(len(source) - size)
            parts += [sentence(rng, rng.randint(1, 40)), source[at : at + size]]
        rows.append((k, " é ".join([*parts, sentence(rng, rng.randint(0, 150))])))
    rows += [(70, "ab" * 450), (71, "x" * 401), (72, "y" * 400), (73, "once " + rows[3][1] + " " + rows[3][1])]
    return rows + [(74, rows[4][1]), (75, rows[4][1])]


def plain_search(rows: list[tuple]) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                removed[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, gone in zip(text, removed, strict=True) if not gone)
        spans = len([run for run in bytes(removed).split(b"\0") if run])
        out[doc_id, len(text), sum(removed), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.mark.parametrize("piece_bytes", [1 << 24, 20_000])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(suffix_sort, "PIECE_BYTES", piece_bytes)
    odd = [(i, t if len(t or "") < 9999 else t[:9000]) for i, t in odd_documents()]
    rows = texts_with_passages(piece_bytes) + odd + [(None, "no id " * 90), (None, "no id " * 90)]
    found = repeated_bytes(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found) == plain_search(rows)


def test_an_empty_table_has_no_rows(spark):
    assert repeated_bytes(frame(spark, [], extra=False)).collect() == []


def test_merged_runs_come_in_order_with_the_lengths_they_share():
    rng = random.Random(4)
    for _ in range(500):
        runs = [sorted({bytes(rng.choices(b"ab", k=rng.randint(1, 9))) for _ in range(9)}) for _ in range(rng.randint(1, 7))]
        coded = []
        for run in runs:
            shared = [0, *(suffix_sort.common_length(a, b) for a, b in zip(run, run[1:], strict=False))]
            coded.append([(n, text[n:]) for n, text in zip(shared, run, strict=True)])
        merged = list(suffix_sort.merge(coded))
        texts = [runs[run][place] for run, place, _ in merged]
        assert texts == sorted(text for run in runs for text in run)
        assert [n for _, _, n in merged[1:]] == [suffix_sort.common_length(a, b) for a, b in zip(texts, texts[1:], strict=False)]


def test_long_stretches_of_one_short_string(spark):
    rng = random.Random(9)
    rows = [(k, sentence(rng, 20) + unit * size + sentence(rng, 20)) for k, (unit, size) in enumerate(
        [("the ", 900), ("the ", 101), ("the ", 100), ("shoring ", 300), ("a", 3000), ("a", 401), ("a", 400), ("xy" * 60, 40)]
    )]
    rows.append((20, "the " * 400 + "shoring " * 200 + "the " * 70 + "shoring " * 51))
    found = repeated_bytes(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found) == plain_search(rows)


def test_strings_around_starts_come_in_portions(monkeypatch):
    start = {"at": 200, "following": 7, "seed": 1}
    shares = [{"at": 200, "shared": 391}, {"at": ~200, "shared": 51}]
    rows = [{"text_id": bytes([k]), "size": 1000, "starts": [start], "shares": shares} for k in range(3)]
    monkeypatch.setattr(portions, "AROUND_VALUES", 50)
    found = [batch.to_pylist() for batch in portions._around(iter([pa.RecordBatch.from_pylist(rows)]))]
    assert max(map(len, found)) == 1
    assert [row["text_id"] for part in found for row in part] == [b"\0", b"\1", b"\2"]
    assert all(row["hidden"] == list(range(50, 9, -1)) for part in found for row in part)

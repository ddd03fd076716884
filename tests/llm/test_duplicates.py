"""Duplicate searches return what comparing everything with everything returns."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from stockrecon.llm import near_duplicates as near
from stockrecon.llm.components import connected_components
from stockrecon.llm.exact_duplicates import DigestIndex, exact_duplicates, text_digests
from stockrecon.llm.repeated_passages import WINDOW, repeated_passages
from tests.llm.corpus import WORD, changed, documents, frame, sentence


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            sets[doc_id] = shingles(text, size)
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        before = dict(group)
        for a, one in sets.items():
            for b, other in sets.items():
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    return group


@pytest.mark.parametrize(("size", "group_rows"), [(2, 1000), (5, 3)])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, group_rows):
    monkeypatch.setattr(near, "GROUP_ROWS", group_rows)  # a small value cuts groups into blocks
    rows = documents()
    found = near.near_duplicates(frame(spark, rows), shingle=size).collect()
    assert len(found) == len(rows)
    expected = smallest_reachable(rows, size, 80)
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in found)
    sizes = {doc_id: len(shingles(text, size)) for doc_id, text in rows}
    assert all(r.n_shingles == sizes[r.doc_id] for r in found)


def test_a_crowd_of_near_copies_is_found_whole_in_blocks(spark, monkeypatch):
    """Variants of one text meet in one group, but some are too far from its smallest document."""
    monkeypatch.setattr(near, "GROUP_ROWS", 7)
    rng = random.Random(11)
    base = sentence(rng, 120)
    rows = [(k, changed(rng, base, 0.05 if k else 0.07)) for k in range(80)]
    found = near.near_duplicates(frame(spark, rows), shingle=2).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(rows, 2, 80)


def test_spanning_links_connect_chains():
    sets = [np.arange(10, dtype=np.uint64) + k for k in range(4)]
    links = near.spanning_links(np.arange(4), np.concatenate(sets), np.arange(0, 50, 10), 80)
    assert len(links) == 3


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 90), (90, 100)], "x long, y long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {90: 90, 100: 90}


def test_exact_duplicates_keep_the_longest_text(spark):
    rows = documents()
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        digest = hashlib.sha256("".join(WORD.findall(text or "")).encode()).hexdigest()
        groups.setdefault(digest, []).append((-len(text or ""), doc_id is None, doc_id))
    found = exact_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
        assert r.kept == (r.doc_id == r.keep_id)


def test_a_digest_index_takes_only_new_texts(spark, tmp_path):
    path = str(tmp_path / "index")
    first, second = [(1, "a b"), (2, "ab"), (3, "c")], [(4, "a  b"), (5, "d")]
    exact_duplicates(frame(spark, first), path)
    found = {r.doc_id: r.keep_id for r in exact_duplicates(frame(spark, second), path).collect()}
    assert found == {4: 1, 5: 5}
    index = DigestIndex(spark, path)
    index.add(text_digests(frame(spark, second)))
    assert spark.table(index.table).count() == 3


def test_repeated_passages_equal_a_search_for_every_window(spark):
    rows = [row for row in documents() if row[0] != 908]
    rng = random.Random(3)
    rows += [(950 + k, f"{sentence(rng, k)} {rows[0][1]} {rows[1][1]} {rows[2][1]}") for k in range(4)]
    first: dict[tuple, int] = {}
    words = {doc_id: WORD.findall(text or "") for doc_id, text in rows}
    for doc_id in sorted(d for d in words if d is not None):
        for i in range(len(words[doc_id]) - WINDOW + 1):
            first.setdefault(tuple(words[doc_id][i : i + WINDOW]), doc_id)
    found = repeated_passages(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = words[r.doc_id]
        gone = [False] * len(tokens)
        for i in range(len(tokens) - WINDOW + 1 if r.doc_id is not None else 0):
            if first[tuple(tokens[i : i + WINDOW])] < r.doc_id:
                gone[i : i + WINDOW] = [True] * WINDOW
        kept = " ".join(token for token, out in zip(tokens, gone, strict=True) if not out)
        assert (r.n_words, r.n_removed) == (len(tokens), sum(gone))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert any(r.n_removed for r in found)


@pytest.mark.parametrize("search", [near.near_duplicates, exact_duplicates, repeated_passages])
def test_empty_tables_give_empty_results(spark, search):
    assert search(frame(spark, [])).count() == 0

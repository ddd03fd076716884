"""Hard negatives against a comparison of all vectors with all anchors."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score double, cell string"


def vectors(seed: int, rows: int) -> list[tuple]:
    """Clustered vectors; a third are one and the same, some repeat or cannot be used."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(5)]
    out = []
    for k in range(rows):
        centre = centres[0] if k % 3 == 0 else [x + rng.gauss(0, 0.1) for x in rng.choice(centres)]
        out.append((k, rng.randrange(3), centre, 0.5, "x"))
    out += [*out[-2:], (rows, None, centres[1], None, None), (rows + 1, 1, None, None, None)]
    out += [(rows + 2, 1, [math.nan] * 6, None, None), (rows + 3, 1, [None] * 6, None, None)]
    return [*out, (None, 1, centres[1], None, None), (rows + 4, 2, [0.5, 0.5], None, None)]


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    usable = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or math.isnan(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = []
    for anchor in [k for k in usable if k % every == 0]:
        label, vector = usable[anchor]
        scores = {k: sum(a * b for a, b in zip(vector, v, strict=False)) for k, (_, v) in usable.items() if k != anchor}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        for positive in [k for k in order if usable[k][0] == label][:5]:
            top = scores[positive]
            hard = [k for k in order if usable[k][0] != label and 50 * top <= 100 * scores[k] <= 95 * top]
            out += [(anchor, positive, r + 1, k, top, scores[k]) for r, k in enumerate(hard[:3])]
    return sorted(out)


@pytest.mark.parametrize("rows", [0, 4, 300])
def test_negatives_equal_a_plain_search(spark, rows):
    table = vectors(rows, rows) if rows else []
    found = mining.hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(table, 10)


def test_a_deep_tree_loses_nothing(monkeypatch):
    monkeypatch.setattr(mining, "LEAF_ROWS", 20)
    rng = np.random.default_rng(3)
    rows = rng.integers(-40, 40, (600, 4)) // rng.choice([1, 8], (600, 1))
    rows[::3] = rows[0]
    labels = rng.integers(0, 2, 600)
    table = pa.table({"vec_id": np.arange(600), "label": labels, "vector": rows.tolist()})
    low, high = np.where(np.arange(60) % 2, -np.inf, 100.0), np.where(np.arange(60) % 3, np.inf, 900.0)
    asked = pa.table({"anchor_id": np.arange(60), "label": labels[:60], "vector": rows[:60].tolist(), "low": low, "high": high})
    found = mining._Search(asked, table, 4, 3, same_label=False)
    for k in range(60):
        scores = rows @ rows[k]
        fits = [i for i in range(600) if labels[i] != labels[k] and low[k] <= scores[i] <= high[k]]
        best = sorted(fits, key=lambda i: (-scores[i], i))[:3]
        assert [i for i in found.ids[k] if i != mining._NO_ID] == best


@pytest.mark.parametrize("size", [1, 1 << 22])
def test_large_tables_and_large_vectors_lose_nothing(spark, size):
    # So many partitions that rows and queries only meet where both sides are dealt alike.
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    table = [(k, label, v and [x and size * x for x in v], *rest) for k, label, v, *rest in vectors(5, 400)]
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = mining.hard_negatives(spark.createDataFrame(table, SCHEMA), F.col("vec_id") % 10 == 0)
        assert sorted(tuple(r) for r in found.collect()) == plain_negatives(table, 10)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

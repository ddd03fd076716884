"""Stored totals after any batch of changed postings equal a full recount."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from stockrecon.operators import ledger_upkeep
from stockrecon.operators.items import ledger_item_totals
from stockrecon.plans import jobs
from stockrecon.sources.tables import Tables
from tests.builders import frame
from tests.oracle_check import normalised


def postings(rng: random.Random, numbers) -> dict[int, dict]:
    """Made-up postings of few groups, some of them out of scope or without a quantity."""
    return {
        n: dict(record_no=n, doc_key=rng.choice(["D1", "D1  ", "D2"]), item_text=rng.choice(["1", "2"]),
                link_key=rng.choice(["", None, "D1-1"]), qty=rng.choice([1.0, 2.5, 0.0005, None]),
                aux_qty=rng.choice([None, None, 1.0]), reversed=rng.choice(["", "", "S"]), deleted=rng.choice(["", "", "*"]))
        for n in numbers
    }


def totals(spark, ledger):
    return normalised(ledger_item_totals(Tables.from_frames(spark, ledger=ledger)).select(
        *ledger_upkeep.GROUP, *ledger_upkeep.QUANTITIES).collect())


def test_totals_follow_new_reversed_deleted_and_corrected_postings(spark):
    rng = random.Random(8)
    rows, stored, before = postings(rng, range(60)), None, None
    out = tempfile.mkdtemp(prefix="totals-")
    for step in range(4):
        ledger = frame(spark, "ledger", list(rows.values()))
        if before is not None:
            old = totals(spark, before)
            changes = jobs.ledger_totals_refresh_job(before, ledger, f"r{step}", stored, out).collect()
            stored = spark.read.parquet(f"{out}/ledger_totals_refresh/run=r{step}/totals")
            new = totals(spark, ledger)
            assert normalised(ledger_upkeep.shown_totals(stored).collect()) == new
            width = len(ledger_upkeep.GROUP)
            gone = normalised([r[:width] + r[width + 1 : width + 3] for r in map(tuple, changes) if r[width] != "new"])
            come = normalised([r[:width] + r[width + 3 :] for r in map(tuple, changes) if r[width] != "gone"])
            assert old - gone + come == new and not gone - old
        before = ledger
        for number in rng.sample(sorted(rows), 8):
            rows[number] = {**rows[number], **rng.choice([{"reversed": "S"}, {"deleted": "*"}, {"qty": 7.0}, {"item_text": "2"}])}
        rows.pop(rng.choice(sorted(rows)))
        rows |= postings(rng, range(100 + 10 * step, 104 + 10 * step))


def test_only_postings_that_count_differently_are_aggregated(spark):
    old = frame(spark, "ledger", [{"record_no": n} for n in range(50)])
    new = old.withColumn("reversed", F.when(F.col("record_no") == 7, "S").otherwise("")).withColumn("note", F.lit("read"))
    assert [(r.record_no, r.sign) for r in ledger_upkeep.posting_changes(old, new).collect()] == [(7, -1)]


def test_a_repeated_refresh_changes_nothing(spark):
    out = tempfile.mkdtemp(prefix="totals-")
    old, new = frame(spark, "ledger", [{}]), frame(spark, "ledger", [{}, {"record_no": 2}])
    first = jobs.ledger_totals_refresh_job(old, new, "r", out_dir=out).collect()
    assert [(r.change, float(r.old_qty), float(r.new_qty)) for r in first] == [("changed", 10.0, 20.0)]
    assert jobs.ledger_totals_refresh_job(old, new, "r", out_dir=out).collect() == first
    stored = spark.read.parquet(f"{out}/ledger_totals_refresh/run=r/totals")
    assert jobs.ledger_totals_refresh_job(new, new, "next", stored, out).collect() == []

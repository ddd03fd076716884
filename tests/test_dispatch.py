"""Maintenance calls over several runs: none is repeated while open, answers settle them once."""

from __future__ import annotations

import tempfile

from stockrecon.plans import jobs
from tests.builders import frame, item_case

CALL = {"doc_key": "000000101  "}
WRONG = [{"qty": 99.0}]  # the posted quantity differs from the item's


def run(spark, out, run_id, answers, ledger=WRONG):
    tables = item_case(spark, ledger=ledger)
    received = frame(spark, "maintenance_response", answers)
    rows = jobs.maintenance_dispatch_job(tables, received, run_id, out).collect()
    return sorted((r.attempt, r.state, r.answers, r.last_message) for r in rows)


def test_calls_stay_open_until_answered_and_count_repeated_and_late_answers(spark):
    out = tempfile.mkdtemp(prefix="dispatch-")
    assert run(spark, out, "a", []) == [(1, "open", 0, None)]
    others = [CALL | {"record_no": 1, "command": "PREVIEW"}, CALL | {"record_no": 2, "item_no": 2}]
    assert run(spark, out, "b", others) == [(1, "open", 0, None)]
    answers = [*others, CALL | {"record_no": 3, "message": "done"}, CALL | {"record_no": 4, "message": "again"}]
    settled = [(1, "answered", 2, "again"), (2, "open", 0, None)]
    assert run(spark, out, "c", answers) == settled
    assert run(spark, out, "d", answers) == settled
    # A further answer to the first call comes after the second was issued: it settles that one.
    late = [*answers, CALL | {"record_no": 9, "message": None}]
    assert run(spark, out, "e", late) == [settled[0], (2, "answered", 1, None), (3, "open", 0, None)]
    assert run(spark, out, "c", late) == settled
    issued = {r: spark.read.parquet(f"{out}/maintenance_dispatch/runs/{r}/outbox/requests").count() for r in "abcde"}
    assert issued == {"a": 1, "b": 0, "c": 1, "d": 0, "e": 1}


def test_an_open_call_is_superseded_once_its_item_is_right(spark):
    out = tempfile.mkdtemp(prefix="dispatch-")
    run(spark, out, "a", [])
    assert run(spark, out, "b", [], ledger=[{}]) == [(1, "superseded", 0, None)]
    assert run(spark, out, "c", []) == [(1, "superseded", 0, None), (2, "open", 0, None)]

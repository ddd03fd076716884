"""Reports that join both reconciliations with the queue, and the run that releases replays.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockrecon.functions import ci_key
from stockrecon.operators import analytics, items, queue, slaughter
from stockrecon.plans import jobs
from stockrecon.sources.storage import job_dir
from tests.builders import DAY, frame, tables


def message(record_no, status, doc_key, **more):
    payload = None if doc_key is None else f'{{"chave":"{doc_key}"}}'.encode()
    return dict(record_no=record_no, status=status, payload=payload, **more)


def two_documents(spark, **more):
    """Documents A and B, each with one production item that the ledger lacks."""
    return tables(
        spark,
        inbound_header=[dict(doc_key="A"), dict(doc_key="B")],
        inbound_item=[dict(doc_key="A"), dict(doc_key="A"), dict(doc_key="B")],
        move_type=[{}],
        product=[{}],
        product_xref=[{}],
        **more,
    )


def test_failure_reasons_count_messages_documents_and_open_documents(spark):
    rows = [
        message(1, "3", "A", response=b"locked", import_date="20250301"),
        message(2, "3", "A", response=b"locked", import_date="20250302"),
        message(3, "2", "A"),
        message(4, "3 ", "B", response=b"locked", import_date="20250305"),
        message(5, "3", None, response=None, import_date="20250306"),
        message(6, "3", "C", response=None, import_date="20250307"),
        message(7, None, "C"),
    ]
    out = queue.queue_failure_reasons(frame(spark, "integration_queue", rows))
    assert {tuple(r) for r in out.collect()} == {
        ("0102", "locked", 3, 2, 1, "20250301", "20250305"),
        ("0102", None, 2, 1, 1, "20250306", "20250307"),
    }


def test_done_messages_of_documents_without_posting(spark):
    t = two_documents(
        spark,
        integration_queue=[
            message(1, "2", "a ", import_date="20250301"),
            message(2, "2 ", "A", import_date="20250304"),
            message(3, "1", "B"),
        ],
    )
    reconciled = items.reconcile_items(t, all_branches=True, collapsed=True)
    report = slaughter.reconcile_slaughter(t, all_branches=True)
    out = analytics.done_without_posting(reconciled, report, t.integration_queue)
    assert [tuple(r) for r in out.collect()] == [("A", 1, 0, 2, "20250304")]


def test_followup_shows_the_latest_answer_and_untried_items(spark):
    t = two_documents(spark)
    answers = spark.createDataFrame(
        [
            (1, "PREVIEW", "INTEGRAR", "first", "a  ", 1),
            (3, "EXECUTE", "ESTORNAR", None, "A", 1),
            (2, "EXECUTE", "INTEGRAR", "second", "A", 1),
            (4, "EXECUTE", "INTEGRAR", "no item", "B", None),
        ],
        "record_no long, command string, action string, message string, doc_key string, item_no int",
    )
    reconciled = items.reconcile_items(t, all_branches=True, collapsed=True)
    out = analytics.maintenance_followup(reconciled, answers)
    assert {tuple(r) for r in out.collect()} == {
        ("A", 1, 1, 2, "EXECUTE", "ESTORNAR", None),
        ("B", 1, 0, 0, None, None, None),
    }


def test_volume_balance_counts_each_item_once_and_keeps_one_sided_rows(spark):
    t = tables(
        spark,
        inbound_header=[{}],
        inbound_item=[{}, {}, dict(product="unknown")],
        move_type=[{}],
        product_xref=[{}, dict(target_product="TP0")],
        ledger=[
            dict(target_product="TP0  ", qty=4.0),
            dict(record_no=2, issue_date="", qty=1.5),
            dict(record_no=3, doc_key="    ", qty=100.0),
        ],
    )
    month = DAY.replace(day=1)
    assert {tuple(r) for r in analytics.monthly_volume_balance(t).collect()} == {
        ("0103", month, "TP0", Decimal("20.000"), Decimal("4.000"), Decimal("16.000")),
        ("0103", month, None, Decimal("10.000"), Decimal("0.000"), Decimal("10.000")),
        ("0103", None, "TP1", Decimal("0.000"), Decimal("1.500"), Decimal("-1.500")),
    }


def test_replays_are_released_only_for_documents_that_nothing_blocks(spark, tmp_path):
    t = two_documents(
        spark,
        production_order=[dict(record_no=7, doc_key="b   ", close_date="20250311")],
        integration_queue=[message(1, "1", "A")],
    )
    event_time = dt.datetime(2025, 4, 1)
    for _ in range(2):
        out = jobs.integration_replay_job(t, "r", "USER", event_time, out_dir=str(tmp_path))
        assert {tuple(r) for r in out.collect()} == {
            ("A", 1, 0, 0, 0, 1, True),
            ("B", 1, 0, 0, 1, 0, False),
        }
        root = job_dir(spark, "integration_replay", "r", str(tmp_path))
        requests = spark.read.parquet(f"{root}/outbox/requests").collect()
        assert [(r["branch"], r["doc_key"], r["item_no"], r["start_date"]) for r in requests] == [
            ("0103", "A", "1", DAY)
        ]
        held = spark.read.parquet(f"{root}/held").collect()
        assert [tuple(r) for r in held] == [("B", 7, "closed_production_orders")]
        assert spark.read.parquet(f"{root}/outbox/events").count() == 0


def test_daily_run_gives_the_same_rows_with_and_without_pruning(spark, data_root):
    from stockrecon.sources.tables import Tables

    root = str(data_root / "sf0.001")
    day = Tables.from_dir(spark, root).inbound_header.where("branch = '220'").agg(
        F.max("stock_date")
    ).first()[0]
    pruned = items.reconcile_items(Tables.from_dir(spark, root), "220", day, day)
    whole = items.reconcile_items(
        Tables(spark, root=root, max_broadcast_rows=0), "220", day, day
    )
    rows = sorted(map(str, pruned.collect()))
    assert rows and rows == sorted(map(str, whole.collect()))


def test_daily_run_reads_only_its_documents_postings(spark):
    t = two_documents(spark, ledger=[dict(doc_key="A"), dict(record_no=2, doc_key="elsewhere")])
    documents = items.few_documents(t, "220", DAY, DAY)
    totals = items.ledger_item_totals(t, documents)
    assert [r["k"] for r in totals.select(ci_key("doc_key").alias("k")).collect()] == ["A"]
    assert items.few_documents(t, "220", None, None) is None

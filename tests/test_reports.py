"""Expected rows, written by hand, of the reports, lookups and loads. All input is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stockrecon import config
from stockrecon.operators import analytics, crosswalk, items, queue, slaughter
from stockrecon.plans import jobs
from tests.builders import DAY, frame, item_case, tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(*out):
    return sorted(out, key=repr)


def test_branches_take_their_pair_and_unknown_ones_pass_through(spark):
    t = tables(
        spark,
        inbound_header=[{"branch": b} for b in ("220  ", "0103", "999", None)],
        outbound_header=[{"branch": "220"}],
    )
    assert rows(crosswalk.branch_crosswalk(t)) == expected(
        ("220", "220", "0103", "0103 - PARA DE MINAS", True),
        ("0103", "220", "0103", "0103 - PARA DE MINAS", True),
        ("999", "999", "999", "999", False),
    )


def test_products_repeat_for_each_live_target(spark):
    t = tables(
        spark,
        product=[{"product": p} for p in ("P1", "P2", "P2", None, "p3 ")],
        product_xref=[
            {}, {}, {"legacy_product": "P2", "deleted": "*"}, {"legacy_product": "P2", "deleted": None},
            {"legacy_product": "P3", "target_product": "T3 "},
        ],
    )
    assert rows(crosswalk.product_crosswalk(t)) == expected(
        ("P1", "TP1"), ("P1", "TP1"), ("P2", None), ("p3 ", "T3")
    )


def test_legacy_codes_with_several_live_targets(spark):
    xref = [
        {"legacy_product": "p1 ", "target_product": "T2"}, {"legacy_product": "P1", "target_product": "T1 "},
        {"legacy_product": "P2"}, {"legacy_product": "P2", "deleted": "*"},
        {"legacy_product": None}, {"legacy_product": None},
    ]
    assert rows(analytics.crosswalk_conflicts(tables(spark, product_xref=xref))) == [("P1", 2, ["T1", "T2"])]


def test_slaughter_postings_add_up_per_trimmed_group(spark):
    cut = {"link_key": "A-1", "order_no": "O1"}
    ledger = [
        {**cut, "qty": 1.5}, {**cut, "link_key": "A-1 ", "qty": 2.0}, {**cut, "branch": None, "qty": 4.0},
        {**cut, "reversed": "S "}, {**cut, "reversed": None}, {**cut, "deleted": "*"}, {"link_key": "A1"},
    ]
    assert rows(slaughter.slaughter_ledger_totals(tables(spark, ledger=ledger))) == expected(
        ("0103", "A-1", "20250310", "KG", "TP1", "PR0", "O1", 3.5),
        (None, "A-1", "20250310", "KG", "TP1", "PR0", "O1", 4.0),
    )


def test_backlog_lists_waiting_messages_of_one_origin_as_text(spark):
    q = frame(
        spark,
        "integration_queue",
        [
            {"record_no": 1, "payload": b"\xe9", "status": "1 ", "deleted": "*"}, {"record_no": 2, "status": "2"},
            {"record_no": 3, "origin": "src"}, {"record_no": 4, "payload": None, "response": b"no"},
        ],
    )
    assert [(r.record_no, r.status, r.response_text, r.payload_text) for r in queue.queue_backlog(q, "SRC").orderBy("record_no").collect()] == [
        (1, "1 ", None, "é"), (4, "1", "no", None)
    ]


def test_throughput_counts_blank_and_missing_statuses_apart(spark):
    q = frame(spark, "integration_queue", [{"status": s} for s in ("1", "1 ", " ", None)])
    assert rows(queue.queue_daily_throughput(q)) == expected(
        ("20250310", "SRC", "1", 2), ("20250310", "SRC", "", 1), ("20250310", "SRC", None, 1)
    )


def test_queue_load_keeps_each_message_with_its_day(spark, tmp_path):
    q = [{"record_no": 1, "payload": b"\xe9", "status": " "}, {"record_no": 2, "payload": None, "import_date": "20250231"}]
    out = jobs.queue_snapshot_load(tables(spark, integration_queue=q), "r", str(tmp_path))
    assert [(r.record_no, r.status, r.payload_text, r.import_day) for r in out.orderBy("record_no").collect()] == [
        (1, "", "é", DAY), (2, "1", None, None)
    ]


def test_status_summary_counts_rows_and_distinct_items(spark):
    t = item_case(spark, item=[{}, {}, {"item_no": 2}])
    report = items.reconcile_items(t, all_branches=True, collapsed=True)
    assert rows(analytics.item_status_summary(report)) == expected(
        ("0103", "ENTRADA", "4", "Not integrated", 1, 1), ("0103", "ENTRADA", "7", "Duplicate event", 2, 1)
    )


REPORT = "branch_label string, production_date date, verdict string, doc_key string"


def test_verdict_summary_counts_rows_and_documents(spark):
    lines = [("0102 - X", DAY, "OK", "A"), ("0102 - X", DAY, "OK", "A"), ("0102 - X", DAY, None, "B")]
    out = analytics.slaughter_verdict_summary(spark.createDataFrame(lines, REPORT))
    assert rows(out) == expected(("0102 - X", DAY, "OK", 2, 1), ("0102 - X", DAY, None, 1, 1))


def test_unmapped_products_with_their_volume(spark):
    later = DAY + dt.timedelta(days=3)
    lost = {"product": "P9"}
    t = tables(
        spark,
        inbound_header=[{"doc_key": "A"}, {"doc_key": "B", "stock_date": later}],
        inbound_item=[
            {"doc_key": "A", **lost}, {"doc_key": "A", **lost}, {"doc_key": "B", **lost},
            {"doc_key": "B", "subitem_no": 1, **lost}, {"doc_key": "A"},
        ],
        move_type=[{}],
        product_xref=[{}, {"legacy_product": "P9", "deleted": "*"}],
    )
    assert rows(analytics.unmapped_products(t)) == [("P9", 3, 2, DAY, later)]


def test_items_posted_under_several_groups(spark):
    ledger = [
        {"doc_key": "a1 "}, {"doc_key": "A1", "item_text": "01", "order_no": "ORD2", "qty": 5.0},
        {"doc_key": "B"}, {"doc_key": "C", "item_text": "x"}, {"doc_key": "C", "item_text": "x", "order_no": "O"},
    ]
    found = analytics.duplicate_ledger_groups(tables(spark, ledger=ledger))
    assert rows(found) == [("A1", 1, 2, 2, Decimal("15.000"))]


def orphans(spark, ledger, inbound_item):
    return analytics.orphan_ledger_postings(tables(spark, ledger=ledger, inbound_item=inbound_item))


def test_postings_of_items_that_no_document_has(spark):
    ledger = [
        {"record_no": 1, "doc_key": "a"}, {"record_no": 2, "doc_key": "A", "item_text": "2"},
        {"record_no": 3, "doc_key": "A", "item_text": "x"}, {"record_no": 4, "doc_key": " "},
        {"record_no": 5, "doc_key": "B", "posting_type": "999"}, {"record_no": 6, "doc_key": "A", "item_text": ""},
    ]
    known = [{"doc_key": "A "}, {"doc_key": "A", "subitem_no": 3}, {"doc_key": "A", "item_no": None}]
    assert sorted(r.record_no for r in orphans(spark, ledger, known).collect()) == [2, 3, 6]


@pytest.fixture
def split_early(spark):
    """Settings under which a few thousand rows of one key count as a crowded partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_postings_of_a_crowded_item_are_split_over_tasks(spark, split_early):
    posting = frame(spark, "ledger", [{"doc_key": "A"}])
    crowd = spark.range(0, 40_000, 1, 8).selectExpr("id AS n").crossJoin(posting)
    crowd = crowd.withColumn("record_no", crowd["n"]).select(*posting.columns)
    t = tables(spark, inbound_item=[{"doc_key": "B"}]).with_table("ledger", crowd)
    found = analytics.orphan_ledger_postings(t)
    assert len(found.collect()) == 40_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_scopes_divide_all_postings(spark):
    ledger = [{"qty": 1.0}, {"link_key": "A-1", "qty": 2.0}, {"deleted": "*", "qty": 4.0}, {"branch": "0103 ", "qty": 8.0}]
    assert rows(analytics.ledger_scope_split(tables(spark, ledger=ledger))) == expected(
        ("0103", "item", 2, 9.0), ("0103", "slaughter", 1, 2.0), ("0103", "none", 1, 4.0)
    )


def test_posting_delay_counts_pairs(spark):
    ledger = [{"issue_date": "20250312"}, {"issue_date": "20250309"}, {"issue_date": "20250230"}]
    t = item_case(spark, item=[{}, {}], ledger=ledger)
    assert rows(analytics.ledger_posting_delay(t)) == expected(("0103", 2, 2), ("0103", -1, 2))


def test_health_has_one_line_for_each_branch_and_day_with_trouble(spark):
    errors = [("0102", DAY, "4", 3), ("0102", DAY, "8", 5), ("0104", DAY, "8", 1)]
    reconciled = spark.createDataFrame(errors, "branch string, stock_date date, status string, copies long")
    report = spark.createDataFrame([("0103 - X", DAY, config.VERDICT_PENDING, "A"), ("0105 - X", DAY, "OK", "A")], REPORT)
    messages = [{}, {"status": "3 "}, {"status": "2"}, {"import_date": "x"}, {"branch": "9"}]
    out = analytics.integration_health_daily(reconciled, report, frame(spark, "integration_queue", messages))
    assert rows(out) == expected(("0102", DAY, 3, 0, 1, 1), ("0103", DAY, 0, 1, 0, 0))


def test_documents_that_no_message_names(spark):
    t = tables(
        spark,
        inbound_header=[{}, {"doc_key": "B"}, {"doc_key": "C", "branch": "999"}, {"doc_key": "D", "move_type": "T0"}],
        move_type=[{}, {"move_type": "T0", "integrates": "N"}],
        integration_queue=[{}],
    )
    assert rows(analytics.documents_without_queue_message(t)) == [("ENTRADA", "B", "0103", DAY, "T101", "ABT0104")]


def test_cancel_job_lists_its_messages(spark, tmp_path):
    q = [{"record_no": 1}, {"record_no": 2, "payload": b"{}"}]
    t = tables(spark, integration_queue=q)
    out = jobs.queue_cancel_job(t, "r", "20250310", "10:19", "20250310", "SRC", out_dir=str(tmp_path))
    assert rows(out) == [(2, "1", "X")]


def test_reopen_job_lists_its_orders(spark, tmp_path):
    t = tables(spark, production_order=[{"close_date": "20250320"}, {"record_no": 2}])
    out = jobs.production_order_reopen_job(t, "r", "0102", "20250301", "20250331", out_dir=str(tmp_path))
    assert rows(out) == [(1, "000000101           ", "20250317", "20250320")]


def test_check_job_counts_and_keeps_what_blocks(spark, tmp_path):
    blocking = {"branch": "0102", "note": "ORIGEM.PLEA001"}
    t = tables(spark, ledger=[blocking, {"record_no": 2, "branch": "0102"}], production_order=[{}])
    out = jobs.preflight_check_job(t, "r", "0102", "20250301", "20250331", out_dir=str(tmp_path))
    assert rows(out) == expected(("blocking_movements", 1, False), ("closed_production_orders", 0, True))


def test_strict_outbound_direction_keeps_outbound_items_only(spark):
    t = tables(
        spark,
        inbound_header=[{}], inbound_item=[{}], outbound_header=[{}], outbound_item=[{}],
        move_type=[{}], product=[{}], product_xref=[{}], ledger=[{"doc_key": "000000202"}],
    )
    out = items.reconcile_items(t, "220", DAY, DAY, direction="SAIDA", strict_direction=True)
    assert [(r.doc_key, r.status) for r in out.collect()] == [("000000202", "8")]

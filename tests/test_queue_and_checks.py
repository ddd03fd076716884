"""Queue filters, pre-integration checks and the laws of their repairs."""

from __future__ import annotations

from stockrecon.operators import preflight, queue
from tests.builders import frame

DAY = "20250310"


def messages(spark, *rows):
    return frame(spark, "integration_queue", [{"record_no": i + 1, **r} for i, r in enumerate(rows)])


def monitor_ids(q, token="2025"):
    rows = queue.queue_monitor(q, DAY, "11:50", token, "SRC", "MOV01", "0102").collect()
    return sorted(r["record_no"] for r in rows)


def test_monitor_filters(spark):
    q = messages(
        spark,
        {},
        {"status": " "},
        {"status": None},
        {"payload": None},
        {"import_time": "11:49:59"},
        {"import_time": "11:50"},
        {"origin": "src   "},
        {"branch": "0102  ", "interface": "MOV01 "},
        {"payload": "{\"data\":\"20250310\",\"obs\":\"integração\"}".encode("latin-1")},
    )
    assert monitor_ids(q) == [1, 6, 8, 9]
    assert monitor_ids(q, token="integração") == [9]
    text = [r for r in queue.queue_monitor(q, DAY, "11:50", "ção", "SRC", "MOV01", "0102").collect()]
    assert text[0]["payload_text"].endswith("integração\"}")


def test_cancel_candidates_and_their_repair(spark):
    q = messages(
        spark,
        {"payload": b'{"data":"20250310"}'},
        {"payload": b'{"data":"20250309"}'},
        {"payload": None},
        {"payload": b'{"data":"20250309"}', "status": "2"},
        {"payload": b'{"data":"20250309"}', "import_time": "09:00:00"},
    )
    args = (DAY, "10:19", "20250310", "SRC")
    assert [r["record_no"] for r in queue.queue_cancel_candidates(q, *args).collect()] == [2]
    repaired = queue.cancel_queue_events(q, *args)
    before = {r["record_no"]: r for r in q.collect()}
    after = {r["record_no"]: r for r in repaired.collect()}
    assert len(after) == len(before)
    changed = {k for k in before if before[k] != after[k]}
    assert changed == {2} and after[2]["status"] == "X"
    assert queue.queue_cancel_candidates(repaired, *args).count() == 0


def test_backlog_depth_and_age(spark):
    q = messages(
        spark,
        {"import_date": "20250301"},
        {"import_date": "20250305", "branch": "0102 "},
        {"import_date": "2025-03-01"},
        {"status": "2"},
        {"branch": "0103"},
    )
    depth = {(r["branch"], r["interface"]): r["waiting"] for r in queue.queue_backlog_depth(q, "SRC").collect()}
    assert depth == {("0102", "MOV01"): 3, ("0103", "MOV01"): 1}
    import datetime as dt

    age = {r["branch"]: r for r in queue.queue_backlog_age(q, "SRC", dt.date(2025, 3, 10)).collect()}
    assert age["0102"]["oldest_import_date"] == dt.date(2025, 3, 1)
    assert age["0102"]["age_days"] == 9 and age["0102"]["undated"] == 1


def test_document_trace_and_payload_lag(spark):
    q = messages(
        spark,
        {"status": "1", "payload": b'{"chave":"K1","data":"20250308"}'},
        {"status": "2", "payload": b'{"chave":"K1","data":"2025-03-08"}'},
        {"status": None, "payload": b'{"chave":"K1","data":"20250311"}'},
        {"payload": b'{"data":"20250230"}'},
        {"payload": None},
    )
    trace = queue.queue_document_trace(q).collect()
    assert len(trace) == 1
    row = trace[0]
    assert (row["messages"], row["waiting"], row["done"], row["errors"]) == (3, 1, 1, 0)
    assert row["last_record_no"] == 3 and row["last_status"] is None
    lag = {r["record_no"]: r["lag_days"] for r in queue.queue_payload_lag(q).collect()}
    assert lag == {1: 2, 3: -1}


def test_payload_lag_takes_the_first_field_with_a_valid_date(spark):
    # Made-up payload: a date with dashes and an impossible day come before the valid one.
    payload = b'{"data":"2025-03-08","data":"20250230","data":"20250309","data":"20250301"}'
    rows = queue.queue_payload_lag(messages(spark, {"payload": payload})).collect()
    assert [r["lag_days"] for r in rows] == [1]


def test_checks_include_a_padded_last_day(spark):
    postings = ledger(
        spark, {"issue_date": "20250310  "}, {"issue_date": "20250311"}, {"issue_date": "20250309"}
    )
    found = preflight.blocking_movements(postings, "0102", "20250310", "20250310")
    assert [r["record_no"] for r in found.collect()] == [1]


def test_resent_duplicates_compare_whole_payloads(spark):
    q = messages(
        spark,
        {"payload": b"A", "import_date": "20250302"},
        {"payload": b"A", "status": "2", "import_date": "20250301"},
        {"payload": b"A "},
        {"payload": None},
        {"payload": None},
    )
    rows = [tuple(r) for r in queue.queue_resent_duplicates(q).collect()]
    assert rows == [(1, 2, 1, "20250301", "20250302")]


def ledger(spark, *rows):
    return frame(
        spark,
        "ledger",
        [{"record_no": i + 1, "branch": "0102", "note": "ORIGEM.PLEA001", **r} for i, r in enumerate(rows)],
    )


def test_blocking_movements_and_soft_delete_laws(spark):
    led = ledger(
        spark,
        {},
        {"note": "AJUSTE MANUAL"},
        {"posting_type": "998"},
        {"reversed": "S"},
        {"note": "ORIGEM.PLEA001   "},
        {"branch": "0103"},
        {"issue_date": "20250901"},
        {"note": None},
    )
    args = ("210", "20250301", "20250331")
    assert sorted(r["record_no"] for r in preflight.blocking_movements(led, *args).collect()) == [1, 5]
    repaired = preflight.soft_delete_movements(led, *args)
    before = {r["record_no"]: r for r in led.collect()}
    after = {r["record_no"]: r for r in repaired.collect()}
    assert len(after) == len(before)
    assert {k for k in before if before[k] != after[k]} == {1, 5}
    assert after[1]["deleted"] == "*" and after[1]["deleted_record_no"] == 1
    assert preflight.blocking_movements(repaired, *args).count() == 0


def test_closed_orders_and_reopen_laws(spark):
    orders = frame(
        spark,
        "production_order",
        [
            {"record_no": 1, "close_date": "20250320"},
            {"record_no": 2, "close_date": "        ", "due_date": "20250320"},
            {"record_no": 3, "close_date": "20250320", "target_product": "MANUTENCAO     "},
            {"record_no": 4, "close_date": "20250320", "deleted": "*"},
            {"record_no": 5, "close_date": None},
            {"record_no": 6, "close_date": "20250320", "doc_key": "999"},
        ],
    )
    args = ("0102", "20250301", "20250331")
    assert sorted(r["record_no"] for r in preflight.closed_production_orders(orders, *args).collect()) == [1, 6]
    assert [r["record_no"] for r in preflight.closed_production_orders(orders, *args, doc_prefix="0000")
            .collect()] == [1]
    repaired = preflight.reopen_production_orders(orders, *args)
    before = {r["record_no"]: r for r in orders.collect()}
    after = {r["record_no"]: r for r in repaired.collect()}
    assert {k for k in before if before[k] != after[k]} == {1, 6}
    assert (after[1]["due_date"], after[1]["close_date"]) == ("", "")
    assert preflight.closed_production_orders(repaired, *args).count() == 0


def test_preflight_report_counts_both_checks(spark):
    led = ledger(spark, {}, {"note": "OTHER"})
    orders = frame(spark, "production_order", [{"close_date": "        "}])
    rows = {r["check"]: (r["violations"], r["passed"]) for r in
            preflight.preflight_report(led, orders, "0102", "20250301", "20250331").collect()}
    assert rows == {"blocking_movements": (1, False), "closed_production_orders": (0, True)}

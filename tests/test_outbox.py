"""Maintenance requests and the collection of the procedure's responses."""

from __future__ import annotations

import datetime as dt

from stockrecon.operators import outbox

START, END = dt.date(2025, 3, 1), dt.date(2025, 3, 31)


def test_requests_carry_the_callers_parameters_unchanged(spark):
    worklist = spark.createDataFrame([("000000101", 7), ("000000102", 12)], "doc_key string, item_no int")
    rows = outbox.maintenance_requests(worklist, "0103", START, END, "ESTORNAR", "TODOS", "TODOS",
                                       "EXECUTE").collect()
    assert [tuple(r) for r in rows] == [
        ("0103", START, END, "ESTORNAR", "TODOS", "TODOS", "000000101", "7", "EXECUTE"),
        ("0103", START, END, "ESTORNAR", "TODOS", "TODOS", "000000102", "12", "EXECUTE"),
    ]
    assert rows[0].__fields__ == outbox.REQUEST_COLUMNS


def test_bulk_request_is_one_row_with_the_filters(spark):
    rows = outbox.maintenance_requests_bulk(spark, "220", START, END, doc_key="000000101").collect()
    assert len(rows) == 1
    assert (rows[0]["branch"], rows[0]["doc_key"], rows[0]["item_no"], rows[0]["command"]) == (
        "220", "000000101", "TODOS", "PREVIEW"
    )


def test_responses_are_collected_in_the_declared_schema_by_sequence(spark):
    # Made-up procedure answers: two calls, each answering with its own rows.
    first = spark.createDataFrame(
        [("10", "ok", "PREVIEW", "INTEGRAR", "0103", "2025-03-01 00:00:00", "2025-03-31 00:00:00",
          "TODOS", "TODOS", "000000101", "1", "10.5")],
        "seq string, message string, command string, action string, branch string, "
        "start_date string, end_date string, direction string, product string, doc_key string, "
        "item_no string, qty string",
    )
    second = first.withColumn("seq", first["seq"].substr(1, 1))
    out = outbox.maintenance_results(first, second)
    assert out.schema == outbox.RESPONSE_SCHEMA
    assert [r["seq"] for r in out.collect()] == [1, 10]
    assert out.collect()[0]["start_date"] == dt.datetime(2025, 3, 1)

"""Jobs write once per run id, streams equal their batch queries across restarts, and
estimates keep their promises."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stockrecon.operators import analytics, items, queue, slaughter
from stockrecon.plans import jobs, queries
from stockrecon.sources.schemas import TABLE_SCHEMAS
from stockrecon.sources.storage import shared_dir, write_once
from stockrecon.sources.tables import Tables
from stockrecon.streaming import queue_stream
from tests.oracle_check import normalised


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def _files(path):
    return sorted(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_write_once_adds_nothing_on_rerun(spark):
    out = tempfile.mkdtemp(prefix="write-once-") + "/t"
    df = spark.range(5)
    first = write_once(df, out).count()
    files = _files(out)
    second = write_once(spark.range(50), out).count()
    assert first == second == 5 and _files(out) == files


def test_item_job_rerun_keeps_one_copy_and_matches_the_report(spark, sf):
    out = tempfile.mkdtemp(prefix="item-job-")
    tables = Tables.from_dir(spark, sf)
    args = dict(branch="220", start="2024-01-01", end="2026-12-31", out_dir=out)
    first = jobs.item_reconciliation_job(tables, "r1", **args)
    n = first.count()
    files = _files(out)
    again = jobs.item_reconciliation_job(tables, "r1", **args)
    assert again.count() == n and _files(out) == files
    report = spark.read.parquet(f"{out}/item_reconciliation/run=r1/report")
    expected = items.reconcile_items(tables, "220", "2024-01-01", "2026-12-31")
    assert normalised(report.collect()) == normalised(expected.collect())
    bulk = jobs.item_reconciliation_job(tables, "r2", errors_only=False, **args).collect()
    assert len(bulk) == 1 and bulk[0]["doc_key"] == "TODOS"


def test_slaughter_job_preview_writes_no_events(spark, sf):
    out = tempfile.mkdtemp(prefix="resend-job-")
    tables = Tables.from_dir(spark, sf)
    args = dict(branch="220", start="2024-01-01", end="2026-12-31", user="U", out_dir=out)
    preview = jobs.slaughter_resend_job(tables, "p", **args)
    assert preview.where(F.col("operation").isNotNull()).count() == 0
    assert not os.path.exists(f"{out}/slaughter_resend/run=p/outbox")
    events = jobs.slaughter_resend_job(tables, "x", mode=jobs.EXECUTE_MODE, **args)
    audit = spark.read.parquet(f"{out}/slaughter_resend/run=x/outbox/audit")
    assert events.count() == preview.count() == audit.count() > 0
    assert events.select("event_time").distinct().count() == 1


def test_repair_jobs_write_only_when_not_a_dry_run(spark, sf):
    out = tempfile.mkdtemp(prefix="repair-job-")
    tables = Tables.from_dir(spark, sf)
    dry = jobs.ledger_soft_delete_job(tables, "d", "0102", "20240101", "20261231", out_dir=out)
    assert dry.count() > 0
    assert not os.path.exists(f"{out}/ledger_soft_delete/run=d/snapshot")
    jobs.ledger_soft_delete_job(
        tables, "w", "0102", "20240101", "20261231", dry_run=False, out_dir=out
    )
    snapshot = spark.read.parquet(f"{out}/ledger_soft_delete/run=w/snapshot")
    assert snapshot.count() == tables.ledger.count()


def test_monitor_stream_equals_batch_across_a_restart(spark, sf):
    source = tempfile.mkdtemp(prefix="queue-arrivals-")
    out = tempfile.mkdtemp(prefix="queue-monitor-")
    q = Tables.from_dir(spark, sf).integration_queue
    params = dict(day="20260630", from_time="00:00", token="2026", origin="SRC",
                  interface="MOV01", branch="0103")
    q.where(F.col("record_no") % 2 == 0).write.parquet(f"{source}/part=1")
    first = queue_stream.queue_monitor_stream(spark, source, out, **params).count()
    q.where(F.col("record_no") % 2 == 1).write.parquet(f"{source}/part=2")
    streamed = queue_stream.queue_monitor_stream(spark, source, out, **params)
    again = queue_stream.queue_monitor_stream(spark, source, out, **params)
    batch = queue.queue_monitor(q, **params)
    assert 0 < first < batch.count()
    assert normalised(streamed.collect()) == normalised(batch.collect())
    assert again.count() == batch.count()


def test_arrival_counts_equal_batch_counts_across_a_restart(spark, sf):
    source = tempfile.mkdtemp(prefix="queue-arrivals-")
    out = tempfile.mkdtemp(prefix="queue-counts-")
    q = Tables.from_dir(spark, sf).integration_queue
    q.where(F.col("record_no") % 3 == 0).write.parquet(f"{source}/part=1")
    queue_stream.queue_arrivals_stream_counts(spark, source, out)
    q.where(F.col("record_no") % 3 != 0).write.parquet(f"{source}/part=2")
    counts = queue_stream.queue_arrivals_stream_counts(spark, source, out)
    again = queue_stream.queue_arrivals_stream_counts(spark, source, out)
    expected = q.groupBy(
        F.rtrim("import_date").alias("import_date"), F.rtrim("branch").alias("branch"),
        F.rtrim("status").alias("status"),
    ).count()
    assert normalised(counts.collect()) == normalised(expected.collect())
    assert normalised(again.collect()) == normalised(expected.collect())


def test_approximate_document_counts_stay_within_five_percent(spark, sf):
    tables = Tables.from_dir(spark, sf)
    rec = items.reconcile_items(tables, all_branches=True)
    rep = slaughter.reconcile_slaughter(tables, all_branches=True)
    approx = {
        (r["branch"], r["month"]): r["documents"]
        for r in analytics.divergent_documents_approx_count(rec, rep).collect()
    }
    exact_items = rec.where(F.col("status") != "8").select(
        "branch", F.trunc("stock_date", "month").alias("month"), "doc_key"
    )
    exact_slaughter = rep.where(F.col("verdict").isin(
        "PENDENTE INTEGRACAO", "QUANT. COM DIVERGECIA", "OP M.P <> OP P.A"
    )).select(
        F.substring("branch_label", 1, 4).alias("branch"),
        F.trunc("production_date", "month").alias("month"), "doc_key",
    )
    exact = {
        (r["branch"], r["month"]): r["n"]
        for r in exact_items.unionByName(exact_slaughter)
        .groupBy("branch", "month").agg(F.countDistinct("doc_key").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_named_queries_run_on_the_smallest_tables(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    for name in ["reconcile_items", "reconcile_slaughter", "queue_monitor", "preflight_report"]:
        assert getattr(queries, name)(spark, tables_dir).count() >= 0


def test_source_load_sets_aside_items_without_one_header_or_item_number(spark):
    from tests.builders import tables as build

    t = build(
        spark,
        inbound_header=[{"doc_key": "D1"}, {"doc_key": "D2"}, {"doc_key": "D2", "branch": "210"}],
        inbound_item=[
            {"doc_key": "D1"},
            {"doc_key": "D1"},
            {"doc_key": "D1", "item_no": None},
            {"doc_key": "D2"},
            {"doc_key": "D9"},
        ],
        move_type=[{}],
    )
    out = tempfile.mkdtemp(prefix="source-load-")
    snapshot = jobs.source_snapshot_load(t, "s", out_dir=out)
    assert snapshot.count() == 2 and snapshot.select("doc_key").distinct().count() == 1
    held = spark.read.parquet(f"{out}/source_snapshot/run=s/quarantine")
    reasons = sorted((r["doc_key"], r["reason"]) for r in held.collect())
    assert reasons == [("D1", "no item number"), ("D2", "several headers"), ("D9", "no header")]
    assert snapshot.first()["profile"] == "ABT0104"


def test_ledger_load_lists_malformed_rows_and_scopes_each_posting(spark):
    from tests.builders import tables as build

    t = build(
        spark,
        ledger=[
            {"record_no": 1, "item_text": " 2 "},
            {"record_no": 2, "item_text": "x"},
            {"record_no": 3, "issue_date": "2025-03"},
            {"record_no": 4, "link_key": "D-1", "deleted": "*"},
            {"record_no": 5, "link_key": "D-1"},
        ],
    )
    out = tempfile.mkdtemp(prefix="ledger-load-")
    snapshot = {r["record_no"]: r for r in jobs.ledger_snapshot_load(t, "l", out_dir=out).collect()}
    assert snapshot[1]["item_no"] == 2 and snapshot[1]["scope"] == "item"
    assert snapshot[4]["scope"] == "none" and snapshot[4]["live"] is False
    assert snapshot[5]["scope"] == "slaughter"
    malformed = spark.read.parquet(f"{out}/ledger_snapshot/run=l/malformed")
    assert sorted(r["record_no"] for r in malformed.collect()) == [2, 3]


def test_an_unfinished_output_does_not_stop_later_runs(spark, tmp_path):
    out = str(tmp_path / "out")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-00000.parquet").write_text("cut off by a crash, made up for this test")
    assert write_once(spark.range(5), out).count() == 5
    assert write_once(spark.range(9), out).count() == 5


def test_count_stream_goes_on_after_a_crash_during_its_write(spark, tmp_path):
    rows = [(i, "1", "20250101", "0102") for i in range(4)]
    source, out = str(tmp_path / "queue"), str(tmp_path / "out")
    frame = queue_case(spark, rows)
    frame.write.parquet(source)
    (tmp_path / "out" / "counts" / "batch_id=0").mkdir(parents=True)
    counts = queue_stream.queue_arrivals_stream_counts(spark, source, out)
    assert counts.agg(F.sum("messages")).first()[0] == 4


def queue_case(spark, rows):
    """Queue rows of (record_no, status, import_date, branch); the other columns are null."""
    schema = TABLE_SCHEMAS["integration_queue"]
    names = ["record_no", "status", "import_date", "branch"]
    full = [[dict(zip(names, row, strict=True)).get(f.name) for f in schema.fields] for row in rows]
    return spark.createDataFrame(full, schema)


def test_jobs_and_reports_follow_a_table_that_is_replaced_in_place(spark, tmp_path):
    path = str(tmp_path / "integration_queue.parquet")
    queue_case(spark, [(i, "1", "20250101", "0102") for i in range(3)]).write.parquet(path)
    assert queries.queue_snapshot_load(spark, str(tmp_path)).count() == 3
    assert queries.queue_snapshot_load(spark, str(tmp_path)).count() == 3
    queue_case(spark, [(i, "1", "20250102", "0102") for i in range(5)]).write.mode("overwrite").parquet(path)
    assert queries.queue_snapshot_load(spark, str(tmp_path)).count() == 5


def test_executed_resend_of_all_branches_writes_one_audit_line_for_each_event(spark, sf):
    events = queries.slaughter_resend_job_execute(spark, sf, run_id="all-branches")
    again = queries.slaughter_resend_job_execute(spark, sf, run_id="all-branches")
    audit = spark.read.parquet(
        f"{shared_dir(spark)}/slaughter_resend/run=all-branches/outbox/audit"
    )
    assert events.count() == again.count() == audit.count() > 0


def test_maintenance_results_keep_every_answer_in_order(spark, sf):
    found = [row.seq for row in queries.maintenance_results(spark, sf).collect()]
    assert len(found) == spark.read.parquet(f"{sf}/maintenance_response.parquet").count()
    assert found == sorted(found, key=lambda seq: (seq is not None, seq))

"""Named queries over one snapshot folder of the two ERPs' tables.

Each function takes a Spark session and the folder holding ``<table>.parquet`` and returns
the query's DataFrame; keyword arguments are the query's parameters, whose defaults
(``DEFAULTS``) select one branch over the whole stored history, the busiest queue day and
the standard markers. Queries that write (jobs, repairs, loads, streams) write under the
session's shared folder (``spark.checkpoint.dir``), in a run folder named after the input
folder and the parameters, so running a query twice writes nothing the second time.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

import stockrecon
from stockrecon import config
from stockrecon.operators import analytics, corrections, crosswalk, outbox, preflight, queue, slaughter
from stockrecon.operators import items as item_ops
from stockrecon.plans import jobs
from stockrecon.sources.storage import data_version, job_dir, read_written, shared_dir
from stockrecon.sources.tables import Tables
from stockrecon.sources.versions import VersionedTables
from stockrecon.streaming import queue_stream

# Default parameters of the named queries.
DEFAULTS = {
    "branch": "220",
    "start": dt.date(2024, 1, 1),
    "end": dt.date(2026, 12, 31),
    "check_branch": "0102",
    "check_start": "20240101",
    "check_end": "20261231",
    "marker": config.BLOCKING_MARKER,
    "day": "20260630",
    "monitor_from": "11:50",
    "monitor_token": "2026",
    "origin": "SRC",
    "interface": "MOV01",
    "queue_branch": "0102",
    "cancel_from": "10:19",
    "keep_token": "20260630",
    "age_day": dt.date(2026, 6, 30),
    "limit_hours": 24,
    "user": "INTEGRADOR",
    "event_time": dt.datetime(2026, 7, 1, 6, 0, 0),
    "action": config.ACTION_INTEGRATE,
    "command": config.COMMAND_PREVIEW,
    "filter_product": "10010",
    "strict_direction": config.OUTBOUND,
}
D = DEFAULTS


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables.from_dir(spark, tables_dir)


def run_id_for(
    name: str, tables_dir: str, spark: SparkSession | None = None, **params: object
) -> str:
    """Deterministic run id: the same data, parameters and library version give the same run,
    so a rerun re-reads its committed outputs, while changed tables or a new version write anew.

    Streams pass no session: they go on where they stopped when their folder gets new files.
    """
    version = data_version(spark, tables_dir) if spark is not None else None
    key = (name, version, tables_dir.rstrip("/"), sorted((k, str(v)) for k, v in params.items()))
    text = repr((stockrecon.__version__, *key))
    return hashlib.sha256(text.encode()).hexdigest()[:16]


# Crosswalks and the item reconciliation ------------------------------------------------


def branch_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk.branch_crosswalk(_tables(spark, tables_dir))


def product_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crosswalk.product_crosswalk(_tables(spark, tables_dir))


def movement_items(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return item_ops.movement_items(_tables(spark, tables_dir), branch, start, end)


def ledger_item_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_ops.ledger_item_totals(_tables(spark, tables_dir))


def reconcile_items(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return item_ops.reconcile_items(_tables(spark, tables_dir), branch, start, end)


def reconcile_items_strict_direction(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    direction=D["strict_direction"],
) -> DataFrame:
    return item_ops.reconcile_items(
        _tables(spark, tables_dir), branch, start, end, direction=direction, strict_direction=True
    )


def reconcile_items_include_aux_only(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return item_ops.reconcile_items(
        _tables(spark, tables_dir), branch, start, end, include_aux_only=True
    )


def reconcile_items_filtered(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    product=D["filter_product"],
    doc_key=config.ALL,
    item_no=config.ALL,
) -> DataFrame:
    return item_ops.reconcile_items(
        _tables(spark, tables_dir),
        branch,
        start,
        end,
        product=product,
        doc_key=doc_key,
        item_no=item_no,
    )


def reconcile_items_all_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_ops.reconcile_items(_tables(spark, tables_dir), all_branches=True)


def item_error_worklist(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    report = item_ops.reconcile_items(_tables(spark, tables_dir), branch, start, end, collapsed=True)
    return item_ops.item_error_worklist(report)


def maintenance_requests(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    action=D["action"],
    direction=config.ALL,
    product=config.ALL,
    command=D["command"],
) -> DataFrame:
    worklist = item_error_worklist(spark, tables_dir, branch, start, end)
    return outbox.maintenance_requests(
        worklist, branch, start, end, action, direction, product, command
    )


def item_reconciliation_job(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    action=D["action"],
    direction=config.ALL,
    product=config.ALL,
    command=D["command"],
    errors_only=True,
    run_id: str | None = None,
) -> DataFrame:
    params = dict(branch=branch, start=start, end=end, action=action, direction=direction,
                  product=product, command=command, errors_only=errors_only)
    run_id = run_id or run_id_for("item_reconciliation_job", tables_dir, spark, **params)
    tables = Tables.from_dir(spark, tables_dir, trim_codes=True)
    return jobs.item_reconciliation_job(tables, run_id, **params)


# Slaughter reconciliation and resend --------------------------------------------------


def slaughter_source_totals(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return slaughter.slaughter_source_totals(_tables(spark, tables_dir), branch, start, end)


def slaughter_ledger_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slaughter.slaughter_ledger_totals(_tables(spark, tables_dir))


def reconcile_slaughter(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return slaughter.reconcile_slaughter(_tables(spark, tables_dir), branch, start, end)


def reconcile_slaughter_capped(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    cap=config.SLAUGHTER_REPORT_CAP,
) -> DataFrame:
    return slaughter.reconcile_slaughter(_tables(spark, tables_dir), branch, start, end, cap=cap)


def reconcile_slaughter_all_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slaughter.reconcile_slaughter(_tables(spark, tables_dir), all_branches=True)


def divergent_documents(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return slaughter.divergent_documents(reconcile_slaughter(spark, tables_dir, branch, start, end))


def all_slaughter_documents(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    report = reconcile_slaughter(spark, tables_dir, branch, start, end)
    return slaughter.divergent_documents(report, only_divergent=False)


def unpaired_production_orders(
    spark: SparkSession, tables_dir: str, branch=D["branch"], start=D["start"], end=D["end"]
) -> DataFrame:
    return slaughter.unpaired_production_orders(
        reconcile_slaughter(spark, tables_dir, branch, start, end)
    )


def resend_worklist(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
) -> DataFrame:
    tables = _tables(spark, tables_dir)
    documents = slaughter.divergent_documents(slaughter.reconcile_slaughter(tables, branch, start, end))
    return slaughter.resend_worklist(tables, documents, user)


def resend_events(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
    operation=config.OPERATION_INTEGRATE,
    event_time=D["event_time"],
) -> DataFrame:
    worklist = resend_worklist(spark, tables_dir, branch, start, end, user)
    return slaughter.resend_events(worklist, operation, event_time)


def resend_events_reverse(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
    event_time=D["event_time"],
) -> DataFrame:
    return resend_events(
        spark, tables_dir, branch, start, end, user, config.OPERATION_REVERSE, event_time
    )


def resend_audit_log(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
) -> DataFrame:
    return slaughter.resend_audit_log(resend_worklist(spark, tables_dir, branch, start, end, user))


def resend_audit_log_dry_run(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
) -> DataFrame:
    worklist = resend_worklist(spark, tables_dir, branch, start, end, user)
    return slaughter.resend_audit_log(worklist, dry_run=True)


def slaughter_resend_job(
    spark: SparkSession,
    tables_dir: str,
    branch=D["branch"],
    start=D["start"],
    end=D["end"],
    user=D["user"],
    operation=config.OPERATION_INTEGRATE,
    mode=jobs.VIEW_MODE,
    event_time=D["event_time"],
    run_id: str | None = None,
) -> DataFrame:
    params = dict(branch=branch, start=start, end=end, user=user, operation=operation,
                  mode=mode, event_time=event_time)
    run_id = run_id or run_id_for("slaughter_resend_job", tables_dir, spark, **params)
    return jobs.slaughter_resend_job(_tables(spark, tables_dir), run_id, **params)


def slaughter_resend_job_execute(
    spark: SparkSession,
    tables_dir: str,
    user=D["user"],
    operation=config.OPERATION_INTEGRATE,
    event_time=D["event_time"],
    branch: str | None = None,
    start=None,
    end=None,
    run_id: str | None = None,
) -> DataFrame:
    """Register the events of all divergent slaughter documents, of all branches by default."""
    return slaughter_resend_job(
        spark, tables_dir, branch, start, end, user, operation, jobs.EXECUTE_MODE, event_time, run_id
    )


def maintenance_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answers of earlier maintenance calls, in order of their line numbers."""
    return outbox.maintenance_results(_tables(spark, tables_dir).table("maintenance_response"))


def integration_replay_job(
    spark: SparkSession,
    tables_dir: str,
    user=D["user"],
    event_time=D["event_time"],
    run_id: str | None = None,
) -> DataFrame:
    """Release replays for the documents that nothing blocks; hold the others with the reason."""
    params = dict(user=user, event_time=event_time)
    run_id = run_id or run_id_for("integration_replay_job", tables_dir, spark, **params)
    return jobs.integration_replay_job(_tables(spark, tables_dir), run_id, **params)


# Queue ---------------------------------------------------------------------------------


def _queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _tables(spark, tables_dir).integration_queue


def queue_monitor(
    spark: SparkSession,
    tables_dir: str,
    day=D["day"],
    from_time=D["monitor_from"],
    token=D["monitor_token"],
    origin=D["origin"],
    interface=D["interface"],
    branch=D["queue_branch"],
) -> DataFrame:
    return queue.queue_monitor(
        _queue(spark, tables_dir), day, from_time, token, origin, interface, branch
    )


def queue_backlog(spark: SparkSession, tables_dir: str, origin=D["origin"]) -> DataFrame:
    return queue.queue_backlog(_queue(spark, tables_dir), origin)


def queue_cancel_candidates(
    spark: SparkSession,
    tables_dir: str,
    day=D["day"],
    from_time=D["cancel_from"],
    keep_token=D["keep_token"],
    origin=D["origin"],
) -> DataFrame:
    return queue.queue_cancel_candidates(
        _queue(spark, tables_dir), day, from_time, keep_token, origin
    )


def cancel_queue_events(
    spark: SparkSession,
    tables_dir: str,
    day=D["day"],
    from_time=D["cancel_from"],
    keep_token=D["keep_token"],
    origin=D["origin"],
) -> DataFrame:
    """The queue snapshot with the day's cancel candidates cancelled, written anew."""
    params = dict(day=day, from_time=from_time, keep_token=keep_token, origin=origin)
    run_id = run_id_for("cancel_queue_events", tables_dir, spark, **params)
    tables = _tables(spark, tables_dir)
    jobs.queue_cancel_job(tables, run_id, dry_run=False, **params)
    root = job_dir(spark, "queue_cancel", run_id)
    return read_written(spark, f"{root}/snapshot", tables.integration_queue.schema)


def queue_cancel_job(
    spark: SparkSession,
    tables_dir: str,
    day=D["day"],
    from_time=D["cancel_from"],
    keep_token=D["keep_token"],
    origin=D["origin"],
    dry_run=True,
    run_id: str | None = None,
) -> DataFrame:
    params = dict(day=day, from_time=from_time, keep_token=keep_token, origin=origin)
    run_id = run_id or run_id_for("queue_cancel_job", tables_dir, spark, dry_run=dry_run, **params)
    return jobs.queue_cancel_job(_tables(spark, tables_dir), run_id, dry_run=dry_run, **params)


def queue_backlog_depth(spark: SparkSession, tables_dir: str, origin=D["origin"]) -> DataFrame:
    return queue.queue_backlog_depth(_queue(spark, tables_dir), origin)


def queue_backlog_age(
    spark: SparkSession, tables_dir: str, origin=D["origin"], day=D["age_day"]
) -> DataFrame:
    return queue.queue_backlog_age(_queue(spark, tables_dir), origin, day)


def queue_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.queue_daily_throughput(_queue(spark, tables_dir))


def queue_resent_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.queue_resent_duplicates(_queue(spark, tables_dir))


def queue_payload_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.queue_payload_lag(_queue(spark, tables_dir))


def queue_document_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.queue_document_trace(_queue(spark, tables_dir))


def queue_snapshot_load(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or run_id_for("queue_snapshot_load", tables_dir, spark)
    return jobs.queue_snapshot_load(_tables(spark, tables_dir), run_id)


def queue_monitor_stream(
    spark: SparkSession,
    tables_dir: str,
    day=D["day"],
    from_time=D["monitor_from"],
    token=D["monitor_token"],
    origin=D["origin"],
    interface=D["interface"],
    branch=D["queue_branch"],
) -> DataFrame:
    params = dict(day=day, from_time=from_time, token=token, origin=origin,
                  interface=interface, branch=branch)
    run_id = run_id_for("queue_monitor_stream", tables_dir, **params)
    out = f"{shared_dir(spark)}/queue_monitor_stream/run={run_id}"
    queue_path = _tables(spark, tables_dir).path("integration_queue")
    out = queue_stream.progress_dir(spark, out, queue_path)
    return queue_stream.queue_monitor_stream(spark, queue_path, out, **params)


def queue_arrivals_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_id = run_id_for("queue_arrivals_stream_counts", tables_dir)
    out = f"{shared_dir(spark)}/queue_arrivals_stream_counts/run={run_id}"
    queue_path = _tables(spark, tables_dir).path("integration_queue")
    out = queue_stream.progress_dir(spark, out, queue_path)
    return queue_stream.queue_arrivals_stream_counts(spark, queue_path, out)


def queue_overdue_stream(spark: SparkSession, tables_dir: str, limit_hours=D["limit_hours"]) -> DataFrame:
    run_id = run_id_for("queue_overdue_stream", tables_dir, limit_hours=limit_hours)
    out = f"{shared_dir(spark)}/queue_overdue_stream/run={run_id}"
    queue_path = _tables(spark, tables_dir).path("integration_queue")
    out = queue_stream.progress_dir(spark, out, queue_path)
    return queue_stream.queue_overdue_stream(spark, queue_path, out, limit_hours)


# Pre-integration checks and repairs ----------------------------------------------------


def blocking_movements(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    marker=D["marker"],
) -> DataFrame:
    return preflight.blocking_movements(_tables(spark, tables_dir).ledger, branch, start, end, marker)


def soft_delete_movements(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    marker=D["marker"],
) -> DataFrame:
    """The ledger snapshot with the blocking postings soft-deleted, written anew."""
    params = dict(branch=branch, start=start, end=end, marker=marker)
    run_id = run_id_for("soft_delete_movements", tables_dir, spark, **params)
    tables = _tables(spark, tables_dir)
    jobs.ledger_soft_delete_job(tables, run_id, dry_run=False, **params)
    root = job_dir(spark, "ledger_soft_delete", run_id)
    return read_written(spark, f"{root}/snapshot", tables.ledger.schema)


def ledger_soft_delete_job(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    marker=D["marker"],
    dry_run=True,
    run_id: str | None = None,
) -> DataFrame:
    params = dict(branch=branch, start=start, end=end, marker=marker)
    run_id = run_id or run_id_for("ledger_soft_delete_job", tables_dir, spark, dry_run=dry_run, **params)
    return jobs.ledger_soft_delete_job(_tables(spark, tables_dir), run_id, dry_run=dry_run, **params)


def closed_production_orders(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    doc_prefix=None,
) -> DataFrame:
    orders = _tables(spark, tables_dir).production_order
    return preflight.closed_production_orders(orders, branch, start, end, doc_prefix)


def reopen_production_orders(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    doc_prefix=None,
) -> DataFrame:
    """The production order snapshot with the closed orders reopened, written anew."""
    params = dict(branch=branch, start=start, end=end, doc_prefix=doc_prefix)
    run_id = run_id_for("reopen_production_orders", tables_dir, spark, **params)
    tables = _tables(spark, tables_dir)
    jobs.production_order_reopen_job(tables, run_id, dry_run=False, **params)
    root = job_dir(spark, "production_order_reopen", run_id)
    return read_written(spark, f"{root}/snapshot", tables.production_order.schema)


def production_order_reopen_job(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    doc_prefix=None,
    dry_run=True,
    run_id: str | None = None,
) -> DataFrame:
    params = dict(branch=branch, start=start, end=end, doc_prefix=doc_prefix)
    run_id = run_id or run_id_for("production_order_reopen_job", tables_dir, spark, dry_run=dry_run, **params)
    return jobs.production_order_reopen_job(
        _tables(spark, tables_dir), run_id, dry_run=dry_run, **params
    )


def preflight_report(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    marker=D["marker"],
) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return preflight.preflight_report(
        tables.ledger, tables.production_order, branch, start, end, marker
    )


def preflight_check_job(
    spark: SparkSession,
    tables_dir: str,
    branch=D["check_branch"],
    start=D["check_start"],
    end=D["check_end"],
    marker=D["marker"],
    run_id: str | None = None,
) -> DataFrame:
    params = dict(branch=branch, start=start, end=end, marker=marker)
    run_id = run_id or run_id_for("preflight_check_job", tables_dir, spark, **params)
    return jobs.preflight_check_job(_tables(spark, tables_dir), run_id, **params)


def integration_repair_job(
    spark: SparkSession,
    tables_dir: str,
    run_id: str | None = None,
    branch: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Repair everything that blocks integration, of all branches and dates by default.

    The repaired tables are versions of their own, kept for each state of the given ones.
    """
    run_id = run_id or run_id_for("integration_repair_job", tables_dir, branch=branch, start=start, end=end)
    store = f"{shared_dir(spark)}/repaired_tables/{run_id_for('repaired_tables', tables_dir, spark)}"
    return jobs.integration_repair_job(
        VersionedTables(spark, store), _tables(spark, tables_dir), run_id, branch, start, end
    )


# Loads -------------------------------------------------------------------------------


def source_snapshot_load(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or run_id_for("source_snapshot_load", tables_dir, spark)
    return jobs.source_snapshot_load(_tables(spark, tables_dir), run_id)


def ledger_snapshot_load(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    run_id = run_id or run_id_for("ledger_snapshot_load", tables_dir, spark)
    return jobs.ledger_snapshot_load(_tables(spark, tables_dir), run_id)


# Whole-history reports ---------------------------------------------------------------


def _all_items(tables: Tables) -> DataFrame:
    return item_ops.reconcile_items(tables, all_branches=True, collapsed=True)


def item_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return analytics.item_status_summary(_all_items(tables))


def slaughter_verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.slaughter_verdict_summary(reconcile_slaughter_all_branches(spark, tables_dir))


def unmapped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unmapped_products(_tables(spark, tables_dir))


def crosswalk_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.crosswalk_conflicts(_tables(spark, tables_dir))


def duplicate_ledger_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_ledger_groups(_tables(spark, tables_dir))


def orphan_ledger_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.orphan_ledger_postings(_tables(spark, tables_dir))


def ledger_scope_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ledger_scope_split(_tables(spark, tables_dir))


def ledger_posting_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ledger_posting_delay(_tables(spark, tables_dir))


def integration_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return analytics.integration_health_daily(
        _all_items(tables),
        slaughter.reconcile_slaughter(tables, all_branches=True),
        tables.integration_queue,
    )


def divergent_documents_approx_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return analytics.divergent_documents_approx_count(
        _all_items(tables),
        slaughter.reconcile_slaughter(tables, all_branches=True),
    )


def documents_without_queue_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.documents_without_queue_message(_tables(spark, tables_dir))


def done_without_posting(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir)
    report = slaughter.reconcile_slaughter(tables, all_branches=True)
    return analytics.done_without_posting(_all_items(tables), report, tables.integration_queue)


def maintenance_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = _tables(spark, tables_dir)
    return analytics.maintenance_followup(_all_items(tables), tables.maintenance_response)


def monthly_volume_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_volume_balance(_tables(spark, tables_dir))


def queue_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queue.queue_failure_reasons(_queue(spark, tables_dir))


# What would put differences right ------------------------------------------------------


def posting_reversal_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.posting_reversal_proposals(_tables(spark, tables_dir))


def slaughter_leg_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.slaughter_leg_matches(_tables(spark, tables_dir))


def product_mapping_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.product_mapping_proposals(_tables(spark, tables_dir))


def repair_impact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.repair_impact_preview(_tables(spark, tables_dir))

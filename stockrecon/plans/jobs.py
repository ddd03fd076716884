"""End-to-end runs that write their results: reconciliations with their outboxes, repairs
that write new snapshots, and snapshot loads.

Every run writes under ``<shared folder>/<job>/run=<run_id>/``. Each output is written once
(``write_once``): re-running a run id re-reads what the first run committed and adds no
rows. Steps that must see a fixed input (the worklist of a resend, the preview of a repair)
read it back from its written copy, which also cuts the lineage, so a lost executor never
makes Spark recompute a half-written run from the source tables.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import (
    ci_key,
    item_number,
    json_text_field,
    latin1_text,
    rtrim,
    ymd_date,
)
from stockrecon.operators import items as item_ops
from stockrecon.operators import dispatch, ledger_upkeep, outbox, preflight, queue, slaughter
from stockrecon.operators.analytics import ledger_scope
from stockrecon.sources.storage import committed_folders, job_dir, shared_dir, write_once
from stockrecon.sources.tables import Tables
from stockrecon.sources.versions import VersionedTables, folder_of_row

VIEW_MODE = "VISUALIZAR"
EXECUTE_MODE = "EXECUTAR"


def item_reconciliation_job(
    tables: Tables,
    run_id: str,
    branch: str,
    start: dt.date,
    end: dt.date,
    action: str = config.ACTION_INTEGRATE,
    direction: str = config.ALL,
    product: str = config.ALL,
    command: str = config.COMMAND_PREVIEW,
    errors_only: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile the production items of one branch and period, then emit maintenance requests.

    The report is written first; the requests are built from the written report and written
    to the run's outbox once. With ``errors_only`` there is one request per bad document
    item, otherwise one bulk request carrying the caller's filters.
    """
    root = job_dir(tables.spark, "item_reconciliation", run_id, out_dir)
    report = write_once(item_ops.reconcile_items(tables, branch, start, end), f"{root}/report")
    if errors_only:
        worklist = item_ops.item_error_worklist(report)
        requests = outbox.maintenance_requests(
            worklist, branch, start, end, action, direction, product, command
        )
    else:
        requests = outbox.maintenance_requests_bulk(
            tables.spark, branch, start, end, action, direction, product, command=command
        )
    return write_once(requests, f"{root}/outbox/requests")


def slaughter_resend_job(
    tables: Tables,
    run_id: str,
    branch: str | None,
    start: dt.date | None,
    end: dt.date | None,
    user: str,
    operation: str = config.OPERATION_INTEGRATE,
    mode: str = VIEW_MODE,
    event_time: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile slaughter documents, then preview or register events for the divergent ones.

    The report is written first. In preview mode (``VISUALIZAR``) the worklist is returned and
    nothing else is written. In execute mode it is frozen before any event exists. Without a
    branch the run covers all branches, and without dates the whole history. In execute mode (``EXECUTAR``) one event and one audit line per worklist row go
    to the run's outbox, all with the run's single ``event_time``.
    """
    root = job_dir(tables.spark, "slaughter_resend", run_id, out_dir)
    report = write_once(
        slaughter.reconcile_slaughter(tables, branch, start, end, all_branches=branch is None),
        f"{root}/report",
    )
    documents = slaughter.divergent_documents(report)
    worklist = slaughter.resend_worklist(tables, documents, user)
    if mode != EXECUTE_MODE:
        return worklist.select(
            *slaughter.WORKLIST_COLUMNS,
            F.lit(None).cast("int").alias("first_arg"),
            F.lit(None).cast("timestamp_ntz").alias("event_time"),
            F.lit(None).cast("string").alias("operation"),
        )
    worklist = write_once(worklist, f"{root}/worklist")
    if event_time is None:
        event_time = dt.datetime.now().replace(microsecond=0)
    events = write_once(
        slaughter.resend_events(worklist, operation, event_time), f"{root}/outbox/events"
    )
    write_once(slaughter.resend_audit_log(worklist), f"{root}/outbox/audit")
    return events


def queue_cancel_job(
    tables: Tables,
    run_id: str,
    day: str,
    from_time: str,
    keep_token: str,
    origin: str,
    dry_run: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Preview the cancel candidates, then (unless a dry run) write the cancelled snapshot."""
    root = job_dir(tables.spark, "queue_cancel", run_id, out_dir)
    q = tables.integration_queue
    candidates = q.where(queue.cancel_predicate(day, from_time, keep_token, origin)).select(
        "record_no",
        F.col("status").alias("old_status"),
        F.lit(config.QUEUE_CANCELLED).alias("new_status"),
    )
    preview = write_once(candidates, f"{root}/preview")
    if not dry_run:
        write_once(
            queue.cancel_queue_events(q, day, from_time, keep_token, origin),
            f"{root}/snapshot",
        )
    return preview


def ledger_soft_delete_job(
    tables: Tables,
    run_id: str,
    branch: str,
    start: str,
    end: str,
    marker: str = config.BLOCKING_MARKER,
    dry_run: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Preview the blocking postings, then (unless a dry run) write the soft-deleted ledger."""
    root = job_dir(tables.spark, "ledger_soft_delete", run_id, out_dir)
    ledger = tables.ledger
    preview = write_once(
        preflight.blocking_movements(ledger, branch, start, end, marker).select(
            "record_no", "doc_key", "note"
        ),
        f"{root}/preview",
    )
    if not dry_run:
        write_once(
            preflight.soft_delete_movements(ledger, branch, start, end, marker),
            f"{root}/snapshot",
        )
    return preview


def production_order_reopen_job(
    tables: Tables,
    run_id: str,
    branch: str,
    start: str,
    end: str,
    doc_prefix: str | None = None,
    dry_run: bool = True,
    out_dir: str | None = None,
) -> DataFrame:
    """Preview the closed orders, then (unless a dry run) write the reopened order snapshot."""
    root = job_dir(tables.spark, "production_order_reopen", run_id, out_dir)
    orders = tables.production_order
    preview = write_once(
        preflight.closed_production_orders(orders, branch, start, end, doc_prefix).select(
            "record_no", "doc_key", "due_date", "close_date"
        ),
        f"{root}/preview",
    )
    if not dry_run:
        write_once(
            preflight.reopen_production_orders(orders, branch, start, end, doc_prefix),
            f"{root}/snapshot",
        )
    return preview


def integration_repair_job(
    store: VersionedTables,
    tables: Tables,
    run_id: str,
    branch: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Soft-delete all blocking postings and reopen all closed orders, as one change of both tables.

    Works on the latest version in ``store``; an empty store first takes in ``tables``. Returns one
    row per repaired row, as stored before. The rows are selected and written first, then only
    the folders that hold one are written anew, and one manifest publishes both tables. A run id
    that has published returns its rows again and changes nothing; one that was cut off goes on.
    """
    repairs = {
        "ledger": (preflight.carries_blocking_marker(), preflight.soft_deleted),
        "production_order": (preflight.is_closed_order(), preflight.reopened),
    }
    scope = preflight.in_scope(branch, start, end)
    done = store.made_by(run_id)
    before = store.version(done.number - 1) if done else store.latest()
    if before is None:
        first = {name: store.write(name, tables.table(name), "first") for name in repairs}
        before = store.publish(None, "first", first)
    columns = ["record_no", "branch", "doc_key", "issue_date"]
    selected = [
        store.read(before, name).where(scope & test).select(F.lit(name).alias("table_name"), *columns, folder_of_row().alias("folder"))
        for name, (test, _) in repairs.items()
    ]
    root = f"{store.root}/runs/{run_id}-{before.number}"
    preview = write_once(selected[0].unionByName(selected[1]), f"{root}/repaired")
    if done is None:
        hit = preview.select("table_name", "folder").distinct().collect()
        changed = {}
        for name, (test, repair) in repairs.items():
            folders = [row["folder"] for row in hit if row["table_name"] == name]
            if folders:
                rows = repair(store.read(before, name, folders), scope & test)
                changed[name] = store.write(name, rows, f"{run_id}-{before.number}")
        if changed:
            store.publish(before, run_id, changed)
    return preview.drop("folder")


def ledger_totals_refresh_job(
    before: DataFrame, after: DataFrame, run_id: str, stored: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Bring stored ledger item totals from one ledger snapshot to the next; list what changed.

    ``stored`` are the totals that the last refresh left in its ``totals`` folder; without them the
    run counts ``before`` once and keeps the result. Only postings that count differently in
    ``after`` are then aggregated. Each step is written before the next one starts, so running
    the same run id again changes nothing.
    """
    root = job_dir(after.sparkSession, "ledger_totals_refresh", run_id, out_dir)
    if stored is None:
        stored = write_once(ledger_upkeep.stored_totals(before), f"{root}/first_totals")
    changes = write_once(ledger_upkeep.posting_changes(before, after), f"{root}/changed_postings")
    totals = write_once(ledger_upkeep.change_totals(stored, changes), f"{root}/totals")
    return write_once(ledger_upkeep.total_changes(stored, totals, changes), f"{root}/changed_totals")


def maintenance_dispatch_job(
    tables: Tables, answers: DataFrame, run_id: str, out_dir: str | None = None
) -> DataFrame:
    """Call maintenance for each production item in error that has no open call; settle the others.

    ``answers`` are the maintenance responses that have arrived so far. The state of all calls
    ever issued is written as a whole by each run, numbered in order, and the next run starts from
    the latest one. New calls go to the run's outbox as requests, of all branches and of the whole
    history. A run id that has finished returns its state again and issues nothing.
    """
    spark = tables.spark
    root = f"{(out_dir or shared_dir(spark)).rstrip('/')}/maintenance_dispatch"
    finished = {}
    for name in committed_folders(spark, f"{root}/calls"):
        number, _, run = re.sub(r"-retry-[0-9]+$", "", name).partition("-")
        finished[int(number)] = (run, name)
    own = next((n for n, (run, _) in finished.items() if run == run_id), None)
    number = own or max(finished, default=0) + 1
    schema = dispatch.CALLS
    earlier = (
        spark.read.schema(schema).parquet(f"{root}/calls/{finished[number - 1][1]}")
        if number > 1
        else spark.createDataFrame([], schema)
    )
    run_dir = f"{root}/runs/{run_id}"
    reconciled = item_ops.reconcile_items(tables, all_branches=True, collapsed=True)
    errors = write_once(item_ops.item_error_worklist(reconciled), f"{run_dir}/items_in_error")
    calls = write_once(dispatch.next_calls(earlier, errors, answers, run_id), f"{root}/calls/{number:06d}-{run_id}")
    issued = calls.where(F.col("run_id") == run_id).select("doc_key", "item_no")
    requests = outbox.maintenance_requests(
        issued, config.ALL, None, None, config.ACTION_INTEGRATE, command=config.COMMAND_EXECUTE
    )
    write_once(requests, f"{run_dir}/outbox/requests")
    return calls.select("doc_key", "item_no", "attempt", "state", "answers", "last_message")


def preflight_check_job(
    tables: Tables,
    run_id: str,
    branch: str,
    start: str,
    end: str,
    marker: str = config.BLOCKING_MARKER,
    out_dir: str | None = None,
) -> DataFrame:
    """Run both pre-integration checks; write their findings and the pass or fail report.

    The report counts the written findings, so it always agrees with them.
    """
    root = job_dir(tables.spark, "preflight_check", run_id, out_dir)
    blocking = write_once(
        preflight.blocking_movements(tables.ledger, branch, start, end, marker),
        f"{root}/blocking_movements",
    )
    closed = write_once(
        preflight.closed_production_orders(tables.production_order, branch, start, end),
        f"{root}/closed_production_orders",
    )
    report = (
        blocking.agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("blocking_movements").alias("check"), "violations")
        .unionByName(
            closed.agg(F.count(F.lit(1)).alias("violations")).select(
                F.lit("closed_production_orders").alias("check"), "violations"
            )
        )
        .withColumn("passed", F.col("violations") == 0)
    )
    return write_once(report, f"{root}/report")


def blockers(tables: Tables) -> DataFrame:
    """Every posting and closed order that blocks integration, of any branch and date, by the
    normalised key of its document."""
    postings = tables.ledger.where(preflight.carries_blocking_marker())
    orders = tables.production_order.where(preflight.is_closed_order())
    columns = [ci_key("doc_key").alias("doc_ci"), F.col("record_no")]
    return postings.select(*columns, F.lit("blocking_movements").alias("check")).unionByName(
        orders.select(*columns, F.lit("closed_production_orders").alias("check"))
    )


def integration_replay_job(
    tables: Tables,
    run_id: str,
    user: str,
    event_time: dt.datetime | None = None,
    command: str = config.COMMAND_EXECUTE,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile all branches, then release replays for the documents that nothing blocks.

    Returns one row per document with an item or slaughter error: its errors, what blocks it,
    and whether it is ``ready``. The run's outbox gets a maintenance request per bad item and
    an event per divergent slaughter document, of ready documents only; ``held`` lists the
    others with each posting and order that holds them. Errors and blockers are written first,
    so every later step decides on the same findings even if tasks or the run are repeated.
    """
    root = job_dir(tables.spark, "integration_replay", run_id, out_dir)
    reconciled = item_ops.reconcile_items(tables, all_branches=True, collapsed=True)
    bad_items = write_once(
        reconciled.where(F.col("status") != config.STATUS_OK)
        .groupBy("branch", "doc_key", "item_no")
        .agg(F.min("stock_date").alias("start"), F.max("stock_date").alias("end")),
        f"{root}/bad_items",
    )
    report = slaughter.reconcile_slaughter(tables, all_branches=True)
    bad_legs = write_once(
        report.where(F.col("verdict").isin(list(config.DIVERGENT_VERDICTS)))
        .select("doc_key", "link_key", "leg_label")
        .distinct(),
        f"{root}/bad_legs",
    )
    found = write_once(blockers(tables), f"{root}/blockers")

    leg = F.struct("link_key", "leg_label").alias("leg")
    errors = (
        bad_items.select("doc_key", "item_no")
        .distinct()
        .unionByName(bad_legs.select("doc_key", leg), allowMissingColumns=True)
        .groupBy("doc_key")
        .agg(F.count("item_no").alias("bad_items"), F.count("leg").alias("bad_legs"))
        .withColumn("doc_ci", ci_key("doc_key"))
    )
    blocked = found.groupBy("doc_ci").agg(
        F.count(F.when(F.col("check") == "blocking_movements", 1)).alias("blocking_postings"),
        F.count(F.when(F.col("check") == "closed_production_orders", 1)).alias("closed_orders"),
    )
    waiting = (
        tables.integration_queue.where(rtrim("status") == config.QUEUE_WAITING)
        .groupBy(ci_key(json_text_field(latin1_text("payload"), "chave")).alias("doc_ci"))
        .agg(F.count(F.lit(1)).alias("waiting_messages"))
    )
    counts = ["blocking_postings", "closed_orders", "waiting_messages"]
    documents = write_once(
        errors.join(blocked, "doc_ci", "left")
        .join(waiting, "doc_ci", "left")
        .select(
            "doc_key",
            "bad_items",
            "bad_legs",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        )
        .withColumn("ready", (F.col("blocking_postings") == 0) & (F.col("closed_orders") == 0)),
        f"{root}/documents",
    )

    ready = documents.where("ready")
    requests = bad_items.join(ready.select("doc_key"), "doc_key", "left_semi").select(
        "branch",
        F.col("start").alias("start_date"),
        F.col("end").alias("end_date"),
        F.lit(config.ACTION_INTEGRATE).alias("action"),
        F.lit(config.ALL).alias("direction"),
        F.lit(config.ALL).alias("product"),
        "doc_key",
        F.col("item_no").cast("string").alias("item_no"),
        F.lit(command).alias("command"),
    )
    write_once(requests, f"{root}/outbox/requests")
    worklist = slaughter.resend_worklist(tables, ready.where("bad_legs > 0"), user)
    if event_time is None:
        event_time = dt.datetime.now().replace(microsecond=0)
    write_once(
        slaughter.resend_events(worklist, config.OPERATION_INTEGRATE, event_time),
        f"{root}/outbox/events",
    )
    held = documents.where("not ready").select("doc_key", ci_key("doc_key").alias("doc_ci"))
    write_once(held.join(found, "doc_ci").drop("doc_ci"), f"{root}/held")
    return documents


SOURCE_SNAPSHOT_COLUMNS = [
    "direction",
    "doc_key",
    "item_no",
    "subitem_no",
    "product",
    "qty",
    "aux_qty",
    "branch",
    "stock_date",
    "move_date",
    "doc_no",
    "move_type",
    "profile",
    "integrates",
]


def counted_headers(headers: DataFrame) -> DataFrame:
    """One row per document key with its number of headers and the columns of one of them."""
    return headers.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("headers"),
        F.first(rtrim("branch")).alias("branch"),
        F.first("stock_date").alias("stock_date"),
        F.first("move_date").alias("move_date"),
        F.first("doc_no").alias("doc_no"),
        F.first("move_type").alias("move_type"),
    )


def source_snapshot(
    tables: Tables, inbound: DataFrame, outbound: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Checked source items and the quarantined ones, as (snapshot, quarantine).

    An item row is kept when its document has exactly one header in the same direction and
    its item number is set. ``inbound`` and ``outbound`` are the ``counted_headers`` of each
    direction.
    """
    move_types = tables.lookup(
        "move_type", tables.move_type.select("move_type", "profile", "integrates")
    )
    kept, held = [], []
    for headers, item_name, label in (
        (inbound, "inbound_item", config.INBOUND),
        (outbound, "outbound_item", config.OUTBOUND),
    ):
        rows = (
            tables.table(item_name)
            .join(headers, "doc_key", "left")
            .withColumn("direction", F.lit(label))
        )
        reason = (
            F.when(F.col("headers").isNull(), F.lit("no header"))
            .when(F.col("headers") > 1, F.lit("several headers"))
            .when(F.col("item_no").isNull(), F.lit("no item number"))
        )
        rows = rows.withColumn("reason", reason)
        kept.append(rows.where(F.col("reason").isNull()))
        held.append(
            rows.where(F.col("reason").isNotNull()).select(
                "direction", "doc_key", "item_no", "subitem_no", "product", "qty", "aux_qty", "reason"
            )
        )
    snapshot = (
        kept[0]
        .unionByName(kept[1])
        .join(move_types, "move_type", "left")
        .select(*SOURCE_SNAPSHOT_COLUMNS)
    )
    return snapshot, held[0].unionByName(held[1])


def source_snapshot_load(tables: Tables, run_id: str, out_dir: str | None = None) -> DataFrame:
    """Write the checked item snapshot partitioned by stock date, and the quarantine beside it.

    The counted headers are written first: they are counted once for both outputs, and Spark
    can split the items of a crowded document, which it can't next to an aggregation.
    """
    root = job_dir(tables.spark, "source_snapshot", run_id, out_dir)
    headers = [
        write_once(counted_headers(tables.table(name)), f"{root}/{name}")
        for name in ("inbound_header", "outbound_header")
    ]
    snapshot, quarantine = source_snapshot(tables, *headers)
    write_once(quarantine, f"{root}/quarantine")
    return write_once(snapshot, f"{root}/snapshot", partition_by=["stock_date"])


LEDGER_SNAPSHOT_TEXT = ["branch", "doc_key", "link_key", "item_text", "issue_date", "target_product"]


def ledger_snapshot(tables: Tables) -> DataFrame:
    """The ledger normalised: trimmed text, parsed item number and date, liveness and scope."""
    scoped = ledger_scope(tables.ledger)
    scope = F.when(F.col("scope") == "both", F.lit("item")).otherwise(F.col("scope"))
    return scoped.select(
        "record_no",
        *[rtrim(c).alias(c) for c in ["branch", "doc_key", "link_key", "item_text"]],
        item_number("item_text").alias("item_no"),
        rtrim("issue_date").alias("issue_date"),
        ymd_date("issue_date").alias("issue_day"),
        rtrim("target_product").alias("target_product"),
        "qty",
        (F.col("deleted").isNotNull() & (rtrim("deleted") == "")).alias("live"),
        scope.alias("scope"),
    )


def ledger_snapshot_load(tables: Tables, run_id: str, out_dir: str | None = None) -> DataFrame:
    """Write the normalised ledger partitioned by branch, listing malformed rows beside it."""
    root = job_dir(tables.spark, "ledger_snapshot", run_id, out_dir)
    snapshot = ledger_snapshot(tables)
    malformed = snapshot.where(
        F.col("item_no").isNull() | (F.col("issue_day").isNull() & (F.col("issue_date") != ""))
    ).select(
        "record_no",
        "item_text",
        "issue_date",
        F.when(F.col("item_no").isNull(), F.lit("item text is not an integer"))
        .otherwise(F.lit("issue date is not a yyyyMMdd date"))
        .alias("reason"),
    )
    write_once(malformed, f"{root}/malformed")
    # A partition folder can't tell an empty branch from none, so the folders go by a copy.
    by_branch = snapshot.withColumn("branch_folder", F.col("branch"))
    written = write_once(by_branch, f"{root}/snapshot", partition_by=["branch_folder"])
    return written.drop("branch_folder")


def queue_snapshot_load(tables: Tables, run_id: str, out_dir: str | None = None) -> DataFrame:
    """Write the readable queue snapshot partitioned by import date."""
    root = job_dir(tables.spark, "queue_snapshot", run_id, out_dir)
    snapshot = queue.queue_snapshot(tables.integration_queue)
    return write_once(snapshot, f"{root}/snapshot", partition_by=["import_day"])

"""Reports over the reconciliations and the ledger for the whole history.

Each report is one or two aggregations over the reconciliation outputs or the raw ledger;
the aggregations combine map-side first, so crowded groups (one product, one branch, one
day) cost no more than the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import (
    ci_key,
    is_filled,
    item_number,
    json_text_field,
    latin1_text,
    round3,
    rtrim,
    text_eq,
    ymd_date,
)
from stockrecon.operators.crosswalk import branch_expr, live_xref
from stockrecon.operators.items import (
    item_error_worklist,
    item_scope,
    ledger_item_totals,
    movement_items,
)
from stockrecon.operators.slaughter import slaughter_scope
from stockrecon.sources.tables import Tables


def item_status_summary(reconciled_all: DataFrame) -> DataFrame:
    """Report rows and distinct document items per branch, direction and status.

    ``reconciled_all`` has its equal lines collapsed, with their number in ``copies``.
    """
    return reconciled_all.groupBy("branch", "direction", "status", "message").agg(
        F.sum("copies").alias("rows"),
        F.countDistinct("doc_key", "item_no").alias("items"),
    )


def slaughter_verdict_summary(report_all: DataFrame) -> DataFrame:
    """Report rows and distinct documents per branch label, production day and verdict."""
    return report_all.groupBy("branch_label", "production_date", "verdict").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("doc_key").alias("documents"),
    )


def unmapped_products(tables: Tables) -> DataFrame:
    """Products of in-scope production items (all branches, all dates) with no live target."""
    items = movement_items(tables, all_branches=True)
    keyed = items.withColumn("product_ci", ci_key("product"))
    mapped = live_xref(tables).select("product_ci").distinct()
    return (
        keyed.join(mapped, "product_ci", "left_anti")
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("item_rows"),
            F.countDistinct("doc_key").alias("documents"),
            F.min("stock_date").alias("first_date"),
            F.max("stock_date").alias("last_date"),
        )
    )


def crosswalk_conflicts(tables: Tables) -> DataFrame:
    """Legacy codes with two or more live target products."""
    live = tables.product_xref.where(
        (F.col("deleted").isNotNull()) & (rtrim("deleted") == "") & F.col("legacy_product").isNotNull()
    )
    return (
        live.groupBy(ci_key("legacy_product").alias("legacy_code"))
        .agg(
            F.count(F.lit(1)).alias("live_rows"),
            F.array_sort(F.collect_set(rtrim("target_product"))).alias("targets"),
        )
        .where(F.col("live_rows") >= 2)
    )


def duplicate_ledger_groups(tables: Tables) -> DataFrame:
    """Document items that the ledger posted under more than one posting group."""
    totals = ledger_item_totals(tables).where(F.col("item_no").isNotNull())
    return (
        totals.groupBy(ci_key("doc_key").alias("doc_key"), "item_no")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.countDistinct("order_no").alias("orders"),
            F.sum("qty").cast("decimal(38,3)").alias("qty"),
        )
        .where(F.col("groups") >= 2)
    )


def orphan_ledger_postings(tables: Tables) -> DataFrame:
    """Live item-scope postings naming a document item that no source document has.

    Blank document keys never reach the anti join, so the postings unrelated to documents
    do not crowd one task. Repeated items are reduced by their stored key and then dealt anew
    by the normalised one, which leaves Spark free to split the postings of a crowded item.
    """
    ledger = tables.ledger
    postings = ledger.where(item_scope(ledger) & is_filled("doc_key")).select(
        "record_no",
        "branch",
        "doc_key",
        "item_text",
        "target_product",
        "posting_type",
        "qty",
        ci_key("doc_key").alias("doc_ci"),
        item_number("item_text").alias("item_key"),
    )
    known = (
        tables.inbound_item.select("doc_key", "item_no")
        .unionByName(tables.outbound_item.select("doc_key", "item_no"))
        .where(F.col("item_no").isNotNull())
        .distinct()
        .select(ci_key("doc_key").alias("doc_ci"), F.col("item_no").alias("item_key"))
    )
    return postings.join(known, ["doc_ci", "item_key"], "left_anti").drop("doc_ci", "item_key")


def ledger_scope(ledger: DataFrame) -> DataFrame:
    """Each ledger row with the reconciliation that counts it: item, slaughter, both or none."""
    in_item = F.coalesce(item_scope(ledger), F.lit(False))
    in_slaughter = F.coalesce(slaughter_scope(ledger), F.lit(False))
    scope = (
        F.when(in_item & in_slaughter, F.lit("both"))
        .when(in_item, F.lit("item"))
        .when(in_slaughter, F.lit("slaughter"))
        .otherwise(F.lit("none"))
    )
    return ledger.withColumn("scope", scope)


def ledger_scope_split(tables: Tables) -> DataFrame:
    """Live ledger postings per branch and reconciliation scope, with their quantity."""
    return (
        ledger_scope(tables.ledger)
        .groupBy(rtrim("branch").alias("branch"), "scope")
        .agg(F.count(F.lit(1)).alias("postings"), F.sum("qty").alias("qty"))
    )


def ledger_posting_delay(tables: Tables) -> DataFrame:
    """Days from stock date to ledger issue date of production items, per branch.

    Ledger groups are first reduced to their matching key and date, so the join carries a
    group count instead of repeated groups; postings with a blank document key shrink to one
    row per item number and day that way.
    """
    items = movement_items(tables, all_branches=True, with_branch=True).select(
        "branch", ci_key("doc_key").alias("doc_ci"), "item_no", "stock_date"
    )
    groups = (
        ledger_item_totals(tables)
        .select(
            ci_key("doc_key").alias("doc_ci"),
            "item_no",
            ymd_date("issue_date").alias("issue_day"),
        )
        .where(F.col("issue_day").isNotNull())
    )
    groups = (
        groups.groupBy("doc_ci", "item_no", "issue_day")
        .agg(F.count(F.lit(1)).alias("group_count"))
    )
    return (
        items.join(groups, ["doc_ci", "item_no"])
        .groupBy("branch", F.datediff("issue_day", "stock_date").alias("lag_days"))
        .agg(F.sum("group_count").alias("pairs"))
    )


def integration_health_daily(
    reconciled_all: DataFrame, report_all: DataFrame, queue: DataFrame
) -> DataFrame:
    """One line per target branch and day with item errors, slaughter divergences and the
    waiting and failed queue messages. Equal items come once, with their number in ``copies``."""
    item_errors = (
        reconciled_all.where(F.col("status") != config.STATUS_OK)
        .groupBy("branch", F.col("stock_date").alias("day"))
        .agg(F.sum("copies").alias("item_errors"))
    )
    label_to_code = F.substring(F.col("branch_label"), 1, 4)
    slaughter = (
        report_all.where(F.col("verdict").isin(list(config.DIVERGENT_VERDICTS)))
        .groupBy(label_to_code.alias("branch"), F.col("production_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("slaughter_divergent"))
    )
    status = rtrim("status")
    targets = [pair[1] for pair in config.BRANCH_PAIRS]
    waiting = (
        queue.where(status.isin(config.QUEUE_WAITING, config.QUEUE_ERROR))
        .select(
            rtrim("branch").alias("branch"),
            ymd_date("import_date").alias("day"),
            status.alias("status"),
        )
        .where(F.col("day").isNotNull() & F.col("branch").isin(targets))
        .groupBy("branch", "day")
        .agg(
            F.count(F.when(F.col("status") == config.QUEUE_WAITING, F.lit(1))).alias("queue_waiting"),
            F.count(F.when(F.col("status") == config.QUEUE_ERROR, F.lit(1))).alias("queue_errors"),
        )
    )
    joined = item_errors.join(slaughter, ["branch", "day"], "full").join(
        waiting, ["branch", "day"], "full"
    )
    counts = ["item_errors", "slaughter_divergent", "queue_waiting", "queue_errors"]
    return joined.select(
        "branch", "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    ).where(F.col("branch").isin(targets))


def divergent_documents_approx_count(
    reconciled_all: DataFrame, report_all: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct documents with any reconciliation error per branch and month.

    HyperLogLog++ sketches keep the aggregation state small however many documents a month
    has; ``rsd`` 0.01 keeps estimates well within 5% of the exact count.
    """
    items = reconciled_all.where(F.col("status") != config.STATUS_OK).select(
        "branch", F.trunc("stock_date", "month").alias("month"), "doc_key"
    )
    slaughter = report_all.where(F.col("verdict").isin(list(config.DIVERGENT_VERDICTS))).select(
        F.substring("branch_label", 1, 4).alias("branch"),
        F.trunc("production_date", "month").alias("month"),
        "doc_key",
    )
    return (
        items.unionByName(slaughter)
        .groupBy("branch", "month")
        .agg(F.approx_count_distinct("doc_key", rsd).cast("double").alias("documents"))
    )


def documents_without_queue_message(tables: Tables) -> DataFrame:
    """Source documents of the four branches whose movement type integrates, that no
    integration queue message names.

    A message names a document through the first ``"chave"`` field of its payload. These
    documents never reached the target ERP's queue at all, so no reconciliation of postings
    can explain them. The named keys are reduced to distinct values (map-side first) before
    the anti join, so a document named by very many messages costs one row.
    """
    codes = [pair[0] for pair in config.BRANCH_PAIRS]
    named = (
        tables.integration_queue.select(
            json_text_field(latin1_text("payload"), "chave").alias("doc_key")
        )
        .where(F.col("doc_key").isNotNull())
        .distinct()
    )
    move_types = tables.lookup(
        "move_type",
        tables.move_type.where(text_eq("integrates", config.FLAG_YES)).select("move_type", "profile"),
    )
    sides = []
    for name, label in (("inbound_header", config.INBOUND), ("outbound_header", config.OUTBOUND)):
        headers = tables.table(name).where(rtrim("branch").isin(codes)).select(
            F.lit(label).alias("direction"),
            "doc_key",
            branch_expr(rtrim("branch"), "target").alias("branch"),
            "stock_date",
            "move_type",
        )
        sides.append(headers.join(move_types, "move_type"))
    documents = sides[0].unionByName(sides[1])
    return documents.join(named, "doc_key", "left_anti").select(
        "direction", "doc_key", "branch", "stock_date", "move_type", "profile"
    )


def done_without_posting(
    reconciled_all: DataFrame, report_all: DataFrame, queue: DataFrame
) -> DataFrame:
    """Documents that the queue reports as done while the ledger lacks some of their postings.

    These are the failures that nobody sees in the queue: a message ended well, yet an item or
    a slaughter leg was never posted. Missing items and legs are made distinct first and then
    counted per document.
    """
    item = F.struct("direction", "item_no")
    leg = F.struct("link_key", "leg_label")
    items = reconciled_all.where(F.col("status") == config.STATUS_NOT_INTEGRATED).select(
        "doc_key", item.alias("item")
    ).distinct()
    legs = report_all.where(F.col("verdict") == config.VERDICT_PENDING).select(
        "doc_key", leg.alias("leg")
    ).distinct()
    missing = (
        items.unionByName(legs, allowMissingColumns=True)
        .groupBy("doc_key")
        .agg(F.count("item").alias("missing_items"), F.count("leg").alias("missing_legs"))
    )
    done = (
        queue.where(rtrim("status") == config.QUEUE_DONE)
        .select(
            ci_key(json_text_field(latin1_text("payload"), "chave")).alias("doc_ci"), "import_date"
        )
        .where(F.col("doc_ci").isNotNull())
        .groupBy("doc_ci")
        .agg(
            F.count(F.lit(1)).alias("done_messages"), F.max("import_date").alias("last_done_date")
        )
    )
    return missing.join(done, ci_key("doc_key") == F.col("doc_ci")).drop("doc_ci")


def maintenance_followup(reconciled_all: DataFrame, responses: DataFrame) -> DataFrame:
    """Each production item still in error with what earlier maintenance calls answered.

    Items without an answer were never tried; items with several are not cured by replaying.
    """
    answers = (
        responses.where(F.col("item_no").isNotNull())
        .groupBy(ci_key("doc_key").alias("doc_ci"), F.col("item_no").alias("answered_item"))
        .agg(
            F.count(F.when(F.col("command") == config.COMMAND_PREVIEW, 1)).alias("previews"),
            F.count(F.when(F.col("command") == config.COMMAND_EXECUTE, 1)).alias("executions"),
            F.max_by(F.struct("command", "action", "message"), "record_no").alias("last"),
        )
    )
    pairs = item_error_worklist(reconciled_all)
    same_item = (ci_key(pairs["doc_key"]) == F.col("doc_ci")) & (
        pairs["item_no"] == F.col("answered_item")
    )
    return pairs.join(answers, same_item, "left").select(
        "doc_key",
        "item_no",
        F.coalesce("previews", F.lit(0)).alias("previews"),
        F.coalesce("executions", F.lit(0)).alias("executions"),
        F.col("last.command").alias("last_command"),
        F.col("last.action").alias("last_action"),
        F.col("last.message").alias("last_message"),
    )


def monthly_volume_balance(tables: Tables) -> DataFrame:
    """Source and ledger production volume per target branch, month and target product.

    A product with several live targets counts under the smallest, so no item counts twice.
    Both sides are summed on their own before they are put together, null keys included.
    """
    targets = live_xref(tables).groupBy("product_ci").agg(
        F.min("target_product").alias("target_product")
    )
    source = (
        movement_items(tables, all_branches=True, with_branch=True)
        .groupBy("branch", F.trunc("stock_date", "month").alias("month"), ci_key("product").alias("product_ci"))
        .agg(F.sum("qty").alias("source_qty"))
        .join(targets, "product_ci", "left")
        .drop("product_ci")
    )
    ledger = tables.ledger
    posted = (
        ledger.where(item_scope(ledger) & is_filled("doc_key"))
        .groupBy(
            rtrim("branch").alias("branch"),
            F.trunc(ymd_date("issue_date"), "month").alias("month"),
            rtrim("target_product").alias("target_product"),
        )
        .agg(F.sum(round3("qty")).alias("ledger_qty"))
    )
    keys = ["branch", "month", "target_product"]
    totals = (
        source.unionByName(posted, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,3)").alias(c)
                for c in ("source_qty", "ledger_qty")
            ]
        )
    )
    difference = (F.col("source_qty") - F.col("ledger_qty")).cast("decimal(38,3)")
    return totals.select(*keys, "source_qty", "ledger_qty", difference.alias("difference"))

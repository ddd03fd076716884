"""Slaughter reconciliation: animals in and product out, against the target ledger.

A slaughter document (inbound movement type ``T817``) has one line per animal lot: sub-item
0 carries the lot in head (consumed, leg ``RE0``) and sub-items 1..n its output in kg
(leg ``PR0``). Each leg total is compared with the ledger postings that carry the same link
key (``doc_key-item_no``), branch and leg family, and gets a verdict:

* ``PENDENTE INTEGRACAO`` nothing posted;
* ``QUANT. COM DIVERGECIA`` totals differ at four decimals;
* ``OP M.P <> OP P.A`` the production order does not carry exactly two matched rows;
* ``OK`` totals equal and non-zero; otherwise no verdict (zero on both sides).

Divergent documents are then turned into integration events to resend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import (
    ci_key,
    concat_text,
    is_blank,
    round4,
    rtrim,
    text_eq,
    ymd_date_or_blank,
)
from stockrecon.operators.crosswalk import branch_expr, live_xref
from stockrecon.operators.items import DateLike, _as_date, _branch_codes
from stockrecon.sources.tables import Tables

REPORT_COLUMNS = [
    "branch_label",
    "production_date",
    "issue_date",
    "leg_label",
    "legacy_product",
    "target_product",
    "description",
    "unit",
    "source_qty",
    "ledger_qty",
    "verdict",
    "doc_no",
    "link_key",
    "order_no",
    "doc_key",
]

WORKLIST_COLUMNS = ["doc_key", "user", "profile", "event_type", "text"]
EVENT_COLUMNS = WORKLIST_COLUMNS + ["first_arg", "event_time", "operation"]


def _mapped(c: Column, mapping: dict[str, str], default: Column) -> Column:
    out = default
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)).otherwise(out)
    return out


def slaughter_source_totals(
    tables: Tables,
    branch: str | None = None,
    start: DateLike = None,
    end: DateLike = None,
    *,
    all_branches: bool = False,
) -> DataFrame:
    """Slaughter document items totalled per leg, for one branch and movement-date period.

    Groups are branch, movement date, document, item, sub-item, document number, product,
    animal sex and product description; the product lookups can repeat a line when a code
    appears twice. The lot line of a male or female animal becomes the slaughter cattle
    product of that sex.
    """
    codes = _branch_codes(branch, all_branches)
    start, end = _as_date(start), _as_date(end)
    header = tables.inbound_header.where(F.col("move_type") == config.SLAUGHTER_MOVE_TYPE)
    if len(codes) == 1:
        header = header.where(F.col("branch").startswith(codes[0]))
    header = header.where(rtrim("branch").isin(codes))
    if start is not None:
        header = header.where(F.col("move_date") >= F.lit(start))
    if end is not None:
        header = header.where(F.col("move_date") <= F.lit(end))
    if start is None and end is None:
        header = header.where(F.col("move_date").isNotNull())
    header = header.select(
        "doc_key", "move_date", "doc_no", rtrim("branch").alias("source_branch")
    )
    # Lines are summed map-side before the join, so repeated lines of one document cost one row.
    # Where the documents are few enough to broadcast, other documents' lines go before that.
    items = tables.inbound_item.select("doc_key", "item_no", "subitem_no", "product", "qty")
    wanted = header.select("doc_key")
    if (start is not None or end is not None) and tables.fits_broadcast(wanted):
        items = items.join(F.broadcast(wanted), "doc_key", "left_semi")
    items = items.groupBy("doc_key", "item_no", "subitem_no", "product").agg(
        F.sum("qty").alias("qty")
    )
    sex = tables.lookup(
        "product_ref", tables.product_ref.select("product", "sex").where(F.col("product").isNotNull())
    )
    names = tables.lookup(
        "product",
        tables.product.select("product", "description").where(F.col("product").isNotNull()),
    )
    keys = ["source_branch", "move_date", "doc_key", "item_no", "subitem_no", "doc_no", "product", "sex", "description"]
    totals = (
        header.join(items, "doc_key")
        .join(sex, "product", "left")
        .join(names, "product", "left")
        .groupBy(*keys)
        .agg(F.sum("qty").alias("qty"))
    )
    leg = F.when(F.col("subitem_no") == 0, F.lit(config.LEG_CONSUMPTION)).otherwise(
        F.lit(config.LEG_OUTPUT)
    )
    on_lot = F.col("subitem_no") == 0
    sex_key = ci_key("sex")
    legacy = F.col("product")
    description = F.col("description")
    for code, (product, text) in config.CATTLE_BY_SEX.items():
        legacy = F.when(on_lot & (sex_key == code), F.lit(product)).otherwise(legacy)
        description = F.when(on_lot & (sex_key == code), F.lit(text)).otherwise(description)
    return totals.select(
        branch_expr(F.col("source_branch"), "target").alias("branch"),
        F.col("move_date").alias("production_date"),
        "doc_key",
        "item_no",
        "subitem_no",
        "doc_no",
        concat_text("doc_key", F.lit("-"), "item_no").alias("link_key"),
        leg.alias("leg"),
        legacy.alias("legacy_product"),
        description.alias("description"),
        F.col("qty").cast("decimal(38,3)").alias("qty"),
    )


def slaughter_scope(ledger: DataFrame) -> Column:
    """Ledger rows that slaughter reconciliation counts."""
    return (
        is_blank("deleted")
        & F.col("link_key").contains("-")
        & (rtrim("reversed") != F.lit(config.FLAG_YES))
    )


def slaughter_ledger_totals(tables: Tables) -> DataFrame:
    """Totals of live slaughter-scope postings per branch, link key, date, unit, product,
    leg and order, each with trailing blanks removed."""
    keys = ["branch", "link_key", "issue_date", "unit", "target_product", "leg", "order_no"]
    ledger = tables.ledger
    return (
        ledger.where(slaughter_scope(ledger))
        .select(*[rtrim(k).alias(k) for k in keys], "qty")
        .groupBy(*keys)
        .agg(F.sum("qty").alias("qty"))
    )


def reconcile_slaughter(
    tables: Tables,
    branch: str | None = None,
    start: DateLike = None,
    end: DateLike = None,
    *,
    all_branches: bool = False,
    cap: int | None = None,
) -> DataFrame:
    """The slaughter report: each leg of one branch and period with its ledger match and verdict.

    The order count behind ``OP M.P <> OP P.A`` is taken per branch over the whole report,
    as each single-branch run does, with one window over the joined rows. Ledger orders are
    never null, so only unmatched rows lack an order; their count is never used, and they
    are partitioned by link key rather than piled into one null-order task.
    ``cap`` keeps the first rows in report order, as the capped report does; by default the
    report is whole and unordered.
    """
    source = slaughter_source_totals(tables, branch, start, end, all_branches=all_branches)
    source = source.withColumn("product_ci", ci_key("legacy_product")).join(
        live_xref(tables), "product_ci", "left"
    ).drop("product_ci")
    ledger = slaughter_ledger_totals(tables).select(
        ci_key("link_key").alias("link_ci"),
        ci_key("branch").alias("branch_ci"),
        ci_key(F.substring("leg", 1, 2)).alias("leg_ci"),
        F.col("issue_date").alias("ledger_issue_date"),
        F.col("unit").alias("ledger_unit"),
        F.col("order_no"),
        F.col("qty").alias("ledger_qty"),
        F.lit(True).alias("has_group"),
    )
    keyed = source.select(
        "*",
        ci_key("link_key").alias("link_ci"),
        ci_key("branch").alias("branch_ci"),
        ci_key(F.substring("leg", 1, 2)).alias("leg_ci"),
    )
    joined = keyed.join(ledger, ["link_ci", "branch_ci", "leg_ci"], "left").drop(
        "link_ci", "branch_ci", "leg_ci"
    )

    # Rows per (branch, order) over the whole report. Unmatched rows carry no order and never
    # use the count, so they are spread by their link key instead of crowding one task.
    spread = F.when(F.col("has_group").isNull(), F.col("link_key"))
    rows = joined.withColumn(
        "order_rows",
        F.count(F.lit(1)).over(Window.partitionBy("branch", "order_no", spread)),
    )

    source_total = round4("qty")
    ledger_total = round4(F.coalesce(F.col("ledger_qty"), F.lit(0.0)))
    verdict = (
        F.when(F.col("has_group").isNull(), F.lit(config.VERDICT_PENDING))
        .when(ledger_total != source_total, F.lit(config.VERDICT_QTY))
        .when(F.col("order_rows") != 2, F.lit(config.VERDICT_UNPAIRED))
        .when((ledger_total == source_total) & (F.col("qty") != 0), F.lit(config.VERDICT_OK))
    )
    unit = F.col("ledger_unit")
    blank_unit = F.coalesce(unit, F.lit("")) == F.lit("")
    unit = (
        F.when((F.col("leg") == config.LEG_OUTPUT) & blank_unit, F.lit(config.DEFAULT_UNITS["PR0"]))
        .when((F.col("leg") == config.LEG_CONSUMPTION) & blank_unit, F.lit(config.DEFAULT_UNITS["RE0"]))
        .otherwise(unit)
    )
    report = rows.select(
        branch_expr(F.col("branch"), "label").alias("branch_label"),
        "production_date",
        ymd_date_or_blank("ledger_issue_date").alias("issue_date"),
        _mapped(F.col("leg"), config.LEG_LABELS, F.col("leg")).alias("leg_label"),
        "legacy_product",
        F.coalesce(F.col("target_product"), F.lit("")).alias("target_product"),
        "description",
        unit.alias("unit"),
        F.col("qty").alias("source_qty"),
        F.coalesce(F.col("ledger_qty"), F.lit(0.0)).alias("ledger_qty"),
        verdict.alias("verdict"),
        "doc_no",
        "link_key",
        "order_no",
        "doc_key",
        F.col("branch").alias("_branch"),
        F.col("leg").alias("_leg"),
    )
    if cap is not None:
        report = report.orderBy(
            F.col("_branch").asc_nulls_first(),
            F.col("production_date").asc_nulls_first(),
            F.col("link_key").asc_nulls_first(),
            F.col("_leg").desc_nulls_last(),
            F.col("verdict").asc_nulls_first(),
            F.col("legacy_product").asc_nulls_first(),
            F.col("description").asc_nulls_first(),
        ).limit(cap)
    return report.select(*REPORT_COLUMNS)


def divergent_documents(report: DataFrame, only_divergent: bool = True) -> DataFrame:
    """Distinct documents of the report with a divergent leg, or all of them."""
    if only_divergent:
        report = report.where(F.col("verdict").isin(list(config.DIVERGENT_VERDICTS)))
    return report.select("doc_key").distinct()


def unpaired_production_orders(report: DataFrame) -> DataFrame:
    """Orders of the report whose matched rows do not come as exactly one pair."""
    return (
        report.where(F.col("order_no").isNotNull())
        .groupBy("order_no")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("leg_label").alias("legs"),
            F.countDistinct("doc_key").alias("documents"),
        )
        .where(F.col("rows") != 2)
    )


def resend_worklist(tables: Tables, documents: DataFrame, user: str) -> DataFrame:
    """Integration-enabled slaughter headers among ``documents``, with their event type and text."""
    profiles = [p for p, _, _ in config.EVENT_BY_PROFILE]
    move_types = tables.lookup(
        "move_type",
        tables.move_type.where(
            text_eq("integrates", config.FLAG_YES) & rtrim("profile").isin(profiles)
        ).select("move_type", "profile"),
    )
    headers = tables.inbound_header.where(
        F.col("move_type") == config.SLAUGHTER_MOVE_TYPE
    ).select("doc_key", "move_type")
    rows = headers.join(documents.select("doc_key"), "doc_key", "left_semi").join(
        move_types, "move_type"
    )
    profile = rtrim("profile")
    event_type = None
    text = None
    for code, etype, etext in config.EVENT_BY_PROFILE:
        cond = profile == code
        event_type = F.when(cond, F.lit(etype)) if event_type is None else event_type.when(cond, F.lit(etype))
        text = F.when(cond, F.lit(etext)) if text is None else text.when(cond, F.lit(etext))
    return rows.select(
        "doc_key",
        F.lit(user).alias("user"),
        "profile",
        event_type.alias("event_type"),
        text.alias("text"),
    )


def resend_events(worklist: DataFrame, operation: str, event_time) -> DataFrame:
    """One integration event per worklist row; operation 15 integrates, 16 reverses.

    ``event_time`` is one timestamp for the whole run, so a retried task writes the same rows.
    """
    return worklist.select(
        *WORKLIST_COLUMNS,
        F.lit(1).cast("int").alias("first_arg"),
        F.lit(event_time).cast("timestamp_ntz").alias("event_time"),
        F.lit(str(operation)).alias("operation"),
    )


def resend_audit_log(worklist: DataFrame, dry_run: bool = False) -> DataFrame:
    """One audit line per worklist row, naming what was (or would be) sent."""
    prefix = config.AUDIT_PREFIX_DRY_RUN if dry_run else config.AUDIT_PREFIX_SENT
    parts = []
    for i, c in enumerate(["doc_key", "user", "profile", "event_type", "text"]):
        if i:
            parts.append(F.lit("-"))
        parts.append(c)
    return worklist.select("doc_key", concat_text(F.lit(prefix), *parts).alias("line"))

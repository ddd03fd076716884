"""Production item reconciliation: source documents against target ledger postings.

Each in-scope production item of the source ERP is matched with the ledger posting groups
of its document and item number, then classified with the first rule that holds:

1 no live target product for the item's product, 2 wrong product posted, 3 quantity
mismatch, 4 not integrated, 5 second quantity mismatch, 6 date mismatch, 7 duplicate
event (several joined rows share document, product and item), 8 ok.

Plan shape: headers and items join on the document key, the fixed lookups are broadcast
once proven small, and the ledger is aggregated (map-side partial aggregation first) before
it meets the items on (document key, item number). When the documents of the chosen period
are few enough to broadcast their keys, items and postings of other documents are left out
before anything is shuffled, so a daily run costs two scans rather than two full shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import (
    ci_key,
    is_blank,
    item_number,
    round3,
    rtrim,
    ymd_date_or_blank,
)
from stockrecon.operators.crosswalk import add_target_product, branch_expr
from stockrecon.sources.tables import Tables

DateLike = dt.date | str | None

MOVEMENT_COLUMNS = [
    "direction",
    "doc_key",
    "item_no",
    "product",
    "qty",
    "aux_qty",
    "stock_date",
    "move_type",
    "profile",
]

RECONCILE_COLUMNS = [
    "direction",
    "doc_key",
    "item_no",
    "product",
    "target_product",
    "ledger_product",
    "status",
    "message",
]


def _branch_codes(branch: str | None, all_branches: bool) -> list[str]:
    if all_branches:
        return [pair[0] for pair in config.BRANCH_PAIRS]
    pair = config.resolve_branch(branch)
    return [pair[0]] if pair else []


def _as_date(value: DateLike) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y%m%d" if len(text) == 8 else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def _unset(value: object) -> bool:
    return value is None or str(value) == config.ALL


def _headers(
    tables: Tables,
    header_name: str,
    codes: list[str],
    start: dt.date | None,
    end: dt.date | None,
) -> DataFrame:
    """Production documents of the branches and period, with their movement profile."""
    branch_test = rtrim("branch").isin(codes)
    if len(codes) == 1:
        # The prefix test reaches the Parquet scan; the exact test follows it.
        branch_test = F.col("branch").startswith(codes[0]) & branch_test
    date_test = F.lit(True)
    if start is not None:
        date_test = date_test & (F.col("stock_date") >= F.lit(start))
    if end is not None:
        date_test = date_test & (F.col("stock_date") <= F.lit(end))
    if start is None and end is None:
        date_test = F.col("stock_date").isNotNull()
    header = tables.table(header_name).where(branch_test & date_test).select(
        "doc_key", "move_type", "stock_date", rtrim("branch").alias("source_branch")
    )
    move_types = tables.lookup(
        "move_type",
        tables.move_type.where(F.col("profile").isin(list(config.PRODUCTION_PROFILES))).select(
            "move_type", "profile"
        ),
    )
    return header.join(move_types, "move_type")


def few_documents(
    tables: Tables, branch: str | None, start: DateLike, end: DateLike
) -> DataFrame | None:
    """Keys of one branch and period's production documents, marked for broadcast, or None if
    they are too many for that. A run without any period takes nearly all documents, so it
    is not measured."""
    start, end = _as_date(start), _as_date(end)
    if start is None and end is None:
        return None
    codes = _branch_codes(branch, all_branches=False)
    keys = reduce(
        DataFrame.union,
        [
            _headers(tables, name, codes, start, end).select("doc_key")
            for name in ("outbound_header", "inbound_header")
        ],
    )
    return F.broadcast(keys) if tables.fits_broadcast(keys) else None


def _direction_items(
    tables: Tables,
    header_name: str,
    item_name: str,
    label: str,
    codes: list[str],
    start: dt.date | None,
    end: dt.date | None,
    include_aux_only: bool,
    product: str | None,
    doc_key: str | None,
    item_no: str | None,
    collapse: bool = False,
    documents: DataFrame | None = None,
) -> DataFrame:
    header = _headers(tables, header_name, codes, start, end)
    item_test = (F.col("subitem_no") == 0) & (F.col("qty") != 0)
    if include_aux_only:
        item_test = (F.col("subitem_no") == 0) & ((F.col("qty") != 0) | (F.col("aux_qty") != 0))
    if not _unset(product):
        item_test = item_test & (F.col("product") == F.lit(product))
    if not _unset(doc_key):
        item_test = item_test & (F.col("doc_key") == F.lit(doc_key))
    if not _unset(item_no):
        item_test = item_test & (F.col("item_no").cast("string") == F.lit(str(item_no)))
    item_columns = ["doc_key", "item_no", "product", "qty", "aux_qty"]
    items = tables.table(item_name).where(item_test).select(*item_columns)
    if documents is not None:
        items = items.join(documents, "doc_key", "left_semi")
    if collapse:
        # Identical item rows become one row with a count, map-side before any shuffle, so a
        # document line repeated a great many times costs no more than any other line.
        items = items.groupBy(*item_columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        header.join(items, "doc_key")
        .withColumn("direction", F.lit(label))
        .withColumn("branch", branch_expr(F.col("source_branch"), "target"))
        .drop("source_branch")
    )


def movement_items(
    tables: Tables,
    branch: str | None = None,
    start: DateLike = None,
    end: DateLike = None,
    *,
    all_branches: bool = False,
    direction: str = config.ALL,
    strict_direction: bool = False,
    include_aux_only: bool = False,
    product: str | None = None,
    doc_key: str | None = None,
    item_no: str | None = None,
    with_branch: bool = False,
    collapse: bool = False,
    documents: DataFrame | None = None,
) -> DataFrame:
    """In-scope production items of one branch and period, inbound and outbound.

    Headers join their items and the movement types of the production profiles. Rows keep
    a header branch (trailing blanks removed) equal to the branch's source code, a stock date
    within ``[start, end]``, sub-item 0 and a non-zero quantity (or, with
    ``include_aux_only``, a non-zero second quantity). Repeated input rows stay repeated.

    ``direction`` ``'ENTRADA'`` or ``'SAIDA'`` keeps one side when ``strict_direction`` is
    set; without it, the maintenance filter's own rule applies: ``'SAIDA'`` selects nothing and
    every other value keeps both sides. ``product``, ``doc_key`` and ``item_no`` narrow the
    source rows before anything is joined. With ``collapse`` identical rows come once, with
    their number in ``copies``. ``documents`` (see ``few_documents``) spares the items of
    other documents a shuffle.
    """
    codes = _branch_codes(branch, all_branches)
    start, end = _as_date(start), _as_date(end)
    columns = (
        MOVEMENT_COLUMNS + (["branch"] if with_branch else []) + (["copies"] if collapse else [])
    )
    sides = []
    for header_name, item_name, label in (
        ("outbound_header", "outbound_item", config.OUTBOUND),
        ("inbound_header", "inbound_item", config.INBOUND),
    ):
        if strict_direction:
            selected = direction in (config.ALL, label)
        else:
            selected = direction in (config.ALL, config.INBOUND)
        side = _direction_items(
            tables,
            header_name,
            item_name,
            label,
            codes,
            start,
            end,
            include_aux_only,
            product,
            doc_key,
            item_no,
            collapse,
            documents,
        ).select(*columns)
        # An unselected side is still planned, so the result keeps its schema; Spark prunes
        # the always-false filter before reading anything.
        sides.append(side if selected else side.where(F.lit(False)))
    return reduce(DataFrame.unionByName, sides)


def item_scope(ledger: DataFrame) -> Column:
    """Ledger rows that item reconciliation counts."""
    return (
        ~rtrim("posting_type").isin(list(config.EXCLUDED_ITEM_POSTING_TYPES))
        & ~F.coalesce(F.col("link_key"), F.lit("")).contains("-")
        & is_blank("reversed")
        & is_blank("deleted")
    )


def ledger_item_totals(tables: Tables, documents: DataFrame | None = None) -> DataFrame:
    """Totals of live item-scope postings per posting group, of ``documents`` only if given.

    Groups are branch, target product, posting type, order, link key, document key, issue
    date and item text, each with trailing blanks removed. Each row's quantities are rounded
    to three decimals before summing. ``item_no`` is the group's item text read as an integer.
    """
    ledger = tables.ledger
    ledger = ledger.where(item_scope(ledger))
    if documents is not None:
        # The document key is a grouping key, so leaving whole documents out changes no total.
        wanted = documents.select(ci_key("doc_key").alias("wanted_ci"))
        ledger = ledger.join(
            F.broadcast(wanted), ci_key("doc_key") == F.col("wanted_ci"), "left_semi"
        )
    keys = [
        "branch",
        "target_product",
        "posting_type",
        "order_no",
        "link_key",
        "doc_key",
        "issue_date",
        "item_text",
    ]
    totals = (
        ledger.select(*[rtrim(k).alias(k) for k in keys], round3("qty").alias("qty"), round3("aux_qty").alias("aux_qty"))
        .groupBy(*keys)
        .agg(F.sum("qty").alias("qty"), F.sum("aux_qty").alias("aux_qty"))
    )
    label = F.col("posting_type")
    for code, text in config.POSTING_TYPE_LABELS.items():
        label = F.when(F.col("posting_type") == code, F.lit(text)).otherwise(label)
    return totals.select(
        *keys,
        label.alias("label"),
        item_number("item_text").alias("item_no"),
        F.col("qty").cast("decimal(38,3)").alias("qty"),
        F.col("aux_qty").cast("decimal(38,3)").alias("aux_qty"),
    )


def _status(rules: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, code in rules:
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.otherwise(F.lit(config.STATUS_OK))


def _message(status: Column) -> Column:
    out = None
    for code, text in config.ITEM_STATUS.items():
        out = F.when(status == code, F.lit(text)) if out is None else out.when(status == code, F.lit(text))
    return out


def _matchable_groups(groups: DataFrame, tables: Tables) -> DataFrame:
    """``groups`` without those under a blank document key that no source item can match.

    Postings unrelated to any document share the blank key. '!' is above every blank key, and
    with this bound the scan for items with a blank key skips nearly all row groups.
    """
    is_blank_key = F.col("doc_ci") == F.lit("")
    blank_items = [
        tables.table(name).where((F.col("doc_key") < F.lit("!")) & (ci_key("doc_key") == F.lit("")))
        for name in ("inbound_item", "outbound_item")
    ]
    wanted = blank_items[0].select("item_no").union(blank_items[1].select("item_no")).distinct()
    return groups.where(~is_blank_key).unionByName(
        groups.where(is_blank_key).join(wanted, "item_no", "left_semi").select(*groups.columns)
    )


def classify_items(
    items: DataFrame, tables: Tables, documents: DataFrame | None = None
) -> DataFrame:
    """Join movement items to products, live target products and ledger groups; classify.

    ``items`` has the ``movement_items`` columns (plus any pass-through columns). With a
    ``copies`` column each row stands for that many equal ones, and so does its result row.
    """
    products = tables.lookup(
        "product", tables.product.select("product").where(F.col("product").isNotNull())
    )
    joined = items.join(products, "product", "left")
    joined = add_target_product(joined, tables, "product")

    groups = ledger_item_totals(tables, documents).select(
        ci_key("doc_key").alias("doc_ci"),
        "item_no",
        F.col("target_product").alias("ledger_product"),
        F.col("qty").alias("ledger_qty"),
        F.col("aux_qty").alias("ledger_aux_qty"),
        F.col("issue_date").alias("ledger_issue_date"),
        F.lit(True).alias("has_group"),
    )
    joined = joined.withColumn("doc_ci", ci_key("doc_key"))
    if documents is None:
        groups = _matchable_groups(groups, tables)
    joined = joined.join(groups, ["doc_ci", "item_no"], "left")

    # doc_ci depends on doc_key alone, so it leaves the groups unchanged; naming it lets the
    # window reuse the join's partitioning on (doc_ci, item_no) instead of shuffling again.
    rows = F.col("copies") if "copies" in items.columns else F.lit(1)
    dup = F.sum(rows).over(
        Window.partitionBy("direction", "doc_key", "product", "item_no", "doc_ci")
    )
    status = _status(
        [
            (F.col("target_product").isNull(), "1"),
            (F.col("target_product") != F.col("ledger_product"), "2"),
            (F.col("qty") != F.col("ledger_qty"), "3"),
            (F.col("has_group").isNull(), "4"),
            (F.col("aux_qty") != F.coalesce(F.col("ledger_aux_qty"), F.lit(0)), "5"),
            (F.col("stock_date") != ymd_date_or_blank("ledger_issue_date"), "6"),
            (dup > 1, "7"),
        ]
    )
    return joined.withColumn("status", status).withColumn("message", _message(F.col("status")))


# Largest number of copies a single array holds while collapsed rows are expanded again.
COPY_BLOCK = 4096


def expand_copies(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times, in the task that holds it.

    Rows are first cut into blocks of at most ``COPY_BLOCK`` copies, then each block is
    expanded, so no array grows with the number of copies of one row.
    """
    n = F.col(copies)
    blocks = F.sequence(F.lit(0), F.floor((n - 1) / COPY_BLOCK).cast("long"))
    size = F.least(n - F.col("_block") * COPY_BLOCK, F.lit(COPY_BLOCK)).cast("int")
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
        .drop("_block", "_copy", copies)
    )


def reconcile_items(
    tables: Tables,
    branch: str | None = None,
    start: DateLike = None,
    end: DateLike = None,
    *,
    all_branches: bool = False,
    direction: str = config.ALL,
    strict_direction: bool = False,
    include_aux_only: bool = False,
    product: str | None = None,
    doc_key: str | None = None,
    item_no: str | None = None,
    collapsed: bool = False,
) -> DataFrame:
    """Classify each in-scope production item of one branch and period (status 1 to 8).

    With ``all_branches`` every production item of the four branches is classified, with no
    date limit unless one is given, and ``branch`` and ``stock_date`` columns come first.
    With ``collapsed`` equal source lines come once, with their number in ``copies``: reports
    that only count or list distinct items need no more.
    """
    documents = None if all_branches else few_documents(tables, branch, start, end)
    items = movement_items(
        tables,
        branch,
        start,
        end,
        all_branches=all_branches,
        direction=direction,
        strict_direction=strict_direction,
        include_aux_only=include_aux_only,
        product=product,
        doc_key=doc_key,
        item_no=item_no,
        with_branch=True,
        collapse=True,
        documents=documents,
    )
    columns = (["branch", "stock_date"] if all_branches else []) + RECONCILE_COLUMNS
    out = classify_items(items, tables, documents).select(*columns, "copies")
    return out if collapsed else expand_copies(out, "copies")


def item_error_worklist(reconciled: DataFrame) -> DataFrame:
    """Distinct (document, item) pairs with any status other than Ok."""
    return (
        reconciled.where(F.col("status") != F.lit(config.STATUS_OK))
        .select("doc_key", "item_no")
        .distinct()
    )

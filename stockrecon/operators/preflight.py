"""Checks that must hold before integration runs, and their repairs.

Two kinds of target rows block integration: ledger postings whose note carries the blocking
marker, and production orders already closed. Each check is a preview; its repair applies
the same predicate, evaluated once on the stored row, and yields a new snapshot with the
same row count in which the preview comes back empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import is_blank, is_filled, rtrim, text_eq


def _target_branch(branch: str) -> str | None:
    pair = config.resolve_branch(branch)
    return pair[1] if pair else None


def _branch_is(branch: str) -> Column:
    target = _target_branch(branch)
    if target is None:
        return F.lit(False)
    return F.col("branch").startswith(target) & text_eq("branch", target)


def _issued_between(start: str, end: str) -> Column:
    """Issue date within the period as text, trailing blanks ignored.

    '!' follows the blank, so the bound on the stored text keeps every padded last day and
    still reaches the Parquet scan.
    """
    day = F.col("issue_date")
    return (day >= F.lit(start)) & (day < F.lit(end + "!")) & (rtrim("issue_date") <= F.lit(end))


def in_scope(branch: str | None, start: str | None, end: str | None) -> Column:
    """Rows of one branch and issue period; what is not given does not count."""
    test = F.lit(True) if branch is None else _branch_is(branch)
    if start is not None:
        test = test & (F.col("issue_date") >= F.lit(start))
    if end is not None:
        test = test & _issued_between("", end)
    return test


def carries_blocking_marker(marker: str = config.BLOCKING_MARKER) -> Column:
    """Live, unreversed postings of any branch and date whose note is the marker."""
    return (
        is_blank("reversed")
        & is_blank("deleted")
        & ~F.col("posting_type").contains(config.BLOCKING_EXEMPT_TYPE)
        & text_eq("note", marker)
    )


def blocking_predicate(branch: str, start: str, end: str, marker: str = config.BLOCKING_MARKER) -> Column:
    """Live, unreversed postings of one branch and issue period whose note is the marker."""
    return (
        _branch_is(branch)
        & _issued_between(start, end)
        & carries_blocking_marker(marker)
    )


def blocking_movements(
    ledger: DataFrame, branch: str, start: str, end: str, marker: str = config.BLOCKING_MARKER
) -> DataFrame:
    """Postings that block integration, all columns as stored."""
    return ledger.where(blocking_predicate(branch, start, end, marker))


def soft_delete_movements(
    ledger: DataFrame, branch: str, start: str, end: str, marker: str = config.BLOCKING_MARKER
) -> DataFrame:
    """The ledger with the blocking postings soft-deleted (``'*'``, record number copied)."""
    return soft_deleted(ledger, blocking_predicate(branch, start, end, marker))


def soft_deleted(ledger: DataFrame, selected: Column) -> DataFrame:
    """The ledger with the selected postings soft-deleted; the test sees each row as stored."""
    hit = F.coalesce(selected, F.lit(False))
    return ledger.withColumns(
        {
            "deleted": F.when(hit, F.lit(config.FLAG_DELETED)).otherwise(F.col("deleted")),
            "deleted_record_no": F.when(hit, F.col("record_no")).otherwise(
                F.col("deleted_record_no")
            ),
        }
    ).select(*ledger.columns)


def is_closed_order() -> Column:
    """Live non-maintenance orders of any branch and date that carry a close date."""
    return (
        (rtrim("target_product") != F.lit(config.MAINTENANCE_PRODUCT))
        & is_filled("close_date")
        & is_blank("deleted")
    )


def closed_order_predicate(branch: str, start: str, end: str, doc_prefix: str | None = None) -> Column:
    """Live non-maintenance orders of one branch and issue period that carry a close date."""
    pred = (
        _branch_is(branch)
        & _issued_between(start, end)
        & is_closed_order()
    )
    if doc_prefix:
        pred = pred & F.col("doc_key").startswith(doc_prefix)
    return pred


def closed_production_orders(
    orders: DataFrame, branch: str, start: str, end: str, doc_prefix: str | None = None
) -> DataFrame:
    """Orders that block integration because they are already closed, as stored."""
    return orders.where(closed_order_predicate(branch, start, end, doc_prefix))


def reopen_production_orders(
    orders: DataFrame, branch: str, start: str, end: str, doc_prefix: str | None = None
) -> DataFrame:
    """The orders with the closed ones reopened: due and close dates blanked."""
    return reopened(orders, closed_order_predicate(branch, start, end, doc_prefix))


def reopened(orders: DataFrame, selected: Column) -> DataFrame:
    """The orders with the selected ones reopened; the test sees each row as stored."""
    hit = F.coalesce(selected, F.lit(False))
    return orders.withColumns(
        {
            "due_date": F.when(hit, F.lit("")).otherwise(F.col("due_date")),
            "close_date": F.when(hit, F.lit("")).otherwise(F.col("close_date")),
        }
    ).select(*orders.columns)


def preflight_report(
    ledger: DataFrame,
    orders: DataFrame,
    branch: str,
    start: str,
    end: str,
    marker: str = config.BLOCKING_MARKER,
) -> DataFrame:
    """Two rows, one per check, with the violation count and whether the check passed."""
    blocking = blocking_movements(ledger, branch, start, end, marker).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("blocking_movements").alias("check"), "violations")
    closed = closed_production_orders(orders, branch, start, end).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("closed_production_orders").alias("check"), "violations")
    return blocking.unionByName(closed).withColumn(
        "passed", F.col("violations") == F.lit(0)
    )

"""Stored ledger item totals, kept up to date by the postings that changed.

A posting that is new, gone, reversed, deleted or corrected is taken out of its group with the
values it had and put into its group with the values it has. Totals are kept with the number of
postings behind them, so a group whose last posting leaves is dropped, and one whose quantities
are all null stays null. Quantities are decimals, so the result equals a full recount exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.functions import round3, rtrim
from stockrecon.operators.items import item_scope

GROUP = [
    "branch", "target_product", "posting_type", "order_no", "link_key", "doc_key", "issue_date", "item_text",
]
QUANTITIES = ["qty", "aux_qty"]
COUNTS = ["postings", *[f"{q}_postings" for q in QUANTITIES]]


def counted_postings(ledger: DataFrame) -> DataFrame:
    """The postings that item totals count, with their group and rounded quantities."""
    return ledger.where(item_scope(ledger)).select(
        "record_no", *[rtrim(k).alias(k) for k in GROUP], *[round3(q).alias(q) for q in QUANTITIES]
    )


def _totals(postings: DataFrame, sign: Column) -> DataFrame:
    """Signed sums and counts per group; map-side combined, so a crowded group costs little."""
    sums = [F.sum(F.coalesce(q, F.lit(0)) * sign).cast("decimal(38,3)").alias(q) for q in QUANTITIES]
    counts = [F.sum(sign).alias("postings")]
    counts += [F.sum(F.when(F.col(q).isNotNull(), sign).otherwise(0)).alias(f"{q}_postings") for q in QUANTITIES]
    return postings.groupBy(*GROUP).agg(*sums, *counts)


def stored_totals(ledger: DataFrame) -> DataFrame:
    """Totals of a whole ledger in the stored form: sums of the known quantities, and counts."""
    return _totals(counted_postings(ledger), F.lit(1).cast("long"))


def posting_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Postings of two ledger snapshots that count differently: ``sign`` -1 as they were, 1 as
    they are.

    Only record numbers and fingerprints of the postings are shuffled to find the changed ones.
    Repeated record numbers are compared as sets of rows.
    """
    sides = [counted_postings(before), counted_postings(after)]
    fingerprint = F.xxhash64(*GROUP, *[F.col(c).isNull() for c in GROUP + QUANTITIES], *QUANTITIES)
    marks = [
        side.select("record_no", fingerprint.cast("decimal(38,0)").alias("mark")).withColumn("sign", F.lit(sign))
        for side, sign in zip(sides, (-1, 1), strict=True)
    ]
    changed = (
        marks[0].unionByName(marks[1])
        .groupBy("record_no")
        .agg(F.sum("sign").alias("rows"), F.sum(F.col("mark") * F.col("sign")).alias("marks"))
        .where("rows != 0 or marks != 0")
        .select(F.col("record_no").alias("changed_no"))
    )
    same = F.col("record_no").eqNullSafe(F.col("changed_no"))
    signed = [
        side.join(changed, same, "left_semi").withColumn("sign", F.lit(sign).cast("long"))
        for side, sign in zip(sides, (-1, 1), strict=True)
    ]
    return signed[0].unionByName(signed[1])


def change_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored totals with the signed postings added; groups left without postings are gone."""
    delta = _totals(changes, F.col("sign"))
    merged = stored.unionByName(delta).groupBy(*GROUP)
    sums = [F.sum(q).cast("decimal(38,3)").alias(q) for q in QUANTITIES]
    return merged.agg(*sums, *[F.sum(c).alias(c) for c in COUNTS]).where("postings != 0")


def shown_totals(stored: DataFrame) -> DataFrame:
    """Group columns and quantities, null where no posting of the group has one."""
    shown = [F.when(F.col(f"{q}_postings") != 0, F.col(q)).alias(q) for q in QUANTITIES]
    return stored.select(*GROUP, *shown)


def total_changes(before: DataFrame, after: DataFrame, touched: DataFrame) -> DataFrame:
    """Every total that differs between two stored states, among the groups of ``touched``.

    ``change`` is ``new``, ``gone`` or ``changed``; the side without the group has null totals.
    """
    groups = touched.select(*GROUP).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"touched_{k}")) for k in GROUP]
    groups = groups.toDF(*[f"touched_{k}" for k in GROUP])
    sides = []
    for name, totals in (("old", before), ("new", after)):
        here = shown_totals(totals).join(groups, same, "left_semi")
        sides.append(here.select(*GROUP, F.lit(name).alias("side"), F.struct(*QUANTITIES).alias("totals")))
    pick = {side: F.first(F.when(F.col("side") == side, F.col("totals")), ignorenulls=True) for side in ("old", "new")}
    pairs = sides[0].unionByName(sides[1]).groupBy(*GROUP).agg(*[c.alias(side) for side, c in pick.items()])
    change = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "gone")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    return pairs.withColumn("change", change).where("change is not null").select(
        *GROUP,
        "change",
        *[F.col(f"{side}.{q}").alias(f"{side}_{q}") for side in ("old", "new") for q in QUANTITIES],
    )

"""What would put differences right: postings to reverse, legs to match, products to map.

The searches for reversals and matches work on the few postings of one document item. Spark brings
these together, for reversals only those of wrong items; the search itself is a small function of
one item. Mappings and the preview of a repair are plain joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.functions import ci_key, item_number, round3, round4
from stockrecon.operators.crosswalk import live_xref
from stockrecon.operators.items import classify_items, item_scope, ledger_item_totals, movement_items
from stockrecon.operators.preflight import carries_blocking_marker, soft_deleted
from stockrecon.operators.slaughter import slaughter_ledger_totals, slaughter_source_totals
from stockrecon.sources.tables import Tables


def fewest_postings(excess: int, postings: list[tuple[int, int]]) -> list[int] | None:
    """Record numbers of the smallest set of postings that add up to ``excess``, or None.

    ``postings`` are record numbers and quantities. Of equally small sets the one with the largest
    record number is taken, then the next largest, and so on.
    """
    postings = sorted((number, quantity) for number, quantity in postings if quantity)
    only_positive = all(quantity > 0 for _, quantity in postings)
    # For each sum the smallest set among the postings so far, as size and linked record numbers.
    # A set with the newest posting wins a tie, which leaves the largest record numbers.
    best: dict[int, tuple[int, tuple | None]] = {0: (0, None)}
    for number, quantity in postings:
        added = {}
        for total, (size, chosen) in best.items():
            new = total + quantity
            if only_positive and new > excess:
                continue
            if new not in best or size + 1 <= best[new][0]:
                added[new] = (size + 1, (number, chosen))
        best.update(added)
    if not excess or excess not in best:
        return None
    found, chosen = [], best[excess][1]
    while chosen:
        found.append(chosen[0])
        chosen = chosen[1]
    return sorted(found)


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [
            fewest_postings(excess, [(posting["record_no"], posting["parts"]) for posting in postings])
            for excess, postings in zip(batch["excess"].to_pylist(), batch["held"].to_pylist(), strict=True)
        ]
        kept = batch.drop_columns(["excess", "held"])
        yield kept.append_column("reversals", pa.array(found, pa.list_(pa.int64())))


def posting_reversal_proposals(tables: Tables) -> DataFrame:
    """For each production item with a wrong posted quantity, the fewest postings to reverse.

    Compares each distinct item of all branches and dates with the live postings of its document
    and item number. ``reversals`` names the smallest set of postings without which the others add
    up to the item's quantity; it is null if there is none. Totals are compared first, so only the
    postings of wrong items are brought together. The search is exact; its effort grows with the
    number of different sums that an item's postings can make.
    """
    items = (
        movement_items(tables, all_branches=True, collapse=True)
        .select("doc_key", "item_no", "qty")
        .distinct()
        .withColumn("doc_ci", ci_key("doc_key"))
    )
    ledger = tables.ledger
    postings = ledger.where(item_scope(ledger)).select(
        ci_key("doc_key").alias("doc_ci"),
        item_number("item_text").alias("item_no"),
        "record_no",
        F.coalesce(round3("qty"), F.lit(0)).cast("decimal(38,3)").alias("posted"),
    )
    keys = ["doc_ci", "item_no"]
    totals = postings.groupBy(*keys).agg(
        F.sum("posted").cast("decimal(38,3)").alias("posted_qty"), F.count(F.lit(1)).alias("postings")
    )
    wrong = items.join(totals, keys).where("posted_qty != qty")
    parts = (F.col("posted") * 1000).cast("long").alias("parts")
    held = (
        postings.join(wrong.select(*keys).distinct(), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("record_no", parts)).alias("held"))
    )
    excess = ((F.col("posted_qty") - F.col("qty")) * 1000).cast("long").alias("excess")
    columns = ["doc_key", "item_no", "qty", "posted_qty", "postings"]
    return wrong.join(held, keys).select(*columns, excess, "held").mapInArrow(
        _propose,
        "doc_key string, item_no int, qty decimal(15,3), posted_qty decimal(38,3), postings long, reversals array<long>",
    )


def closest_pairs(legs: list[int], postings: list[int]) -> list[tuple[int, int]]:
    """Pair as many legs and postings as possible with the least sum of squared differences.

    Both lists are ascending quantities; returns positions. In such a pairing the shorter list keeps
    its order within the longer one. On a tie the smaller quantities are used.
    """
    if len(legs) > len(postings):
        return [(leg, posting) for posting, leg in closest_pairs(postings, legs)]
    spare = len(postings) - len(legs)
    # cost[i][s]: the least for legs from i on when s postings have been left out before.
    cost = [[0] * (spare + 1) for _ in range(len(legs) + 1)]
    for i in range(len(legs) - 1, -1, -1):
        least = None
        for s in range(spare, -1, -1):
            taken = (legs[i] - postings[i + s]) ** 2 + cost[i + 1][s]
            least = taken if least is None else min(least, taken)
            cost[i][s] = least
    pairs, s = [], 0
    for i, leg in enumerate(legs):
        while (leg - postings[i + s]) ** 2 + cost[i + 1][s] != cost[i][s]:
            s += 1
        pairs.append((i, i + s))
    return pairs


_LEG = ["branch", "link_key", "leg", "subitem_no", "legacy_product", "source_qty"]
_POSTING = ["branch", "link_key", "leg", "target_product", "order_no", "ledger_qty"]
_MATCH = pa.schema(
    [("branch", pa.string()), ("link_key", pa.string()), ("leg", pa.string()), ("subitem_no", pa.int32()),
     ("legacy_product", pa.string()), ("source_qty", pa.decimal128(38, 3)), ("target_product", pa.string()),
     ("order_no", pa.string()), ("ledger_qty", pa.float64())]
)


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for legs, postings in zip(batch["legs"].to_pylist(), batch["held"].to_pylist(), strict=True):
            postings = postings or []
            pairs = closest_pairs([leg["parts"] for leg in legs], [posting["parts"] for posting in postings])
            found += [{**postings[p], **legs[leg]} for leg, p in pairs]
            paired_legs, paired = {leg for leg, _ in pairs}, {p for _, p in pairs}
            found += [leg for k, leg in enumerate(legs) if k not in paired_legs]
            found += [posting for k, posting in enumerate(postings) if k not in paired]
        yield pa.RecordBatch.from_pylist([{name: row.get(name) for name in _MATCH.names} for row in found], _MATCH)


def slaughter_leg_matches(tables: Tables) -> DataFrame:
    """Pair each slaughter leg of all branches with the one posting that fits it best.

    A leg and a posting can pair if branch, link key and kind of leg are the same. Each is in one
    pair at most. Legs without a posting come with null posting columns, postings left over beside
    some leg with null leg columns. Of equal quantities, the smaller sub-item and order go first.
    """

    def keyed(rows: DataFrame, columns: list[str], quantity: str, name: str) -> DataFrame:
        keys = [ci_key("branch").alias("branch_ci"), ci_key("link_key").alias("link_ci"), ci_key(F.substring("leg", 1, 2)).alias("leg_ci")]
        parts = (F.coalesce(round4(quantity), F.lit(0)) * 10000).cast("decimal(38,0)").cast("long").alias("parts")
        # The quantity comes first, so that sorting the collected rows sorts by it.
        entry = F.struct(parts, *[c for c in columns if c not in _POSTING[:3]], *_POSTING[:3])
        return rows.select(*keys, entry.alias("entry")).groupBy("branch_ci", "link_ci", "leg_ci").agg(
            F.sort_array(F.collect_list("entry")).alias(name)
        )

    source = slaughter_source_totals(tables, all_branches=True).drop("description").distinct()
    legs = keyed(source.withColumnRenamed("qty", "source_qty"), _LEG, "source_qty", "legs")
    ledger = slaughter_ledger_totals(tables).withColumnRenamed("qty", "ledger_qty")
    held = keyed(ledger, _POSTING, "ledger_qty", "held")
    schema = (
        "branch string, link_key string, leg string, subitem_no int, legacy_product string, source_qty decimal(38,3), "
        "target_product string, order_no string, ledger_qty double"
    )
    return legs.join(held, ["branch_ci", "link_ci", "leg_ci"], "left").select("legs", "held").mapInArrow(_match, schema)


def product_mapping_proposals(tables: Tables) -> DataFrame:
    """A target product for each source product without a live one, by what was posted for its items.

    Each item supports every product that the ledger posted for it, once. The non-blank product
    with the most items is proposed, the smallest as text on a tie; there is none if nothing was
    posted. ``posted_items`` counts the items that support any product.
    """
    items = movement_items(tables, all_branches=True, collapse=True).select("product", "doc_key", "item_no")
    unmapped = (
        items.withColumn("product_ci", ci_key("product"))
        .join(live_xref(tables).select("product_ci").distinct(), "product_ci", "left_anti")
        .select("product", "doc_key", "item_no", ci_key("doc_key").alias("doc_ci"))
        .distinct()
    )
    posted = (
        ledger_item_totals(tables)
        .where(F.col("target_product") != "")
        .select(ci_key("doc_key").alias("doc_ci"), "item_no", "target_product")
        .distinct()
    )
    # One row for each item and product; an item's first row counts it among those with a posting.
    first = F.row_number().over(Window.partitionBy("product", "doc_key", "item_no", "doc_ci").orderBy("target_product"))
    support = (
        unmapped.join(posted, ["doc_ci", "item_no"], "left")
        .withColumn("first", first == 1)
        .groupBy("product", "target_product")
        .agg(
            F.count("target_product").alias("support"),
            F.count(F.when(F.col("first") & F.col("target_product").isNotNull(), 1)).alias("items"),
        )
    )
    best = F.min(F.struct((-F.col("support")).alias("less"), "target_product")).alias("best")
    return support.groupBy("product").agg(best, F.sum("items").alias("posted_items")).select(
        "product", "best.target_product", (-F.col("best.less")).alias("support"), "posted_items"
    )


def repair_impact_preview(tables: Tables) -> DataFrame:
    """Document items whose statuses change once all blocking postings are soft-deleted.

    Only items that share document and item number with a blocking posting can change, so only
    these are reconciled, once with the ledger as it is and once as it would be.
    """
    ledger = tables.ledger
    touched = (
        ledger.where(carries_blocking_marker() & item_scope(ledger))
        .select(ci_key("doc_key").alias("doc_ci"), item_number("item_text").alias("item_no"))
        .distinct()
    )
    items = (
        movement_items(tables, all_branches=True, collapse=True, with_branch=True)
        .withColumn("doc_ci", ci_key("doc_key"))
        .join(touched, ["doc_ci", "item_no"], "left_semi")
        .drop("doc_ci")
    )
    repaired = tables.with_table("ledger", soft_deleted(ledger, carries_blocking_marker()))
    states = [
        classify_items(items, given).select("doc_key", "item_no", F.lit(name).alias("state"), "status")
        for name, given in (("before", tables), ("after", repaired))
    ]
    columns = [
        F.array_sort(F.collect_set(F.when(F.col("state") == name, F.col("status")))).alias(name)
        for name in ("before", "after")
    ]
    return states[0].unionByName(states[1]).groupBy("doc_key", "item_no").agg(*columns).where("before != after")

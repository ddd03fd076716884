"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words; its documents all get the same fractional number
of copies. Pivotal rounding makes the copies whole: two documents at a time exchange words,
up for one and down for the other by a weighted coin, until the copies of one are whole. The
sum of words stays the same in every exchange and each document keeps its expected number of
copies. Documents are rounded in blocks; what is left of each block, at most one document,
meets the others of its source in the next level of a reduction tree. Everything runs as
built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged

WEIGHTS = (5, 2, 1)
BLOCK_ROWS = 512


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take of each source: ``source``, ``source_size`` and ``target``.

    Sources in code point order, null last, take turns in ``weights`` and share ``share``
    times all words in proportion. None gets more than ``most`` times its own words; what
    is over goes to the others by weight. One row per source passes through each window.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = most * F.col("source_size")
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    # Sources reach their limit in the order of limit per weight. The level at a source is
    # what each unit of weight gets if just those before it are full. It rises as long as
    # sources fill up and falls after that, so the highest level is the one that all share.
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("fills_at", limit / F.col("weight"))
        .withColumn("level", level)
        .withColumn("common", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(limit, F.col("common") * F.col("weight")).alias("target"),
        )
    )


def _coin(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the given values alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 30)) / float(1 << 30)


def _exchange(seed: int):
    """One step of pivotal rounding between the open document and the next one."""

    def step(state: Column, new: Column) -> Column:
        old = state["open"]
        old_up = F.least(old["size"] * (1 - old["part"]), new["size"] * new["part"])
        old_down = F.least(old["size"] * old["part"], new["size"] * (1 - new["part"]))
        rises = _coin(seed, old["row_key"], new["row_key"]) * (old_up + old_down) < old_down
        words = F.when(rises, old_up).otherwise(-old_down)
        # Whichever limit was reached tells which document became whole, free of rounding.
        old_whole = F.when(
            rises, old["size"] * (1 - old["part"]) <= new["size"] * new["part"]
        ).otherwise(old["size"] * old["part"] <= new["size"] * (1 - new["part"]))

        def moved(row: Column, part: Column) -> Column:
            return row.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)))

        old_after = moved(old, old["part"] + words / old["size"])
        new_after = moved(new, new["part"] - words / new["size"])
        whole = F.when(old_whole, old_after).otherwise(new_after)
        whole = whole.withField("part", F.round(whole["part"]))
        return F.when(
            old.isNull(), F.struct(new.alias("open"), state["whole"].alias("whole"))
        ).otherwise(
            F.struct(
                F.when(old_whole, new_after).otherwise(old_after).alias("open"),
                F.concat(state["whole"], F.array(whole)).alias("whole"),
            )
        )

    return step


def _round_blocks(rows: DataFrame, seed: int) -> DataFrame:
    """Round the documents of each block but one: ``whole`` (array) and ``open``."""
    row = F.struct("size", "row_key", "doc_id", "part")
    kind = "struct<size:bigint,row_key:bigint,doc_id:bigint,part:double>"
    start = F.struct(
        F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("whole")
    )
    return (
        rows.groupBy("source", "source_size", "target", "block")
        # A fixed order makes reruns agree.
        .agg(F.sort_array(F.collect_list(row), asc=False).alias("rows"))
        .withColumn("state", F.aggregate("rows", start, _exchange(seed)))
        .select("source", "source_size", "target", "state.*")
    )


def mixture(docs: DataFrame, seed: int = 1, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Decide how often a mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per input row: ``doc_id``,
    ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted of the source),
    ``copies`` (0, 1 or 2) and ``taken`` (``copies * size``). The words taken of a source miss
    its target by at most half the size of one document. The same input gives the same mix.

    A null text has no words, and documents without words are taken 0 times. Null is a source
    like any other. Rows that repeat a doc_id are decided one by one; a null doc_id is allowed.
    """
    sizes = staged(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    counts = sizes.groupBy("source").agg(F.count("*").alias("rows"))
    targets = source_targets(sizes, weights).join(
        counts.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))
    )
    # Sources can be many, so this join is broadcast only if Spark finds the table small.
    # Null and empty names stay apart because the key of null is null-safe.
    rows = sizes.withColumnRenamed("source", "own").join(
        targets.drop("name"), F.col("own").eqNullSafe(F.col("source"))
    )
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = staged(
        rows.select(
            "doc_id", "source", "source_size", "target", "size", "rows",
            F.xxhash64(F.lit(seed), "doc_id", "size").alias("row_key"),
            F.floor(copies).alias("base"),
            (copies - F.floor(copies)).alias("part"),
        ),
        "shares",
    )
    settled = (F.col("size") == 0) | (F.col("part") == 0)
    result = [
        rows.where(settled).select(
            "doc_id", "source", "size", "source_size", "target",
            F.when(F.col("size") == 0, 0).otherwise(F.col("base")).cast("int").alias("copies"),
        )
    ]
    base = F.floor(F.col("target") / F.col("source_size"))

    def rounded(frame: DataFrame, row: str, extra: Column) -> DataFrame:
        return frame.select(
            f"{row}.doc_id", "source", f"{row}.size", "source_size", "target",
            (base + extra).cast("int").alias("copies"),
        )

    opened, level = rows.where(~settled), 0
    most = rows.agg(F.max("rows")).first()[0] or 0
    while True:
        blocks = F.ceil(F.col("rows") / (BLOCK_ROWS // 2))
        opened = opened.withColumn("block", F.pmod(F.xxhash64(F.lit(level), "row_key", "doc_id"), blocks))
        tree = staged(_round_blocks(opened, seed + level), "rounded")
        result.append(
            rounded(tree.withColumn("row", F.explode("whole")), "row", F.col("row.part"))
        )
        blocks_left = -(-most // (BLOCK_ROWS // 2))
        if blocks_left <= 1:
            break
        most, level = blocks_left, level + 1
        opened = tree.select(
            "source", "source_size", "target", "open.*", F.lit(blocks_left).alias("rows")
        )
    # One document of each source is left: it takes the nearer whole number of copies.
    result.append(rounded(tree, "open", F.round("open.part")))
    out = result[0]
    for part in result[1:]:
        out = out.unionByName(part)
    return out.withColumn("taken", F.col("copies") * F.col("size"))


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: each document of ``docs`` repeated as often as ``plan`` says.

    Rows that repeat a doc_id all follow the highest number of copies planned for it; rows
    without a doc_id can't be looked up and are taken once.
    """
    copies = (
        plan.where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("planned_id"))
        .agg(F.max("copies").alias("planned_copies"))
        .where("planned_copies > 0")
    )
    known = docs.join(copies, docs["doc_id"] == F.col("planned_id"))
    # Numbers 1 to copies are only there to repeat the row.
    repeated = known.select(
        *[known[name] for name in docs.columns],
        F.explode(F.sequence(F.lit(1), "planned_copies")).alias("planned_copy"),
    ).drop("planned_copy")
    return repeated.union(docs.where(docs["doc_id"].isNull()))

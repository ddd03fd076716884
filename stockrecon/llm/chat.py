"""Chat logs to training texts, without conversations that a longer one repeats.

Chat systems often log a conversation again after each turn, so most logged conversations are
the beginning of a longer one. A rolling hash identifies every beginning; anti-joins keep the
conversations that are no beginning of another one, and these are rendered. Everything runs as
built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged

PART_TURNS = 500


def render_conversations(
    turns: DataFrame,
    opening: str = "<|im_start|>{role}\n",
    closing: str = "<|im_end|>\n",
) -> DataFrame:
    """Render each maximal conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. A conversation that equals the
    beginning of a longer one is left out; of equal ones the smallest conv_id stays. Returns
    ``conv_id``, ``n_turns`` and ``text``, one row per conversation. Long ones are rendered in
    parts of ``PART_TURNS`` turn numbers, which several tasks share, and put together at the end.

    Turns are put in order of turn, role and text; their numbers give the order only, wherever they
    start and whichever are missing. Rows repeated in full count once. A null
    turn comes before all others, a null role reads ``unknown`` and a null text is empty. Nothing
    tells which turns without a conv_id belong together, so each is a conversation of its own.
    """
    before_role, after_role = opening.split("{role}")
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    parts = turns.select(
        F.col("conv_id"),
        F.when(F.col("conv_id").isNull(), F.sha2(F.to_json(F.struct("turn", role, text)), 256)).alias("lone"),
        F.greatest(F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)), F.lit(0)).alias("part"),
        F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).alias("row"),
    )
    parts = staged(
        parts.groupBy("conv_id", "lone", "part")
        .agg(F.sort_array(F.collect_set("row")).alias("rows"))
        .select(
            "conv_id",
            "lone",
            "part",
            F.size("rows").alias("n_turns"),
            F.transform("rows", lambda row: F.md5(F.to_json(F.struct(row["role"], row["text"])))).alias("said"),
            F.array_join(
                F.transform(
                    "rows",
                    lambda row: F.concat(
                        F.lit(before_role), row["role"], F.lit(after_role), row["text"], F.lit(closing)
                    ),
                ),
                "",
            ).alias("text"),
        ),
        "chat-parts",
    )

    # A beginning is named by its length and two sums over its turns, each hashed with its place.
    # Sums of the parts before a part add to its own, so turn numbers and parts leave no trace.
    order = Window.partitionBy("conv_id", "lone").orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    def placed(said: Column, place: Column) -> Column:
        return F.struct(*[F.xxhash64(F.lit(k), F.col("earlier") + place, said).alias(f"sum{k}") for k in (0, 1)])

    def total(k: int) -> Column:
        return F.aggregate("placed", F.lit(0).cast("long"), lambda so_far, turn: so_far.bitwiseXOR(turn[f"sum{k}"]))

    def roll(so_far: Column, turn: Column) -> Column:
        sums = [so_far[f"sum{k}"].bitwiseXOR(turn[f"sum{k}"]).alias(f"sum{k}") for k in (0, 1)]
        turns = (so_far["turns"] + 1).alias("turns")
        return F.struct(turns, *sums, F.concat(so_far["all"], F.array(F.struct(turns, *sums))).alias("all"))

    nothing = F.array().cast("array<struct<turns:bigint,sum0:bigint,sum1:bigint>>")
    ends = (
        parts.select(
            F.struct(F.col("conv_id").isNull().alias("unnamed"), "conv_id", "lone").alias("conversation"),
            "conv_id",
            "lone",
            "part",
            "said",
            F.coalesce(F.sum("n_turns").over(before), F.lit(0)).alias("earlier"),
            F.lead("part").over(order).isNull().alias("is_last"),
        )
        .withColumn("placed", F.transform("said", placed))
        .withColumns({f"sum{k}": F.coalesce(F.bit_xor(total(k)).over(before), F.lit(0)) for k in (0, 1)})
        .select(
            "conversation",
            "earlier",
            "is_last",
            F.aggregate(
                "placed", F.struct(F.col("earlier").alias("turns"), "sum0", "sum1", nothing.alias("all")), roll
            )["all"].alias("beginnings"),
        )
    )
    full = (
        ends.where("is_last")
        .select("conversation", (F.col("earlier") > 0).alias("has_parts"), F.element_at("beginnings", -1).alias("beginning"))
        .groupBy("beginning")
        .agg(F.min(F.struct("conversation", "has_parts")).alias("kept"))
    )
    shorter = F.when(F.col("is_last"), F.size("beginnings") - 1).otherwise(F.size("beginnings"))
    beginnings = ends.select(F.explode(F.slice("beginnings", F.lit(1), shorter)).alias("beginning")).distinct()
    maximal = staged(
        full.join(beginnings, "beginning", "left_anti").select(
            F.col("kept.conversation.conv_id").alias("kept_id"),
            F.col("kept.conversation.lone").alias("kept_lone"),
            "kept.has_parts",
        ),
        "chat-maximal",
    )
    same = F.col("conv_id").eqNullSafe(F.col("kept_id")) & F.col("lone").eqNullSafe(F.col("kept_lone"))
    kept = parts.join(maximal, same)
    in_order = F.sort_array(F.collect_list(F.struct("part", "text")))
    longer = (
        kept.where("has_parts")
        .groupBy("conv_id", "lone")
        .agg(F.sum("n_turns").cast("int").alias("n_turns"), F.array_join(in_order["text"], "").alias("text"))
    )
    columns = ["conv_id", "n_turns", "text"]
    return kept.where("not has_parts").select(columns).unionByName(longer.select(columns))

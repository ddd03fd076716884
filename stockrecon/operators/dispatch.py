"""Calls of the maintenance procedure over time: which are open, answered or no longer needed.

A call is known by its document item and attempt. The procedure answers with document and item
only, so an answer belongs to the latest call that was issued before it arrived; arrival follows
the answers' record numbers. Late and repeated answers thus never open or settle a call twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from stockrecon import config
from stockrecon.functions import ci_key, rtrim

OPEN, ANSWERED, SUPERSEDED = "open", "answered", "superseded"

# ``known_answers`` is the largest record number of an answer that had arrived before the call.
CALLS = StructType(
    [
        StructField("doc_key", StringType()),
        StructField("item_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("run_id", StringType()),
        StructField("known_answers", LongType()),
        StructField("state", StringType()),
        StructField("answers", LongType()),
        StructField("last_message", StringType()),
    ]
)
ITEM = ["doc_key", "item_no"]


def settled(calls: DataFrame, answers: DataFrame) -> DataFrame:
    """The calls with the answers that have arrived for each.

    Answers are first combined per item and interval between two runs, so an item with very many
    answers is one row for each run when it meets its calls.
    """
    runs = calls.select(F.col("known_answers").alias("from_record")).distinct()
    order = Window.orderBy("from_record")  # one row for each run that issued calls
    runs = runs.withColumn("to_record", F.lead("from_record").over(order))
    relevant = answers.where(
        (rtrim("command") == config.COMMAND_EXECUTE) & (rtrim("action") == config.ACTION_INTEGRATE)
    ).select("record_no", "message", ci_key("doc_key").alias("doc_ci"), F.col("item_no").alias("answered_item"))
    arrived = (F.col("record_no") > F.col("from_record")) & (
        F.col("to_record").isNull() | (F.col("record_no") <= F.col("to_record"))
    )
    received = (
        relevant.join(F.broadcast(runs), arrived)
        .groupBy("doc_ci", "answered_item", "from_record")
        .agg(F.count(F.lit(1)).alias("received"), F.max(F.struct("record_no", "message")).alias("last"))
    )
    until = F.lead("known_answers").over(Window.partitionBy(*ITEM).orderBy("attempt"))
    own = (
        (ci_key("doc_key") == F.col("doc_ci"))
        & (F.col("item_no") == F.col("answered_item"))
        & (F.col("from_record") >= F.col("known_answers"))
        & (F.col("until").isNull() | (F.col("from_record") < F.col("until")))
    )
    found = (
        calls.withColumn("until", until)
        .join(received, own)
        .groupBy(*ITEM, "attempt")
        .agg(F.sum("received").alias("received"), F.max("last").alias("last"))
    )
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"f.{c}")) for c in [*ITEM, "attempt"]]
    joined = calls.alias("c").join(found.alias("f"), same, "left")
    kept = [f"c.{c}" for c in ["doc_key", "item_no", "attempt", "run_id", "known_answers"]]
    return joined.select(
        *kept,
        F.when(F.col("received").isNotNull(), F.lit(ANSWERED)).otherwise(F.col("state")).alias("state"),
        F.coalesce("received", F.lit(0).cast("long")).alias("answers"),
        F.col("last.message").alias("last_message"),
    )


def next_calls(calls: DataFrame, errors: DataFrame, answers: DataFrame, run_id: str) -> DataFrame:
    """All calls after a run: earlier ones settled, and one new call for each item in error that
    has none open. An open call whose item is no longer in error is superseded."""
    wrong = errors.select(*[F.col(c).alias(f"wrong_{c}") for c in ITEM]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"wrong_{c}")) for c in ITEM]
    checked = settled(calls, answers).join(wrong.withColumn("in_error", F.lit(True)), same, "left")
    unneeded = (F.col("state") == OPEN) & F.col("in_error").isNull()
    earlier = checked.withColumn("state", F.when(unneeded, F.lit(SUPERSEDED)).otherwise(F.col("state"))).select(*CALLS.names)

    last = earlier.groupBy(*ITEM).agg(
        F.max("attempt").alias("attempts"), F.max((F.col("state") == OPEN).cast("int")).alias("has_open")
    )
    known = answers.agg(F.coalesce(F.max("record_no"), F.lit(-1).cast("long")).alias("known_answers"))
    new = (
        wrong.join(last, same, "left")
        .where(F.coalesce("has_open", F.lit(0)) == 0)
        .crossJoin(F.broadcast(known))  # a single row
        .select(
            F.col("wrong_doc_key").alias("doc_key"),
            F.col("wrong_item_no").alias("item_no"),
            (F.coalesce("attempts", F.lit(0)) + 1).cast("int").alias("attempt"),
            F.lit(run_id).alias("run_id"),
            "known_answers",
            F.lit(OPEN).alias("state"),
            F.lit(0).cast("long").alias("answers"),
            F.lit(None).cast("string").alias("last_message"),
        )
    )
    return earlier.unionByName(new)

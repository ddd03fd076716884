"""The integration queue read as a stream of arriving files.

All jobs run with ``trigger(availableNow=True)``: each call processes whatever arrived
since the last call and stops, and the checkpoint keeps the progress, so a stopped and
restarted job neither loses nor recounts rows. Output goes to a file sink (exactly once
through its commit log) or, for running counts, to one folder per micro-batch; a replayed
batch finds its folder committed and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stockrecon import config
from stockrecon.functions import rtrim
from stockrecon.operators import queue
from stockrecon.sources.schemas import INTEGRATION_QUEUE
from stockrecon.sources.storage import committed_folders, committed_path, free_path, path_is_file

MAX_FILES_PER_TRIGGER = 100


def read_queue_stream(spark: SparkSession, queue_path: str) -> DataFrame:
    """Queue files arriving under ``queue_path``, read with the declared schema.

    ``queue_path`` is the queue's folder; a single Parquet file is watched through its
    folder with a file-name filter, since a file stream lists a folder.
    """
    reader = (
        spark.readStream.schema(INTEGRATION_QUEUE)
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    )
    if path_is_file(spark, queue_path):
        folder, name = queue_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(queue_path)


def progress_dir(spark: SparkSession, base: str, queue_path: str) -> str:
    """The folder below ``base`` that holds the progress and output of a stream over these files.

    A file stream knows the files it has read by name only. So their sizes and times are noted here,
    and if one of them was replaced or removed since, the stream starts anew in another folder.
    Files that were added continue the stream.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(queue_path)
        .select("path", "length", "modificationTime")
    )
    for attempt in itertools.count(1):
        folder = f"{base}/files-{attempt}"
        noted = committed_folders(spark, f"{folder}/read")
        if not noted:
            new = files
            break
        seen = spark.read.schema(files.schema).parquet(*[f"{folder}/read/{name}" for name in noted])
        if seen.join(files, files.columns, "left_anti").isEmpty():
            new = files.join(seen, files.columns, "left_anti")
            break
    if not new.isEmpty():
        new.write.parquet(free_path(spark, f"{folder}/read/{len(noted) + 1}"))
    return folder


def queue_monitor_stream(
    spark: SparkSession,
    queue_path: str,
    out_dir: str,
    day: dt.date | str,
    from_time: str,
    token: str,
    origin: str,
    interface: str,
    branch: str,
) -> DataFrame:
    """Append the arriving messages that pass the monitor filters to ``out_dir/matches``.

    Each row is tested alone with the same predicate as the batch monitor, so the stream's
    output over the whole queue equals the batch monitor's. Returns the output table.
    """
    stream = read_queue_stream(spark, queue_path)
    matches = queue.queue_monitor(stream, day, from_time, token, origin, interface, branch)
    query = (
        matches.writeStream.format("parquet")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", f"{out_dir}/matches")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(matches.schema).parquet(f"{out_dir}/matches")


COUNT_KEYS = ["import_date", "branch", "status"]


def queue_arrivals_stream_counts(spark: SparkSession, queue_path: str, out_dir: str) -> DataFrame:
    """Keep running message counts per import day, branch and status over arriving rows.

    The counts live in the streaming aggregation's state; after each micro-batch the whole
    result table is written to ``out_dir/counts/batch_id=<n>``. The latest batch folder is
    the current result.
    """
    stream = read_queue_stream(spark, queue_path)
    counts = stream.groupBy(*[rtrim(k).alias(k) for k in COUNT_KEYS]).agg(
        F.count(F.lit(1)).alias("messages")
    )
    target = f"{out_dir}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch_id={batch_id}"
        if committed_path(spark, path) is None:
            batch.write.mode("errorifexists").parquet(free_path(spark, path))

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_counts(spark, target)


def latest_counts(spark: SparkSession, target: str) -> DataFrame:
    """The result table written by the latest micro-batch whose write was finished."""
    names = committed_folders(spark, target)
    last = max(names, key=lambda name: int(name.removeprefix("batch_id=").split("-")[0]))
    return spark.read.parquet(f"{target}/{last}").select(*COUNT_KEYS, "messages")


OVERDUE_COLUMNS = ["record_no", "doc_key", "branch", "waiting_since"]


def queue_overdue_stream(spark: SparkSession, queue_path: str, out_dir: str, limit_hours: float) -> DataFrame:
    """Report each message that waits longer than a limit without its document being done.

    The newest message seen is the clock. Each micro-batch appends its messages, reduced to key,
    status and time, to ``out_dir/seen``. Once all files that have arrived are read, the messages
    still open are settled in any order of arrival: finished ones are forgotten, overdue ones
    reported, and the others stay open for the next call. One write holds the reported and the
    open messages and the clock, so a call that is cut off repeats the step without loss or
    duplicates. Returns all messages reported so far.
    """
    if limit_hours <= 0:
        raise ValueError("limit_hours must be positive")
    messages = queue.timed_messages(read_queue_stream(spark, queue_path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/seen/batch_id={batch_id}"
        if committed_path(spark, path) is None:
            batch.write.parquet(free_path(spark, path))

    query = (
        messages.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _settle(spark, out_dir, messages.schema, round(limit_hours * 3600))


def _number(folder: str) -> int:
    return int(folder.split("=")[1].split("-")[0])


def _settle(spark: SparkSession, out_dir: str, schema: StructType, limit_seconds: int) -> DataFrame:
    """Decide on the open messages with all batches seen, and return the reported ones."""
    settled_schema = StructType([*schema, StructField("outcome", StringType())])

    def settled(folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], settled_schema)
        paths = [f"{out_dir}/settled/{name}" for name in folders]
        return spark.read.schema(settled_schema).parquet(*paths)

    batches = committed_folders(spark, f"{out_dir}/seen")
    steps = sorted(committed_folders(spark, f"{out_dir}/settled"), key=_number)
    settled_to = _number(steps[-1]) if steps else -1
    new = [f"{out_dir}/seen/{name}" for name in batches if _number(name) > settled_to]
    if new:
        arrived, last = spark.read.schema(schema).parquet(*new), settled(steps[-1:])
        newest = arrived.select("second").unionByName(last.where("outcome = 'clock'").select("second"))
        clock = newest.agg(F.max("second")).first()[0]
        waiting = (
            arrived.where(F.col("status") == config.QUEUE_WAITING)
            .join(settled(steps).where("outcome = 'overdue'"), "record_no", "left_anti")
            .unionByName(last.where("outcome = 'open'").drop("outcome"))
            .dropDuplicates(["record_no"])
        )
        # Completions long before or after every open message are skipped in the files.
        first, final = waiting.agg(F.min("second"), F.max("second")).first()
        done = spark.read.schema(schema).parquet(*[f"{out_dir}/seen/{name}" for name in batches]).where(
            (F.col("status") == config.QUEUE_DONE)
            & F.col("second").between(F.lit(first), F.lit(final) + F.lit(limit_seconds))
        )
        is_overdue = F.col("second") + limit_seconds < F.lit(clock)
        outcome = queue.unfinished_messages(waiting, done, limit_seconds).withColumn(
            "outcome", F.when(is_overdue, F.lit("overdue")).otherwise(F.lit("open"))
        )
        clock_row = spark.createDataFrame([(None, None, None, None, None, clock, "clock")], settled_schema)
        step = f"{out_dir}/settled/step={max(map(_number, batches))}"
        outcome.unionByName(clock_row).write.parquet(free_path(spark, step))
        steps = sorted(committed_folders(spark, f"{out_dir}/settled"), key=_number)
    return settled(steps).where("outcome = 'overdue'").select(*OVERDUE_COLUMNS)

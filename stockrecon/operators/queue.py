"""The target ERP's inbound integration queue: monitor, backlog, cancel and trace.

Messages carry their payload (a JSON document naming branch, document key, date and lines)
and the integration's response as Latin-1 bytes. Filters compare the stored text ignoring
its trailing blanks; case and accents matter. A NULL in a tested column excludes a message.
Every operator is a scan with a filter or a map-side-combined aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import is_filled, json_text_field, latin1_text, rtrim, text_eq, ymd_date

VIEW_COLUMNS = [
    "record_no",
    "status",
    "response_text",
    "payload_text",
    "import_date",
    "import_time",
    "origin",
    "interface",
    "branch",
]


def readable(queue: DataFrame) -> DataFrame:
    """Key columns with the response and payload as text."""
    return queue.select(
        "record_no",
        "status",
        latin1_text("response").alias("response_text"),
        latin1_text("payload").alias("payload_text"),
        "import_date",
        "import_time",
        "origin",
        "interface",
        "branch",
    )


def _day_text(day: dt.date | str) -> str:
    if isinstance(day, dt.date):
        return day.strftime("%Y%m%d")
    return str(day)


def _from_time(c: str, from_time: str) -> Column:
    return rtrim(c) >= F.lit(from_time)


def monitor_predicate(
    day: dt.date | str,
    from_time: str,
    token: str,
    origin: str,
    interface: str,
    branch: str,
) -> Column:
    return (
        text_eq("import_date", _day_text(day))
        & _from_time("import_time", from_time)
        & latin1_text("payload").contains(token)
        & text_eq("origin", origin)
        & is_filled("status")
        & text_eq("interface", interface)
        & text_eq("branch", branch)
    )


def queue_monitor(
    queue: DataFrame,
    day: dt.date | str,
    from_time: str,
    token: str,
    origin: str,
    interface: str,
    branch: str,
) -> DataFrame:
    """Messages of one day, from a time on, with a status and a payload holding ``token``."""
    return readable(queue.where(monitor_predicate(day, from_time, token, origin, interface, branch)))


def backlog_predicate(origin: str) -> Column:
    return text_eq("status", config.QUEUE_WAITING) & text_eq("origin", origin)


def queue_backlog(queue: DataFrame, origin: str) -> DataFrame:
    """Every waiting message of one origin, whatever its date."""
    return readable(queue.where(backlog_predicate(origin)))


def cancel_predicate(day: dt.date | str, from_time: str, keep_token: str, origin: str) -> Column:
    """Waiting messages of one day, from a time on, whose payload lacks ``keep_token``."""
    return (
        text_eq("import_date", _day_text(day))
        & _from_time("import_time", from_time)
        & ~latin1_text("payload").contains(keep_token)
        & text_eq("origin", origin)
        & text_eq("status", config.QUEUE_WAITING)
    )


def queue_cancel_candidates(
    queue: DataFrame, day: dt.date | str, from_time: str, keep_token: str, origin: str
) -> DataFrame:
    """Preview of the messages that ``cancel_queue_events`` marks cancelled."""
    return readable(queue.where(cancel_predicate(day, from_time, keep_token, origin)))


def cancel_queue_events(
    queue: DataFrame, day: dt.date | str, from_time: str, keep_token: str, origin: str
) -> DataFrame:
    """The queue with the cancel candidates' status set to ``'X'``; nothing else changes.

    The predicate is evaluated once on the stored row; NULL leaves the row unchanged.
    """
    hit = F.coalesce(cancel_predicate(day, from_time, keep_token, origin), F.lit(False))
    return queue.withColumn(
        "status", F.when(hit, F.lit(config.QUEUE_CANCELLED)).otherwise(F.col("status"))
    ).select(*queue.columns)


def queue_backlog_depth(queue: DataFrame, origin: str) -> DataFrame:
    """Waiting messages of one origin per branch and interface."""
    return (
        queue.where(backlog_predicate(origin))
        .groupBy(rtrim("branch").alias("branch"), rtrim("interface").alias("interface"))
        .agg(F.count(F.lit(1)).alias("waiting"))
    )


def queue_backlog_age(queue: DataFrame, origin: str, day: dt.date) -> DataFrame:
    """Age of the waiting backlog of one origin per branch and interface on ``day``."""
    dated = queue.where(backlog_predicate(origin)).select(
        rtrim("branch").alias("branch"),
        rtrim("interface").alias("interface"),
        ymd_date("import_date").alias("import_day"),
    )
    out = dated.groupBy("branch", "interface").agg(
        F.count(F.lit(1)).alias("waiting"),
        F.min("import_day").alias("oldest_import_date"),
        F.count(F.when(F.col("import_day").isNull(), F.lit(1))).alias("undated"),
    )
    return out.select(
        "branch",
        "interface",
        "waiting",
        "oldest_import_date",
        F.datediff(F.lit(day), F.col("oldest_import_date")).alias("age_days"),
        "undated",
    )


def queue_daily_throughput(queue: DataFrame) -> DataFrame:
    """Messages per import day, origin and status, soft-deleted ones included."""
    return queue.groupBy(
        rtrim("import_date").alias("import_date"),
        rtrim("origin").alias("origin"),
        rtrim("status").alias("status"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def queue_resent_duplicates(queue: DataFrame) -> DataFrame:
    """Payloads queued more than once, with their waiting copies.

    Payloads are equal when their SHA-256 digests and lengths are, which only equal bytes
    bring about; so the payloads themselves are never sorted or shuffled.
    """
    return (
        queue.where(F.col("payload").isNotNull())
        .groupBy(
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            F.octet_length("payload").alias("size"),
        )
        .agg(
            F.min("record_no").alias("first_record_no"),
            F.count(F.lit(1)).alias("copies"),
            F.count(F.when(text_eq("status", config.QUEUE_WAITING), F.lit(1))).alias(
                "waiting_copies"
            ),
            F.min("import_date").alias("first_import_date"),
            F.max("import_date").alias("last_import_date"),
        )
        .where(F.col("copies") >= 2)
        .drop("digest", "size")
    )


def queue_payload_lag(queue: DataFrame) -> DataFrame:
    """Days between each message's document date and its import date.

    The document date is the payload's first ``"data"`` field that holds a valid date.
    """
    days = F.regexp_extract_all(latin1_text("payload"), F.lit('"data":"([0-9]{8})"'), F.lit(1))
    dates = F.filter(F.transform(days, ymd_date), lambda day: day.isNotNull())
    rows = queue.select(
        "record_no",
        F.get(dates, F.lit(0)).alias("payload_date"),
        ymd_date("import_date").alias("import_date"),
    ).where(F.col("payload_date").isNotNull() & F.col("import_date").isNotNull())
    return rows.withColumn(
        "lag_days", F.datediff(F.col("import_date"), F.col("payload_date"))
    )


def queue_document_trace(queue: DataFrame) -> DataFrame:
    """Each document named in payloads (``"chave"``) with its messages and last status."""
    named = queue.select(
        json_text_field(latin1_text("payload"), "chave").alias("doc_key"),
        "record_no",
        "status",
        rtrim("status").alias("status_code"),
    ).where(F.col("doc_key").isNotNull())
    return named.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status_code") == config.QUEUE_WAITING, F.lit(1))).alias("waiting"),
        F.count(F.when(F.col("status_code") == config.QUEUE_DONE, F.lit(1))).alias("done"),
        F.count(F.when(F.col("status_code") == config.QUEUE_ERROR, F.lit(1))).alias("errors"),
        F.max("record_no").alias("last_record_no"),
        F.max_by("status", "record_no").alias("last_status"),
    )


def timed_messages(queue: DataFrame) -> DataFrame:
    """Messages that name a document and carry a valid time, with that time.

    ``second`` counts from 1970 without a time zone, so a clock change moves nothing.
    """
    day, time = ymd_date("import_date"), rtrim("import_time")
    clock = F.when(time.rlike("^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"), F.rpad(time, 8, ":00"))
    parts = [F.substring(clock, at, 2).cast("int") for at in (1, 4, 7)]
    return queue.select(
        "record_no",
        json_text_field(latin1_text("payload"), "chave").alias("doc_key"),
        "branch",
        rtrim("status").alias("status"),
        F.concat(day.cast("string"), F.lit(" "), clock).cast("timestamp_ntz").alias("waiting_since"),
        (
            F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + parts[0] * 3600 + parts[1] * 60 + parts[2]
        ).alias("second"),
    ).where(F.col("doc_key").isNotNull() & F.col("second").isNotNull())


def unfinished_messages(waiting: DataFrame, done: DataFrame, limit_seconds: int) -> DataFrame:
    """The ``waiting`` messages whose document was not done within the limit.

    Time is cut into slots as long as the limit. A document is done in time if its last
    completion in the message's own slot is not earlier than the message, or its first one in
    the next slot is within the limit. So completions shrink to one row per document and slot
    before the join, and a document with very many messages costs no comparison of pairs.
    """
    slot = F.col("second") - F.pmod("second", F.lit(limit_seconds))
    same = done.select("doc_key", slot.alias("slot"), F.col("second").alias("own"), F.lit(None).cast("long").alias("next"))
    before = done.select("doc_key", (slot - limit_seconds).alias("slot"), F.lit(None).cast("long").alias("own"), F.col("second").alias("next"))
    completions = same.unionByName(before).groupBy("doc_key", "slot").agg(
        F.max("own").alias("last_own"), F.min("next").alias("first_next")
    )
    finished = (F.col("last_own") >= F.col("second")) | (F.col("first_next") <= F.col("second") + limit_seconds)
    return (
        waiting.withColumn("slot", slot)
        .join(completions, ["doc_key", "slot"], "left")
        .where(~F.coalesce(finished, F.lit(False)))
        .select(*waiting.columns)
    )


def queue_failure_reasons(queue: DataFrame) -> DataFrame:
    """Failed messages per branch and response text, with the documents each reason holds up.

    ``unresolved`` counts the documents whose latest message, of any reason, is not done.
    Failures are reduced to one row per branch, reason and document before they meet the
    documents' last status, so neither a frequent reason nor a crowded document fills a task.
    """
    failures = (
        queue.where(rtrim("status") == config.QUEUE_ERROR)
        .groupBy(
            rtrim("branch").alias("branch"),
            latin1_text("response").alias("reason"),
            json_text_field(latin1_text("payload"), "chave").alias("doc_key"),
        )
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.min("import_date").alias("first_date"),
            F.max("import_date").alias("last_date"),
        )
    )
    last = queue_document_trace(queue).select(
        "doc_key", rtrim("last_status").eqNullSafe(config.QUEUE_DONE).alias("resolved")
    )
    return (
        failures.join(last, "doc_key", "left")
        .groupBy("branch", "reason")
        .agg(
            F.sum("errors").alias("errors"),
            F.count("doc_key").alias("documents"),
            F.count(F.when(~F.col("resolved"), F.lit(1))).alias("unresolved"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def queue_snapshot(queue: DataFrame) -> DataFrame:
    """The queue with readable text, trimmed codes and the import date as a date."""
    return queue.select(
        "record_no",
        rtrim("status").alias("status"),
        latin1_text("response").alias("response_text"),
        latin1_text("payload").alias("payload_text"),
        "import_date",
        ymd_date("import_date").alias("import_day"),
        "import_time",
        rtrim("origin").alias("origin"),
        rtrim("interface").alias("interface"),
        rtrim("branch").alias("branch"),
        "deleted",
    )

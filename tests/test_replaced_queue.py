"""Streams over the queue follow added files and start anew once a file was replaced."""

from __future__ import annotations

import shutil
import tempfile

from pyspark.sql import functions as F

from stockrecon.plans import queries
from tests.builders import frame, tables


def test_a_replaced_queue_file_is_counted_anew(spark):
    root = tempfile.mkdtemp(prefix="replaced-queue-")

    def put(name: str, first: int, last: int) -> None:
        rows = frame(spark, "integration_queue", [{"record_no": n} for n in range(first, last)])
        single = tempfile.mkdtemp(prefix="queue-file-") + "/t"
        rows.coalesce(1).write.parquet(single)
        found = spark.read.parquet(single).select(F.input_file_name()).first()[0].removeprefix("file://")
        shutil.copyfile(found, f"{root}/{name}")

    def counted() -> int:
        return queries.queue_arrivals_stream_counts(spark, root).agg(F.sum("messages")).first()[0]

    put("integration_queue.parquet", 0, 64)
    assert counted() == 64 and counted() == 64
    put("integration_queue.parquet", 100, 130)
    assert counted() == 30 and counted() == 30


def test_resend_job_keeps_keys_as_stored(spark):
    """A document key with trailing blanks names another document than one without."""
    root = tempfile.mkdtemp(prefix="padded-keys-")
    given = tables(
        spark,
        inbound_header=[{"doc_key": "D1  ", "move_type": "T817"}, {"doc_key": "D2", "move_type": "T817"}],
        inbound_item=[{"doc_key": "D1"}, {"doc_key": "D2"}],
        move_type=[{"move_type": "T817", "profile": "ABT0103"}],
    )
    for name, rows in given.overrides.items():
        rows.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    job = queries.slaughter_resend_job(spark, root).select("doc_key").collect()
    assert job == queries.resend_worklist(spark, root).select("doc_key").collect() and [r[0] for r in job] == ["D2"]

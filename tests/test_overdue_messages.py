"""Messages that wait too long are reported once, in any order of arrival and across restarts."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from stockrecon.streaming.queue_stream import queue_overdue_stream
from tests.builders import frame

START = dt.datetime(2025, 3, 28, 22, 0)


def message(number: int, hours: float, status: str, doc: str = "D1", **columns) -> dict:
    at = START + dt.timedelta(hours=hours)
    return {
        "record_no": number, "status": status, "payload": f'{{"chave":"{doc}"}}'.encode(),
        "import_date": f"{at:%Y%m%d}", "import_time": f"{at:%H:%M:%S}", **columns,
    }


class Queue:
    def __init__(self, spark):
        self.spark = spark
        self.folder, self.out = tempfile.mkdtemp(prefix="overdue-queue-"), tempfile.mkdtemp(prefix="overdue-")

    def arrive(self, *rows: dict) -> None:
        frame(self.spark, "integration_queue", list(rows)).coalesce(1).write.mode("append").parquet(self.folder)

    def overdue(self) -> list[int]:
        found = queue_overdue_stream(self.spark, self.folder, self.out, 24).collect()
        return sorted(row.record_no for row in found)


def test_limits_are_inclusive_and_odd_messages_are_left_out(spark):
    queue = Queue(spark)
    queue.arrive(
        message(1, 0, "1 ", "in time"), message(2, 24, "2", "in time"),
        message(3, 0, "1", "late"), message(4, 24.001, "2", "late"),
        message(5, 5, "1", "before"), message(6, 4.9, "2", "before"),
        message(7, 6, "1", "same"), message(8, 6, "2 ", "same"),
        message(9, 16, "1", "at the limit"), message(10, 40, "3", "newest"),
        message(11, 15.9, "1", "beyond it", import_time="13:54"),
        message(12, 0, "1", import_time="24:00"), message(13, 0, "1", import_date="20250230"),
        message(14, 0, "1", payload=None), message(15, 900, "3", payload=b"{}"),
    )
    assert queue.overdue() == [3, 5, 11]


def test_a_queue_without_waiting_messages_reports_none(spark):
    queue = Queue(spark)
    queue.arrive()
    assert queue.overdue() == []
    queue.arrive(message(1, 0, "2"), message(2, 50, "3"))
    assert queue.overdue() == []


def test_each_message_is_reported_once_across_restarts(spark):
    queue = Queue(spark)
    queue.arrive(message(1, 0, "1"), message(2, 10, "1", "D2"), message(3, 12, "3", "D3"))
    assert queue.overdue() == []
    queue.arrive(message(4, 30, "3", "D3"))
    assert queue.overdue() == [1]
    assert queue.overdue() == [1]
    queue.arrive(message(1, 0, "1"), message(5, 11, "2", "D2"), message(6, 90, "3", "D3"))
    assert queue.overdue() == [1]
    queue.arrive(message(7, 9, "1", "D2"), message(8, 20, "1", "D2"))
    assert queue.overdue() == [1, 8]


def test_a_step_cut_off_is_repeated(spark):
    queue = Queue(spark)
    queue.arrive(message(1, 0, "1"), message(2, 30, "3"))
    # An earlier call ended while it wrote what it had settled.
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{queue.out}/settled/step=0"
    )
    assert queue.overdue() == [1]


@pytest.mark.parametrize("seed", range(2))
def test_files_in_any_order_match_comparing_all_messages(spark, seed):
    rng = random.Random(seed)
    drawn = [(n, rng.randrange(0, 200), rng.choice("1123"), f"D{rng.randrange(12)}") for n in range(150)]
    newest = max(hours for _, hours, _, _ in drawn)
    expected = [
        n
        for n, hours, status, doc in drawn
        if status == "1" and hours + 24 < newest
        and not any(s == "2" and d == doc and hours <= h <= hours + 24 for _, h, s, d in drawn)
    ]
    queue = Queue(spark)
    rng.shuffle(drawn)
    for part in range(3):
        queue.arrive(*[message(*row) for row in drawn[part::3]])
    assert queue.overdue() == expected

"""Repairs publish both tables at once, share unchanged folders and survive a cut-off run."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from stockrecon.plans import jobs, queries
from stockrecon.sources.storage import job_dir
from stockrecon.sources.versions import VersionedTables
from tests.builders import tables

MARKER = "ORIGEM.PLEA001"


def blocked_tables(spark):
    """Two branches: one with a blocking posting and a closed order, one without either."""
    return tables(
        spark,
        ledger=[
            {"record_no": 1, "branch": "0102  ", "note": MARKER}, {"record_no": 2, "branch": "0102"},
            {"record_no": 3, "branch": "0103"}, {"record_no": 4, "branch": "0103", "note": MARKER, "deleted": "*"},
            {"record_no": 5, "branch": "0102", "issue_date": "", "note": MARKER, "reversed": None},
        ],
        production_order=[
            {"record_no": 1, "close_date": "20250401"}, {"record_no": 2, "branch": "0103"},
            {"record_no": 3, "branch": "0103", "close_date": "20250401", "target_product": "MANUTENCAO   "},
        ],
    )


def state(store, version):
    rows = store.read(version, "ledger").select("record_no", "deleted", "deleted_record_no").collect()
    orders = store.read(version, "production_order").select("record_no", "due_date", "close_date").collect()
    return sorted(map(tuple, rows)), sorted(map(tuple, orders))


def test_repair_of_one_branch_is_one_version_and_leaves_other_folders(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))
    given = blocked_tables(spark)
    repaired = jobs.integration_repair_job(store, given, "r1").collect()
    assert sorted((r.table_name, r.record_no, r.branch) for r in repaired) == [
        ("ledger", 1, "0102  "), ("production_order", 1, "0102"),
    ]
    first, second = (store.version(n) for n in store.versions())
    for table in ("ledger", "production_order"):
        before, after = first.tables[table], second.tables[table]
        assert before.keys() == after.keys()
        assert {name for name in before if before[name] != after[name]} == {"0102-202503"}
    old, new = state(store, first), state(store, second)
    assert old[0][0] == (1, "", 0) and new[0][0] == (1, "*", 1) and old[0][1:] == new[0][1:]
    assert old[1][0][2] == "20250401" and new[1][0] == (1, "", "") and old[1][1:] == new[1][1:]

    again = jobs.integration_repair_job(store, given, "r1").collect()
    assert sorted(again) == sorted(repaired) and len(store.versions()) == 2
    assert jobs.integration_repair_job(store, given, "r2").collect() == []
    assert len(store.versions()) == 2


def test_a_cut_off_repair_changes_nothing_and_goes_on_later(spark, monkeypatch):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))
    publish = VersionedTables.publish

    def cut_off(self, before, run_id, changed):
        if run_id == "r1":
            raise InterruptedError("the run ends between writing and publishing")
        return publish(self, before, run_id, changed)

    monkeypatch.setattr(VersionedTables, "publish", cut_off)
    with pytest.raises(InterruptedError):
        jobs.integration_repair_job(store, blocked_tables(spark), "r1")
    before = state(store, store.latest())
    assert store.versions() == [1] and before[0][0] == (1, "", 0)
    # The cut-off run may also have left a data folder half written.
    for mark in glob.glob(f"{store.root}/data/ledger/r1-1/_SUCCESS"):
        os.remove(mark)
    monkeypatch.undo()
    assert jobs.integration_repair_job(store, blocked_tables(spark), "r1").count() == 2
    assert store.versions() == [1, 2] and state(store, store.latest())[0][0] == (1, "*", 1)
    assert state(store, store.version(1)) == before


def test_two_repairs_of_one_version_do_not_both_publish(spark):
    store = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))
    jobs.integration_repair_job(store, blocked_tables(spark), "r1")
    with pytest.raises(RuntimeError, match="another run"):
        store.publish(store.version(1), "late", {})
    assert store.latest().run_id == "r1"


def test_repair_within_a_branch_and_period(spark):
    given = blocked_tables(spark)
    for scope, expected in [(("0103", None, None), 0), (("0102", "20250310", "20250310"), 2), (("0102", "20250311", None), 0)]:
        store = VersionedTables(spark, tempfile.mkdtemp(prefix="versions-"))
        assert jobs.integration_repair_job(store, given, "r", *scope).count() == expected


@pytest.mark.parametrize(
    ("name", "job", "table", "params"),
    [
        ("cancel_queue_events", "queue_cancel", "integration_queue",
         {"day": "20260630", "from_time": "10:19", "keep_token": "20260630", "origin": "SRC"}),
        ("soft_delete_movements", "ledger_soft_delete", "ledger",
         {"branch": "0102", "start": "20240101", "end": "20261231", "marker": MARKER}),
        ("reopen_production_orders", "production_order_reopen", "production_order",
         {"branch": "0102", "start": "20240101", "end": "20261231", "doc_prefix": None}),
    ],
)
def test_snapshots_are_whole_after_an_earlier_attempt_was_cut_off(spark, data_root, name, job, table, params):
    tables_dir = str(data_root / "sf0.001")
    run = queries.run_id_for(name, tables_dir, spark, **params)
    os.makedirs(f"{job_dir(spark, job, run)}/snapshot")
    rows = getattr(queries, name)(spark, tables_dir).count()
    assert rows == spark.read.parquet(f"{tables_dir}/{table}.parquet").count() > 0

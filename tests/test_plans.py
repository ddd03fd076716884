"""Plan checks: no query runs Python per row or pairs rows without a join key, and filters
reach the Parquet scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from stockrecon.plans import queries

NAMES = sorted(
    name
    for name, fn in vars(queries).items()
    if inspect.isfunction(fn)
    and fn.__module__ == queries.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_rows_or_cartesian_products(spark, data_root, name):
    df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    plan = _plan(df)
    assert not [word for word in FORBIDDEN if word in plan]


def test_monitor_filters_reach_the_scan(spark, data_root):
    plan = _plan(queries.queue_monitor(spark, str(data_root / "sf0.001")))
    assert "StringStartsWith(import_date,20260630)" in plan
    assert "StringStartsWith(origin,SRC)" in plan


def test_item_scan_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(queries.reconcile_items(spark, str(data_root / "sf0.001")))
    assert "struct<doc_key:string,item_no:int,subitem_no:int,product:string,qty:decimal(15,3),aux_qty:decimal(15,3)>" in plan
    assert "StringStartsWith(branch,220)" in plan

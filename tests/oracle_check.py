"""Compare a Spark result with the result of SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "inbound_header",
    "inbound_item",
    "outbound_header",
    "outbound_item",
    "move_type",
    "product",
    "product_ref",
    "product_xref",
    "ledger",
    "production_order",
    "integration_queue",
    "maintenance_response",
]


def duckdb_rows(tables_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = tables_dir / f"{name}.parquet"
        source = f"{path}/*.parquet" if path.is_dir() else str(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value: object) -> object:
    if isinstance(value, float):
        return round(value, 6) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, tables_dir: Path, sql: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as a multiset, or in order); return the count."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == columns
    actual = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in actual] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        a, e = normalised(actual), normalised(expected)
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        assert a == e, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)} rows)"
    return len(actual)

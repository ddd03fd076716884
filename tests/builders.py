"""Small hand-built tables for unit tests.

Every row is made up for the tests: codes, keys and quantities only mimic the shape of the
two ERPs' data. Unset columns take the values of a clean, fully integrated item.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from stockrecon.sources.schemas import TABLE_SCHEMAS
from stockrecon.sources.tables import Tables

DAY = dt.date(2025, 3, 10)

DEFAULTS = {
    "inbound_header": dict(
        doc_key="000000101", move_type="T101", branch="220", stock_date=DAY, move_date=DAY,
        doc_no="5001",
    ),
    "outbound_header": dict(
        doc_key="000000202", move_type="T101", branch="220", stock_date=DAY, move_date=DAY,
        doc_no="5002",
    ),
    "inbound_item": dict(
        doc_key="000000101", item_no=1, subitem_no=0, product="P1", qty=Decimal("10.000"),
        aux_qty=Decimal("2.000"),
    ),
    "outbound_item": dict(
        doc_key="000000202", item_no=1, subitem_no=0, product="P1", qty=Decimal("10.000"),
        aux_qty=Decimal("2.000"),
    ),
    "move_type": dict(move_type="T101", profile="ABT0104", integrates="S", description="MOV"),
    "product": dict(product="P1", description="PRODUCT ONE"),
    "product_ref": dict(product="P1", sex=None, category="GERAL"),
    "product_xref": dict(target_product="TP1            ", legacy_product="P1", deleted=""),
    "ledger": dict(
        record_no=1, branch="0103", target_product="TP1            ", posting_type="010",
        leg="PR0", order_no="ORD1          ", link_key="", doc_key="000000101           ",
        item_text="1", issue_date="20250310", qty=10.0, aux_qty=2.0, unit="KG", reversed="",
        note="", deleted="", deleted_record_no=0,
    ),
    "production_order": dict(
        record_no=1, order_no="ORD1          ", branch="0102", doc_key="000000101           ",
        target_product="TP1            ", issue_date="20250310", due_date="20250317",
        close_date="        ", deleted=" ",
    ),
    "integration_queue": dict(
        record_no=1, status="1", response=None, payload=b'{"chave":"000000101","data":"20250310"}',
        import_date="20250310", import_time="12:00:00", origin="SRC   ", interface="MOV01",
        branch="0102", deleted=" ",
    ),
    "maintenance_response": dict(
        record_no=1, seq=1, message=None, command="EXECUTE", action="INTEGRAR", branch="220", start_date=None,
        end_date=None, direction="ENTRADA", product="P1", doc_key="000000101", item_no=1, qty=None,
    ),
}


def frame(spark: SparkSession, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` with its declared schema; missing keys take defaults."""
    schema = TABLE_SCHEMAS[name]
    full = [{**DEFAULTS[name], **row} for row in rows]
    return spark.createDataFrame(
        [tuple(r[f.name] for f in schema.fields) for r in full], schema
    )


def tables(spark: SparkSession, **rows: list[dict] | None) -> Tables:
    """Tables where each given table holds the given rows and every other table is empty.

    Pass ``name=[{}]`` for one default row of a table.
    """
    frames = {}
    for name in TABLE_SCHEMAS:
        given = rows.get(name)
        frames[name] = frame(spark, name, given or [])
    return Tables.from_frames(spark, **frames)


def item_case(spark: SparkSession, item=None, ledger=None, xref=None, product=None, header=None):
    """One inbound production item with its lookups; each argument overrides rows."""
    return tables(
        spark,
        inbound_header=header if header is not None else [{}],
        inbound_item=item if item is not None else [{}],
        move_type=[{}],
        product=product if product is not None else [{}],
        product_xref=xref if xref is not None else [{}],
        ledger=ledger if ledger is not None else [{}],
    )

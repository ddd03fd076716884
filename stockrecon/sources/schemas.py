"""Declared schemas of the source ERP and target ERP tables.

Tables are read with these schemas instead of inferring them, so a file with a drifted type
fails at read time rather than deep inside a reconciliation.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


QTY = DecimalType(15, 3)

HEADER = _schema(
    ("doc_key", StringType()),
    ("move_type", StringType()),
    ("branch", StringType()),
    ("stock_date", DateType()),
    ("move_date", DateType()),
    ("doc_no", StringType()),
)

ITEM = _schema(
    ("doc_key", StringType()),
    ("item_no", IntegerType()),
    ("subitem_no", IntegerType()),
    ("product", StringType()),
    ("qty", QTY),
    ("aux_qty", QTY),
)

MOVE_TYPE = _schema(
    ("move_type", StringType()),
    ("profile", StringType()),
    ("integrates", StringType()),
    ("description", StringType()),
)

PRODUCT = _schema(("product", StringType()), ("description", StringType()))

PRODUCT_REF = _schema(
    ("product", StringType()),
    ("sex", StringType()),
    ("category", StringType()),
)

PRODUCT_XREF = _schema(
    ("target_product", StringType()),
    ("legacy_product", StringType()),
    ("deleted", StringType()),
)

LEDGER = _schema(
    ("record_no", LongType()),
    ("branch", StringType()),
    ("target_product", StringType()),
    ("posting_type", StringType()),
    ("leg", StringType()),
    ("order_no", StringType()),
    ("link_key", StringType()),
    ("doc_key", StringType()),
    ("item_text", StringType()),
    ("issue_date", StringType()),
    ("qty", DoubleType()),
    ("aux_qty", DoubleType()),
    ("unit", StringType()),
    ("reversed", StringType()),
    ("note", StringType()),
    ("deleted", StringType()),
    ("deleted_record_no", LongType()),
)

PRODUCTION_ORDER = _schema(
    ("record_no", LongType()),
    ("order_no", StringType()),
    ("branch", StringType()),
    ("doc_key", StringType()),
    ("target_product", StringType()),
    ("issue_date", StringType()),
    ("due_date", StringType()),
    ("close_date", StringType()),
    ("deleted", StringType()),
)

INTEGRATION_QUEUE = _schema(
    ("record_no", LongType()),
    ("status", StringType()),
    ("response", BinaryType()),
    ("payload", BinaryType()),
    ("import_date", StringType()),
    ("import_time", StringType()),
    ("origin", StringType()),
    ("interface", StringType()),
    ("branch", StringType()),
    ("deleted", StringType()),
)

MAINTENANCE_RESPONSE = _schema(
    ("record_no", LongType()),
    ("seq", IntegerType()),
    ("message", StringType()),
    ("command", StringType()),
    ("action", StringType()),
    ("branch", StringType()),
    ("start_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
    ("direction", StringType()),
    ("product", StringType()),
    ("doc_key", StringType()),
    ("item_no", IntegerType()),
    ("qty", DoubleType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "inbound_header": HEADER,
    "outbound_header": HEADER,
    "inbound_item": ITEM,
    "outbound_item": ITEM,
    "move_type": MOVE_TYPE,
    "product": PRODUCT,
    "product_ref": PRODUCT_REF,
    "product_xref": PRODUCT_XREF,
    "ledger": LEDGER,
    "production_order": PRODUCTION_ORDER,
    "integration_queue": INTEGRATION_QUEUE,
    "maintenance_response": MAINTENANCE_RESPONSE,
}

# Code columns of each table: fixed-width codes whose trailing blanks carry no meaning.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "inbound_header": ("doc_key", "move_type", "branch"),
    "outbound_header": ("doc_key", "move_type", "branch"),
    "inbound_item": ("doc_key", "product"),
    "outbound_item": ("doc_key", "product"),
    "move_type": ("move_type", "profile", "integrates"),
    "product": ("product",),
    "product_ref": ("product", "sex"),
    "product_xref": ("target_product", "legacy_product", "deleted"),
    "ledger": (
        "branch", "target_product", "posting_type", "leg", "order_no", "link_key", "doc_key",
        "unit", "reversed", "deleted",
    ),
    "production_order": ("order_no", "branch", "doc_key", "target_product", "deleted"),
    "integration_queue": ("status", "origin", "interface", "branch", "deleted"),
}

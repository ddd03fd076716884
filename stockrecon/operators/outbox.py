"""Requests addressed to the target ERP's maintenance procedure, and its responses.

The maintenance procedure replays or reverses the integration of one document item. A run
emits one request per bad item (or one bulk request carrying the caller's filters) as rows
of an outbox table; nothing is called from inside a Spark task, since tasks can be retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockrecon import config

REQUEST_COLUMNS = [
    "branch",
    "start_date",
    "end_date",
    "action",
    "direction",
    "product",
    "doc_key",
    "item_no",
    "command",
]

# Declared result of the maintenance procedure.
RESPONSE_SCHEMA = StructType(
    [
        StructField("seq", IntegerType()),
        StructField("message", StringType()),
        StructField("command", StringType()),
        StructField("action", StringType()),
        StructField("branch", StringType()),
        StructField("start_date", TimestampNTZType()),
        StructField("end_date", TimestampNTZType()),
        StructField("direction", StringType()),
        StructField("product", StringType()),
        StructField("doc_key", StringType()),
        StructField("item_no", IntegerType()),
        StructField("qty", DoubleType()),
    ]
)


def _params(branch, start, end, action, direction, product):
    return [
        F.lit(str(branch)).alias("branch"),
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        F.lit(action).alias("action"),
        F.lit(direction).alias("direction"),
        F.lit(product).alias("product"),
    ]


def maintenance_requests(
    worklist: DataFrame,
    branch: str,
    start: dt.date,
    end: dt.date,
    action: str = config.ACTION_INTEGRATE,
    direction: str = config.ALL,
    product: str = config.ALL,
    command: str = config.COMMAND_PREVIEW,
) -> DataFrame:
    """One request per bad (document, item) pair; the caller's parameters pass unchanged."""
    return worklist.select(
        *_params(branch, start, end, action, direction, product),
        F.col("doc_key"),
        F.col("item_no").cast("string").alias("item_no"),
        F.lit(command).alias("command"),
    )


def maintenance_requests_bulk(
    spark: SparkSession,
    branch: str,
    start: dt.date,
    end: dt.date,
    action: str = config.ACTION_INTEGRATE,
    direction: str = config.ALL,
    product: str = config.ALL,
    doc_key: str = config.ALL,
    item_no: str = config.ALL,
    command: str = config.COMMAND_PREVIEW,
) -> DataFrame:
    """The single request that hands the caller's filters to the procedure unchanged."""
    return spark.range(1).select(
        *_params(branch, start, end, action, direction, product),
        F.lit(doc_key).alias("doc_key"),
        F.lit(str(item_no)).alias("item_no"),
        F.lit(command).alias("command"),
    )


def maintenance_results(*responses: DataFrame) -> DataFrame:
    """Responses collected in the procedure's declared schema, ordered by sequence."""
    frames = [
        r.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA.fields])
        for r in responses
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.orderBy(F.col("seq").cast("int").asc_nulls_first())

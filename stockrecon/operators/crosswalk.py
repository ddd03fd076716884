"""Branch and product crosswalks between the source ERP and the target ERP."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon import config
from stockrecon.functions import ci_key, is_blank, rtrim
from stockrecon.sources.tables import Tables


def branch_expr(c: Column, to: str) -> Column:
    """Map a branch code (either code of a pair) to ``source``, ``target`` or ``label``.

    Unknown codes pass through unchanged.
    """
    index = {"source": 0, "target": 1, "label": 2}[to]
    out = None
    for pair in config.BRANCH_PAIRS:
        cond = c.isin(pair[0], pair[1])
        out = F.when(cond, F.lit(pair[index])) if out is None else out.when(cond, F.lit(pair[index]))
    return out.otherwise(c)


def branch_known(c: Column) -> Column:
    codes = [code for pair in config.BRANCH_PAIRS for code in pair[:2]]
    return c.isin(codes)


def branch_crosswalk(tables: Tables) -> DataFrame:
    """One row per distinct trimmed branch code of the source headers, with its pair."""
    branches = (
        tables.inbound_header.select(rtrim("branch").alias("branch"))
        .unionByName(tables.outbound_header.select(rtrim("branch").alias("branch")))
        .where(F.col("branch").isNotNull())
        .distinct()
    )
    b = F.col("branch")
    return branches.select(
        b.alias("branch"),
        branch_expr(b, "source").alias("source_code"),
        branch_expr(b, "target").alias("target_code"),
        branch_expr(b, "label").alias("label"),
        branch_known(b).alias("known"),
    )


def live_xref(tables: Tables) -> DataFrame:
    """Live crosswalk rows keyed by the normalised legacy code.

    Columns: ``product_ci`` (legacy code, upper-cased, trailing blanks removed) and
    ``target_product`` (trailing blanks removed). Broadcast when proven small.
    """
    xref = tables.product_xref.where(
        is_blank("deleted") & F.col("legacy_product").isNotNull()
    ).select(
        ci_key("legacy_product").alias("product_ci"),
        rtrim("target_product").alias("target_product"),
    )
    return tables.lookup("product_xref", xref)


def add_target_product(df: DataFrame, tables: Tables, code_col: str) -> DataFrame:
    """Left-join each row to every live target product of its legacy code.

    Codes compare ignoring case and trailing blanks; accents count. Unmapped rows stay with a
    NULL ``target_product``; a code with two live targets gives two rows.
    """
    keyed = df.withColumn("product_ci", ci_key(code_col))
    return keyed.join(live_xref(tables), "product_ci", "left").drop("product_ci")


def product_crosswalk(tables: Tables) -> DataFrame:
    """Each distinct source product code with each of its live target products."""
    codes = tables.product.select("product").where(F.col("product").isNotNull()).distinct()
    return add_target_product(codes, tables, "product").select("product", "target_product")

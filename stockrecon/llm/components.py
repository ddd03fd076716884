"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One pass: every node's larger neighbours, then its smaller ones, move to the smallest
    node that it knows. Components stay as they are and become flatter."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = (
        both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    ).distinct()
    # Every link now points from the larger node to the smaller one.
    down = larger.groupBy("a").agg(F.min("b").alias("least"))
    return (
        larger.join(down, "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        .where("a != b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    ``links`` has two columns of ids. Only nodes with a link to another node are returned,
    each once. The passes (about the logarithm of the longest path) stop when nothing moves.
    """
    links = links.toDF("a", "b").where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links, before = staged(links.distinct(), "links"), None
    while True:
        mark = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        links, before = staged(_towards_smallest(links), "links"), mark

"""Exact duplicates by a persistent index of text digests.

The index is a table with one row per distinct text, bucketed by digest and sorted within
each bucket. New texts are found by a sort-merge anti-join against it, which reads the index
in place, and are appended. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged
from stockrecon.sources.storage import shared_dir

BLANKS = " \t\n\x0b\x0c\r"
HEAVY_SHARE = 1000


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``length`` (code points) and ``digest``: SHA-256 of the text without blanks.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(text).cast("long").alias("length"),
        F.unhex(F.sha2(F.translate(text, BLANKS, "").cast("binary"), 256)).alias("digest"),
    )


class DigestIndex:
    """A bucketed table of the texts seen so far: digest, keep_id, group_size.

    ``path`` is the index's folder, by default a new one in the shared folder. Opening an
    existing folder continues it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.path = path or f"{shared_dir(spark)}/corpus/digest-index-{uuid.uuid4().hex}"
        self.table = "digest_index_" + uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{self.path}'"
        )

    def add(self, digests: DataFrame) -> None:
        """Append the texts of ``digests`` (see ``text_digests``) that the index lacks.

        Of equal texts the longest original, then the smallest doc_id, is the one to keep.
        Texts that an earlier call added keep their row, and adding a batch twice adds nothing.
        """
        known = self.spark.table(self.table)
        # A null doc_id comes last, so it is kept only where no copy has a doc_id.
        best = F.max(F.struct("length", (-F.col("doc_id")).alias("order")))
        new = (
            digests.groupBy("digest")
            .agg(best.alias("best"), F.count("*").alias("group_size"))
            .select("digest", (-F.col("best.order")).alias("keep_id"), "group_size")
            .join(known.select("digest").hint("merge"), "digest", "left_anti")
        )
        (
            staged(new, "new-digests")
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .option("path", self.path)
            .saveAsTable(self.table)
        )

    def lookup(self, digests: DataFrame) -> DataFrame:
        """``digests`` with the ``keep_id`` and ``group_size`` of each text.

        Texts that hold at least a thousandth of all rows, of which there are at most a
        thousand, are broadcast, so no task gets all copies of one text.
        """
        groups = self.spark.table(self.table)
        total = groups.agg(F.sum("group_size")).first()[0] or 0
        heavy = F.col("group_size") * HEAVY_SHARE >= total
        crowded = F.broadcast(groups.where(heavy))
        return digests.join(crowded, "digest").unionByName(
            digests.join(crowded.select("digest"), "digest", "left_anti").join(
                groups.where(~heavy), "digest"
            )
        )


def exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Group documents whose texts are equal once blanks are removed.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document of the group that
    stays: the longest original text, then the smallest doc_id), ``group_size``, ``kept`` and
    ``text_sha256``. With ``index_path``, texts added to that index earlier count as seen: the
    document of the earlier batch stays, and ``group_size`` is that of the batch which
    brought the text.

    Null and empty texts are equal to each other. A row without a doc_id stays only if its
    whole group has none. Rows that repeat a doc_id stay or go together.
    """
    digests = staged(text_digests(docs), "digests")
    index = DigestIndex(docs.sparkSession, index_path)
    index.add(digests)
    return index.lookup(digests).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )

"""Leave out rows that cannot match before a join moves their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id may be in ``ids``: all that are, and a few others.

    A filter of ``FILTER_BITS`` bits, 8 MB whatever the number of ids, goes to every task. The
    more ids there are, the fewer rows it leaves out; a join must follow in any case.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (
        ids.where("doc_id is not null")
        .select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 64).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .toPandas()
    )
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    sent = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("filter_slot").to_numpy().astype(np.uint64)
            hit = sent.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)
            yield batch.drop_columns(["filter_slot"]).filter(pa.array(hit.astype(bool)))

    return docs.withColumn("filter_slot", slot).mapInArrow(run, docs.schema)

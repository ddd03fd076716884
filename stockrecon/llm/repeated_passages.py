"""Passages that an earlier document has already, by parsing relative to all others.

Every document is cut into factors at places that depend on its words alone, so equal passages
are cut alike wherever they occur. The factors of all documents are the reference; its index is
spread over tasks by hash. A factor that an earlier document has as a whole is a duplicate
passage. Where only part of a factor is shared, as at both ends of a copied passage, its
windows of ``WINDOW`` words are compared one by one.

A factor is a run of windows that share one anchor: the smallest hash among the phrases of
``PHRASE`` words inside the window. Equal windows have equal anchors, so only factors whose
anchor occurs in several documents are looked at any further, and the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.staging import staged
from stockrecon.llm.wordhash import Words, words

WINDOW = 50
PHRASE = 25

_FACTOR = pa.struct(
    [("anchor", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]
)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _factors(part: Words) -> tuple[np.ndarray, pa.Array]:
    """Number of factors of each row, and the factors; first and last are windows of a row."""
    at, hashes = part.phrases(PHRASE)
    starts, _ = part.phrases(WINDOW)
    rows = part.last - part.first
    if not len(starts):
        return np.zeros(rows, dtype=np.int64), pa.array([], _FACTOR)
    dense = np.full(len(part.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    dense[at] = hashes
    anchors = _sliding_min(dense, WINDOW - PHRASE + 1)[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)
    begin = np.flatnonzero(new)
    first, last = starts[begin], starts[np.append(begin[1:], len(starts)) - 1]
    row = part.row_of_word()[first]
    arrays = [
        pa.array(anchors[begin].view(np.int64)),
        pa.array(part.passages(first, last + WINDOW).view(np.int64)),
        pa.array((first - part.offsets[row]).astype(np.int32)),
        pa.array((last - part.offsets[row]).astype(np.int32)),
    ]
    return np.bincount(row, minlength=rows), pa.StructArray.from_arrays(arrays, fields=list(_FACTOR))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for part in words(batch.column("text"), lower=False):
            counts, factors = _factors(part)
            digests = [
                hashlib.sha256(b" ".join((text.as_py() or b"").split())).hexdigest()
                for text in texts.slice(part.first, len(counts))
            ]
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(part.first, len(counts)).cast(pa.int64()),
                    pa.array(part.counts, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets), factors),
                ],
                ["doc_id", "n_words", "whole_sha256", "factors"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the given ranges of each text."""
    for batch in batches:
        ranges = batch.column("ranges").to_pylist()
        for part in words(batch.column("text"), lower=False):
            at, hashes = part.phrases(WINDOW)
            wanted = np.zeros(len(part.hashes) + 1, dtype=np.int32)
            for row in range(part.last - part.first):
                for span in ranges[part.first + row] or ():
                    wanted[min(part.offsets[row] + span["first"], len(part.hashes))] += 1
                    wanted[min(part.offsets[row] + span["last"] + 1, len(part.hashes))] -= 1
            use = np.cumsum(wanted)[at] > 0
            row = part.row_of_word()[at[use]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row + part.first)),
                    pa.array(hashes[use].view(np.int64)),
                    pa.array((at[use] - part.offsets[row]).astype(np.int32)),
                ],
                ["doc_id", "window", "first"],
            )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        texts = batch.column("text").cast(pa.binary())
        for text, spans in zip(texts, batch.column("spans").to_pylist(), strict=True):
            tokens = (text.as_py() or b"").split()
            kept, at = [], 0
            for span in sorted(spans, key=lambda span: span["first"]):
                kept += tokens[at : span["first"]]
                at = max(at, span["last"] + WINDOW)
            kept += tokens[at:]
            removed.append(len(tokens) - len(kept))
            digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), batch.column("spans")],
            ["doc_id", "n_removed", "kept_sha256", "spans"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Mark the words of each document that lie in a passage of an earlier one.

    A window is ``WINDOW`` consecutive words of one document. It is repeated if the same words
    also stand in a document with a smaller doc_id. Returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` (words inside repeated windows), ``kept_sha256`` (digest of the
    other words, joined by blanks) and ``spans`` (first and last repeated window of each run).

    Null, empty and short texts have no window and stay whole, as do rows without a doc_id.
    Passages that occur only inside one document stay. Rows that repeat a doc_id count as
    copies of one document, and what is repeated in one is removed from all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parsed = staged(
        docs.mapInArrow(
            _parse,
            "doc_id long, n_words long, whole_sha256 string, "
            "factors array<struct<anchor:long,content:long,first:int,last:int>>",
        ),
        "factors",
    )
    factors = parsed.where("doc_id is not null").select("doc_id", F.inline("factors"))
    shared = (
        factors.groupBy("anchor")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .where("earliest < latest")
        .select("anchor")
    )
    common = staged(factors.join(shared, "anchor"), "common-factors")
    # Owners and windows found more than once are written before they are joined, so Spark can
    # split the rows of a very common passage over several tasks.
    owners = staged(
        common.groupBy("anchor", "content")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
        .where("owner < latest")
        .drop("latest"),
        "owners",
    )
    common = common.join(owners, ["anchor", "content"], "left").withColumn(
        "owner", F.coalesce("owner", "doc_id")
    )
    # Copies of a whole factor are settled; its first owner stands for all in the comparison
    # of single windows.
    whole = common.where("owner < doc_id").select("doc_id", "first", "last")
    span = F.struct("first", "last")
    texts = staged(
        docs.join(
            common.groupBy("doc_id").agg(
                F.collect_list(F.when(F.col("owner") == F.col("doc_id"), span)).alias("ranges")
            ),
            "doc_id",
        ),
        "texts",
    )
    windows = staged(texts.mapInArrow(_windows, "doc_id long, window long, first int"), "windows")
    earliest = staged(
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .where("earliest < latest")
        .drop("latest"),
        "repeated-windows",
    )
    single = (
        windows.join(earliest, "window")
        .where("earliest < doc_id")
        .select("doc_id", "first", F.col("first").alias("last"))
    )
    spans = whole.union(single).groupBy("doc_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    changed = (
        texts.select("doc_id", "text")
        .join(spans, "doc_id")
        .mapInArrow(
            _remove,
            "doc_id long, n_removed long, kept_sha256 string, spans array<struct<first:int,last:int>>",
        )
        .dropDuplicates(["doc_id", "kept_sha256"])
    )
    return parsed.drop("factors").join(changed, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
    )

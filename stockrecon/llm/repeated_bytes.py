"""Strings of bytes that occur more than once in a corpus, by sorting suffixes.

A full suffix array has a suffix for every byte. Here a suffix starts only where the text itself
says so: at the smallest hash among ``SPACING`` neighbouring seeds, so equal passages have
suffixes at equal places. Starts that are followed by text found nowhere else are left out; that
saves work and decides nothing. The other suffixes are sorted, once read forwards and once
backwards, and the lengths that neighbours share give the repeated strings. Only passages barely
longer than ``LENGTH`` can hide between two starts. There every suffix is sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.prefilter import likely_in
from stockrecon.llm.repeated_passages import _sliding_min
from stockrecon.llm.staging import staged
from stockrecon.llm.suffix_sort import Suffix, longest_shared
from stockrecon.llm.wordhash import mix

LENGTH = 400
SPACING = 128
SEED = 16
FOLLOWING = LENGTH - SPACING
PART_BYTES = 1 << 20
BROADCAST_BYTES = 1 << 26
AROUND_VALUES = 1 << 20
# Texts are told apart by the beginning of their digest.
ID_BYTES = 8

_BASE = 0x9E3779B97F4A7C15
_size = PART_BYTES + 4 * LENGTH
_FORTH, _BACK = (np.full(_size, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
for _table in (_FORTH, _BACK):
    _table[0] = 1
    np.multiply.accumulate(_table, out=_table)
_START = pa.struct([("at", pa.int32()), ("following", pa.int64()), ("seed", pa.int64())])
_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _FORTH[: len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, length: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes, of all or those that start at ``at``."""
    if at is None:
        count = max(len(sums) - length, 0)
        return mix((sums[length:] - sums[:count]) * _BACK[:count])
    return mix((sums[at + length] - sums[at]) * _BACK[at])


def _parts(size: int) -> Iterator[tuple[int, int, int, int]]:
    """A text's parts of ``PART_BYTES`` and, around each, the bytes that its starts depend on."""
    for first in range(0, size, PART_BYTES):
        last = min(first + PART_BYTES, size)
        yield first, last, max(first - SPACING, 0), min(last + LENGTH, size)


def _starts(text: bytes) -> np.ndarray:
    """Where suffixes start, the hashes of the ``FOLLOWING`` bytes from there, and their seeds'."""
    found = [np.zeros((3, 0), dtype=np.int64)]
    for first, last, low, high in _parts(len(text)):
        sums = _sums(np.frombuffer(text, dtype=np.uint8)[low:high].astype(np.uint64))
        seeds = _hashes(sums, SEED)
        if len(seeds) < SPACING:
            continue
        # A seed is chosen if it is the smallest of some SPACING neighbours: then the largest of
        # the minima around it is its own hash.
        least = np.zeros(len(seeds) + SPACING - 1, dtype=np.uint64)
        least[SPACING - 1 : len(seeds)] = _sliding_min(seeds, SPACING)
        at = np.flatnonzero(~_sliding_min(~least, SPACING) == seeds)
        at = at[(at + low >= first) & (at + low < last) & (at + FOLLOWING < len(sums))]
        # Seeds keep their order as signed numbers.
        ranks = (seeds[at] ^ np.uint64(1 << 63)).view(np.int64)
        found.append(np.stack([at + low, _hashes(sums, FOLLOWING, at).view(np.int64), ranks]))
    return np.concatenate(found, axis=1)


def _regular(starts: np.ndarray) -> tuple[np.ndarray, list[dict]]:
    """The starts that are needed, and stretches that repeat one short string again and again.

    Any string well inside of such a stretch is repeated by its neighbour, and the starts at the
    stretch's ends show it to other texts. The ones between are left out.
    """
    at, following, _ = starts
    gap = np.diff(at)
    linked = np.concatenate([[False], (following[1:] == following[:-1]) & (gap <= SPACING), [False]])
    if not linked.any():
        return starts, []
    changes = np.flatnonzero(~linked[1:-1] | np.concatenate([[True], (gap[1:] != gap[:-1]) | ~linked[1:-2]]))
    needed, stretches, reach = np.ones(len(at), dtype=bool), [], LENGTH + SPACING
    for first, last in zip(changes, [*changes[1:], len(gap)], strict=True):
        begin, end = at[first], at[last] + FOLLOWING
        if linked[first + 1] and end - begin > 2 * reach:
            inside = slice(first, last + 1)
            needed[inside] = (at[inside] < begin + reach) | (at[inside] + reach > end)
            stretches.append({"first": int(begin), "last": int(end)})
    return starts[:, needed], stretches


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, found, regular = [], [], [], []
        for value in batch.column("text").cast(pa.binary()):
            text = value.as_py() or b""
            digests.append(hashlib.sha256(text).digest())
            sizes.append(len(text))
            starts, stretches = _regular(_starts(text if len(text) >= LENGTH else b""))
            found.append(starts)
            regular.append(stretches)
        at, following, seeds = np.concatenate(found, axis=1)
        starts = pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(following), pa.array(seeds)], fields=list(_START))
        offsets = np.concatenate([[0], np.cumsum([part.shape[1] for part in found])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array([digest[:ID_BYTES] for digest in digests], pa.binary()),
                pa.array(digests, pa.binary()),
                pa.array(sizes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(offsets), starts),
                pa.array(regular, _SPANS),
            ],
            ["doc_id", "row_key", "text_id", "digest", "n_bytes", "starts", "regular"],
        )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, bytes, np.ndarray]]:
    for text_id, text, at in zip(batch["text_id"], batch["text"].cast(pa.binary()), batch["starts"], strict=True):
        yield text_id.as_py(), text.as_py(), np.sort(at.values.to_numpy())


def _both_ways(batch: pa.RecordBatch) -> Iterator[Suffix]:
    """The suffix from each start on and, numbered below zero, the bytes before it backwards."""
    reach = LENGTH + SPACING
    for text_id, text, starts in _rows(batch):
        for at in starts.tolist():
            yield b">" + text[at : at + reach], text_id, at
            yield b"<" + text[max(at - reach, 0) : at][::-1], text_id, ~at


def _every(batch: pa.RecordBatch) -> Iterator[Suffix]:
    for text_id, text, starts in _rows(batch):
        for at in starts.tolist():
            yield b">" + text[at : at + LENGTH], text_id, at


def _own_strings(starts: list[dict]) -> Iterator[tuple[dict, int, int]]:
    """For each start, in order, where the strings begin whose first ``SPACING`` bytes have no
    smaller seed, nor the same one earlier."""
    for k, start in enumerate(starts):
        first, last, j = start["at"] - SPACING + 1, start["at"], k - 1
        while j >= 0 and starts[j]["at"] >= first:
            if starts[j]["seed"] <= start["seed"]:
                first = starts[j]["at"] + 1
            j -= 1
        for other in starts[k + 1 :]:
            if other["at"] >= last + SPACING:
                break
            if other["seed"] < start["seed"]:
                last = other["at"] - SPACING
        yield start, first, last


def _around_batch(found: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*found, strict=True)) or [[]] * 6
    types = [pa.binary(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
        ["text_id", "at", "following", "least", "most", "hidden"],
    )


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each start, how far before it those strings of ``LENGTH`` bytes begin that may be
    repeated by what the start shares with others in both directions: the least and the most, and
    all whose bytes aren't known to be repeated (``hidden``)."""
    for batch in batches:
        found, held = [], 0
        # One text at a time: as Python objects, the starts of a whole batch would fill the memory.
        for row in range(batch.num_rows):
            text_id, size, starts, shares = (batch[c][row].as_py() for c in ("text_id", "size", "starts", "shares"))
            ahead, behind = {}, {}
            open_bytes = np.ones(size, dtype=bool)
            for share in shares or ():
                at, length = share["at"], share["shared"] - 1
                side, at = (ahead, at) if at >= 0 else (behind, ~at)
                side[at] = max(side.get(at, 0), length)
                if length >= LENGTH:
                    first = at if side is ahead else at - length
                    open_bytes[first : first + length] = False
            open_before = np.concatenate([[0], np.cumsum(open_bytes)])
            for start, first, last in _own_strings(sorted(starts, key=lambda start: start["at"])):
                at = start["at"]
                first = max(first, at - behind.get(at, 0), 0)
                last = min(last, at - LENGTH + ahead.get(at, 0), size - LENGTH)
                if first <= last:
                    strings = np.arange(first, last + 1, dtype=np.int32)
                    hidden = strings[open_before[strings + LENGTH] > open_before[strings]]
                    found.append((text_id, at, start["following"], at - last, at - first, np.int32(at) - hidden))
                    held += len(hidden) + 16
            if held > AROUND_VALUES:
                yield _around_batch(found)
                found, held = [], 0
        yield _around_batch(found)


def _hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each of the given strings of ``LENGTH`` bytes."""
    for batch in batches:
        for text_id, text, strings in zip(batch["text_id"], batch["text"].cast(pa.binary()), batch["strings"], strict=True):
            text, at = text.as_py(), strings.values.field("at").to_numpy()
            data, hashes = np.frombuffer(text, dtype=np.uint8), np.zeros(len(at), dtype=np.uint64)
            for first, last, low, high in _parts(len(text)):
                own = np.flatnonzero((at >= first) & (at < last))
                if len(own):
                    hashes[own] = _hashes(_sums(data[low:high].astype(np.uint64)), LENGTH, at[own] - low)
            yield pa.RecordBatch.from_arrays(
                [pa.array([text_id.as_py()] * len(at), pa.binary()), pa.array(at, pa.int32()),
                 strings.values.field("open"), pa.array(hashes.view(np.int64))],
                ["text_id", "at", "open", "string"],
            )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that overlap or touch as one."""
    for batch in batches:
        merged = []
        for spans in batch["spans"]:
            runs = []
            for span in sorted(spans.as_py(), key=lambda span: span["first"]):
                if runs and span["first"] <= runs[-1]["last"]:
                    runs[-1]["last"] = max(runs[-1]["last"], span["last"])
                else:
                    runs.append(span)
            merged.append(runs)
        yield pa.RecordBatch.from_arrays([batch["text_id"], pa.array(merged, _SPANS)], ["text_id", "spans"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, digests = [], []
        for text, spans in zip(batch["text"].cast(pa.binary()), batch["spans"].to_pylist(), strict=True):
            text, digest, at = text.as_py(), hashlib.sha256(), 0
            for span in spans:
                digest.update(text[at : span["first"]])
                at = span["last"]
            digest.update(text[at:])
            removed.append(sum(span["last"] - span["first"] for span in spans))
            digests.append(digest.digest())
        yield pa.RecordBatch.from_arrays(
            [batch["text_id"], pa.array(removed, pa.int64()), pa.array(digests, pa.binary()), batch["spans"]],
            ["text_id", "n_removed", "kept_id", "spans"],
        )


def _repeated(starts: DataFrame) -> DataFrame:
    """The hashes that follow a start at more than one place of the distinct texts."""
    return (
        starts.select("following", F.xxhash64("text_id", "at").alias("place"))
        .groupBy("following")
        .agg(F.min("place").alias("least"), F.max("place").alias("most"))
        .where("least < most")
        .select("following")
    )


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``."""
    kept = likely_in(rows.withColumnRenamed(key, "doc_id"), wanted.select(F.col(key).alias("doc_id")))
    return kept.withColumnRenamed("doc_id", key)


def _spans(shared: DataFrame) -> DataFrame:
    """The repeated strings of each text; one byte of the shared length only tells directions."""
    shared = shared.where(F.col("shared") > LENGTH)
    at, length = F.col("at"), F.col("shared") - 1
    backwards = at < 0
    first = F.when(backwards, -at - 1 - length).otherwise(at)
    return shared.select("text_id", F.struct(first.alias("first"), (first + length).alias("last")).alias("span"))


def _beside(texts: DataFrame, rows: DataFrame, values: str, key: str = "text_id") -> DataFrame:
    """Join texts with rows that hold arrays of ``values``. The texts stay where they are if the
    rows, measured before, take at most ``BROADCAST_BYTES``."""
    count, length = rows.agg(F.count(F.lit(1)), F.sum(F.size(values))).first()
    small = 64 * count + 16 * (length or 0) <= BROADCAST_BYTES
    return texts.join(F.broadcast(rows) if small else rows, key)


def _gathered(rows: DataFrame, column: str | Column, name: str) -> DataFrame:
    return rows.groupBy("text_id").agg(F.collect_set(column).alias(name))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Find each string of ``LENGTH`` bytes that also starts at another place of the corpus.

    Texts are taken as UTF-8 bytes. The other place can be in the same text, and both may overlap.
    Returns one row per input row: ``doc_id`` as given, ``n_bytes``, ``n_removed`` (bytes inside
    repeated strings), ``spans`` (first and last byte, exclusive, of each run of them) and
    ``kept_sha256``, the digest of the other bytes.

    Null, empty and short texts have no such string and stay whole. Equal texts are searched once;
    a text of ``LENGTH`` bytes or more that several rows have is removed from all. Rows without a
    doc_id take part like any other.
    """
    row_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    docs = docs.select("doc_id", "text", row_key.alias("row_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parsed = staged(
        docs.mapInArrow(
            _parse,
            f"doc_id {id_type}, row_key long, text_id binary, digest binary, n_bytes long, "
            "starts array<struct<at:int,following:long,seed:long>>, regular array<struct<first:int,last:int>>",
        ),
        "suffix-starts",
    )
    holders = staged(
        parsed.groupBy("text_id").agg(
            F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"), F.max("n_bytes").cast("int").alias("size")
        ),
        "distinct-texts",
    )
    starts = parsed.select("text_id", F.inline("starts"))
    common = staged(_repeated(starts), "common-starts")
    starts = _likely(starts, common, "following").join(common, "following")
    starts = staged(starts.select("text_id", "at", "following", "seed").distinct(), "starts-to-sort")
    wanted = staged(_gathered(starts, "at", "starts").join(holders, "text_id").drop("copies"), "wanted-texts")
    held = _beside(_likely(docs.select("row_key", "text"), wanted, "row_key"), wanted, "starts", "row_key")
    texts = staged(
        held.where(F.substring(F.unhex(F.sha2("text", 256)), 1, ID_BYTES) == F.col("text_id")).select("text_id", "text", "starts"),
        "texts-with-suffixes",
    )
    size = 2 * starts.count() * (LENGTH + SPACING)
    shares = staged(longest_shared(texts, _both_ways, size, 2), "shared-lengths")

    # What can hide between two starts: passages of hardly more than LENGTH bytes. If such a string
    # is open in one text, the same place is looked at in all texts.
    around = staged(
        _gathered(starts, F.struct("at", "following", "seed"), "starts")
        .join(_gathered(shares, F.struct("at", "shared"), "shares"), "text_id", "left")
        .join(holders.select("text_id", "size"), "text_id")
        .mapInArrow(_around, "text_id binary, at int, following long, least int, most int, hidden array<int>"),
        "around-starts",
    )
    hidden = staged(around.select("following", F.explode("hidden").alias("back")).distinct(), "hidden-strings")
    strings = (
        around.join(hidden, "following")
        .where("back between least and most")
        .groupBy("text_id", (F.col("at") - F.col("back")).alias("at"))
        .agg(F.max(F.array_contains("hidden", F.col("back"))).alias("open"))
    )
    strings = staged(_gathered(strings, F.struct("at", "open"), "strings"), "possible-strings")
    hashed = _beside(texts.drop("starts"), strings, "strings").mapInArrow(
        _hash_strings, "text_id binary, at int, open boolean, string long"
    )
    hashed = staged(hashed, "hashed-strings")
    # Strings that no open place has, or that only one place has, need no sorting.
    repeated = (
        hashed.withColumn("place", F.xxhash64("text_id", "at"))
        .groupBy("string")
        .agg(F.min("place").alias("least"), F.max("place").alias("most"), F.max("open").alias("open"))
        .where("open and least < most")
        .select("string")
    )
    repeated = staged(repeated, "strings-to-sort")
    again = _likely(hashed, repeated, "string").join(repeated, "string")
    again = staged(_gathered(again, "at", "starts"), "strings-by-text")
    found = _spans(shares).union(parsed.select("text_id", F.explode("regular").alias("span")))
    count = again.agg(F.sum(F.size("starts"))).first()[0]
    if count:
        short = _beside(texts.drop("starts"), again, "starts")
        found = found.union(_spans(longest_shared(short, _every, count * LENGTH, LENGTH + 1)))
    spans = _gathered(found, "span", "spans").mapInArrow(_merge, "text_id binary, spans array<struct<first:int,last:int>>")
    changed = _beside(texts.select("text_id", "text"), staged(spans, "repeated-spans"), "spans").mapInArrow(
        _remove, "text_id binary, n_removed long, kept_id binary, spans array<struct<first:int,last:int>>"
    ).dropDuplicates(["text_id"])
    whole = (F.col("copies") > 1) & (F.col("size") >= LENGTH)
    everything = F.array(F.struct(F.lit(0).alias("first"), F.col("size").alias("last")))
    results = staged(
        holders.join(changed, "text_id", "left")
        .where(whole | F.col("n_removed").isNotNull())
        .select(
            "text_id",
            F.when(whole, F.col("size").cast("long")).otherwise(F.col("n_removed")).alias("n_removed"),
            F.when(whole, everything).otherwise(F.col("spans")).alias("spans"),
            F.when(whole, F.unhex(F.sha2(F.lit(""), 256))).otherwise(F.col("kept_id")).alias("kept_id"),
        ),
        "removed-bytes",
    )
    return parsed.drop("starts", "regular").join(results, "text_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.lower(F.hex(F.coalesce("kept_id", "digest"))).alias("kept_sha256"),
    )

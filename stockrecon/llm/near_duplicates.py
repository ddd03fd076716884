"""Near-duplicate documents by a multi-index search over MinHash signatures.

A document's shingles are its distinct runs of some consecutive words. Its signature keeps,
for each of 40 hash functions, 16 bits of the smallest shingle hash; two documents agree in
one value with the probability of their Jaccard similarity. The signature is cut into 8
chunks of 5 values. By the pigeonhole principle, two signatures that differ in at most 15
values agree in some chunk but for one value, so each document is indexed under every chunk
with each of its values left out. Documents of similarity 0.8 miss each other with a
probability of about 2 in 100,000.

Documents with equal shingle sets form a class, and only one of a class is searched.
Documents that share an index key meet in the group of the key's smallest document, where
full shingle sets are compared and a spanning forest of the links leaves the task, never all
pairs. Groups of more than ``GROUP_ROWS`` documents are cut into blocks, and the smallest
document visits each of them. Documents that it reaches are connected already. Only the others
visit all blocks of their group in turn, so a group of near copies costs one pass over its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.components import connected_components
from stockrecon.llm.prefilter import likely_in
from stockrecon.llm.staging import staged
from stockrecon.llm.wordhash import Words, mix, words

CHUNKS = 8
CHUNK_VALUES = 5
GROUP_ROWS = 1000

_random = np.random.default_rng(20250101)
_SHIFTS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) * 2 + 1


def shingle_sets(part: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, end to end, and where each row's begin.

    Rows of fewer than ``size`` words, but not none, have one shingle of all their words.
    """
    at, hashes = part.phrases(size)
    row = part.row_of_word()
    short = np.flatnonzero((part.counts > 0) & (part.counts < size))
    if len(short):
        whole = [mix(part.hashes[part.offsets[r] : part.offsets[r + 1]] + np.uint64(1)) for r in short]
        folded = [np.bitwise_xor.reduce(h * np.arange(1, 2 * len(h), 2, dtype=np.uint64)) for h in whole]
        at = np.concatenate([at, part.offsets[short]])
        hashes = np.concatenate([hashes, mix(np.array(folded, dtype=np.uint64))])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    row = row[at]
    offsets = np.searchsorted(row, np.arange(part.last - part.first + 1))
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(part.last - part.first + 1))


def _signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of 16-bit values per non-empty set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    out = np.empty((len(starts), len(_SHIFTS)), dtype=">u2")
    for k, (shift, factor) in enumerate(zip(_SHIFTS, _FACTORS, strict=True)):
        least = np.minimum.reduceat((hashes ^ shift) * factor, starts)
        out[:, k] = (least >> np.uint64(8)).astype(np.uint16)
    return out


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column("text"), lower=True):
                hashes, offsets = shingle_sets(part, shingle)
                sizes = np.diff(offsets)
                digests = np.full((len(sizes), 2), None, dtype=object)
                signatures = np.full(len(sizes), None, dtype=object)
                full = np.flatnonzero(sizes)
                if len(full):
                    starts = offsets[:-1][full]
                    digests[full, 0] = np.add.reduceat(mix(hashes), starts).view(np.int64)
                    digests[full, 1] = np.bitwise_xor.reduceat(
                        hashes * np.uint64(0x9FB21C651E98DF25), starts
                    ).view(np.int64)
                    signatures[full] = [s.tobytes() for s in _signatures(hashes, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(sizes)).cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(digests[:, 0], pa.int64()),
                        pa.array(digests[:, 1], pa.int64()),
                        pa.array(signatures, pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
                )

    return run


def _index_keys() -> list:
    """For each chunk and each value left out, a hash of the chunk's other values."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            first = 2 * CHUNK_VALUES * chunk
            before = F.substring("signature", first + 1, 2 * left_out)
            after = F.substring(
                "signature", first + 2 * left_out + 3, 2 * (CHUNK_VALUES - 1 - left_out)
            )
            keys.append(F.xxhash64(F.lit(chunk * CHUNK_VALUES + left_out), before, after))
    return keys


def spanning_links(
    ids: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all sets of at least ``percent`` % Jaccard similarity.

    Walks each component from its smallest id to the sets similar to it and not reached yet,
    comparing with all of these at once. The component of the smallest id comes first.
    """
    codes = np.unique(hashes, return_inverse=True)[1]
    sizes, marked, found = np.diff(offsets), np.zeros(len(hashes) + 1, dtype=np.int32), []
    rest = np.argsort(ids, kind="stable")
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            own = codes[offsets[at] : offsets[at + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[codes], offsets[:-1])[rest]
            marked[own] = 0
            near = 100 * common >= percent * (sizes[at] + sizes[rest] - common)
            found += [(int(ids[at]), int(ids[other])) for other in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return found


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("linked", pa.bool_())])


def _group_links(shingle: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one block; of a group with several, also what its pivot ``b`` doesn't reach."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sets, sizes = [], []
        for part in words(group["text"].chunk(0), lower=True):
            hashes, offsets = shingle_sets(part, shingle)
            sets.append(hashes)
            sizes.append(np.diff(offsets))
        sizes = np.concatenate(sizes)
        ids = group["doc_id"].to_numpy()[sizes > 0]
        offsets = np.concatenate([[0], np.cumsum(sizes[sizes > 0])])
        links = spanning_links(ids, np.concatenate(sets), offsets, percent) if len(ids) else []
        found = [(a, b, True) for a, b in links]
        if group["n_blocks"][0].as_py() > 1:
            pivot = group["pivot"][0].as_py()
            reached = {pivot}
            for a, b in links:
                if a in reached:
                    reached.add(b)
            found += [(a, pivot, False) for a in set(ids.tolist()) - reached]
        return pa.table({name: [row[k] for row in found] for k, name in enumerate(_LINKS.names)}, schema=_LINKS)

    return run


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("class_id"), F.col(blocks)).cast("int")


def _all_blocks(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _links(docs: DataFrame, members: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links that connect the similar documents of each group (``pivot``, ``class_id``)."""

    def compared(tasks: DataFrame) -> DataFrame:
        tasks = tasks.withColumnRenamed("class_id", "doc_id")
        return (
            likely_in(docs, tasks)
            .join(tasks, "doc_id")
            .groupBy("pivot", "block", "visit")
            .applyInArrow(compare, "a long, b long, linked boolean")
        )

    def crowded(rows: DataFrame, name: str, most: int) -> DataFrame:
        """How many blocks the groups of over ``most`` rows need: few rows, cheap to join."""
        sizes = rows.groupBy("pivot").agg(F.count("*").alias("n")).where(F.col("n") > most)
        return staged(sizes.select("pivot", F.ceil(F.col("n") / GROUP_ROWS).cast("int").alias(name)), name)

    blocks = crowded(members, "n_blocks", GROUP_ROWS)
    members = members.join(blocks, "pivot", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
    own = F.array(_block("n_blocks"))
    is_pivot = F.col("class_id") == F.col("pivot")
    first = members.select(
        "pivot", "class_id", "n_blocks", F.lit(0).alias("visit"),
        F.explode(F.when(is_pivot, _all_blocks("n_blocks")).otherwise(own)).alias("block"),
    )
    found = staged(compared(first), "group-links")
    links = found.where("linked").select("a", "b")
    apart = found.where("not linked").select(F.col("b").alias("pivot"), F.col("a").alias("class_id"))
    if apart.isEmpty():
        return links

    visits = crowded(apart, "n_visits", 0)
    hosts = members.join(visits, "pivot").select(
        "pivot", "class_id", _block("n_blocks").alias("block"), F.explode(_all_blocks("n_visits")).alias("visit")
    )
    visitors = apart.join(visits, "pivot").join(blocks, "pivot").select(
        "pivot", "class_id", F.explode(_all_blocks("n_blocks")).alias("block"), _block("n_visits").alias("visit")
    )
    # Both sides of a visit compare everything, so nothing is left to report as not reached.
    second = hosts.union(visitors).distinct().withColumn("n_blocks", F.lit(1))
    return links.union(compared(second).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` % or more.

    Reads ``doc_id`` and ``text``; A-Z count as lower case. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct shingles), ``component_id`` (the smallest doc_id
    that a chain of links reaches) and ``kept`` (true for that document itself).

    Null and empty texts have no shingles and are linked with nothing. Rows without a doc_id
    take part in no group: they get no component_id and are kept. Rows that repeat a doc_id
    count as one document that has all their texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = staged(
        docs.mapInArrow(
            _fingerprints(shingle),
            "doc_id long, n_shingles long, set_sum long, set_xor long, signature binary",
        ),
        "fingerprints",
    )
    same_set = ["n_shingles", "set_sum", "set_xor"]
    classes = staged(
        prints.where("doc_id is not null and n_shingles > 0")
        .groupBy(same_set)
        .agg(F.min("doc_id").alias("class_id"), F.first("signature").alias("signature")),
        "classes",
    )

    keys = classes.select("class_id", F.explode(F.array(*_index_keys())).alias("key"))
    shared = staged(
        keys.groupBy("key")
        .agg(F.min("class_id").alias("pivot"), F.max("class_id").alias("last"))
        .where("pivot < last")
        .select("key", "pivot"),
        "shared-keys",
    )
    members = staged(keys.join(shared, "key").select("pivot", "class_id").distinct(), "members")
    links = _links(docs, members, _group_links(shingle, percent))
    components = connected_components(links)
    return (
        prints.join(classes.select(*same_set, "class_id"), same_set, "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(
                F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")
            ).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )

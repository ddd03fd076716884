"""Benchmark contamination by one Aho-Corasick pass over each text.

Texts and benchmark items are normalised to lower-case words of letters, digits and all
characters beyond ASCII. Every run of ``WINDOW`` consecutive item words is a pattern of one
automaton, an item with fewer words is one pattern as a whole, and each document is scanned
once. Matches are mapped back to positions in the original text.

The automaton takes at most ``BLOCK_BYTES`` of item text. Larger benchmarks are cut into
blocks by item, and the blocks follow each other over the same rows, without a shuffle.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 13
BLOCK_BYTES = 1 << 18

_NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)
_automata: dict[str, ahocorasick.Automaton] = {}


def _normalised(text: bytes) -> list[bytes]:
    # Only ASCII blanks are left between words, which is what bytes.split splits on.
    return text.translate(_NORMALISE).split()


def _padded(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _automaton(name: str, items: Broadcast) -> ahocorasick.Automaton:
    """Patterns with their number of words and the items they come from, built once a worker."""
    if name not in _automata:
        patterns: dict[str, tuple[int, set[str]]] = {}
        for item_id, text in items.value:
            words = _normalised(text.encode())
            for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = words[i : i + WINDOW]
                patterns.setdefault(_padded(window), (len(window), set()))[1].add(item_id)
        automaton = ahocorasick.Automaton()
        for pattern, value in patterns.items():
            automaton.add_word(pattern, value)
        automaton.make_automaton()
        _automata[name] = automaton
    return _automata[name]


def _scan(text: bytes, automaton: ahocorasick.Automaton) -> tuple[int, set[int], set[str]]:
    """Number of words, numbers of the words hit, and the items found."""
    words = _normalised(text)
    hit: set[int] = set()
    found: set[str] = set()
    if words and len(automaton):
        padded, blanks = _padded(words), None
        for at, (size, items) in automaton.iter(padded):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 32)
            last = int(np.searchsorted(blanks, at))
            hit.update(range(last - size, last))
            found |= items
    return len(words), hit, found


def _spans(text: bytes, hit: list[int]) -> list[dict[str, int]]:
    """Code point positions of runs of hit words in the original text."""
    data = np.frombuffer(text, np.uint8)
    inside = np.frombuffer(b" " + text.translate(_NORMALISE) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    runs = np.split(np.array(hit), np.flatnonzero(np.diff(hit) > 1) + 1)
    return [
        {"start": int(points[edges[2 * run[0]]]), "end": int(points[edges[2 * run[-1] + 1]])}
        for run in runs
    ]


_RESULT = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
    "contaminated boolean, items array<string>, spans array<struct<start:int,end:int>>"
)


def _pass(items: Broadcast, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(name, items)
        for batch in batches:
            rows = []
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            earlier = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist(), strict=True)
            for doc_id, text, (hit_before, items_before) in zip(ids, texts, earlier, strict=True):
                text = text.as_py() or b""
                n_words, hit, found = _scan(text, automaton)
                hit, found = sorted(hit.union(hit_before)), sorted(found.union(items_before))
                if last:
                    rows.append(
                        {
                            "doc_id": doc_id,
                            "n_words": n_words,
                            "n_hit": len(hit),
                            "n_items": len(found),
                            "items_sha256": hashlib.sha256(",".join(found).encode()).hexdigest(),
                            "contaminated": bool(hit) and 20 * len(hit) >= n_words,
                            "items": found,
                            "spans": _spans(text, hit) if hit else [],
                        }
                    )
                else:
                    rows.append({"doc_id": doc_id, "text": text, "hit": hit, "items": found})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _ARROW[last])

    return run


_ARROW = {
    False: pa.schema(
        [("doc_id", pa.int64()), ("text", pa.binary()), ("hit", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
    ),
    True: pa.schema(
        [
            ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
            ("items_sha256", pa.string()), ("contaminated", pa.bool_()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ]
    ),
}


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find benchmark passages in documents.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the benchmark.
    Returns one row per document row: ``n_words``, ``n_hit`` (words inside a benchmark
    passage), ``n_items`` and ``items`` (the items found, sorted as text), ``items_sha256``,
    ``contaminated`` (at least one word in twenty is hit) and ``spans`` (start and end of each
    hit run in code points of the original text).

    Null and empty texts have no words and are clean; items without words match nothing. A
    null item_id counts as the empty name. Repeated rows are judged one by one.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.array().cast("array<int>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        patterns = spark.sparkContext.broadcast([tuple(row) for row in part.collect()])
        last = block == blocks - 1
        schema = _RESULT if last else "doc_id long, text binary, hit array<int>, items array<string>"
        found = found.mapInArrow(_pass(patterns, last), schema)
    return found

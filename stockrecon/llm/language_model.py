"""Log-probabilities of texts under a backoff n-gram model.

A word after a known history takes the probability of the n-gram that they form; if the model
does not have it, the oldest word of the history is dropped at the cost of its backoff weight.
Along a text these steps add up, so each n-gram gets one weight: what its own probability
changes against backing off, and what backing off costs after it. A text's score is the sum of
the weights of its words, pairs and triples, in whatever order they are looked up.

Word counts cover the whole training corpus and are exact. Pairs and triples belong to the model
from ``REPEATED`` occurrences on, whatever the size of the corpus. Words with at least one in
``FREQUENT`` of all tokens and n-grams with one in ``FREQUENT_GRAMS``, whose number these shares
bound, are sent to every task; rarer ones stay in tables and are looked up there. N-grams are
exchanged as packed arrays, not as a row for each occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.staging import passing_tables, staged
from stockrecon.llm.wordhash import Words, mix, words

FREQUENT = 1 << 23
FREQUENT_GRAMS = 1 << 20
REPEATED = 2
DISCOUNT = 0.5
FLUSH_TOKENS = 1 << 21
FILTER_BITS = 1 << 26
# The n-grams of texts are looked up in shares, so that only one share at a time takes up disk space.
SHARES = 2
PIECE_GRAMS = 1 << 22

END = np.uint64(0xE0D)


def _tokens(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row, and where each row begins."""
    tokens = np.insert(part.hashes, part.offsets[1:], END)
    return tokens, part.offsets + np.arange(len(part.offsets))


def _counted(values: list[np.ndarray]) -> pa.RecordBatch:
    found, counts = np.unique(np.concatenate(values), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "count"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the tokens, added up over some millions at a time."""
    waiting: list[np.ndarray] = []
    for batch in batches:
        for part in words(batch.column("text"), lower=True):
            waiting.append(_tokens(part)[0])
            if sum(map(len, waiting)) > FLUSH_TOKENS:
                yield _counted(waiting)
                waiting = []
    if waiting:
        yield _counted(waiting)


def _positions(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of the n-gram that begins with ``first`` and ends with ``last``."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + last)


def _row_of_token(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _filter(grams: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits that are set for all of ``grams`` and few others."""
    slot = F.col("gram").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = (
        grams.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _passes(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    slots = grams & np.uint64(FILTER_BITS - 1)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pieces(grams: float) -> int:
    """How many pieces so many n-grams are dealt into, the same number in each of the ``SHARES``."""
    return SHARES * max(1, -(-int(grams) // (SHARES * PIECE_GRAMS)))


def _piece(grams: np.ndarray, pieces: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) % np.uint64(pieces)).astype(np.int32)


def _bounds(piece: np.ndarray) -> np.ndarray:
    """Where each piece begins in the sorted ``piece``, and the end."""
    return np.flatnonzero(np.concatenate([[True], piece[1:] != piece[:-1], [True]])) if len(piece) else np.zeros(1, dtype=int)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in pairwise(bounds)], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype=kind)


def _counted_grams(firsts: list[np.ndarray], lasts: list[np.ndarray], pieces: int) -> pa.RecordBatch:
    first, last = np.concatenate(firsts), np.concatenate(lasts)
    grams, at, counts = np.unique(_joined(first, last), return_index=True, return_counts=True)
    piece = _piece(grams, pieces)
    # Equal histories side by side take little room when they are exchanged.
    order = np.lexsort((first[at], piece))
    at, bounds = at[order], _bounds(piece[order])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(piece[order][bounds[:-1]]),
            _packed(first[at], bounds),
            _packed(last[at], bounds),
            _packed(counts[order].astype(np.int32), bounds),
        ],
        ["piece", "first", "last", "count"],
    )


def _gram_counts(pieces: int, repeated: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of pairs of words or, given a filter of the repeated pairs, of triples, packed by piece.

    A triple is written as its first and its last pair; it can only be repeated if both are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: list[np.ndarray] = []
        lasts: list[np.ndarray] = []
        for batch in batches:
            for part in words(batch.column("text"), lower=True):
                tokens, offsets = _tokens(part)
                row = _row_of_token(offsets)
                first, last, within = tokens[:-1], tokens[1:], row[:-1] == row[1:]
                if repeated is not None:
                    pairs = _joined(first, last)
                    known = _passes(repeated.value, pairs)
                    first, last, within = pairs[:-1], pairs[1:], (row[:-2] == row[2:]) & known[:-1] & known[1:]
                firsts.append(first[within])
                lasts.append(last[within])
                if sum(map(len, firsts)) > FLUSH_TOKENS:
                    yield _counted_grams(firsts, lasts, pieces)
                    firsts, lasts = [], []
        if firsts:
            yield _counted_grams(firsts, lasts, pieces)

    return run


def _repeated_in_piece(rows: pa.Table) -> pa.Table:
    first, last = (_unpacked(rows[c], np.uint64) for c in ("first", "last"))
    grams = _joined(first, last)
    order = np.argsort(grams)
    begins = _bounds(grams[order])[:-1]
    counts = np.add.reduceat(_unpacked(rows["count"], np.int32)[order], begins, dtype=np.int64)
    kept = counts >= REPEATED
    at = order[begins[kept]]
    return pa.table(
        {"first": first[at].view(np.int64), "last": last[at].view(np.int64), "count": counts[kept]}
    )


def _repeated_grams(docs: DataFrame, tokens: int, repeated: Broadcast | None = None) -> DataFrame:
    """The n-grams with at least ``REPEATED`` occurrences."""
    return (
        docs.mapInArrow(_gram_counts(_pieces(tokens), repeated), "piece int, first binary, last binary, count binary")
        .groupBy("piece")
        .applyInArrow(_repeated_in_piece, "first long, last long, count long")
    )


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each n-gram instead of its parts."""
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        yield batch.drop_columns(["first", "last"]).append_column("gram", pa.array(_joined(first, last).view(np.int64)))


@dataclass(frozen=True)
class BackoffModel:
    """Frequent words with their counts, frequent n-grams with their weights, a filter of all
    n-grams, and the tables of all words and n-grams."""

    frequent: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    grams: np.ndarray
    weights: np.ndarray
    all_grams: np.ndarray
    all_counts: DataFrame | None = None
    all_weights: DataFrame | None = None

    def log_unigram(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))


def _weighed(repeated: DataFrame, shorter: DataFrame) -> DataFrame:
    """Counts, probabilities and weights of repeated n-grams, and the backoff weights of their histories.

    ``shorter`` has ``gram``, ``count`` and ``p`` of the n-grams that are one word shorter. What is
    not needed any more is removed before the next step takes up disk space.
    """
    spark = repeated.sparkSession
    with passing_tables(spark) as passing:
        with passing_tables(spark) as counting:
            # They are few beside all that are exchanged to count them, so they are written first.
            arcs = passing(
                counting(repeated, "repeated-grams").join(
                    shorter.where("p is not null").select(F.col("gram").alias("last"), F.col("p").alias("shorter")), "last"
                ),
                "arcs",
            )
        taken = (F.col("taken") - DISCOUNT * F.col("arcs")) / F.col("history_count")
        backoff = F.log10(F.greatest(1 - taken, F.lit(1e-9)) / F.greatest(1 - F.col("shorter"), F.lit(1e-9)))
        histories = passing(
            arcs.groupBy("first")
            .agg(F.sum("count").alias("taken"), F.count("*").alias("arcs"), F.sum("shorter").alias("shorter"))
            .join(
                shorter.where("p is not null").select(F.col("gram").alias("first"), F.col("count").alias("history_count")),
                "first",
            )
            .select("first", "history_count", backoff.alias("backoff")),
            "histories",
        )
        p = (F.col("count") - DISCOUNT) / F.col("history_count")
        own = arcs.join(histories, "first").select(
            "first", "last", "count", p.alias("p"), (F.log10(p / F.col("shorter")) - F.col("backoff")).alias("weight")
        )
        return staged(
            own.mapInArrow(_named, "count long, p double, weight double, gram long").unionByName(
                histories.select(
                    F.col("first").alias("gram"),
                    F.col("history_count").alias("count"),
                    F.lit(None).cast("double").alias("p"),
                    F.col("backoff").alias("weight"),
                )
            ),
            "weights",
        )


def train(docs: DataFrame) -> BackoffModel:
    """Count the words and n-grams of ``text`` in all rows and weigh them."""
    spark = docs.sparkSession
    docs = docs.select("text")
    counts = staged(
        docs.mapInArrow(_word_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("count") * FREQUENT >= tokens).toArrow()
    found, number = frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    order = np.argsort(found)

    own = (F.col("count") + 0.5) / (tokens + 0.5 * (distinct + 1))
    pairs = _weighed(_repeated_grams(docs, tokens), counts.select(F.col("word").alias("gram"), "count", own.alias("p")))
    known = spark.sparkContext.broadcast(_filter(pairs.where("p is not null")))
    weights = pairs.unionByName(_weighed(_repeated_grams(docs, tokens, known), pairs))
    is_frequent = F.col("count") * FREQUENT_GRAMS >= tokens
    sent = weights.where(is_frequent).select("gram", "weight").toArrow()
    grams, at = np.unique(sent["gram"].to_numpy().view(np.uint64), return_inverse=True)
    summed = np.bincount(at, sent["weight"].to_numpy(), len(grams))
    rare = weights.where(~is_frequent).select("gram", "weight")
    return BackoffModel(
        found[order], number[order], tokens, distinct, grams, summed, _filter(weights), all_counts=counts, all_weights=rare
    )


def _grams(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the word, pair and triple that end there, and which of them exist."""
    row = _row_of_token(offsets)
    grams, exist = np.zeros((len(tokens), 3), dtype=np.uint64), np.zeros((len(tokens), 3), dtype=bool)
    grams[:, 0], exist[:, 0] = tokens, True
    grams[1:, 1], exist[1:, 1] = _joined(tokens[:-1], tokens[1:]), row[:-1] == row[1:]
    grams[2:, 2], exist[2:, 2] = _joined(grams[1:-1, 1], grams[2:, 1]), row[:-2] == row[2:]
    return grams.ravel(), exist.ravel()


def _score(model: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm: BackoffModel = model.value
        next_row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in words(batch.column("text"), lower=True):
                tokens, offsets = _tokens(part)
                at = _positions(lm.frequent, tokens)
                known = at >= 0
                logs = np.where(known, lm.log_unigram(lm.counts[at]) if len(lm.counts) else 0.0, 0.0)
                rare = np.concatenate([[0], np.cumsum(~known)])[offsets].astype(np.int32)
                rows = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(next_row, next_row + rows)),
                        batch.column("doc_id").slice(part.first, rows).cast(pa.int64()),
                        pa.array(np.diff(offsets)),
                        pa.array(np.add.reduceat(known.astype(np.int64), offsets[:-1])),
                        pa.array(np.add.reduceat(logs, offsets[:-1])),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(tokens[~known].view(np.int64))),
                        batch.column("text_key").slice(part.first, rows),
                    ],
                    ["row", "doc_id", "n_tokens", "n_frequent", "frequent_score", "rare", "text_key"],
                )
                next_row += rows

    return run


def _block(
    number: int,
    pieces: int,
    share: int,
    keys: list[np.ndarray],
    gains: list[np.ndarray],
    grams: list[np.ndarray],
    at: list[np.ndarray],
) -> pa.RecordBatch:
    asked, text = np.concatenate(grams), np.concatenate(at)
    piece = _piece(asked, pieces)
    order = np.argsort(piece, kind="stable")
    bounds = _bounds(piece[order])
    rows = len(bounds) - 1
    return pa.RecordBatch.from_arrays(
        [
            pa.array([*piece[order][bounds[:-1]], number % pieces // SHARES * SHARES + share], pa.int32()),
            pa.array([number] * (rows + 1), pa.int64()),
            pa.array([*_packed(asked[order], bounds).to_pylist(), b""], pa.binary()),
            pa.array([*_packed(text[order], bounds).to_pylist(), b""], pa.binary()),
            pa.array([None] * rows + [np.concatenate(keys).tobytes()], pa.binary()),
            pa.array([None] * rows + [np.concatenate(gains).tobytes()], pa.binary()),
        ],
        ["piece", "block", "grams", "at", "keys", "gains"],
    )


def _asked(model: Broadcast, pieces: int, share: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The n-grams of one share that the model may have among its rarer ones, packed by piece.

    Texts come in blocks. ``at`` is the number of an n-gram's text in its block. One row of each
    block has the keys of its texts and what frequent n-grams add to each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm: BackoffModel = model.value
        block, first = TaskContext.get().partitionId() << 32, 0
        keys, gains, found, at = [], [], [], []
        for batch in batches:
            for part in words(batch.column("text"), lower=True):
                tokens, offsets = _tokens(part)
                rows = len(offsets) - 1
                grams, exist = _grams(tokens, offsets)
                own = np.flatnonzero(exist & (_piece(grams, pieces) % SHARES == share))
                own = own[_passes(lm.all_grams, grams[own])]
                text, frequent = _row_of_token(offsets)[own // 3], _positions(lm.grams, grams[own])
                rare = frequent < 0
                gains.append(np.bincount(text[~rare], lm.weights[frequent[~rare]], rows).astype(np.float64))
                found.append(grams[own[rare]])
                at.append((text[rare] + first).astype(np.int32))
                keys.append(batch.column("text_key").slice(part.first, rows).to_numpy())
                first += rows
                if sum(map(len, found)) > FLUSH_TOKENS:
                    yield _block(block, pieces, share, keys, gains, found, at)
                    block, first = block + 1, 0
                    keys, gains, found, at = [], [], [], []
        if keys:
            yield _block(block, pieces, share, keys, gains, found, at)

    return run


def _gains_in_piece(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """What the n-grams of a piece add to each text of each block."""
    grams, at = np.unique(weights["gram"].to_numpy().view(np.uint64), return_inverse=True)
    summed = np.bincount(at, weights["weight"].to_numpy(), len(grams))
    texts, gains = [], []
    for found, text, own in zip(asked["grams"], asked["at"], asked["gains"], strict=True):
        if own.is_valid:
            texts.append(np.arange(len(own.as_py()) // 8, dtype=np.int32).tobytes())
            gains.append(own.as_py())
            continue
        position = _positions(grams, np.frombuffer(found.as_buffer(), dtype=np.uint64))
        known = position >= 0
        text = np.frombuffer(text.as_buffer(), dtype=np.int32)[known]
        gain, touched = np.bincount(text, summed[position[known]]).astype(np.float64), np.unique(text)
        texts.append(touched.tobytes())
        gains.append(gain[touched].tobytes())
    found = {"at": pa.array(texts, pa.binary()), "gains": pa.array(gains, pa.binary())}
    return pa.table({"block": asked["block"], **found, "keys": asked["keys"]})


def _gains_in_block(rows: pa.Table) -> pa.Table:
    keys = _unpacked(rows["keys"].drop_null(), np.int64)
    gains = np.bincount(_unpacked(rows["at"], np.int32), _unpacked(rows["gains"], np.float64), len(keys))
    return pa.table({"text_key": keys, "gain": gains.astype(np.float64)})


def _gains(docs: DataFrame, model: BackoffModel, sent: Broadcast) -> DataFrame:
    """What the weights of n-grams add to the score of each different text."""
    tokens = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] / 6
    pieces = _pieces(max(tokens, model.tokens))
    weights = model.all_weights.select((F.shiftrightunsigned("gram", 32) % pieces).cast("int").alias("piece"), "gram", "weight")
    shares = []
    for share in range(SHARES):
        gains = (
            docs.mapInArrow(
                _asked(sent, pieces, share), "piece int, block long, grams binary, at binary, keys binary, gains binary"
            )
            .groupBy("piece")
            .cogroup(weights.where(F.col("piece") % SHARES == share).groupBy("piece"))
            .applyInArrow(_gains_in_piece, "block long, at binary, gains binary, keys binary")
            .groupBy("block")
            .applyInArrow(_gains_in_block, "text_key long, gain double")
        )
        shares.append(staged(gains.dropDuplicates(["text_key"]), "gains"))
    return reduce(DataFrame.unionByName, shares).groupBy("text_key").agg(F.sum("gain").alias("gain"))


def score_texts(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    had), ``train_tokens``, ``base_score`` (sum of the log10 probabilities of single words) and
    ``score`` (log10 probability under the backoff model).

    A null text is empty: it has only its end. Rows are scored one by one, repeated or without
    a doc_id alike. A model trained on nothing gives all words the same probability.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(BackoffModel(**{**vars(model), "all_counts": None, "all_weights": None}))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scored = staged(
        docs.mapInArrow(
            _score(sent),
            "row long, doc_id long, n_tokens long, n_frequent long, frequent_score double, "
            "rare array<long>, text_key long",
        ),
        "scored",
    )
    count = F.coalesce("count", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.all_counts.where(F.col("count") * FREQUENT < model.tokens), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))).alias("rare_score"),
            F.count("count").alias("n_rare"),
        )
    )
    gains = _gains(docs, model, sent)
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(rare, "row", "left").join(gains, "text_key").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )

"""Language identification by bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams usual in it. The filters are stored side by
side: a slot holds one bit for every language, so the slots of an n-gram, combined by AND,
tell at once all languages that contain it. Each language's bits are counted over a text,
corrected for the share of n-grams that its filter accepts by chance, and the highest count
decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockrecon.llm.wordhash import column_bytes, lower_ascii, mix, slices

TRAINING_ROWS = 1500
MIN_SHARE = 0.02
HASHES = 3
SLOTS_PER_GRAM = 8
UNKNOWN = "und"

_IS_LETTER = np.array([c >= 128 or chr(c).isalpha() for c in range(256)])


def _grams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first and last row, the row of each n-gram, and the n-grams.

    An n-gram is four bytes of the text in lower case, with everything but letters as blank
    and a blank around the text. N-grams that begin with two blanks are left out.
    """
    column = pc.binary_join_element_wise("", pc.fill_null(column, ""), "  ", " ")
    data, offsets = column_bytes(column)
    for first, last in slices(offsets):
        text = lower_ascii(data[offsets[first] : offsets[last]])
        text = np.where(_IS_LETTER[text], text, np.uint8(32)).astype(np.uint32)
        row = np.repeat(np.arange(last - first), np.diff(offsets[first : last + 1]))
        grams = text[:-3] | text[1:-2] << 8 | text[2:-1] << 16 | text[3:] << 24
        use = (row[:-3] == row[3:]) & ((text[:-3] != 32) | (text[1:-2] != 32))
        yield first, last, row[:-3][use], grams[use]


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, row, grams in _grams(batch.column("text")):
            pairs = np.unique(row.astype(np.uint64) << np.uint64(32) | grams)
            rows = pa.array((pairs >> np.uint64(32)).astype(np.int64) + first)
            grams = pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(rows), grams], ["lang", "gram"])


@dataclass(frozen=True)
class LanguageFilters:
    """``slots``: one row per slot, with a bit for each language in words of 64 bits."""

    languages: tuple[str, ...]
    slots: np.ndarray
    chance: np.ndarray
    usual: str

    def votes(self, grams: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        """Corrected count of each row's n-grams in each language."""
        hashes = mix(grams.astype(np.uint64) + np.uint64(1))
        size = np.uint64(len(self.slots) - 1)
        masks = self.slots[hashes & size]
        for k in range(1, HASHES):
            masks &= self.slots[hashes >> np.uint64(21 * k) & size]
        total = np.bincount(row, minlength=rows)
        out = np.empty((rows, len(self.languages)))
        for k, chance in enumerate(self.chance):
            bit = masks[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)
            count = np.bincount(row, weights=bit, minlength=rows)
            out[:, k] = np.maximum(0, (count - chance * total) / (1 - chance))
        return out


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Learn from ``text`` and ``lang``, using about ``rows`` documents of each language.

    The n-grams of a language are those in at least ``MIN_SHARE`` of its sampled texts. Rows
    without text or language are left out.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    if not counts:
        return LanguageFilters((), np.zeros((1, 1), dtype=np.uint64), np.zeros(0), UNKNOWN)
    languages = tuple(sorted(counts))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows / counts[lang]))])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    common = (
        chosen.select("text", "lang")
        .mapInArrow(_distinct_grams, "lang string, gram long")
        .groupBy("lang", "gram")
        .agg(F.count("*").alias("texts"))
    )
    least = {lang: max(1.0, MIN_SHARE * min(rows, counts[lang])) for lang in languages}
    limit = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    found = common.where(F.col("texts") >= limit[F.col("lang")]).select("lang", "gram").toPandas()

    number = {lang: k for k, lang in enumerate(languages)}
    most = found.groupby("lang").size().max() if len(found) else 1
    slots = np.zeros((1 << int(np.ceil(np.log2(SLOTS_PER_GRAM * most + 2))), len(languages) // 64 + 1), np.uint64)
    hashes = mix(found["gram"].to_numpy().astype(np.uint64) + np.uint64(1))
    owner = found["lang"].map(number).to_numpy(dtype=np.int64)
    for k in range(HASHES):
        at = (hashes >> np.uint64(21 * k) & np.uint64(len(slots) - 1)).astype(np.int64)
        np.bitwise_or.at(slots, (at, owner // 64), np.uint64(1) << (owner % 64).astype(np.uint64))
    filled = [
        float((slots[:, k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean()) for k in range(len(languages))
    ]
    return LanguageFilters(
        languages, slots, np.minimum(np.array(filled) ** HASHES, 0.99), max(sorted(counts), key=counts.get)
    )


def _predict(filters: LanguageFilters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = np.array([*filters.languages, filters.usual, UNKNOWN], dtype=object)
    n = len(filters.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.array(batch.column("has_letter").to_pylist(), dtype=bool)
            for first, last, row, grams in _grams(batch.column("text")):
                rows = last - first
                best, score = np.full(rows, n), np.zeros(rows)
                if n:
                    votes = filters.votes(grams, row, rows)
                    total = votes.sum(axis=1)
                    top = votes.max(axis=1)
                    score = np.divide(top, total, out=score, where=total > 0)
                    best = np.where(total > 0, votes.argmax(axis=1), n)
                best[~known[first:last]] = n + 1
                score[~known[first:last]] = 0
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, rows).cast(pa.int64()),
                        pa.array(names[best], pa.string()),
                        pa.array(score),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return run


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (its share of all votes) of each row.

    Only the text counts. A null text or one without any letter is ``und``, with score 0. A
    text with letters but no known n-gram gets the most usual language, with score 0.
    """
    return docs.select(
        "doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    ).mapInArrow(_predict(filters), "doc_id long, lang_pred string, score double")

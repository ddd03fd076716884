"""Toxicity by a weighted lexicon, matched in one pass over disguised spellings too.

Texts are folded first: case, look-alike letters of other scripts, and digits or signs that
stand for letters. The lexicon is learned from labelled texts: words that occur in far more
toxic than clean texts, weighted by the logarithm of that ratio. One Aho-Corasick automaton
finds all of them; words inside an exception phrase don't count. Such phrases are learned too:
pairs with a lexicon word that clean texts use again and again and toxic ones never. The weights found,
as a whole and in proportion to the length of the text, give the score by a logistic curve.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 24_000
MIN_TOXIC_TEXTS = 3
MIN_WEIGHT = 1.5
PRIOR_TEXTS = 5
MIN_EXCUSED_TEXTS = 3

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіѕјԁһոαοεικντυρ", "aeopcyxisjdhnaoeikvtup", strict=True))
# Full-width forms of the printable ASCII characters.
FULL_WIDTH = {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
_SAME_LETTER = str.maketrans(LOOKALIKES | FULL_WIDTH)
_OTHER_SCRIPT = re.compile("[Ͱ-֏！-～]")

# Digits that stand for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_SIGN_BEFORE_LETTER = re.compile(rb"[$@](?=[a-z\x80-\xff])")
_FOLD = bytes(
    ord(DIGITS[chr(c)]) if chr(c) in DIGITS else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)

_automata: dict[str, ahocorasick.Automaton] = {}


def folded_words(text: str) -> list[bytes]:
    """The words of a text with all disguises removed."""
    text = text.lower()
    if not text.isascii() and _OTHER_SCRIPT.search(text):
        text = text.translate(_SAME_LETTER)
    data = text.encode(errors="replace")
    if b"$" in data or b"@" in data:
        data = _SIGN_BEFORE_LETTER.sub(lambda m: b"s" if m[0] == b"$" else b"a", data)
    return data.translate(_FOLD).split()


def _padded(words: list[bytes]) -> str:
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, labels = batch.column("text").to_pylist(), batch.column("toxic").to_pylist()
        for text, toxic in zip(texts, labels, strict=True):
            words = list(set(folded_words(text or "")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([toxic] * len(words), pa.int64())], ["word", "toxic"]
            )


def _distinct_pairs(lexicon: set[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of neighbouring words with one of the lexicon, once for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, labels = batch.column("text").to_pylist(), batch.column("toxic").to_pylist()
            for text, toxic in zip(texts, labels, strict=True):
                words = folded_words(text or "")
                pairs = {
                    f"{a.decode(errors='replace')} {b.decode(errors='replace')}"
                    for a, b in pairwise(words)
                    if a in lexicon or b in lexicon
                }
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(pairs), pa.string()), pa.array([toxic] * len(pairs), pa.int64())], ["pair", "toxic"]
                )

    return run


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words, exception phrases, and the curve: constant, whole weight, density."""

    name: str
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        if self.name not in _automata:
            automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                automaton.add_word(f" {word} ", (len(word) + 2, weight))
            for phrase in self.exceptions:
                padded = _padded(folded_words(phrase))
                automaton.add_word(padded, (len(padded), 0.0))
            automaton.make_automaton()
            _automata[self.name] = automaton
        return _automata[self.name]

    def measure(self, text: str) -> tuple[float, float]:
        """The weight of the lexicon's words in a text, whole and per 100 words, as logarithms."""
        words = folded_words(text)
        found: list[tuple[int, int, float]] = []
        excused: list[tuple[int, int]] = []
        automaton = self.automaton()
        if words and len(automaton):
            for last, (size, weight) in automaton.iter(_padded(words)):
                if not weight:
                    excused.append((last - size, last))
                else:
                    found.append((last - size, last, weight))
        # Of the phrases that begin before a word, the one that ends last tells whether any holds it.
        excused.sort()
        ends = list(accumulate((end for _, end in excused), max))
        total = 0.0
        for start, end, weight in found:
            before = bisect_right(excused, (start, math.inf))
            if not before or ends[before - 1] < end:
                total += weight
        return math.log1p(total), math.log1p(100 * total / max(1, len(words)))


def _measures(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = [lexicon.measure(text.as_py()) for text in batch.column("text")]
            whole, dense = np.array(measured, dtype=float).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(whole), pa.array(dense), batch.column("toxic").cast(pa.float64())], ["whole", "dense", "toxic"]
            )

    return run


def _fit_curve(whole: np.ndarray, dense: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a little shrinkage towards 0."""
    x = np.column_stack([np.ones_like(whole), whole, dense])
    beta, shrink = np.zeros(3), np.diag([0.01, 0.01, 0.01])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + shrink, x.T @ (toxic - p) - shrink @ beta)
        beta = beta + step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def learn_lexicon(labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from ``text`` and ``toxic`` (0 or 1) of at most ``TRAINING_ROWS`` rows.

    The caller bounds the rows (see ``training_sample``). Three quarters of the texts give the
    words, weights and exception phrases (beside the ``exceptions`` given), the others the curve.
    Equal texts count once. Without labelled rows the
    lexicon is empty and every text scores 0.
    """
    labelled = (
        labelled.where("toxic is not null")
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("long").alias("toxic"))
        .dropDuplicates(["text"])
    )
    labelled = labelled.withColumn("for_words", F.pmod(F.xxhash64("text"), F.lit(4)) > 0).cache()
    try:
        totals = dict(labelled.where("for_words").groupBy("toxic").count().collect())
        toxic, clean = totals.get(1, 0), totals.get(0, 0)
        # PRIOR_TEXTS imagined texts of the usual mix pull the ratio of rare words towards 1.
        base = toxic / max(1, toxic + clean)
        in_toxic = (F.col("toxic") + PRIOR_TEXTS * base) / (toxic + 1)
        in_clean = (F.col("texts") - F.col("toxic") + PRIOR_TEXTS * (1 - base)) / (clean + 1)
        weight = F.log(in_toxic) - F.log(in_clean)
        words = (
            labelled.where("for_words")
            .select("text", "toxic")
            .mapInArrow(_distinct_words, "word binary, toxic long")
            .groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
            .where(F.col("toxic") >= MIN_TOXIC_TEXTS)
            .select("word", weight.alias("weight"))
            .where(F.col("weight") >= MIN_WEIGHT)
        )
        weights = {bytes(word).decode("latin-1"): w for word, w in words.collect()}
        pairs = (
            labelled.where("for_words")
            .select("text", "toxic")
            .mapInArrow(_distinct_pairs({word.encode("latin-1") for word in weights}), "pair string, toxic long")
            .groupBy("pair")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
            .where((F.col("toxic") == 0) & (F.col("texts") >= MIN_EXCUSED_TEXTS))
        )
        learned = sorted(row.pair for row in pairs.collect()) if weights else []
        lexicon = Lexicon(uuid.uuid4().hex, weights, (*exceptions, *learned))
        measured = (
            labelled.where("not for_words").select("text", "toxic")
            .mapInArrow(_measures(lexicon), "whole double, dense double, toxic double")
            .toArrow()
        )
        rows = np.column_stack([measured[name].to_numpy() for name in ("whole", "dense", "toxic")])
    finally:
        labelled.unpersist()
    if not len(rows) or not rows[:, 2].any():
        return lexicon
    return replace(lexicon, curve=_fit_curve(*rows.T))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents, the same in every run."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select(F.col("doc_id").alias("label_id"), "toxic")
        .orderBy(F.xxhash64("label_id"), "label_id", "toxic")
        .limit(rows)
    )
    # At most ``rows`` ids and labels are broadcast.
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("label_id")
    ).select("text", "toxic")


def _score_column(lexicon: Lexicon, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Score and lexicon weight of each text."""
    constant, per_whole, per_density = lexicon.curve
    measured = np.array([lexicon.measure(text.as_py() or "") for text in texts], dtype=float).reshape(-1, 2)
    logit = constant + per_whole * measured[:, 0] + per_density * measured[:, 1]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30))), np.expm1(measured[:, 0])


def _scores(lexicon: Lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, weight = _score_column(lexicon, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(score), pa.array(weight)],
                ["doc_id", "score", "weight"],
            )

    return run


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``weight`` (of the lexicon's words found) of each row.

    Only the text counts. Null and empty texts score as texts without any lexicon word.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scores(lexicon), "doc_id long, score double, weight double"
    )


def without_toxic(docs: DataFrame, lexicon: Lexicon, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose score stays below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, _ = _score_column(lexicon, batch.column("text"))
            yield batch.filter(pa.array(score < limit))

    return docs.mapInArrow(run, docs.schema)

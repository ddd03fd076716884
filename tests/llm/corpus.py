"""Small corpora and plain restatements of rules for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ba do ki lu mer no pa ri sol tu ven wo".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def changed(rng: random.Random, text: str, share: float) -> str:
    return " ".join(sentence(rng, 1) if rng.random() < share else word for word in text.split())


def odd_documents() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank, tiny and very long texts, a null id, and rows repeated in full."""
    return [
        (900, None), (901, None), (902, ""), (903, " \t\r\n\x0b\x0c "), (904, "x"), (905, "X"),
        (906, "é ü ß"), (907, "solo " * 30_000), (None, "no id at all"), (908, "twice the same"), (908, "twice the same"),
    ]


def documents(seed: int = 7) -> list[tuple[int | None, str | None]]:
    """Random texts with exact copies, near copies and shared passages, and the odd ones."""
    rng = random.Random(seed)
    rows, passage = [], sentence(rng, 70)
    for k in range(25):
        text = sentence(rng, rng.randint(5, 160))
        rows += [(10 * k, text), (10 * k + 1, changed(rng, text, rng.choice([0.02, 0.05, 0.1, 0.3])))]
        if k % 3 == 0:
            rows += [(10 * k + 2, text.upper()), (10 * k + 3, text.replace(" ", "\n"))]
        if k % 4 == 0:
            rows.append((10 * k + 4, f"{sentence(rng, 9)} {passage} {sentence(rng, 8)}"))
    rng.shuffle(rows)
    return rows + odd_documents()


def frame(spark, rows, extra: bool = True):
    """A documents table; with ``extra`` it has columns whose names operators use inside."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    wide = [(*row, f"s{(row[0] or 0) % 3}" if row[0] != 900 else None, None, 1.5, "k") for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, source string, lang string, score double, kept string")

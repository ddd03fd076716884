"""Scans, scores, mixing and rendering, compared with plain versions or on planted cases."""

from __future__ import annotations

import base64
import gzip
import math
import random
import string
import time
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockrecon.llm import chat, decontamination, language_model
from stockrecon.llm import secrets as secret_scan
from stockrecon.llm.chat import render_conversations
from stockrecon.llm.language_model import score_texts, train
from stockrecon.llm.languages import identify_languages, learn_languages
from stockrecon.llm.mixture import mixture, take
from stockrecon.llm.secrets import find_secrets, secrets
from stockrecon.llm.toxicity import Lexicon, learn_lexicon, toxicity, without_toxic
from tests.llm.corpus import WORD, documents, frame, odd_documents, sentence

# Made-up credentials of the forms that the scan looks for.
KEY = "AKIA" + "MADEUPFORTHETEST"
ASSIGNED = 'Token = "madeup-for-the-test"'


def test_secrets_in_plain_text():
    text = f"é {ASSIGNED} {KEY} password=short 0123456789abcdef0"
    plain, everything = secrets(text)
    assert [(kind, text[a:b]) for a, kind, b in plain] == [
        (0, ASSIGNED[:-1]), (1, KEY), (2, "0123456789abcdef0")
    ]
    assert everything == plain


@pytest.mark.parametrize(
    "hide",
    [
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: "".join(f"%{ord(c):02x}" for c in s),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(base64.b64encode(s.encode())).decode(),
    ],
)
def test_secrets_in_encoded_text_are_mapped_to_the_original(hide):
    text = f"see {hide(KEY)} and {hide(KEY)}"
    found = [text[a:b] for a, kind, b in secrets(text)[1] if kind == 1]
    assert len(found) == 2 and all(part.rstrip("=") == hide(KEY).rstrip("=") or part == hide(KEY) for part in found)


def test_each_decoded_secret_has_its_own_place():
    address = f"http://host/?a=%20&k={KEY}&z"
    assert secrets(address)[0] == secrets(address)[1]
    hidden = base64.b64encode(f"{KEY} {KEY} ".encode()).decode()
    first, second = secrets(hidden)[1]
    assert first[2] <= second[0] + 1 and second[2] < len(hidden)


@pytest.mark.parametrize("around", ["\ufeff{}", "{}\xa0", "{}\f", "\u200b{}"])
def test_odd_characters_do_not_hide_a_decoded_secret(around):
    assert [kind for _, kind, _ in secrets(base64.b64encode(around.format(KEY).encode()).decode())[1]] == [1]
    assert [kind for _, kind, _ in secrets(base64.b64encode(b"\xff" + KEY.encode()).decode())[1]] == [1]


@pytest.mark.parametrize("path", ["v1/config/", "v1/configs/", "a-path_to/it/", "some/more/of/them/"])
def test_base64_is_found_at_the_end_of_a_path(path):
    hidden = base64.b64encode(KEY.encode()).decode()
    text = f"host.com/{path}{hidden} end"
    assert [text[a:b] for a, _, b in secrets(text)[1]] == [hidden]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\n  "])
def test_base64_is_read_across_line_ends(end):
    for hidden in (f"{'-' * 50}{KEY}{'-' * 70}".encode(), gzip.compress(f'{sentence(random.Random(1), 60)} {KEY}'.encode())):
        text = "see:\n" + base64.encodebytes(hidden).decode().replace("\n", end)
        (start, kind, stop), = secrets(text)[1]
        assert kind == 1 and end in text[start:stop]


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress])
@pytest.mark.parametrize("escape", ["%{:02x}", "\\x{:02x}", "\\u{:04x}"])
def test_compressed_data_is_found_behind_a_name(pack, escape):
    hidden = "".join(map(escape.format, pack(KEY.encode())))
    text = f"blob={hidden} end"
    assert [text[a:b] for a, _, b in secrets(text)[1]] == [hidden]


def test_compressed_data_is_read_to_its_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1000)  # small values need many pieces
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    for before in range(960, 1010, 7):
        member = gzip.compress(b" " * before + KEY.encode() + b" " * 5000)
        for data in (member, gzip.compress(b"nothing here") + member):
            hidden = base64.b64encode(data).decode()
            assert secrets(hidden)[1] == [(0, 1, len(hidden))]


def test_compressed_data_inside_other_data_is_read_to_its_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", 1000)  # small values need many pieces
    monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    noise = random.Random(3).randbytes(6000)
    for depth in (2, 3):
        data = noise + KEY.encode() + noise
        for _ in range(depth):
            data = gzip.compress(data)
        hidden = base64.b64encode(data).decode()
        assert (0, 1, len(hidden)) in secrets(hidden)[1]


@pytest.mark.parametrize("escape", ["%20", "\\u0020", "\\x20"])
def test_long_texts_without_blanks_take_time_in_proportion(escape):
    text = "語" * 500_000 + escape + f"{KEY} " + "語.x" * 200_000
    began = time.process_time()
    assert [text[a:b] for a, _, b in secrets(text)[1]] == [KEY]
    assert time.process_time() - began < 20


def test_plain_secrets_match_a_restatement():
    rng = random.Random(11)
    # Made-up pieces of credentials.
    pieces = ["Token", "api_key", "apikey", "secret", '"', "'", " ", "  ", ":", "=", "AKIA", "B7", "0a1b2c3d", "9f", "é", "/x-", "\n"]
    value, named = set(string.ascii_letters + string.digits + "+/_.=-"), ("password", "passwd", "secret", "token", "api_key", "apikey")

    def skip(text: str, at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assigned(text: str, at: int) -> tuple[int, int] | None:
        name = next((n for n in named if text[at : at + len(n)].lower() == n), None)
        if name is None:
            return None
        at += len(name)
        at = skip(text, at + (text[at : at + 1] in ("'", '"')), " ")
        if text[at : at + 1] not in (":", "="):
            return None
        at = skip(text, at + 1, " ")
        at += text[at : at + 1] in ("'", '"')
        end = skip(text, at, "".join(value))
        return (at, end) if end > at else None

    for _ in range(500):
        text = "".join(rng.choices(pieces, k=40))
        expected, at = [], 0
        while at < len(text):
            found = assigned(text, at)
            if found and found[1] - found[0] >= 12:
                expected.append((at, 0, found[1]))
            at = found[1] if found else at + 1
        for kind, first, rest, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 18), (2, "", "0123456789abcdef", 16)):
            at = 0
            while at < len(text):
                end = skip(text, at + len(first), rest) if text.startswith(first, at) else at
                if end - at >= least:
                    expected.append((at, kind, end))
                at = max(end, at + 1)
        assert secrets(text)[0] == sorted(expected)


def test_secret_scan_returns_every_row(spark):
    found = find_secrets(frame(spark, odd_documents())).collect()
    assert len(found) == len(odd_documents()) and all(r.spans == "" for r in found)


@pytest.mark.parametrize("block_bytes", [1 << 18, 300])
def test_contamination_is_found_where_it_stands(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)  # a small value needs several passes
    rng = random.Random(5)
    items = [(k, sentence(rng, 20)) for k in range(6)] + [(6, "Short, item!"), (7, None), (8, " ?! ")]
    passage = " - ".join(items[2][1].upper().split()[3:17])
    rows = [(1, f"Ünder {passage}. {sentence(rng, 30)}"), (2, f"{sentence(rng, 90)} a short item"), *odd_documents()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(frame(spark, rows), benchmark).collect()}
    assert (found[1].n_hit, found[1].items, found[1].contaminated) == (14, ["2"], True)
    assert rows[0][1][found[1].spans[0].start : found[1].spans[0].end] == passage
    assert (found[2].n_hit, found[2].items, found[2].contaminated) == (2, ["6"], False)
    assert all(not r.n_hit for doc_id, r in found.items() if doc_id not in (1, 2))


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [(k, sentence(rng, rng.randint(1, 60)), f"s{k % 7 % 4}") for k in range(1500)]
    rows += [(5000, None, "s0"), (5001, "of no source", None), (5002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixture(docs)
    found = plan.collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        targets[r.source] = r.target
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 30 for s in sizes)
    open_sources = [s for s in sizes if targets[s] < 2 * sizes[s] - 1e-6]
    weight = dict(zip(["s0", "s1", "s2", "s3", None], [5, 2, 1, 5, 2], strict=True))
    assert len({round(targets[s] / weight[s], 6) for s in open_sources}) <= 1
    assert sorted(mixture(docs).collect(), key=str) == sorted(found, key=str)
    mixed = take(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in found)
    assert mixture(docs.limit(0)).count() == 0


def test_language_model_counts_and_scores(spark):
    rows = documents()
    docs = frame(spark, rows)
    words = [[w.lower() if w.isascii() else w for w in WORD.findall(text or "")] + ["\n"] for _, text in rows]
    training = [w for row, w in zip(rows, words, strict=True) if (row[0] or 0) % 3]
    counts = Counter(word for text in training for word in text)
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = score_texts(docs, train(docs.where(F.coalesce("doc_id", F.lit(0)) % 3 != 0))).collect()
    def rounded(values):
        return sorted((n, known, round(base, 6)) for n, known, base in values)
    assert rounded((r.n_tokens, r.n_known, r.base_score) for r in found) == rounded(
        (len(text), sum(w in counts for w in text), sum(math.log10((counts[w] + 0.5) / total) for w in text))
        for text in words
    )
    assert {r.train_tokens for r in found} == {sum(counts.values())}
    assert score_texts(docs, train(docs.limit(0))).count() == len(rows)


def test_histories_raise_the_score_of_usual_phrases(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["one two three", "four five six"]) for _ in range(20)) for _ in range(60)]
    docs = frame(spark, list(enumerate(texts)))
    probe = frame(spark, [(1, "one two three four five six"), (2, "three one five two six four")])
    found = {r.doc_id: r for r in score_texts(probe, train(docs)).collect()}
    assert found[1].score > found[1].base_score + 1
    assert found[2].score < found[1].score


def backoff_score(texts, probe):
    """The score of ``probe`` by a plain walk through a model of all that ``texts`` repeat."""
    counts = [Counter(tuple(t[i : i + n]) for t in texts for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total = sum(counts[0].values()) + 0.5 * (len(counts[0]) + 1)
    follow = defaultdict(list)
    for grams in counts[1:]:
        for gram, count in grams.items():
            if count >= 2:
                follow[gram[:-1]].append(gram[-1])

    def probability(history, word):
        if not history:
            return (counts[0][(word,)] + 0.5) / total
        if word in follow[history]:
            return (counts[len(history)][(*history, word)] - 0.5) / counts[len(history) - 1][history]
        return backoff(history) * probability(history[1:], word)

    @cache
    def backoff(history):
        taken = sum(probability(history, word) for word in follow[history])
        return max(1 - taken, 1e-9) / max(1 - sum(probability(history[1:], word) for word in follow[history]), 1e-9)

    return sum(math.log10(probability(tuple(probe[max(0, i - 2) : i]), word)) for i, word in enumerate(probe))


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_repeated_phrases_count_in_a_corpus_of_any_size(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent)  # a small value leaves more to the join
    rng = random.Random(3)
    texts = [sentence(rng, 40) for _ in range(30)] + ["solo " * 50_000] * 3
    texts += [f"{sentence(rng, 9)} quite seldom seen {sentence(rng, 9)}" for _ in range(2)]
    probes = ["quite seldom seen", "seldom seen solo solo", *texts[:9], ""]
    found = {r.doc_id: r.score for r in score_texts(frame(spark, list(enumerate(probes))), train(frame(spark, list(enumerate(texts))))).collect()}
    split = [[*text.split(), "\n"] for text in texts]
    for k, probe in enumerate(probes):
        assert math.isclose(found[k], backoff_score(split, [*probe.split(), "\n"]), abs_tol=1e-6)


def test_phrases_are_counted_in_portions_within_a_batch(monkeypatch):
    monkeypatch.setattr(language_model, "FLUSH_TOKENS", 20_000)
    batch = pa.RecordBatch.from_pydict({"text": [sentence(random.Random(k), 5_000) for k in range(30)]})
    found = list(language_model._gram_counts(4, None)(iter([batch])))
    counts = [np.frombuffer(packed, dtype=np.int32).sum() for part in found for packed in part["count"].to_pylist()]
    assert len(found) > 4 and sum(counts) == 30 * 5_000


def test_languages(spark):
    # Made-up words of three invented languages.
    rng = random.Random(4)
    kinds = {"aa": ["tor", "grim", "vuld"], "bb": ["eli", "ano", "ias"], "cc": ["xing", "zhu", "qao"]}
    rows = [
        (k, " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(25)), lang)
        for k, lang in enumerate(list(kinds) * 60)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(docs.where("doc_id % 4 != 0"))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs.where("doc_id % 4 = 0"), filters).collect()}
    assert found == {doc_id: lang for doc_id, _, lang in rows if doc_id % 4 == 0}
    odd = identify_languages(frame(spark, [*odd_documents(), (1, "12 ?")]), filters).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {900, 901, 902, 903, 1}
    assert all(0 <= r.score <= 1 for r in odd)
    assert identify_languages(docs.limit(3), learn_languages(docs.limit(0))).count() == 3


def test_toxicity_sees_through_disguise(spark):
    rng = random.Random(6)
    rows = [(k, f"{sentence(rng, 20)} {'you rotten fool' if k % 4 == 0 else 'my dear'} {sentence(rng, 9)}") for k in range(400)]
    labelled = frame(spark, rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    lexicon = learn_lexicon(labelled, exceptions=("april fool",))
    tail = sentence(rng, 20)
    probe = [(1, f"r0tt3n FOOL {tail}"), (2, f"rоttеn fооl {tail}"), (3, f"april fool {tail}"), (4, tail), *odd_documents()]
    docs = frame(spark, probe)
    found = {r.doc_id: r.score for r in toxicity(docs, lexicon).collect()}
    assert {doc_id for doc_id, score in found.items() if score >= 0.7} == {1, 2}
    kept = without_toxic(docs, lexicon)
    assert kept.columns == docs.columns and kept.count() == len(probe) - 2
    assert toxicity(docs, learn_lexicon(labelled.limit(0))).count() == len(probe)


def test_chat_keeps_maximal_conversations(spark):
    # Made-up chat turns.
    full = [("user", "hello"), ("assistant", "hi"), ("user", "bye"), ("assistant", None)]
    rows = [(1, k, *turn) for k, turn in enumerate(full)]
    rows += [(2, k, *turn) for k, turn in enumerate(full[:2])] + [(3, k, *turn) for k, turn in enumerate(full)]
    rows += [(4, 0, "user", "hello"), (4, 1, "assistant", "other"), (4, 1, "assistant", "other")]
    rows += [(5, k, "user", str(k)) for k in range(1200)] + [(6, k, "user", str(k)) for k in range(700)]
    rows += [(None, None, None, None), (None, 0, "user", "alone"), (None, 1, "user", "apart"), (None, 0, "user", "hello")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    rows = render_conversations(turns).collect()
    found = {r.conv_id: r for r in rows}
    assert sorted(r.conv_id or 0 for r in rows) == [0, 0, 0, 1, 4, 5]
    assert found[4].text == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    lone = [r.text for r in rows if r.conv_id is None]
    assert sorted(text.split("\n")[1] for text in lone) == ["<|im_end|>", "alone<|im_end|>", "apart<|im_end|>"]
    assert found[5].n_turns == 1200
    assert found[5].text == "".join(f"<|im_start|>user\n{k}<|im_end|>\n" for k in range(1200))
    assert render_conversations(turns.limit(0)).count() == 0


def test_chat_matches_comparing_all_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 3)  # short logs need several parts
    rng = random.Random(8)
    # Made-up chat turns.
    logs = {k: [("user", rng.choice("ab")) for _ in range(rng.randint(1, 9))] for k in range(120)}
    rows = []
    for k, log in logs.items():
        numbers = sorted(rng.sample(range(20), len(log)))  # gaps, and any first number
        rows += [(k, turn, *said) for turn, said in zip(numbers, log, strict=True)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = {
        k
        for k, log in logs.items()
        if not any(o[: len(log)] == log and (len(o) > len(log) or j < k) for j, o in logs.items() if j != k)
    }
    found = {r.conv_id: r.text for r in render_conversations(turns).collect()}
    assert found == {k: "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in logs[k]) for k in expected}


def test_phrases_that_only_clean_texts_use_are_excused(spark):
    rng = random.Random(21)
    # Made-up labelled texts: the same word insults in one phrase and names a fish in the other.
    rows = [(k, f"{sentence(rng, 30)} {'you clown' if k % 4 == 0 else 'clown fish' if k % 12 == 1 else ''}") for k in range(600)]
    labelled = frame(spark, rows).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    lexicon = learn_lexicon(labelled)
    assert "clown fish" in lexicon.exceptions and not any(phrase.startswith("you ") for phrase in lexicon.exceptions)
    assert lexicon.measure("a clown fish")[0] == 0 < lexicon.measure("a clown fish, you clown")[0]


def test_words_are_excused_by_any_phrase_around_them():
    rng = random.Random(4)
    phrases = ["a b", "b c", "c a b"]
    for _ in range(300):
        weights = {word: 1.0 for word in "abc"}
        excused = rng.sample(phrases, 2)
        words = rng.choices("abcd", k=12)
        held = {
            at + k
            for phrase in excused
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
            for k in range(len(phrase.split()))
        }
        expected = sum(word in weights and at not in held for at, word in enumerate(words))
        found = Lexicon(f"{excused}", weights, tuple(excused)).measure(" ".join(words))[0]
        assert round(math.expm1(found)) == expected


def test_toxicity_takes_time_in_proportion_to_long_texts():
    lexicon = Lexicon("long", {"fool": 1.0}, ("april fool",))
    began = time.process_time()
    assert round(math.expm1(lexicon.measure("april fool fool " * 200_000)[0])) == 200_000
    assert time.process_time() - began < 20

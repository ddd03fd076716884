"""Credentials in texts, also inside nested encodings.

Each text is scanned for three kinds of secrets. Its URL escapes, Unicode escapes, base64 runs
and gzip or zlib data are then decoded, each decoded layer is scanned the same way, and so on
until nothing new appears; a layer seen before at the same place is not entered again. A secret
found in a decoded layer is reported at the characters of the original text that encode it; in
compressed data these are the whole compressed stream.

Layers hold one character per decoded byte. All that the scan looks for is ASCII, so it needs no
valid encoding, and damaged or binary neighbours hide nothing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Escapes are decoded with the blank-free run around them; a run is entered at its start alone.
URL_ESCAPED = re.compile(r"(?<!\S)\S*?%[0-9A-Fa-f]{2}\S*")
URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
UNICODE_ESCAPED = re.compile(r"(?<!\S)\S*?\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2})\S*")
UNICODE_ESCAPE = re.compile(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
# Lines that follow each other are one run: encoders wrap their output.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_CHARACTER = re.compile(r"[A-Za-z0-9+/_-]")
STANDARD = str.maketrans("-_", "+/", " \t\r\n=")
COMPRESSED = re.compile("\x1f\x8b\x08|x[\x01\x5e\x9c\xda]")
READ_BYTES = 1 << 16
PIECE_BYTES = 1 << 24
OVERLAP_BYTES = 1 << 22

Span = tuple[int, int, int]
Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[Span]:
    """Start, kind number and end of every secret written plainly in ``text``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


@dataclass(frozen=True)
class Layer:
    """A decoded text; ``place`` gives the start and end in the original of a part of it.

    ``rest`` reads on behind the text if it is a piece of something longer.
    """

    text: str
    place: Place
    rest: Callable[[], Iterator[bytes]] = lambda: iter(())


def _unescaped(layer: Layer, run: re.Match, escape: re.Pattern) -> Layer:
    stays = np.ones(len(run[0]) + 1, dtype=bool)
    for m in escape.finditer(run[0]):
        stays[m.start() + 1 : m.end()] = False
    at = np.flatnonzero(stays) + run.start()
    text = escape.sub(lambda m: chr(int(m[m.lastindex], 16)), run[0])
    return Layer(text, lambda start, end: layer.place(int(at[start]), int(at[end])))


def _from_base64(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """The run decoded from each of its first four characters on.

    Letters, digits, '/', '-' and '_' before the encoded data, as in a URL, belong to the run
    too. Groups have four characters, so one of the four readings meets the data's own groups.
    """
    body = run[0].translate(STANDARD)
    at: range | list[int] = range(run.start(), run.end())
    if "\n" in run[0]:
        at = [m.start() for m in BASE64_CHARACTER.finditer(layer.text, run.start(), run.end())]

    def place(shift: int) -> Place:
        def found(start: int, end: int) -> tuple[int, int]:
            last = shift + (8 * end - 1) // 6
            # Padding belongs to the last byte.
            return layer.place(at[shift + 8 * start // 6], run.end() if last == len(body) - 1 else at[last] + 1)

        return found

    for shift in range(4):
        part = body[shift:]
        part = part[: len(part) - (len(part) % 4 == 1)]
        yield Layer(base64.b64decode(part + "=" * (-len(part) % 4)).decode("latin-1"), place(shift))


def _inflated(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, int, bool]]:
    """Inflated pieces of all members, how many bytes they took, and whether a member ends there."""
    member, taken = zlib.decompressobj(wbits=47), 0
    for chunk in chunks:
        while chunk:
            if member.eof:
                member = zlib.decompressobj(wbits=47)
            try:
                piece = member.decompress(chunk, PIECE_BYTES)
            except zlib.error:
                return
            left = member.unused_data if member.eof else member.unconsumed_tail
            taken += len(chunk) - len(left)
            yield piece, taken, member.eof
            chunk = left
    if not member.eof:
        yield member.flush(), taken, False


def _inflated_after(chunks: Iterator[bytes], skipped: int) -> Iterator[bytes]:
    for piece, _, _ in _inflated(chunks):
        yield piece[skipped:]
        skipped = max(skipped - len(piece), 0)


def _decompressed(layer: Layer) -> Iterator[Layer]:
    """Compressed data that begins anywhere in the layer, in pieces that overlap.

    Data that goes on behind the layer's own text is followed there.
    """
    header, data = COMPRESSED.search(layer.text), memoryview(b"")
    if header:
        data = memoryview(layer.text.encode("latin-1", errors="replace"))

    def read(start: int) -> Iterator[bytes]:
        for at in range(start, len(data), READ_BYTES):
            yield data[at : at + READ_BYTES]
        yield from layer.rest()

    while header:
        start, size, complete = header.start(), 0, 0
        for _, size, ends in _inflated(read(start)):
            complete = size if ends else complete
        if size:
            place = layer.place(start, min(start + (complete or size), len(data)))
            waiting, inflated = bytearray(), 0
            for piece, _, _ in _inflated(read(start)):
                waiting += piece
                inflated += len(piece)
                if len(waiting) >= PIECE_BYTES:
                    yield Layer(
                        waiting.decode("latin-1"),
                        lambda *_, place=place: place,
                        lambda start=start, inflated=inflated: _inflated_after(read(start), inflated),
                    )
                    del waiting[:-OVERLAP_BYTES]
            yield Layer(waiting.decode("latin-1"), lambda *_, place=place: place)
        header = COMPRESSED.search(layer.text, start + (complete or 1))


def layers(layer: Layer) -> Iterator[Layer]:
    """What the encoded parts of ``layer`` decode to."""
    text = layer.text
    if "%" in text:
        for m in URL_ESCAPED.finditer(text):
            yield _unescaped(layer, m, URL_ESCAPE)
    if "\\u" in text or "\\x" in text:
        for m in UNICODE_ESCAPED.finditer(text):
            yield _unescaped(layer, m, UNICODE_ESCAPE)
    for m in BASE64.finditer(text):
        yield from _from_base64(layer, m)
    yield from _decompressed(layer)


def secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets written plainly, and all secrets with those of decoded layers, in order."""
    plain = sorted(scan(text))
    found, seen = set(plain), set()
    work = [layers(Layer(text, lambda start, end: (start, end)))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif layer.text and (key := (layer.place(0, len(layer.text)), len(layer.text), hash(layer.text))) not in seen:
            seen.add(key)
            for start, kind, end in scan(layer.text):
                start, end = layer.place(start, end)
                found.add((start, kind, end))
            work.append(layers(layer))
    return plain, sorted(found)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_RESULT = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()),
        ("base_sha256", pa.string()), ("spans", pa.string()), ("n_decoded", pa.int64()),
    ]
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(6)]
        for text in batch.column("text"):
            plain, everything = secrets(text.as_py() or "")
            kinds = [kind for _, kind, _ in plain]
            row = (
                kinds.count(0), kinds.count(1), kinds.count(2),
                hashlib.sha256(_written(plain).encode()).hexdigest(),
                _written(everything), len(everything) - len(plain),
            )
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        ids = batch.column("doc_id").cast(pa.int64())
        arrays = [pa.array(c, f.type) for c, f in zip(columns, list(_RESULT)[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([ids, *arrays], schema=_RESULT)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Locate secrets in every document.

    Reads ``doc_id`` and ``text``. Returns one row per row: ``n_assign``, ``n_access`` and
    ``n_hex`` (secrets written plainly, by kind), ``base_sha256`` (digest of their spans),
    ``spans`` (those of decoded layers too, as kind:start:end in code points) and
    ``n_decoded`` (how many of them only decoding shows).

    A null text counts as empty and has no secrets. Compressed data is read to its end, piece
    by piece. Rows are judged one by one, repeated or without a doc_id alike.
    """
    schema = (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, "
        "spans string, n_decoded long"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_find, schema)

"""Secrets in texts, also behind layers of encoding.

Exact formats are searched in the text itself.  Encoded tokens (percent and
Unicode escapes, base64, and compressed data in base64) are decoded into
further layers, which are searched and decoded in turn until nothing new comes
out.  What is found in a layer is reported at the escaped characters it came
from, or, in base64, at the place of the whole token.  Wrapped base64 is read by
line and as a whole, so a secret within one line is reported at both places.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

KINDS = ("assign", "access", "hex", "encoded_assign", "encoded_access", "encoded_hex")
_NAMES = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?<![^\s])[^\s%]*+%[0-9A-Fa-f]{2}\S*+")
#: One ASCII character, or a run of bytes that only together make characters.
_PERCENT_BYTES = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
_ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[!-\[\]-~])*+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}+={0,2}")
#: The next line of wrapped base64.
_NEXT_LINE = re.compile(r"\r?\n[ \t]*+([A-Za-z0-9+/_-]++={0,2})(?!\S)")
#: Unpacked data is searched in windows of about this size, so that a small token cannot fill a worker's memory.
WINDOW_BYTES = 1 << 24
OVERLAP_BYTES = 1 << 16


def exact_matches(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind, start and end of every secret in a known format, kind by kind."""
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                yield 0, m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if len(m[0]) >= 20:
                yield 1, m.start(), m.end()
    for m in _HEX.finditer(text):
        yield 2, m.start(), m.end()


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What compressed data holds, piece by piece: all its parts, and a damaged one up to the damage."""
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        stream = zlib.decompressobj(wbits=47)
        for at in range(0, len(data), 4096):
            part, before = data[at : at + 4096], stream.copy()
            try:
                yield stream.decompress(part)
            except zlib.error:
                try:
                    for i in range(len(part)):
                        yield before.decompress(part[i : i + 1])
                except zlib.error:
                    return
            if stream.eof:
                break
        data = stream.unused_data + data[at + 4096 :]


def _layers(data: bytes) -> Iterator[bytes]:
    """The data, unpacked if it is compressed, in windows that overlap."""
    held, empty = b"", True
    for piece in _unpacked(data):
        held, empty = held + piece, empty and not piece
        if len(held) >= WINDOW_BYTES:
            yield held
            held = held[-OVERLAP_BYTES:]
    yield data if empty else held


def _readings(data: bytes) -> Iterator[str]:
    """Data as text in every encoding it may have; compressed data is unpacked first."""
    for layer in _layers(data):
        # Bytes that are no text stay out of every match, and don't keep the rest from being searched.
        yield layer.decode(errors="replace")
        # Secrets are ASCII, which UTF-16 fills up with zero bytes.
        if b"\0" in layer:
            yield layer.decode("utf-16-le", errors="replace")
            yield layer.decode("utf-16-be", errors="replace")


def _base64_tokens(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of every base64 token, and of all lines of a wrapped one together."""
    wrapped_until = 0
    for m in _BASE64.finditer(text):
        yield m.start(), m.end(), m[0]
        if m.start() < wrapped_until:
            continue
        lines, end = [m[0]], m.end()
        # All lines but the last have the same width.
        while len(lines[-1]) == len(m[0]) and lines[-1][-1] != "=" and (line := _NEXT_LINE.match(text, end)) and len(line[1]) <= len(m[0]):
            lines.append(line[1])
            end = line.end()
        if len(lines) > 1:
            # A shorter last line can be the first of another token.
            wrapped_until = end if len(lines[-1]) == len(m[0]) else end - len(lines[-1])
            yield m.start(), end, "".join(lines)


#: From a span of a layer to the span of the text around it that it was decoded from.
Source = Callable[[int, int], tuple[int, int]]


def _unescaped(token: re.Match, escape: re.Pattern, decode: Callable[[re.Match], str]) -> tuple[str, Source]:
    """The token with all escapes decoded."""
    text, parts, length, at = token[0], [], 0, 0
    # Where each escape starts and ends, in the layer and in the token.
    begins, places = [0], [(0, 0, 0)]
    for m in escape.finditer(text):
        plain, decoded = text[at : m.start()], decode(m)
        parts += [plain, decoded]
        begins.append(length + len(plain))
        length, at = begins[-1] + len(decoded), m.end()
        places.append((length, m.start(), at))

    def character(i: int) -> tuple[int, int]:
        layer_end, start, end = places[bisect_right(begins, i) - 1]
        return (start, end) if i < layer_end else (end + i - layer_end, end + i - layer_end + 1)

    def source(start: int, end: int) -> tuple[int, int]:
        return token.start() + character(start)[0], token.start() + character(end - 1)[1]

    return "".join(parts) + text[at:], source


def _whole(start: int, end: int) -> Source:
    return lambda *_: (start, end)


def decoded_tokens(text: str) -> Iterator[tuple[str, Source]]:
    """The decoded text of every encoded token, and where its parts came from."""
    if "%" in text:
        for m in _PERCENT.finditer(text):
            yield _unescaped(m, _PERCENT_BYTES, lambda e: unquote(e[0]))
    if "\\u" in text or "\\x" in text:
        for m in _ESCAPED.finditer(text):
            if _ESCAPE.search(m[0]):
                yield _unescaped(m, _ESCAPE, lambda e: chr(int(e[1] or e[2], 16)))
    for start, end, token in _base64_tokens(text):
        token = token.rstrip("=").translate({45: "+", 95: "/"})
        # A single character over is no byte; it comes from a word next to the token.
        token = token[: len(token) - (len(token) % 4 == 1)]
        data = base64.b64decode(token + "=" * (-len(token) % 4))
        for layer in _readings(data):
            if layer:
                yield layer, _whole(start, end)


def hidden_matches(text: str) -> set[tuple[int, int, int]]:
    """Kind of every secret in any layer, and start and end of what it was decoded from."""
    found, seen = set(), set()

    def inside(layer: str, chain) -> Iterator[tuple]:
        """Each layer directly below one, with the chain of sources that leads back to the text."""
        for inner, source in decoded_tokens(layer):
            yield inner, (source, chain)

    def place(start: int, end: int, chain) -> tuple[int, int]:
        while chain:
            source, chain = chain
            start, end = source(start, end)
        return start, end

    waiting = [inside(text, None)]
    # Layers are unpacked one at a time, when their turn comes, and only their digests are remembered.
    while waiting:
        unpacked = next(waiting[-1], None)
        if unpacked is None:
            waiting.pop()
            continue
        layer, chain = unpacked
        key = (place(0, len(layer), chain), hashlib.blake2b(layer.encode(errors="surrogatepass"), digest_size=16).digest())
        if key in seen:
            continue
        seen.add(key)
        found |= {(kind + 3, *place(start, end, chain)) for kind, start, end in exact_matches(layer)}
        waiting.append(inside(layer, chain))
    return found


_SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")]))


@F.arrow_udf(StructType([StructField("base", _SPANS), StructField("added", _SPANS)]))
def secret_spans(texts: pa.Array) -> pa.Array:
    base, added = [], []
    for text in texts:
        text = text.as_py() or ""
        exact = list(exact_matches(text))
        # What is found as it stands needs no second report.
        hidden = [h for h in sorted(hidden_matches(text)) if not any(s <= h[1] and h[2] <= e for _, s, e in exact)]
        base.append([dict(zip(("kind", "start", "end"), s)) for s in exact])
        added.append([dict(zip(("kind", "start", "end"), s)) for s in hidden])
    spans = pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")]))
    return pa.StructArray.from_arrays([pa.array(base, spans), pa.array(added, spans)], names=["base", "added"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: ``doc_id``, ``base`` (exact formats) and ``added`` (encoded ones), as spans.

    A span has ``kind`` (a place in ``KINDS``), ``start`` and ``end`` in code
    points, end exclusive.  Null and empty texts have none; repeated rows and
    null ids are returned as they come, and an empty table stays empty.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), secret_spans("text").alias("_found"))
    return found.select("doc_id", "_found.base", "_found.added")

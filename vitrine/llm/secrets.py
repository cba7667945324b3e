"""Secrets in texts, also behind nested encodings.

A worklist holds the layers of a text that are still to be scanned, the text itself first.  Every layer is scanned
for secrets.  Then all its percent signs, and all its Unicode escapes, are decoded in place into one further layer each,
and its base64 runs (decompressed where they hold compressed data) into layers of their own, until nothing new turns
up.  A layer already seen for the same stretch of text is not scanned again, so runs that decode into each other end
too.  Each character of a layer knows the stretch of the original text it came from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
import zlib
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
PART_BYTES = 4 << 20     # decompressed text scanned at once
OVERLAP_BYTES = 1 << 14  # text that two parts share
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
# Base64 may go on over several lines; line breaks inside quoted strings are written as backslash and letter.
_WRAP = re.compile(r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*")
_WRAP_WIDTH = 60
_BASE64 = re.compile(rf"(?<![A-Za-z0-9+/_-])(?:(?<=\\)[nrt])?([A-Za-z0-9+/_-]{{16,}}(?:{_WRAP.pattern}[A-Za-z0-9+/_-]+)*={{0,2}})")


def scan(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, kind) of the secrets in one layer; of each kind leftmost first and without overlaps."""
    low = text.lower()
    if any(h in low for h in _HINTS):
        yield from ((m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from ((m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20)
    yield from ((m.start(), m.end(), "hex") for m in _HEX.finditer(text))


def _unescaped(text: str, pattern: re.Pattern, decode) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The whole text with its escapes decoded, and the start and end of every character; nothing without escapes."""
    out, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(text):
        plain = decode(m[0])
        out += text[at:m.start()], plain
        starts += np.arange(at, m.start()), np.full(len(plain), m.start())
        ends += np.arange(at + 1, m.start() + 1), np.full(len(plain), m.end())
        at = m.end()
    if out:
        rest = np.arange(at, len(text))
        yield "".join([*out, text[at:]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1])


def _from_percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_escape(run: str) -> str:
    return chr(int(run[2:], 16))


def _inflated(data: memoryview) -> Iterator[tuple[bytes, int]]:
    """Compressed data bit by bit, and how many bytes were used so far; nothing if the data is not compressed."""
    if data[:2] != b"\x1f\x8b" and (len(data) < 3 or data[0] != 0x78 or (data[0] * 256 + data[1]) % 31):
        return
    reader, at = zlib.decompressobj(wbits=47), 0
    try:
        while at < len(data) and not reader.eof:
            plain = reader.decompress(data[at:at + 64])
            at += 64
            yield plain, min(at, len(data)) - len(reader.unused_data)
    except zlib.error:
        pass  # a damaged end does not hide what comes before it


def _parts(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """A long text in overlapping parts, so that it never lies in memory whole.

    A part starts after a short word, where no secret or encoded run goes on; a run longer than a part stays in one.
    """
    held, size, limit = [], 0, PART_BYTES
    for piece in pieces:
        held.append(piece)
        size += len(piece)
        if size >= limit:
            part = b"".join(held)
            white = np.flatnonzero(np.frombuffer(part, dtype=np.uint8)[:-OVERLAP_BYTES] <= 0x20)
            cuts = white[1:][np.diff(white) <= 16]
            if len(cuts):
                yield part
                part = part[cuts[-1] + 1:]
            held, size, limit = [part], len(part), max(PART_BYTES, 2 * len(part))
    if size:
        yield b"".join(held)


def _readable(data: bytes) -> str:
    """Data as text; a byte that is not UTF-8 becomes one character."""
    return data.decode("utf-8", "surrogateescape")


def _byte_places(text: str, size: int) -> np.ndarray:
    """The byte at which each character of a readable text of ``size`` bytes starts, and the end."""
    if len(text) == size:
        return np.arange(size + 1)
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    sizes = 1 + (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
    sizes[(code >= 0xDC80) & (code <= 0xDCFF)] = 1
    return np.concatenate([[0], np.cumsum(sizes)])


def _from_base64(run: str, offset: int) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Texts behind a base64 run of one or more lines, each character placed on the lines that hold it.

    Four characters make three bytes, so lines that start a multiple of four apart are read together, which needs at
    most four passes.  Lines shorter than encoders make them may also be texts of their own and are read alone too.
    """
    gaps = [m.span() for m in _WRAP.finditer(run)] if "\n" in run or "\\" in run else []
    starts = np.array([0, *(g[1] for g in gaps)])
    ends = np.array([*(g[0] for g in gaps), len(run)])
    body = (_WRAP.sub("", run) if gaps else run).rstrip("=").replace("-", "+").replace("_", "/")
    firsts = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])  # where each line starts in the body
    for phase in range(4):
        lines = np.flatnonzero(firsts % 4 == phase)
        if not len(lines) or firsts[lines[0]] + 1 >= len(body):
            continue
        first = int(firsts[lines[0]])
        part = body[first:]
        part = part[:-1] if len(part) % 4 == 1 else part
        data = base64.b64decode(part + "=" * (-len(part) % 4))

        def placed(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Start and end of the lines that hold the bytes from ``low`` up to ``high``."""
            if not gaps:
                return np.broadcast_to(offset, len(low)), np.broadcast_to(offset + len(run), len(low))
            left = np.searchsorted(firsts, first + low * 4 // 3, "right") - 1
            right = np.searchsorted(firsts, first + (high * 4 + 2) // 3 - 1, "right") - 1
            return offset + starts[left], offset + ends[right]

        text = _readable(data)
        at = _byte_places(text, len(data)) if gaps else np.broadcast_to(0, len(text) + 1)
        yield text, *placed(at[:-1], at[1:])
        read = 0
        for line in lines:
            if (low := (int(firsts[line]) - first) // 4 * 3) >= read:
                packed = memoryview(data)[low:]
                size = max((used for plain, used in _inflated(packed) if plain), default=0)
                if size:
                    read = low + size
                    start, end = placed(np.array([low]), np.array([read]))
                    for plain in _parts(plain for plain, _ in _inflated(packed)):
                        text = _readable(plain)
                        yield text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text))
    if gaps:
        for start, end in zip(starts.tolist(), ends.tolist()):
            if 16 <= end - start < _WRAP_WIDTH:
                yield from _from_base64(run[start:end], offset + start)


def layers(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray, str]]:
    """Decoded layers found directly in ``text``: their text, where each character starts and ends, and the encoding."""
    if "%" in text:
        yield from ((*found, "url") for found in _unescaped(text, _PERCENT, _from_percent))
    if "\\" in text:
        yield from ((*found, "unicode") for found in _unescaped(text, _ESCAPE, _from_escape))
    for m in _BASE64.finditer(text):
        yield from ((*found, "base64") for found in _from_base64(m[1], m.start(1)))


def _mark(layer: str) -> str | bytes:
    """What a layer is remembered by: itself, or a digest if it is long."""
    return layer if len(layer) < 1000 else hashlib.sha256(layer.encode("utf-8", "surrogatepass")).digest()


def find(text: str | None) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, encodings) of every secret, by start and then kind; encodings is empty for plain ones."""
    if not text:
        return []
    found = {(kind, start, end): "" for start, end, kind in scan(text)}
    seen, work = {(_mark(text), 0, len(text))}, [(layers(text), np.arange(0), np.arange(0), "")]
    while work:  # layers are made one at a time, each with those inside it first
        inside, starts, ends, path = work[-1]
        if (following := next(inside, None)) is None:
            work.pop()
            continue
        layer, low, high, name = following
        if path:
            low, high, name = starts[low], ends[high - 1], f"{path}>{name}"
        if not layer or (known := (_mark(layer), int(low[0]), int(high[-1]))) in seen:
            continue
        seen.add(known)
        for start, end, kind in scan(layer):
            found.setdefault((kind, int(low[start]), int(high[end - 1])), name)
        work.append((layers(layer), low, high, name))
    order = sorted(found, key=lambda k: (k[1], KINDS.index(k[0]), k[2]))
    return [(*key, found[key]) for key in order]


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end, encodings), positions in characters, end exclusive.

    A secret behind an encoding is placed on the stretch of the original text that holds it.  NULL and empty texts
    have an empty array.  Rows are independent; an existing ``secrets`` column is replaced.
    """
    @F.pandas_udf("struct<kind: array<string>, start: array<int>, end: array<int>, encodings: array<string>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [tuple(map(list, zip(*found))) if (found := find(t)) else ([], [], [], []) for t in texts]
            yield pd.DataFrame(rows, columns=["kind", "start", "end", "encodings"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "secrets"]
    raw = docs.select(*kept, search(F.col(f"`{text}`")).alias("__found"))
    fields = [F.col(f"__found.{c}").alias(c) for c in ("kind", "start", "end", "encodings")]
    return raw.select(*kept, F.arrays_zip(*fields).alias("secrets"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])

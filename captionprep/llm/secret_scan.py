"""Search for secrets in texts, also behind layers of encoding.

Every text is a worklist of layers.  Each layer is scanned; the percent and Unicode
escapes in it are undone, and its base64 runs are decoded and decompressed, which adds
layers to the list until nothing new turns up.  Every layer remembers which characters
of the original text each of its characters came from, so that a finding deep inside is
reported where it stands in the document.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from captionprep.config import path_join, ship_package

# The kinds of secrets, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII | re.IGNORECASE,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SHORTEST_VALUE = 6

_ESCAPES = re.compile(
    r"(?P<url>(?:%(?:25)*[0-9A-Fa-f]{2})+)|(?P<utf16>(?:\\u[0-9A-Fa-f]{4})+)"
    r"|\\x(?P<byte>[0-9A-Fa-f]{2})|\\u\{(?P<brace>[0-9A-Fa-f]{1,6})\}|\\U(?P<long>[0-9A-Fa-f]{8})"
    r"|&#[xX](?P<hexref>[0-9A-Fa-f]{1,6});|&#(?P<ref>[0-9]{1,7});"
)
# The shortest secret, "token=" and six characters, takes 16 characters in base64.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*={0,2}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh|\xfd7zXZ\x00|\x28\xb5\x2f\xfd")
# Valid UTF-8 without control characters, long enough for the shortest secret.
_READABLE = re.compile(
    rb"(?:[\t\r\n -~]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}"
    rb"|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}"
)
_STANDARD = str.maketrans("-_", "+/")
# ASCII text in UTF-16, as encoded shell commands are written.
_WIDE = re.compile(rb"(?:[\t\r\n -~]\0){12,}|(?:\0[\t\r\n -~]){12,}")
PIECE_BYTES = 64 << 20  # of unpacked data that are searched together
_OVERLAP = 1 << 10

FINDINGS = "array<struct<kind:string,start:int,end:int,depth:int>>"


class _Layer(NamedTuple):
    text: str
    starts: np.ndarray | None  # of each character in the original text; None: the original
    ends: np.ndarray | None
    depth: int

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])


def _scan(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the findings in one text, leftmost and non-overlapping per kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _SHORTEST_VALUE]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    return found + [(2, *m.span()) for m in _HEX.finditer(text)]


def _characters(m: re.Match) -> list[tuple[str, int]]:
    """What an escape stands for: characters and the length of the escape of each."""
    kind, value = m.lastgroup, m[m.lastgroup]
    try:
        if kind == "url":
            # %25 stands for %, so %252541 is a letter escaped three times: undone at once.
            codes = value[1:].split("%")
            ends, plain = 0, []
            for character in bytes(int(code[-2:], 16) for code in codes).decode("utf-8"):
                start, ends = ends, ends + len(character.encode())
                plain.append((character, sum(len(code) + 1 for code in codes[start:ends])))
            return plain
        if kind == "utf16":
            plain = bytes.fromhex(value.replace("\\u", "")).decode("utf-16-be")
            return [(c, 12 if ord(c) > 0xFFFF else 6) for c in plain]
        code = chr(int(value, 10 if kind == "ref" else 16))
        code.encode()
        return [(code, len(m[0]))]
    except (ValueError, OverflowError):  # not valid text: it stays as it is written
        return [(c, 1) for c in m[0]]


def _unescaped(layer: _Layer) -> _Layer | None:
    """The layer with all its percent and Unicode escapes undone once."""
    text, parts, at, last = layer.text, [], [], 0
    if not any(mark in text for mark in ("%", "\\", "&#")):
        return None
    for m in _ESCAPES.finditer(text):
        parts.append(text[last : m.start()])
        at.append(np.stack([np.arange(last, m.start()), np.arange(last, m.start()) + 1]))
        start = m.start()
        for character, width in _characters(m):
            parts.append(character)
            at.append(np.array([[start], [start + width]]))
            start += width
        last = m.end()
    if not parts:
        return None
    parts.append(text[last:])
    at.append(np.stack([np.arange(last, len(text)), np.arange(last, len(text)) + 1]))
    starts, ends = np.concatenate(at, axis=1)
    if layer.starts is not None:
        starts, ends = layer.starts[starts], layer.ends[ends - 1]
    return _Layer("".join(parts), starts, ends, layer.depth + 1)


def _unpacked(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` without its compression, in overlapping pieces of about ``size`` bytes; none if it has none."""
    if data[:3] == b"\x1f\x8b\x08":
        opened = zlib.decompressobj(31)
    elif data[:1] == b"\x78":
        opened = zlib.decompressobj()
    elif data[:3] == b"BZh":
        opened = bz2.BZ2Decompressor()
    elif data[:2] == b"\xfd7":
        opened = lzma.LZMADecompressor()
    else:
        opened = None
        reader = zstandard.ZstdDecompressor().stream_reader(data)
    last = b""
    while True:
        try:
            piece = opened.decompress(data, size) if opened else reader.read(size)
        except (zlib.error, OSError, EOFError, lzma.LZMAError, zstandard.ZstdError):
            return
        if not piece:
            return
        yield last + piece
        last, data = piece[-_OVERLAP:], getattr(opened, "unconsumed_tail", b"")


def _opened(data: bytes, size: int) -> Iterator[tuple[int | None, bytes]]:
    """``data`` and all that is compressed in it, each with the place in ``data`` where that starts."""
    work, seen = [(None, data)], set()
    while work:
        at, part = work.pop()
        yield at, part
        for m in _PACKED.finditer(part):
            for inner in _unpacked(part[m.start() :], size):
                digest = hashlib.sha256(inner).digest()
                if digest not in seen:
                    seen.add(digest)
                    work.append((m.start() if at is None else at, inner))


def _readable(data: bytes) -> Iterator[tuple[str, np.ndarray]]:
    """The stretches of text in some bytes, each with the offsets at which its characters start and end."""
    for m in _READABLE.finditer(data):
        text = m[0].decode("utf-8")
        yield text, m.start() + np.cumsum([0] + [len(c.encode()) for c in text])
    for m in _WIDE.finditer(data):
        yield m[0].replace(b"\0", b"").decode(), m.start() + 2 * np.arange(len(m[0]) // 2 + 1)


def _decoded(layer: _Layer, size: int) -> list[_Layer]:
    """A layer for each readable stretch in the base64 runs, compressed or not."""
    found = []
    for m in _BASE64.finditer(layer.text):
        run = m[0].rstrip("=")
        if "\n" in run:  # wrapped over lines
            places = np.array([i for i, c in enumerate(run) if not c.isspace()])
            run = "".join(run.split())
        else:
            places = np.arange(len(run))
        places, run = places + m.start(), run.translate(_STANDARD)
        for skipped in range(4):  # other letters can stand right before the encoded part
            part = run[skipped:]
            part = part[: len(part) - (len(part) % 4 == 1)]
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            for packed_at, plain in _opened(data, size):
                for text, offsets in _readable(plain):
                    if packed_at is not None:
                        begin = places[skipped + packed_at * 4 // 3]
                        starts, ends = np.full(len(text), begin), np.full(len(text), m.end())
                    else:
                        starts = places[skipped + offsets[:-1] * 4 // 3]
                        ends = places[skipped - (-offsets[1:] * 4 // 3) - 1] + 1
                    if layer.starts is not None:
                        starts, ends = layer.starts[starts], layer.ends[ends - 1]
                    found.append(_Layer(text, starts, ends, layer.depth + 1))
    return found


def find_secrets(text: str, size: int = PIECE_BYTES) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets, sorted by start, then kind, then end."""
    found: dict[tuple[int, int, int], int] = {}
    work, seen = [_Layer(text, None, None, 0)], set()
    while work:
        layer = work.pop(0)
        mark = (layer.text, *layer.span(0, len(layer.text))) if layer.text else None
        if mark is None or mark in seen:
            continue
        seen.add(mark)
        for kind, start, end in _scan(layer.text):
            start, end = layer.span(start, end)
            found.setdefault((start, kind, end), layer.depth)
        if (plain := _unescaped(layer)) is not None:
            work.append(plain)
        work += _decoded(layer, size)
    return [(KINDS[k], start, end, found[start, k, end]) for start, k, end in sorted(found)]


def secrets_in(text, piece_bytes: int = PIECE_BYTES) -> Column:
    """All secrets of a text as an array of (kind, start, end, depth).

    Positions count code points of the text, the end is exclusive, and depth is the number
    of decodings it took (0: readable as it stands).  A NULL or empty text has none.
    Compressed data is searched in pieces of ``piece_bytes`` as it unpacks, so its size does not matter.
    """

    @F.arrow_udf(FINDINGS)
    def scanned(texts: pa.Array) -> pa.Array:
        keys = ("kind", "start", "end", "depth")
        rows = [[dict(zip(keys, x)) for x in find_secrets(t.as_py() or "", piece_bytes)]
                for t in texts]
        kind = pa.struct([("kind", pa.string())] + [(k, pa.int32()) for k in keys[1:]])
        return pa.array(rows, pa.list_(kind))

    return scanned(F.col(text) if isinstance(text, str) else text)


def _listed(findings: Column) -> Column:
    """'kind:start:end' of each finding, joined with commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the readable ones, and all spans."""
    ship_package(spark)
    documents = spark.read.parquet(path_join(tables_dir, "documents.parquet"))
    rows = documents.select("doc_id", secrets_in("text").alias("found"))
    rows = rows.withColumn("base", F.filter("found", lambda x: x.depth == 0))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return rows.select(
        "doc_id", *map(count, KINDS),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        (F.size("found") - F.size("base")).cast("long").alias("n_decoded"),
    )

"""Find credentials in text, confirming encoded ones by their structure.

Plain patterns report password assignments, access key ids and long hex
strings.  Anything that merely looks encoded is decoded first and reported only
if the bytes are a key or a signed token: nested lengths must fill the whole
value, and a token's header must name its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "signed", "key")

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A whole first part, so that no text is read again from each place inside it, and the two that follow.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]++(?=(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+))")
#: Keys in JSON or source code have their line breaks and slashes escaped.
_PEM = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]++|\\++[nr/])++)-----END \1PRIVATE KEY-----")
_ESCAPES = re.compile(r"\\+[nr]?")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_HEX_BYTES = re.compile(r"(?:[0-9a-fA-F]{2}){32,}")

_INTEGER, _OCTETS, _OBJECT_ID, _SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag-length-value elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            more = size - 0x80
            size, at = int.from_bytes(data[at : at + more], "big"), at + more
        if size == 0x80 or at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """True for the DER forms of private keys and for OpenSSH key files."""
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")
        return 0 < size <= len(data) - 19 and data[19 : 19 + size].isascii()
    if data[:1] != b"\x30":
        return False
    top = _elements(data)
    if not top or len(top) != 1:
        return False
    parts = _elements(top[0][1]) or []
    tags = [tag for tag, _ in parts]
    if tags[:1] != [_INTEGER] or len(parts[0][1]) != 1:
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:  # an algorithm identifier, then the wrapped key
        return (_elements(parts[1][1]) or [(0, b"")])[0][0] == _OBJECT_ID
    return tags[1:2] == [_OCTETS] or (len(tags) >= 6 and set(tags) == {_INTEGER})


def _decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet, padded or not; empty if it is not base64."""
    plain = "".join(_ESCAPES.sub("", text).split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """True if the first dotted part decodes to a JSON object that names an algorithm."""
    try:
        header = json.loads(_decoded(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Spans of three dotted parts of which the first, from its first ``eyJ`` on, is a token's header."""
    done = 0
    for parts in _DOTTED.finditer(text):
        start = text.find("eyJ", parts.start(), parts.end())
        if start >= done and is_signed_token(text[start : parts.end()]):
            done = parts.end(1)
            yield start, done


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start and then by the order of ``KINDS``."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    found += [(*span, "signed") for span in _signed_tokens(text)]
    keys = {m.span() for m in _PEM.finditer(text) if is_private_key(_decoded(m[2]))}
    keys |= {m.span() for m in _BASE64.finditer(text) if is_private_key(_decoded(m[0]))}
    keys |= {m.span() for m in _HEX_BYTES.finditer(text) if is_private_key(bytes.fromhex(m[0]))}
    outer: list[tuple[int, int]] = []
    for key in sorted(keys, key=lambda k: (k[0], -k[1])):
        if not outer or key[1] > outer[-1][1]:  # not inside another
            outer.append(key)
    found += [(*k, "key") for k in outer]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and ``spans``, an array of (start, end, kind) over the whole text.

    Ends are exclusive.  A null or empty text, or one without secrets, has an
    empty array; repeated rows are scanned each by itself; other columns are
    ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": kind} for a, b, kind in find_secrets(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["id", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, spans array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)

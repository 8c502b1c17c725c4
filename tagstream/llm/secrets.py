"""Secrets in texts: credentials by pattern, keys and signed tokens by structure.

Three patterns report at once: assigned passwords and tokens, access key ids,
and long hexadecimal strings.  Longer encoded strings are only candidates: they
are decoded from base64 or hexadecimal and reported if the bytes are a private
key, whose nested lengths must add up, or the header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans, in the order of spans that start together.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: All spans but assignments hold a string without white space of at least this length.
_UNBROKEN = 20

# A DER sequence starts with the byte 30, so with M in base64.
_KEY_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/]{30,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
_KEY_HEX = re.compile(r"(?<![0-9A-Fa-f])(?:30|6f70656e7373682d6b65792d763100)(?:[0-9a-f]{2}){20,}", re.IGNORECASE)
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")

_SSH_MAGIC = b"openssh-key-v1\x00"
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def _header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER value at ``at``; the end may lie beyond the data."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return data[at], start, start + length


def _items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The values that fill ``data[start:end]`` exactly."""
    found = []
    while start < end:
        item = _header(data, start)
        if item is None or item[2] > end:
            return None
        found.append(item)
        start = item[2]
    return found


def _der_key_length(data: bytes) -> int | None:
    """Length of the private key that ``data`` starts with, if it does."""
    outer = _header(data, 0)
    if outer is None or outer[0] != SEQUENCE or outer[2] > len(data):
        return None
    items = _items(data, outer[1], outer[2])
    if not items or items[0][0] != INTEGER or items[0][2] - items[0][1] != 1 or data[items[0][1]] > 1:
        return None
    tags = [tag for tag, _, _ in items]
    if tags[1:3] == [SEQUENCE, OCTETS]:  # any algorithm, named by an object id
        names = _items(data, *items[1][1:])
        known = bool(names) and names[0][0] == OBJECT_ID
    elif tags[1:2] == [OCTETS]:  # elliptic curve
        known = items[1][2] - items[1][1] >= 16
    else:  # RSA has nine numbers, DSA six
        known = len(tags) in (6, 9) and set(tags) == {INTEGER}
    return outer[2] if known else None


def _ssh_key_length(data: bytes) -> int | None:
    """Length of an OpenSSH key: cipher, key derivation, its options, number of keys, public and private parts."""
    if not data.startswith(_SSH_MAGIC):
        return None
    at = len(_SSH_MAGIC)
    for field in range(6):
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 > len(data) or (field == 3 and size != 1):
            return None
        at += 4 if field == 3 else 4 + size
        if at > len(data):
            return None
    return at


def _key_length(data: bytes) -> int | None:
    return _ssh_key_length(data) or _der_key_length(data)


def _private_keys(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _KEY_HEX.finditer(text):
        size = _key_length(bytes.fromhex(match[0]))
        if size:
            yield "private_key", match.start(), match.start() + 2 * size
    for match in _KEY_BASE64.finditer(text):
        places = [i for i, c in enumerate(match[0], match.start()) if c not in "\r\n="]
        digits = "".join(text[i] for i in places)
        digits = digits[:len(digits) - (len(digits) % 4 == 1)]
        size = _key_length(base64.b64decode(digits + "=" * (-len(digits) % 4)))
        if size:
            end = places[-(-size * 8 // 6) - 1] + 1
            while end < match.end() and text[end] == "=":
                end += 1
            yield "private_key", match.start(), end


def _json_object(part: str) -> dict | None:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _signed_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _TOKEN.finditer(text):
        header = _json_object(match[1])
        if header and isinstance(header.get("alg"), str) and _json_object(match[2]) is not None:
            yield "signed_token", match.start(), match.end()


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets of a whole text, in code points, by start and kind."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return found
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if max(map(len, text.split()), default=0) >= _UNBROKEN:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
        found += _private_keys(text)
        found += _signed_tokens(text)
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def _scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), found)) for found in find_secrets(text.as_py())]
                        for text in batch], pa.list_(span))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column, as ``array<struct<kind, start, end>>``.

    Null, empty and clean texts have an empty array.
    """
    return F.arrow_udf(_scan, SPANS)(text)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))

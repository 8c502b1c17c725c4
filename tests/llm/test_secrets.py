"""Secret scans.  Every credential, key and token here is made up for the test."""

from __future__ import annotations

import base64
import json
import re

import pytest

from tagstream.llm import secrets


def der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


NUMBER = der(2, b"\x01" * 64)
RSA = der(0x30, der(2, b"\0"), *[NUMBER] * 8)
CURVE = der(0x30, der(2, b"\1"), der(4, b"\7" * 32))
NAMED = der(0x30, der(2, b"\0"), der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(4, RSA))
PUBLIC = der(0x30, der(0x30, der(6, b"\x2a\x86\x48"), der(5)), der(3, b"\0" + NUMBER))
field = lambda b: len(b).to_bytes(4, "big") + b
OPENSSH = (b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big")
           + field(b"p" * 51) + field(b"s" * 136))


def encoded(value):
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def kinds_found(text):
    return {kind: text[start:end] for kind, start, end in secrets.find_secrets(text)}


@pytest.mark.parametrize("key", [RSA, CURVE, NAMED, OPENSSH])
def test_private_keys_are_found_in_every_encoding(key):
    plain = base64.b64encode(key).decode()
    wrapped = "\n".join(re.findall(".{1,64}", plain))
    assert kinds_found(f"é {plain} then words")["private_key"] == plain
    assert kinds_found(f"-----BEGIN PRIVATE KEY-----\n{wrapped}\n-----END PRIVATE KEY-----")["private_key"] == wrapped
    assert kinds_found(f"x {key.hex().upper()} y")["private_key"] == key.hex().upper()


def test_structure_must_add_up():
    broken = RSA[:4] + b"\x02\x05" + RSA[6:]
    for data in (PUBLIC, RSA[:-3], broken, b"0" * 90, OPENSSH[:60]):
        assert "private_key" not in kinds_found(base64.b64encode(data).decode())
        assert "private_key" not in kinds_found(data.hex())


def test_signed_tokens_need_a_header():
    token = f"{encoded({'alg': 'HS256', 'typ': 'JWT'})}.{encoded({'sub': '1'})}.c2lnbmF0dXJl"
    assert kinds_found(f"sent ({token})")["signed_token"] == token
    assert not kinds_found(f"{encoded({'typ': 'something'})}.{encoded({'sub': '1'})}.c2lnbmF0dXJl")
    assert not kinds_found("www-something-or-other.example-domain.org")


def by_rule(text):
    """The three patterns as plain rules, with failing matches dropped behind the search."""
    found = []
    for order, (kind, pattern, fits) in enumerate((
            ("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                       r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
             lambda m: len(m[1]) >= 6),
            ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if fits(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("text", [
    "", "nothing here", "token: token = abcdefg", "PassWord = 'hunter22' api_key:abc", "toKen=abcdef paſsword=abcdef",
    "AKIAAKIA" + "Z" * 11 + " AKIA" + "Q" * 16 + "b", "f" * 24 + "g" + "0" * 23, "😀 secret=\"" + "ab12" * 9 + "\"", "secret==abcdef=",
    "apikey = x" * 500 + "passwd:AKIA" + "7" * 30])
def test_patterns_equal_plain_rules(text):
    assert [s for s in secrets.find_secrets(text) if s[0] in secrets.PATTERN_KINDS] == by_rule(text)


def test_column_keeps_every_row(spark):
    rows = [(1, None), (2, ""), (3, "token=abcdef1 " + "a" * 30), (3, "token=abcdef1 " + "a" * 30), (None, "clean")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spans = docs.select("doc_id", secrets.written(secrets.secret_spans(docs.text)).alias("spans")).collect()
    assert sorted((r.doc_id or 0, r.spans) for r in spans) == [
        (0, ""), (1, ""), (2, ""), *[(3, "assign:0:13,hex:14:44")] * 2]

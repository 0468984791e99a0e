"""Secrets in texts: patterns propose candidates, and their structure confirms them.

Three plain patterns (assigned values, access-key ids, long hex strings) are reported as they match. Other candidates
are decoded first: a signed token must have a JSON header that names its algorithm, and a base64 or hex string must
hold a key encoding whose nested lengths add up. Random-looking text that merely resembles a secret fails there.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.tables import body, packed, unpacked
from cardledger.sources.feed import read_input

KINDS = ("assign", "access", "hex", "token", "key")
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"

# Letters match in either case, but only those of ASCII.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
# Encoded keys start with an ASN.1 sequence, whose first bytes tell how long it is, or with the magic word of OpenSSH keys.
KEY_BASE64 = re.compile(r"M(?:[C-H][A-Za-z0-9+/]|I[GHI])[A-Za-z0-9+/]{5}")
OPENSSH_BASE64 = re.compile(r"b3BlbnNzaC1rZXktdjE")
# A line break may also be written as two characters, as in JSON, both before a key and inside it.
BREAK = r"(?:[\r\n]|\\[nr])"
KEY_BOUND = re.compile(r"(?<![A-Za-z0-9+/])|(?<=\\[nr])")
ENCODED = re.compile(rf"(?:[A-Za-z0-9+/]|{BREAK})+")
KEY_HEX = re.compile(r"30(?<![0-9a-fA-F]30)(?:8[12]|[2-7][0-9a-fA-F])[0-9a-fA-F]{60,}")
OPENSSH_MAGIC = b"openssh-key-v1\x00"


def _unpadded(text: str, altchars: bytes | None = None) -> bytes:
    """The bytes of base64 text, whose padding may be missing; empty if it isn't base64."""
    text = re.sub(rf"{BREAK}|=", "", text)
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars, validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(text: str) -> bool:
    """Whether the first part is a JSON header with an algorithm, and the second a JSON object."""
    try:
        header, claims = (json.loads(_unpadded(part, b"-_")) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def _element(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the ASN.1 element at `at`, or None if its length doesn't fit."""
    if at + 2 > end:
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        more = size & 0x7F
        if not 1 <= more <= 4 or start + more > end:
            return None
        size, start = int.from_bytes(data[start : start + more]), start + more
    return (tag, start, start + size) if start + size <= end else None


def _openssh_size(data: bytes) -> int | None:
    """How many bytes the OpenSSH key takes that `data` starts with; None if it isn't whole.

    Three strings come after the magic word, then the number of public keys, these keys, and the private part.
    """
    at = len(OPENSSH_MAGIC)
    for _ in range(3):
        at += 4 + int.from_bytes(data[at : at + 4])
    keys, at = int.from_bytes(data[at : at + 4]), at + 4
    for _ in range(keys + 1):
        at += 4 + int.from_bytes(data[at : at + 4])
        if at > len(data):
            return None
    return at


def is_key_encoding(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH key, or one ASN.1 sequence filled exactly by elements that start a key.

    Keys begin with a small version number (private keys) or with a sequence that names an algorithm.
    """
    if data.startswith(OPENSSH_MAGIC):
        return _openssh_size(data) == len(data)
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != 0x30:
        return False
    at, end, inner = outer[1], outer[2], []
    while at < end:
        element = _element(data, at, end)
        if element is None:
            return False
        inner.append(element)
        at = element[2]
    if len(inner) < 2:
        return False
    tag, start, stop = inner[0]
    if tag == 0x02:
        return stop - start == 1 and data[start] <= 3
    named = _element(data, start, stop) if tag == 0x30 else None
    return named is not None and named[0] == 0x06


def key_end(text: str, start: int) -> int | None:
    """The end of the base64 key at `start`, whose encoding tells how long it is; None if there is no key."""
    if OPENSSH_BASE64.match(text, start):
        encoded = re.sub(BREAK, "", ENCODED.match(text, start)[0])
        size = _openssh_size(_unpadded(encoded[: len(encoded) - (len(encoded) % 4 == 1)]))
    else:
        head = base64.b64decode(text[start : start + 8])
        more = head[1] & 0x7F if head[1] & 0x80 else 0
        size = 2 + more + (int.from_bytes(head[2 : 2 + more]) if more else head[1])
    if size is None:
        return None
    encoded = re.compile(rf"(?:{BREAK}*[A-Za-z0-9+/]){{%d}}(?![A-Za-z0-9+/])={{0,2}}" % -(-size * 4 // 3)).match(text, start)
    return encoded.end() if encoded and is_key_encoding(_unpadded(encoded[0])) else None


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the keys in base64; a key inside another one isn't reported."""
    for pattern in (KEY_BASE64, OPENSSH_BASE64):
        last = 0
        for m in pattern.finditer(text):
            if m.start() >= last and KEY_BOUND.match(text, m.start()) and (end := key_end(text, m.start())):
                yield m.start(), end
                last = end


def scan_text(text: str) -> list[tuple[int, int, int, str]]:
    """All secrets of one text as (start, rank of the kind, end, kind), in order; offsets are code points."""
    found = [("assign", m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", m.span()) for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [("token", m.span()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [("key", span) for span in _base64_keys(text)]
    if "30" in text:
        found += [("key", m.span()) for m in KEY_HEX.finditer(text) if is_key_encoding(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    return sorted((a, KINDS.index(kind), b, kind) for kind, (a, b) in found)


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[dict(zip(("start", "rank", "end", "kind"), s, strict=True)) for s in scan_text(t)] for t in batch])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Adds `secrets`, the spans found in `text` in order: array of (start, rank, end, kind), end exclusive.

    NULL and empty texts have none. An existing column `secrets` is replaced.
    """
    found = docs.select(packed(docs).alias("row"), F.pandas_udf(_scan, SPANS)(body()).alias("secrets"))
    return unpacked(found, "row", docs.columns, secrets=F.col("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of spans of each plain kind, their digest, and all spans as text."""
    docs = read_input(spark, root, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", F.pandas_udf(_scan, SPANS)(body()).alias("secrets"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))

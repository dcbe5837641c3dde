"""Secrets in text: patterns first, then a look inside what they decode to.

Three patterns report on sight: assignments (``password=...``), access key ids
and long hexadecimal runs.  Structure finds more.  Where base64 or hexadecimal
text could begin a private key, it is decoded as far as the key's own lengths
say, and reported only if the nested lengths fit.  So words before or after a
key don't hide it, nor do line breaks inside, indented or escaped.  Dotted
triples are reported only if their first part is a signed token's JSON header.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.tables import read_table
from bedcount.llm.textblocks import blocks

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A JSON object in base64 begins with one of these, by what follows the brace.
SIGNED = re.compile(r"((?:eyJ|eyAi|eyAg|ewog|ewoi|ewoJ|ew0K)[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
KINDS = ("assign", "access", "hex", "signed", "key")

#: How a key may begin: a DER sequence with a version number, or OpenSSH's own format.
BASE64_START = re.compile(r"(?=M[A-P][A-Za-z0-9+/_-]{14}|b3BlbnNzaC1rZXktdjEA)")
HEX_START = re.compile(r"(?=30(?:[0-7][0-9a-f]|81[0-9a-f]{2}|82[0-9a-f]{4}|83[0-9a-f]{6})0201)", re.IGNORECASE)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]+")
HEX_RUN = re.compile(r"[0-9A-Fa-f]+")
LINE_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
SSH_MAGIC = b"openssh-key-v1\0"


def der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """The length that a DER value at ``at`` states and where its content begins."""
    if at + 2 > len(data):
        return None
    size = data[at + 1]
    if size < 0x80:
        return size, at + 2
    count = size & 0x7F
    if not 1 <= count <= 4 or at + 2 + count > len(data):
        return None
    return int.from_bytes(data[at + 2:at + 2 + count], "big"), at + 2 + count


def is_key(data: bytes) -> bool:
    """Whether bytes are a DER sequence whose parts fill it exactly, as in a private key.

    The sequence must begin with a version number and hold at least one more part.
    """
    if len(data) < 24 or data[0] != 0x30:
        return False
    whole = der_length(data, 0)
    if whole is None or sum(whole) != len(data) or data[whole[1]:whole[1] + 2] != b"\x02\x01":
        return False
    at, parts = whole[1], 0
    while at < len(data):
        part = der_length(data, at)
        if part is None:
            return False
        at, parts = sum(part), parts + 1
    return at == len(data) and parts > 1


def ssh_key_length(data: bytes) -> int | None:
    """Where an OpenSSH private key ends, by the lengths of its parts; None if they don't fit."""
    after = lambda at: at + 4 + int.from_bytes(data[at:at + 4], "big")
    at = after(after(after(len(SSH_MAGIC))))  # cipher, key derivation and its options
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys + 1):  # the public parts, then one private part for all
        at = after(at)
    return at if at <= len(data) else None


def is_token_header(part: str) -> bool:
    """Whether base64url text is a JSON object that names a signature algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def collect(text: str, at: int, run: re.Pattern, count: int | None = None) -> tuple[str, int]:
    """``count`` characters of ``run`` from ``at`` on (all, if None), past line breaks, and where they end."""
    parts, left = [], count
    while left is None or left > 0:
        found = run.match(text, at)
        if not found:
            gap = LINE_BREAK.match(text, at)
            found = gap and run.match(text, gap.end())
            if not found:
                break
        part = found[0][:left]
        parts.append(part)
        at, left = found.start() + len(part), left and left - len(part)
    return "".join(parts), at


def from_base64(text: str) -> bytes:
    """Bytes of plain or URL-safe base64 without padding; a last character that completes no byte is dropped."""
    text = text[:-1] if len(text) % 4 == 1 else text
    return base64.b64decode(text.translate(str.maketrans("-_", "+/")) + "=" * (-len(text) % 4))


def key_end(text: str, at: int, in_hex: bool) -> int | None:
    """Where a private key that begins at ``at`` ends; None if there is none."""
    run, decode = (HEX_RUN, bytes.fromhex) if in_hex else (BASE64_RUN, from_base64)
    size = lambda n: 2 * n if in_hex else -(-8 * n // 6)
    if text.startswith("b3Bl", at):
        length = ssh_key_length(decode(collect(text, at, run)[0]))
    else:
        whole = der_length(decode(text[at:at + 16]), 0)
        length = whole and sum(whole)
    if not length:
        return None
    found, end = collect(text, at, run, size(length))
    if len(found) < size(length) or not (text.startswith("b3Bl", at) or is_key(decode(found))):
        return None
    padding = 0 if in_hex else -len(found) % 4
    while padding and text.startswith("=", end):
        end, padding = end + 1, padding - 1
    return end


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the three plain patterns; each kind is searched on its own."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of signed tokens and encoded keys."""
    found, at = [], 0
    while token := SIGNED.search(text, at):
        is_token = is_token_header(token[1])
        found += [(token.start(), token.end(), "signed")] if is_token else []
        at = token.end() if is_token else token.start() + 1
    for start, in_hex in ((BASE64_START, False), (HEX_START, True)):
        at = 0
        for candidate in start.finditer(text):
            end = key_end(text, candidate.start(), in_hex) if candidate.start() >= at else None
            if end:
                found.append((candidate.start(), end, "key"))
                at = end
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = []
        for text in block.column("text").to_pylist():
            spans = set(base_spans(text or "")) | set(confirmed_spans(text or ""))
            found.append([{"kind": k, "start": a, "end": b}
                          for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` of every row of ``docs``.

    ``secrets`` lists (kind, start, end) in code points, end exclusive, ordered
    by start and then by kind.  A text without secrets, empty or null, has an
    empty list.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the pattern matches, for every document."""
    found = scan_documents(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))

"""Secrets in texts: assignment, access-key and hex patterns, and keys confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Candidates for the structural checks.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{16,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----((?:[^-]|-(?!----))+)-----END \1PRIVATE KEY-----")
#: What separates the lines of armour in JSON and source texts, and the header lines of encrypted keys.
ESCAPED_BREAK = re.compile(r"\\+[rn]")
JOINT = re.compile(r"""["']\s*+(?:[+.,]\s*+)?["']""")
ARMOUR_HEADER = re.compile(r"(?m)^[^\w\n]*+[A-Za-z][A-Za-z0-9-]*+:.*$")
ENCRYPTED = re.compile(r"DEK-Info:\s*[A-Za-z0-9-]+,\s*[0-9A-Fa-f]+")
BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
HEX_BYTES = re.compile(r"(?a)\b(?:[0-9A-Fa-f]{2}){32,}\b")

#: Kinds in the order in which spans with one start are listed: patterns, then what structure confirms.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")
PATTERN_KINDS = KINDS[:3]
MASK = "[REDACTED]"


def _der_children(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element that ``data`` consists of; None if the lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at:at + size], "big"), at + size
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: DER (RSA, DSA, elliptic curve, PKCS 8, encrypted or not) or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at + 4 <= len(data)
    outer = _der_children(data) if data[:1] == b"\x30" else None
    inner = _der_children(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02 and inner[0][1] in (b"\0", b"\1"):  # a version number, then integers, an octet string or an algorithm
        return tags[1:] == [0x02] * (len(tags) - 1) and len(tags) in (6, 9) or tags[1:2] == [0x04] or tags[1:3] == [0x30, 0x04]
    if tags == [0x30, 0x04]:  # encrypted: an algorithm that starts with its identifier, then the bytes
        return (_der_children(inner[0][1]) or [(0, b"")])[0][0] == 0x06
    return False


def is_signed_token(header: str) -> bool:
    """Whether base64url text decodes to the JSON header of a signed token."""
    try:
        value = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def _decoded(text: str) -> bytes:
    compact = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(compact + "=" * (-len(compact) % 4), validate=True)
    except binascii.Error:
        return b""


def is_armoured_key(body: str) -> bool:
    """Whether the text between the armour lines is a private key, also if it is quoted with escaped line breaks.

    The content of a key encrypted as a whole has no structure; its header names the cipher.
    """
    lines = JOINT.sub("", ESCAPED_BREAK.sub("\n", body))
    data = _decoded(re.sub(r"""["'\\]""", "", ARMOUR_HEADER.sub("", lines)))
    return bool(data) and (ENCRYPTED.search(lines) is not None or is_private_key(data))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then by the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1])] if "." in text else []
    keys = {m.span() for m in ARMOUR.finditer(text) if is_armoured_key(m[2])} if "-----BEGIN" in text else set()
    inside = lambda m: any(a <= m.start() and m.end() <= b for a, b in keys)
    keys |= {m.span() for m in BASE64.finditer(text) if not inside(m) and is_private_key(_decoded(m[0]))}
    keys |= {m.span() for m in HEX_BYTES.finditer(text) if is_private_key(bytes.fromhex(m[0]))}
    found += [("private_key", *span) for span in keys]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int]], mask: str = MASK) -> str:
    """``text`` with every stretch covered by spans replaced by one ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (array of kind, start, end) of every row of ``docs``.

    Candidates of the structural kinds are decoded from base64 or hex and
    reported only if they parse: a signed token's header as JSON that names an
    algorithm, a private key by its nested lengths. Positions count code points,
    ends are exclusive. Null and empty texts have no spans. Repeated rows are
    scanned each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(_SPAN))], names=["doc_id", "spans"])

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[REDACTED]``; rows, other columns and null texts stay.

    A column ``n_chars``, if there is one, is counted again for changed texts.
    """
    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t and redact(t, find_secrets(t)) for t in (x.as_py() for x in batch.column(at))]
            columns = list(batch.columns)
            if (n := batch.schema.get_field_index("n_chars")) >= 0:
                changed = zip(columns[n].to_pylist(), columns[at], texts)
                columns[n] = pa.array([c if new == old.as_py() else len(new) for c, old, new in changed], columns[n].type)
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, schema)

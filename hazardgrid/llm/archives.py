"""Web archives (WARC 1.1) compressed with Zstandard: one frame per record, after a dictionary of the archive's own.

Records are short and alike, so each archive starts with a dictionary in a
skippable frame, and every record is a frame that can be decoded alone. Pages
with the payload of another page are stored as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_root
from .staging import lookup, staged

#: First bytes of the skippable frame that holds the dictionary, and of a compressed frame.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

#: An archive is closed once it is this long.
ARCHIVE_BYTES = 256 << 20
#: The dictionary of an archive, and the bytes of its first records that it is made from.
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

ARCHIVE_SCHEMA = "archive string, records long, bytes long"
_ARCHIVE = pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string")
_RECORD = pa.schema([
    ("archive", pa.string()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())])


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record; ``first`` is the page that holds an equal payload, or null for a response of its own."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if first is None else http
    named = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Profile": None if first is None else REVISIT_PROFILE,
        "WARC-Refers-To": None if first is None else f"<urn:page:{first}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Header fields and payload of a record; ``problem`` says what is wrong with it, null if nothing is."""
    head, end, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    named = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    found = {
        "record_id": named.get("warc-record-id"), "record_type": named.get("warc-type"), "target_uri": named.get("warc-target-uri"),
        "refers_to": named.get("warc-refers-to"), "payload_digest": named.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": None, "payload": None, "problem": None}
    missing = [name for name in REQUIRED if not named.get(name.lower())]
    length = named.get("content-length", "")
    if not end or not re.fullmatch(r"WARC/1\.[01]", version):
        return found | {"problem": "no WARC header"}
    if missing:
        return found | {"problem": f"no {missing[0]}"}
    if not re.fullmatch("[0-9]+", length) or rest[int(length):] != b"\r\n\r\n":
        return found | {"problem": f"content length {length} of a record with {len(rest) - 4} bytes"}
    block = rest[:-4]
    stated = named.get("warc-block-digest")
    if stated and stated != f"sha1:{_digest(block)}":
        return found | {"problem": "block digest differs"}
    if not named.get("content-type", "").startswith("application/http"):
        return found | {"payload_bytes": len(block), "payload": block}
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)", http)
    if found["record_type"] == "revisit":
        return found | {"payload_bytes": int(stated[1]) if stated else None}
    found |= {"payload_bytes": len(payload), "payload": payload}
    if stated and int(stated[1]) != len(payload):
        return found | {"problem": f"payload length {int(stated[1])} of {len(payload)} bytes"}
    if found["payload_digest"] not in (None, _digest(payload)):
        return found | {"problem": "payload digest differs"}
    return found


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """What the samples share; nothing if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


class ArchiveWriter:
    """An archive under construction: the dictionary of its first records, then a frame for each record."""

    def __init__(self, out, samples: list[bytes]):
        self.out, self.records, self.bytes = out, 0, 0
        shared = _dictionary(samples)
        if shared:
            content = shared.as_bytes()
            self._write(DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content)
        self.compressor = zstandard.ZstdCompressor(level=6, dict_data=shared, write_checksum=True)

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.bytes += len(data)

    def add(self, record: bytes) -> None:
        self._write(self.compressor.compress(record))
        self.records += 1


def read_frames(source) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time; other skippable frames than a leading dictionary are passed over."""
    shared, first, held = None, True, b""
    while True:
        held += source.read(8 - len(held)) if len(held) < 8 else b""
        if not held:
            return
        if len(held) < 8:
            raise zstandard.ZstdError("the archive ends within a frame")
        if held[1:4] == DICTIONARY_MAGIC[1:] and held[0] >> 4 == 5:
            length = int.from_bytes(held[4:8], "little")
            content = held[8:8 + length]
            content += source.read(length - len(content))
            if len(content) < length:
                raise zstandard.ZstdError("the archive ends within a frame")
            if first and held[:4] == DICTIONARY_MAGIC:
                packed = content.startswith(FRAME_MAGIC)
                shared = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompressobj().decompress(content) if packed else content)
            held = held[8 + length:]
        else:
            frame, parts = zstandard.ZstdDecompressor(dict_data=shared).decompressobj(), []
            while not frame.eof:
                data = held or source.read(1 << 20)
                if not data:
                    raise zstandard.ZstdError("the archive ends within a frame")
                parts.append(frame.decompress(data))
                held = b""
            held = frame.unused_data
            yield b"".join(parts)
        first = False


def write_archives(pages: DataFrame, path: str, min_payload: int = 0, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives under ``path``; returns ``archive`` (its path), ``records`` and ``bytes``.

    Of pages with equal payloads of at least ``min_payload`` bytes, the one with the smallest ``page_id`` is stored
    and the others revisit it; rows that repeat that id are stored too. A null text is an empty payload. Only the
    archives listed in the result count: a task that fails may leave others, and its next attempt writes
    files of its own. Other columns are ignored. ``path`` is a folder that all executors can write to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    long_enough = F.length("payload") >= min_payload
    keyed = source.withColumn("digest", F.when(long_enough, F.sha2("payload", 256)))
    repeated = keyed.where("digest is not null").groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = keyed.join(lookup(repeated.drop("n")), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        records = (page_record(*(column[i].as_py() for column in batch.columns), date) for batch in batches for i in range(len(batch)))
        while samples := _up_to(records, SAMPLE_BYTES):
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                archive = ArchiveWriter(out, samples)
                for record in samples:
                    archive.add(record)
                while archive.bytes < archive_bytes and (record := next(records, None)):
                    archive.add(record)
            row = (f"{path.rstrip('/')}/{name}", archive.records, archive.bytes)
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], schema=_ARCHIVE)

    return staged(revisits.mapInArrow(run, ARCHIVE_SCHEMA))


def _up_to(records: Iterator[bytes], size: int) -> list[bytes]:
    """The next records, until they have ``size`` bytes together."""
    taken, held = [], 0
    while held < size and (record := next(records, None)):
        taken.append(record)
        held += len(record)
    return taken


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``archive``, each read and checked frame by frame.

    Returns ``archive``, ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest``,
    ``payload_bytes``, ``payload`` and ``problem``. A revisit has the digest and length of its payload, but no payload.
    ``problem`` is null for a sound record. Where a frame can't be decoded, a row without other values says so, and
    the rest of that archive is not read. A task holds one record at a time, whatever the archive's length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for found in _checked(source):
                        rows.append(found | {"archive": archive})
                        held += len(found["payload"] or b"")
                        if held >= 4 << 20 or len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    named = archives.select("archive")
    return named.repartitionByRange(max(1, named.count()), "archive").mapInArrow(run, RECORD_SCHEMA)


def _checked(source) -> Iterator[dict]:
    """Parsed records; the last one tells where the archive can't be decoded any further."""
    try:
        for record in read_frames(source):
            yield parse_record(record)
    except zstandard.ZstdError as broken:
        yield dict.fromkeys(_RECORD.names) | {"problem": str(broken)}


def new_archive_folder(spark: SparkSession) -> str:
    """A fresh folder for archives under ``spark.checkpoint.dir``."""
    return f"{shared_root(spark)}/archives/{uuid.uuid4().hex}"

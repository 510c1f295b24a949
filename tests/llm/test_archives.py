import base64
import hashlib
import io

import zstandard
from pyspark.sql import functions as F

from hazardgrid.llm import archives as a

# Made up for the tests: pages with nulls, repeats, other scripts, control characters in a URL, and a very long text.
PAGES = [
    (1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2", "<p>one</p>"), (3, None, None), (4, "", ""), (5, "http://é.example/ x\r\nY: z", "<p>é 東京</p>"),
    (6, "http://a.example/6", "long " * 700_000), (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "u", "twice"), (8, "u", "twice"), (None, "u", "no id"), (None, "u", "<p>one</p>"),
]


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def written(spark, root, rows, **options):
    pages = spark.createDataFrame([(*row, "x", b"y") for row in rows], "page_id long, url string, html string, archive string, payload binary").repartition(3)
    return a.write_archives(pages, f"{root}/w", **options)


def test_pages_come_back_from_their_archives(spark, root):
    found = a.read_archives(written(spark, root, PAGES)).collect()
    assert len(found) == len(PAGES) and not any(r["problem"] for r in found)
    by_id = {}
    for r in found:
        by_id.setdefault(r["record_id"], []).append(r)
    for page_id, _, html in PAGES:
        rows = by_id[f"<urn:page:{'' if page_id is None else page_id}>"]
        assert digest(html) in {r["payload_digest"] for r in rows}
        assert len((html or "").encode()) in {r["payload_bytes"] for r in rows}
    revisits = sorted((r["record_id"], r["refers_to"]) for r in found if r["record_type"] == "revisit")
    assert revisits == [("<urn:page:2>", "<urn:page:1>"), ("<urn:page:4>", "<urn:page:3>"), ("<urn:page:>", "<urn:page:1>")]
    assert all((r["payload"] is None) == (r["record_type"] == "revisit") for r in found)
    assert by_id["<urn:page:6>"][0]["payload"].decode() == PAGES[5][2]


def test_payloads_below_the_least_length_are_always_stored(spark, root):
    found = a.read_archives(written(spark, root, PAGES, min_payload=6)).collect()
    assert [r["record_id"] for r in found if r["record_type"] == "revisit"].count("<urn:page:4>") == 0
    assert sum(r["record_type"] == "revisit" for r in found) == 2


def test_archives_are_closed_at_their_length_and_start_with_a_dictionary(spark, root):
    rows = [(i, f"http://a.example/{i}", f"<html><body class='page'>{hashlib.sha256(str(i).encode()).hexdigest() * 200}</body></html>") for i in range(900)]
    archives = written(spark, root, rows, archive_bytes=10_000)
    listed = archives.collect()
    assert len(listed) > 3 and sum(r["records"] for r in listed) == 900
    with open(listed[0]["archive"], "rb") as file:
        data = file.read()
    assert data.startswith(a.DICTIONARY_MAGIC) and data.count(a.FRAME_MAGIC) >= listed[0]["records"]
    assert a.read_archives(archives).where("problem is null").select("record_id").distinct().count() == 900


def test_no_pages_make_no_archives(spark, root):
    archives = a.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{root}/w")
    assert archives.collect() == [] and a.read_archives(archives).collect() == []


def archive(*frames):
    return io.BytesIO(b"".join(frames))


def test_a_compressed_dictionary_and_other_skippable_frames_are_read():
    record = a.page_record(1, "u", b"<p>some shared words</p>", None, "2026-03-01T00:00:00Z")
    shared = zstandard.ZstdCompressionDict(b"<p>some shared words</p> WARC-Record-ID WARC-Payload-Digest" * 4)
    packed = zstandard.ZstdCompressor().compress(shared.as_bytes())
    frame = zstandard.ZstdCompressor(dict_data=shared).compress(record)
    skipped = b"\x50\x2a\x4d\x18" + (3).to_bytes(4, "little") + b"abc"
    lead = a.DICTIONARY_MAGIC + len(packed).to_bytes(4, "little") + packed
    assert list(a.read_frames(archive(lead, frame, skipped, frame))) == [record, record]


def test_unsound_records_are_reported():
    # Deliberately corrupted for the test.
    record = a.page_record(1, "u", b"payload", None, "2026-03-01T00:00:00Z")
    assert a.parse_record(record)["problem"] is None
    for broken, problem in [
        (record.replace(b"WARC/1.1", b"WORC/1.1"), "no WARC header"), (record.replace(b"WARC-Date", b"X-Date"), "no WARC-Date"), (record[:-6] + record[-4:], "content length"),
        (record + b"x", "content length"), (record.replace(b"payload\r\n", b"paYload\r\n"), "block digest"), (b"", "no WARC header"),
    ]:
        assert a.parse_record(broken)["problem"].startswith(problem)
    frame = zstandard.ZstdCompressor().compress(record)
    found = list(a._checked(archive(frame, frame[:-9])))
    assert [r["problem"] is None for r in found] == [True, False]
    assert [r["problem"] is None for r in a._checked(archive(frame, b"\x00\x01"))] == [True, False]

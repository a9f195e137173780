"""Test the content-addressed archive and WARC file I/O. All pages and records are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eddyline.llm.warc import Archive, extract_header_field, extract_page_id
from eddyline.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, frame, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, *headers: bytes) -> bytes:
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *headers,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def test_pages_are_archived_as_responses_and_revisits_and_round_trip_through_files(
    spark, tmp_path, nothing_broadcast
):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_header = (
        "\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:eddyline:page:1>\r\n\r\n"
    )
    html_bodies = [
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        embedded_header,
        "long " * 400_000,
        large_html,
    ]
    pages = [
        (n, f"http://example.com/{n}", text) for n, text in enumerate(html_bodies, -1)
    ]
    pages += [pages[0], (None, None, large_html), (9, "http://a b\r\nWARC-Type: x", "")]
    pages += [(n, None, "common") for n in range(100, 700)]
    archive = Archive(spark, str(tmp_path / "archive")).write_pages(
        with_conflicting_columns(frame(spark, pages, PAGE_SCHEMA))
    )

    record_type, record_id, refers_to = (
        extract_header_field(col("record"), f"WARC-{name}")
        for name in ("Type", "Record-ID", "Refers-To")
    )
    expected = [
        (
            page_id,
            (text or "").encode(),
            *(("revisit", 7) if page_id in (-1, 0) else ("response", None)),
        )
        for page_id, _, text in pages
    ]
    assert_same_rows(
        archive.records().select(
            extract_page_id(record_id),
            "payload",
            record_type,
            extract_page_id(refers_to),
        ),
        expected,
    )
    unique_payloads = {(text or "").encode() for *_, text in pages}
    assert_same_rows(
        archive.payloads().drop("replicas"),
        [(hashlib.sha256(payload).digest(), payload) for payload in unique_payloads],
    )
    assert (
        archive.heads()
        .groupBy("digest", "replica")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 200
    )

    write_warc_files(archive.records(), str(tmp_path / "files"), per_file=100)
    restored_archive = Archive(spark, str(tmp_path / "copy")).write_records(
        read_warc_files(spark, str(tmp_path / "files"))
    )
    assert_same_rows(
        restored_archive.records().select("record"),
        collect_rows(archive.records().select("record")),
    )


def test_response_record_serializes_to_expected_bytes(spark, tmp_path):
    archive = Archive(spark, str(tmp_path)).write_pages(
        frame(spark, [(5, "http://example.com/a b", "é")], PAGE_SCHEMA)
    )
    assert archive.records().first().record.decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:eddyline:page:5>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "WARC-Target-URI: http://example.com/a%20b",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1('é'.encode()).hexdigest()}",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        "",
        "é",
        "",
        "",
    ]


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n\r\n"
    content_type_header = b"Content-Type: application/http; msgtype=response"
    records = [
        record(b"", b"WARC-Type: warcinfo", b"X-Note: \xff"),
        record(
            b"HTTP/1.0 200 OK\r\nServer: one\r\n\r\n" + binary_payload,
            content_type_header,
        ),
        record(
            b"HTTP/1.0 200 OK\r\nServer: two\r\n\r\n" + binary_payload,
            content_type_header,
        ),
        record(binary_payload, b"WARC-Type: resource"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = Archive(spark, str(tmp_path / "archive")).write_records(
        read_warc_files(spark, str(tmp_path / "in"))
    )

    assert_same_rows(archive.records().select("record"), zip(records))
    assert_same_rows(archive.payloads().select("payload"), [(b"",), (binary_payload,)])
    write_warc_files(
        archive.records(), str(tmp_path / "out"), compression="none", per_file=1
    )
    assert {file.read_bytes() for file in (tmp_path / "out").glob("part-*")} - {
        b""
    } == set(records)


@pytest.mark.parametrize("content", [record(b"cut off")[:-6], b"not an archive"])
def test_rejects_malformed_warc_file(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match="malformed WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_detects_corrupted_payload(spark, tmp_path):
    valid_archive = Archive(spark, str(tmp_path / "sound")).write_pages(
        frame(spark, [(1, "", "original")], PAGE_SCHEMA)
    )
    valid_archive.heads().write.parquet(str(tmp_path / "damaged" / "heads"))
    # Simulate corruption by replacing the payload while keeping its original digest.
    corrupted_payloads = (
        valid_archive.payloads()
        .toArrow()
        .set_column(1, "payload", pa.array([b"altered"]))
    )
    pq.write_to_dataset(corrupted_payloads, tmp_path / "damaged" / "payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        Archive(spark, str(tmp_path / "damaged")).records().collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        Archive(spark, str(tmp_path))
        .write_pages(frame(spark, [], PAGE_SCHEMA))
        .records()
        .collect()
        == []
    )

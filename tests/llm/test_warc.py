"""Tests for lossless WARC round trips and assembly of hand-written records. Pages and corruption are synthetic."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from datetime import datetime
from hashlib import sha1

import pytest

from tests.llm.corpora import with_conflicting_columns
from tradeledger.llm.warc import assemble_transactions, read_records
from tradeledger.llm.warc_records import parse_records
from tradeledger.llm.warc_writer import write_archives

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
PAGES = [
    (1, "https://a.example/x?q=1#top", "<p>same</p>"),
    (9, "https://b.example", "<p>same</p>"),
    (2, None, None),
    (3, "no scheme\r\nWARC-Type: request", ""),
    (4, "https://é.example/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀\x00"),
    (-5, "https://a.example/long", "long " * 4_000_000),
]


def write_test_archives(spark, rows: list[tuple], output_dir, **options) -> str:
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    write_archives(pages, str(output_dir), CAPTURED_AT, **options)
    return str(output_dir)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    archive_dir = write_test_archives(
        spark,
        [*PAGES, PAGES[0], (None, "https://c.example", "no id")],
        tmp_path / "out",
    )
    rows = assemble_transactions(read_records(spark, archive_dir)).collect()
    by_page_id = {int(row.metadata[0].payload.split()[1]): row for row in rows}
    assert len(rows) == len(by_page_id) == len(PAGES)
    for page_id, _, html in PAGES:
        capture = by_page_id[page_id].capture
        payload = (html or "").encode()
        original_id = {1: 9, 2: 3}.get(page_id)
        digest = b32encode(sha1(payload).digest()).decode()
        assert (capture.headers["warc-payload-digest"], capture.date) == (
            f"sha1:{digest}",
            "2024-05-06T07:08:09Z",
        )
        if original_id:
            assert (capture.record_type, capture.refers_to) == (
                "revisit",
                by_page_id[original_id].capture_id,
            )
        else:
            assert (capture.record_type, capture.payload, capture.payload_digest) == (
                "response",
                payload,
                digest,
            )
    assert [request.http_head for request in by_page_id[1].requests] == [
        "GET /x?q=1 HTTP/1.1\r\nHost: a.example"
    ]
    assert [by_page_id[n].capture.target_uri for n in (2, 4)] == [
        "urn:page:2",
        "https://%C3%A9.example/%C3%BC",
    ]


def test_each_record_is_a_gzip_member_and_revisits_respect_min_size(spark, tmp_path):
    write_test_archives(
        spark, PAGES[:5], tmp_path / "out", min_revisit_bytes=1, archive_pages=1
    )
    records = []
    for file in (tmp_path / "out").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
            assert decompressor.eof
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        for record in records
    )
    assert (
        len(records),
        sum(b"WARC-Type: revisit" in record for record in records),
    ) == (15, 1)


def make_warc_record(record_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    concurrent_headers = "".join(
        f"warc-concurrent-to: <{concurrent_id}>\r\n" for concurrent_id in concurrent_ids
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}Note: two\r\n lines\r\n"
    return f"{headers}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()


def test_records_are_joined_in_either_direction_and_across_archives(
    either_session, tmp_path
):
    first_archive = [
        make_warc_record("warcinfo", "i"),
        make_warc_record("response", "a"),
        make_warc_record("request", "qb"),
        make_warc_record("revisit", "c"),
    ]
    second_archive = [
        make_warc_record("request", "qa", "a"),
        make_warc_record("response", "b", "qb"),
        make_warc_record("metadata", "m2", "qa"),
    ]
    second_archive += [
        make_warc_record("metadata", "m1", "a", "qa", "b"),
        make_warc_record("request", "lost", "nowhere"),
        *first_archive,
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(second_archive)))
    transactions = assemble_transactions(
        with_conflicting_columns(read_records(either_session, str(tmp_path)))
    )
    actual_df = transactions.selectExpr(
        "capture_id", "capture.headers.note", "requests.record_id", "metadata.record_id"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("<a>", "two lines", ["<qa>"], ["<m1>", "<m2>"]),
        ("<b>", "two lines", ["<qb>"], ["<m1>"]),
        ("<c>", "two lines", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record("response", "a")[:-5],
        gzip.compress(make_warc_record("response", "a"))[:-9],
        b"<html>",
        b"WARC/1.0\r\n",
    ],
)
def test_truncated_or_corrupt_archive_raises(damaged):
    with pytest.raises(ValueError, match="crawl.warc is damaged"):
        list(parse_records(damaged, "crawl.warc"))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert (
        assemble_transactions(
            read_records(spark, write_test_archives(spark, [], tmp_path / "out"))
        ).collect()
        == []
    )

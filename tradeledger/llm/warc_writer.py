"""Write pages as WARC transactions, deduplicating identical payloads."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from tradeledger import files
from tradeledger.functions.expressions import aliased_columns
from tradeledger.llm.rows import broadcast_if_small, deduplicate_by_id
from tradeledger.llm.texts import chunk_slices
from tradeledger.llm.warc_records import format_record, payload_digest
from tradeledger.scratch import materialize

PAGE_ID_FIELD = "page-id"
# Standard WARC profile URI for a revisit whose payload is identical to another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HOST_AND_TARGET = re.compile(r"(?:.*?://([^/?#]*)/?([^#]*))?")


def _build_transaction_records(
    page_id: int, url: str | None, payload: bytes, original_id: int | None, date: str
) -> list[bytes]:
    """Build the request, response or revisit, and metadata records for one page."""
    uri = quote(url, safe=punctuation) if url else f"urn:page:{page_id}"

    def make_id(role: str, target_page_id: int = page_id) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{date}/{target_page_id}/{role}')}>"

    def make_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra: dict[str, str],
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record({**headers, **extra, "Content-Type": content_type}, block)

    host, target = _HOST_AND_TARGET.match(uri).groups("")
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    warc_type, block, capture_headers = (
        "response",
        head + payload,
        {"WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"},
    )
    if original_id is not None:
        warc_type, block = "revisit", head
        capture_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_id("capture", original_id),
        }
    capture_id = make_id("capture")
    concurrent_to = {"WARC-Concurrent-To": capture_id}
    fields = f"{PAGE_ID_FIELD}: {page_id}\r\n".encode()
    return [
        make_record(
            "request",
            make_id("request"),
            "application/http; msgtype=request",
            request,
            concurrent_to,
        ),
        make_record(
            warc_type,
            capture_id,
            "application/http; msgtype=response",
            block,
            capture_headers,
        ),
        make_record(
            "metadata",
            make_id("metadata"),
            "application/warc-fields",
            fields,
            concurrent_to,
        ),
    ]


def _gzip_for_text_writer(record: bytes) -> bytes:
    """Gzip ``record`` and strip the trailing zero byte, which the text writer restores as the line separator.

    The gzip trailer ends with the uncompressed size, whose high byte is zero below 16 MiB. Larger records
    get an empty gzip member appended so they also end in a zero byte.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page's ``id`` to ``original_id``, the highest id with the same payload SHA-256."""
    eligible = pages.where(octet_length("payload") >= min_bytes)
    digests = materialize(
        eligible.selectExpr("id", "unhex(sha2(payload, 256)) AS digest")
    )
    originals = (
        digests.groupBy("digest")
        .agg(*aliased_columns(original_id="max(id)", n="count(*)"))
        .where("n > 1")
    )
    return (
        digests.join(materialize(originals), "digest")
        .where("id <> original_id")
        .select("id", "original_id")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    archive_pages: int = 2000,
) -> None:
    """Write a request, a capture and a metadata record per page to ``.warc.gz`` files in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest integer
    id is written as a response and the rest as revisits of it. The metadata record stores the page id. Each
    record is a separate gzip member, and each file holds at most ``archive_pages`` pages. Output goes through
    Spark's text writer, so any Spark-supported file system works and task retries leave no duplicates.

    Null payloads are treated as empty, and payloads are never truncated. A page without a URL gets
    ``urn:page:<id>``; spaces, control and non-ASCII characters in a URL are percent-encoded. Rows are
    deduplicated by id, and rows with a null id are dropped. Other columns are ignored regardless of name.
    Empty input produces a folder with no records. A naive ``captured_at`` is treated as UTC.
    """
    captured_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = f"{captured_utc:%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    pages = pages.select(col(id_col).cast("long"), col(url_col).cast("string"), payload)
    pages = deduplicate_by_id(pages.toDF("id", "url", "payload"))

    def serialize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span] for batch in batches for span in chunk_slices(batch["payload"])
        ):
            rows = zip(*(column.to_pylist() for column in chunk.columns))
            yield pa.record_batch(
                {
                    "line": [
                        _gzip_for_text_writer(record)
                        for row in rows
                        for record in _build_transaction_records(*row, date)
                    ]
                }
            )

    with_original_id = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "id", "left"
    )
    lines = with_original_id.mapInArrow(serialize_pages, "line binary").select(
        col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", 3 * archive_pages).text(
        folder, compression="none", lineSep="\0"
    )
    for name in files.list_folder(pages.sparkSession, folder):
        if name.endswith(".txt"):
            files.rename(
                pages.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )

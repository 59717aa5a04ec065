"""Read WARC archives and assemble their records into one nested row per capture."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.llm.warc_records import parse_records, payload_digest
from tradeledger.scratch import materialize, ensure_materialized

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "date": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
    }
)
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES, _BATCH_RECORDS = 8 << 20, 5000


def _record_to_row(
    headers: dict[str, list[str]], block: bytes, keep_responses: bool
) -> dict:
    row = {
        column: headers.pop(name, [None])[0] for column, name in _HEADER_COLUMNS.items()
    }
    row["concurrent_to"] = headers.pop("warc-concurrent-to", [])
    row["headers"] = {name: ", ".join(values) for name, values in headers.items()}
    if row["headers"].get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
        row["http_head"] = http_head.decode(errors="replace")
    if row["record_type"] == "response":
        row |= {"payload_bytes": len(block), "payload_digest": payload_digest(block)}
    if keep_responses or row["record_type"] != "response":
        row["payload"] = block
    return row


def read_records(
    spark: SparkSession, folder: str, keep_responses: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    ``headers`` contains the headers that have no dedicated column. ``payload`` is the raw content block
    after any HTTP headers. For responses, ``payload_bytes`` and ``payload_digest`` are computed from the
    bytes read, and the payload is then discarded unless ``keep_responses`` is set. A missing record id is
    generated from the file path and record index. Each task loads one compressed archive at a time, which
    Spark limits to 2 GB. A corrupt archive raises an error, and a folder with no archives returns no rows.
    """

    def parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record_idx, (headers, block) in enumerate(
                    parse_records(content.as_py(), path)
                ):
                    headers.setdefault("warc-record-id", [f"<{path}#{record_idx}>"])
                    rows.append(
                        {
                            **_record_to_row(headers, block, keep_responses),
                            "archive": path,
                        }
                    )
                    buffered_bytes += len(block)
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    archives = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return archives.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _capture_links(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Link each ``record_id`` to its concurrent ``capture_id``, directly or through one intermediate record."""
    edges = records.select("record_id", explode("concurrent_to").alias("peer_id"))
    capture_ids = captures.selectExpr("record_id AS peer_id")
    to_captures = edges.join(capture_ids, "peer_id", "left_semi").selectExpr(
        "record_id", "peer_id AS capture_id"
    )
    from_captures = captures.selectExpr(
        "explode(concurrent_to) AS named_id", "record_id AS capture_id"
    )
    direct = materialize(to_captures.union(from_captures).distinct())
    indirect = edges.join(
        direct.withColumnRenamed("record_id", "peer_id"), "peer_id"
    ).drop("peer_id")
    return direct.unionByName(indirect).distinct()


def assemble_transactions(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, the ``capture``, and its ``requests`` and ``metadata`` records.

    A capture is a response or a revisit. A request or metadata record belongs to it if either references
    the other in ``WARC-Concurrent-To``, or if it references a record linked that way. Related records may
    span archives and appear in any order. Each array is sorted by record id and may be empty.

    An orphaned request or metadata record gets its own row with a null ``capture``. Other record types
    are excluded. Records are deduplicated by id. Columns outside the ``read_records`` schema are
    ignored, and empty input returns no rows.
    """
    records = ensure_materialized(records.select(*_RECORD_SCHEMA.names))
    captures = records.where("record_type IN ('response', 'revisit')")
    links = _capture_links(records, captures)

    def nest_records(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["record_id"]).select(
            "record_id", struct("*").alias("record")
        )

    def collect_sorted(record_type: str) -> str:
        collected = (
            f"collect_list(record) FILTER (WHERE record.record_type = '{record_type}')"
        )
        return f"array_sort({collected}, (a, b) -> int(a.record_id > b.record_id) - int(a.record_id < b.record_id))"

    related = nest_records(
        records.where("record_type IN ('request', 'metadata')")
    ).join(links, "record_id", "left")
    grouped = related.groupBy(
        *aliased_columns(capture_id="coalesce(capture_id, record_id)")
    ).agg(
        *aliased_columns(
            requests=collect_sorted("request"), metadata=collect_sorted("metadata")
        )
    )
    transactions = (
        nest_records(captures)
        .toDF("capture_id", "capture")
        .join(grouped, "capture_id", "full")
    )
    return derive(
        transactions,
        requests="coalesce(requests, array())",
        metadata="coalesce(metadata, array())",
    )

"""Distributed listing and reading of folders with many small files.

Spark's readers hold the whole listing in one process, and assign only a few dozen files to a task however
small they are. Here the listing is a DataFrame with the columns ``file``, ``size`` and ``modified`` (epoch
microseconds). Large files, and file systems that Arrow cannot open, fall back to Spark's readers.
"""

from __future__ import annotations

import math
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from tradeledger import files
from tradeledger.functions.expressions import aliased_columns
from tradeledger.functions.times import as_utc
from tradeledger.scratch import materialize
from tradeledger.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# Files above this size are split across tasks.
WHOLE_FILE_BYTES = 16 << 20
# Line ordering columns: ``block`` is the file split's offset, and ``place`` numbers its lines from an arbitrary start.
PLACE = (
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS place",
)

_TASK_BYTES, _BATCH_BYTES = 64 << 20, 1 << 20
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_OPENING_BYTES = 4 << 10
_NAMES_AT_ONCE = 10_000
_LISTING = pa.schema({"file": pa.string(), "size": pa.int64(), "modified": pa.int64()})
_CONTENTS = pa.schema(
    {"file": pa.string(), "modified": pa.int64(), "lines": pa.list_(pa.binary())}
)


def scan_file_listing(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """List the non-empty, non-hidden files under ``folder`` whose names match ``pattern``, without opening them."""
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    path_expr = files.relative_path_expr(spark, folder)
    return files_df.select(
        *aliased_columns(
            file=path_expr, size="length", modified="unix_micros(modificationTime)"
        )
    )


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List files like ``scan_file_listing``, but breadth-first, distributing each level's folders across tasks."""
    uri = _arrow_address(spark, folder)
    if not uri:
        return scan_file_listing(spark, folder, pattern)

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _list_entries(
            uri,
            (name for batch in batches for name in batch["file"].to_pylist()),
            pattern,
        )
        while chunk := list(islice(entries, _NAMES_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING)

    folders = spark.sql("SELECT '' AS file")
    levels = []
    while True:
        level = materialize(
            folders.mapInArrow(
                list_partition, "file string, size bigint, modified bigint"
            )
        )
        levels.append(level.where("size > 0"))
        folders = level.where("size IS NULL").select("file")
        if not (n_folders := folders.count()):
            return reduce(DataFrame.union, levels)
        folders = _repartition_listing(folders, n_folders, n_folders / _NAMES_AT_ONCE)


def origin(spark: SparkSession, folder: str) -> list[str]:
    """Return SQL expressions for a scanned row's source ``file`` and that file's ``modified_at`` timestamp."""
    modified_at = as_utc("_metadata.file_modification_time")
    return [
        f"{files.relative_path_expr(spark, folder)} AS file",
        f"{modified_at} AS modified_at",
    ]


def scan_lines(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> DataFrame:
    """Read each line of ``names`` (default: all files in ``folder``) as ``value``, with ``origin`` and ``PLACE``."""
    lines = spark.read.text(
        files.resolve_read_paths(spark, folder, names), recursiveFileLookup=True
    )
    return lines.selectExpr(*origin(spark, folder), *PLACE, "value")


def read_lines(folder: str, listing: DataFrame) -> DataFrame:
    """Read the files in ``listing`` like ``scan_lines``, packing thousands of small files into each task."""
    spark = listing.sparkSession
    uri = _arrow_address(spark, folder)
    if not uri:
        return scan_lines(spark, folder, collect_file_names(listing))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        records, n_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{entry['file']}") as stream:
                content = stream.read()
            records.append(
                {**entry, "lines": content.removeprefix(BOM_UTF8).splitlines()}
            )
            n_bytes += len(content)
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _CONTENTS)
                records, n_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records, _CONTENTS)

    small_files, large_files = (
        listing.where(f"size {op} {WHOLE_FILE_BYTES}") for op in ("<=", ">")
    )
    n_files, cost_bytes = small_files.selectExpr(
        "count(*)", f"coalesce(sum(size + {_OPENING_BYTES}), 0)"
    ).first()
    repartitioned = _repartition_listing(
        small_files.select("file", "modified"), n_files, cost_bytes / _TASK_BYTES
    )
    lines = (
        repartitioned.mapInArrow(
            read_partition, "file string, modified bigint, lines array<binary>"
        )
        .selectExpr(
            "file",
            f"{as_utc('timestamp_micros(modified)')} AS modified_at",
            "posexplode(lines)",
        )
        .selectExpr(
            "file",
            "modified_at",
            "0L AS block",
            "bigint(pos) AS place",
            "string(col) AS value",
        )
    )
    large_file_names = collect_file_names(large_files)
    return (
        lines.union(scan_lines(spark, folder, large_file_names))
        if large_file_names
        else lines
    )


def collect_file_names(listing: DataFrame) -> list[str]:
    """Collect file names to the driver for a Spark reader, which would hold an equally large listing anyway."""
    return listing.select("file").toArrow()["file"].to_pylist()


def _arrow_address(spark: SparkSession, folder: str) -> str | None:
    """Return the URI of ``folder``, or None if it is a file, a glob, or accessible only through Hadoop."""
    hadoop_fs, hadoop_path = files.get_fs_and_path(spark, folder)
    uri = hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
    try:
        arrow_fs, root = FileSystem.from_uri(uri)
        return uri if arrow_fs.get_file_info(root).type == FileType.Directory else None
    except (OSError, ImportError, ValueError, pa.ArrowException):
        return None


def _list_entries(uri: str, parents: Iterable[str], pattern: str) -> Iterator[dict]:
    """Yield the direct children of ``parents``. Folder entries have a trailing slash and no size."""
    fs, root = FileSystem.from_uri(uri)
    for parent in parents:
        for entry in fs.get_file_info(FileSelector(f"{root}/{parent}")):
            name = entry.base_name
            if _is_hidden(name):
                continue
            if entry.type == FileType.Directory:
                yield {"file": f"{parent}{name}/"}
            elif entry.is_file and fnmatchcase(name, pattern):
                # Truncate to match Hadoop's millisecond precision.
                yield {
                    "file": parent + name,
                    "size": entry.size,
                    "modified": entry.mtime_ns // 10**6 * 1000,
                }


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore a file or folder with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _repartition_listing(
    listing: DataFrame, n_rows: int, estimated_tasks: float
) -> DataFrame:
    cores = listing.sparkSession.sparkContext.defaultParallelism
    return listing.repartition(
        max(1, min(n_rows, cores * math.ceil(estimated_tasks / cores))), "file"
    )

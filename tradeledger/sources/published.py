"""Publish outputs as plain folders of files that any tool can read.

Each output is staged and then renamed into place, so the target never holds partial or mixed
results. A rerun with identical rows keeps the existing files. Otherwise the previous output
is archived in ``_superseded``, where cleanup is left to the owner's retention policy.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeledger import files
from tradeledger.functions.expressions import multiset_digest
from tradeledger.scratch import new_scratch_path
from tradeledger.sources.formats import read_files, read_file_columns, write_files
from tradeledger.threads import map_concurrently

# Spark, Hive and Arrow readers ignore names that begin with an underscore.
STAGING, SUPERSEDED = "_staging", "_superseded"


@dataclass(frozen=True)
class PublishedOutput:
    """An output dataset in the folder ``<root>/<name>``."""

    spark: SparkSession
    root: str
    name: str
    schema: StructType
    fmt: str = "parquet"

    @property
    def path(self) -> str:
        """The output folder for downstream tools to read."""
        return f"{self.root}/{self.name}"

    def read(self) -> DataFrame:
        """Read the output with its declared schema. The DataFrame becomes stale if the output is replaced."""
        return read_files(self.spark, [self.path], self.fmt, self.schema)

    def equals(self, staging_path: str) -> bool:
        """Return whether the output has the same columns and rows as ``staging_path``, ignoring row order."""
        if not any(
            name.startswith("part-")
            for name in files.list_folder(self.spark, self.path)
        ):
            return False
        if read_file_columns(self.spark, self.path, self.fmt) != read_file_columns(
            self.spark, staging_path, self.fmt
        ):
            return False
        if (
            "map<" in self.schema.simpleString()
            or "variant" in self.schema.simpleString()
        ):
            # Spark cannot hash these types.
            return False
        dfs = (
            read_files(self.spark, [folder], self.fmt, self.schema)
            for folder in (self.path, staging_path)
        )
        # Hash both forms: a struct's hash ignores null positions, and JSON truncates timestamps to milliseconds.
        old_digest, new_digest = (
            df.selectExpr(multiset_digest("struct(*), to_json(struct(*))")).first()
            for df in dfs
        )
        return old_digest == new_digest

    def withdraw(self) -> str | None:
        """Archive the output in ``_superseded`` and return its new path, or None if it does not exist."""
        if not files.exists(self.spark, self.path):
            return None
        archive_path = f"{self.root}/{SUPERSEDED}/{uuid4().hex}/{self.name}"
        files.rename(self.spark, self.path, archive_path)
        return archive_path

    def take_over(self, staging_path: str) -> None:
        """Rename ``staging_path`` into place, rolling back to the previous output on failure."""
        archive_path = self.withdraw()
        try:
            files.rename(self.spark, staging_path, self.path)
        except BaseException:
            if archive_path:
                files.rename(self.spark, archive_path, self.path)
            raise


def publish(
    df: DataFrame, root: str, name: str, fmt: str = "parquet"
) -> PublishedOutput:
    """Replace the contents of ``<root>/<name>`` with ``df``. Concurrent writers to one folder are not supported."""
    output = PublishedOutput(df.sparkSession, root, name, df.schema, fmt)
    with files.temp_folder(df.sparkSession, f"{root}/{STAGING}") as staging_path:
        write_files(df, staging_path, fmt)
        if not output.equals(staging_path):
            output.take_over(staging_path)
    return output


def superseded(spark: SparkSession, root: str) -> list[str]:
    """List the folders under ``root`` that hold superseded outputs."""
    return [
        f"{root}/{SUPERSEDED}/{name}"
        for name in sorted(files.list_folder(spark, f"{root}/{SUPERSEDED}"))
    ]


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new scratch folder for callers that only need the returned rows."""
    return str(output).rstrip("/") if output else new_scratch_path(spark, "output")


def publish_tables(
    spark: SparkSession, output: str | None, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Publish each of ``tables`` as Parquet in ``<output>/<name>``; return the first, read back from storage."""
    folder = resolve_output_folder(spark, output)
    return map_concurrently(lambda name: publish(tables[name], folder, name), tables)[
        0
    ].read()

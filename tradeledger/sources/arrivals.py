"""Detect input files that a job has not processed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import derive
from tradeledger.scratch import materialize
from tradeledger.sources.folders import collect_file_names, scan_file_listing
from tradeledger.sources.stored import StoredTable


class FileJournal:
    """A stored table of processed files, with each file's size and modification time when it was processed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = StoredTable(spark, folder, ["file"])

    @property
    def runs(self) -> int:
        """The number of completed runs that processed changes."""
        return self._table.notes.get("runs", 0)

    def changes(self, folder: str, pattern: str = "*") -> DataFrame:
        """Apply ``changes_in`` to the listing of ``folder`` without opening any file. Empty files count as deleted."""
        return self.changes_in(scan_file_listing(self._table.spark, folder, pattern))

    def changes_in(self, listing_df: DataFrame) -> DataFrame:
        """Return files that are new or modified in ``listing_df``, regardless of age, or deleted (``is_gone``)."""
        changes_df = derive(listing_df, version="concat(size, '@', modified)")
        if self._table.exists:
            processed_df = self._table.read().withColumnRenamed(
                "version", "known_version"
            )
            changes_df = changes_df.join(processed_df, "file", "full").where(
                "NOT version <=> known_version"
            )
        return materialize(
            changes_df.selectExpr(
                *listing_df.columns, "version", "version IS NULL AS is_gone"
            )
        )

    def begin(self, changes_df: DataFrame) -> None:
        """Mark the files in ``changes_df`` as in progress, so they are retried after a failure even if deleted."""
        self._table.upsert(
            changes_df.selectExpr("file", "'unfinished' AS version"), runs=self.runs
        )

    def finish(self, changes_df: DataFrame) -> None:
        """Mark the files in ``changes_df`` as processed."""
        self._table.upsert(
            changes_df.select("file", "version", "is_gone"),
            removed="is_gone",
            runs=self.runs + 1,
        )


def get_files_to_read(changes_df: DataFrame) -> list[str]:
    """Collect the names of new and modified files. The list is no larger than Spark's own file index for the folder."""
    return collect_file_names(changes_df.where("NOT is_gone"))

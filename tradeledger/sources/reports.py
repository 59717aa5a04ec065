"""Date-partitioned reports whose tables are committed atomically, with each date replaced independently."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeledger import files
from tradeledger.sources.commits import CommitLog
from tradeledger.sources.published import STAGING, PublishedOutput
from tradeledger.threads import map_concurrently


class ReportStore:
    """A folder of reports. Each table is stored as plain Parquet in ``<table>/report_date=<date>``.

    A report is fully staged and committed before its partitions are renamed into place. If a run is
    interrupted between renames, ``read`` still sees the whole report, and the next draft completes them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def dates(self) -> list[date]:
        """Return the dates that have a committed report."""
        return sorted(
            map(
                date.fromisoformat,
                CommitLog(self.spark, self.folder).current.get("dates", {}),
            )
        )

    def read(self, table: str, report_date: date | None = None) -> DataFrame:
        """Read a table, including its ``report_date`` column, for one date or for all dates."""
        commit = CommitLog(self.spark, self.folder).current
        if table not in commit.get("schemas", {}):
            raise FileNotFoundError(
                f"No report in {self.folder} has a table {table!r}."
            )
        schema = StructType.fromJson(commit["schemas"][table]).add(
            "report_date", "date"
        )
        staged = commit.get("staged", {"dates": [], "folder": ""})
        paths: dict[str, list[str]] = {}
        for day, tables in commit["dates"].items():
            if table in tables and report_date in (None, date.fromisoformat(day)):
                base = f"{self.folder}/{staged['folder']}/{table}"
                if day not in staged["dates"] or not files.exists(
                    self.spark, f"{base}/report_date={day}"
                ):
                    base = f"{self.folder}/{table}"
                paths.setdefault(base, []).append(f"{base}/report_date={day}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        dfs = (
            self.spark.read.schema(schema)
            .option("basePath", base)
            .parquet(*paths[base])
            for base in paths
        )
        return reduce(DataFrame.union, dfs)

    def part(
        self, table: str, day: str, schemas: Mapping[str, dict]
    ) -> PublishedOutput:
        """Return the partition of ``table`` for ``day``."""
        return PublishedOutput(
            self.spark,
            self.folder,
            f"{table}/report_date={day}",
            StructType.fromJson(schemas[table]),
        )

    def _settle(self) -> CommitLog:
        """Publish partitions left staged by the last commit, in table name order rather than write completion order."""
        commit_log = CommitLog(self.spark, self.folder)
        commit = dict(commit_log.current)
        if staged := commit.pop("staged", None):
            for day in staged["dates"]:
                for table in sorted(commit["schemas"]):
                    partition = self.part(table, day, commit["schemas"])
                    staging_path = f"{self.folder}/{staged['folder']}/{partition.name}"
                    if files.exists(self.spark, staging_path):
                        partition.take_over(staging_path)
                    elif table not in commit["dates"][day]:
                        partition.withdraw()
            commit_log.add(commit)
        return commit_log

    @contextmanager
    def draft(self, dates: Iterable[date]) -> Iterator[StagedReport]:
        """Stage reports for ``dates``, replacing the existing ones if the block exits without an error."""
        staging_folder = f"{STAGING}/{uuid4().hex}"
        draft = StagedReport(self, f"{self.folder}/{staging_folder}", dates)
        try:
            yield draft
            commit_log = self._settle()
            draft.discard_unchanged()
            schemas = {**commit_log.current.get("schemas", {}), **draft.schemas}
            tables = {**commit_log.current.get("dates", {}), **draft.tables}
            commit_log.add(
                {
                    "schemas": schemas,
                    "dates": tables,
                    "staged": {"folder": staging_folder, "dates": list(draft.tables)},
                }
            )
            self._settle()
        finally:
            if (
                CommitLog(self.spark, self.folder)
                .current.get("staged", {})
                .get("folder")
                != staging_folder
            ):
                files.remove_temp_folder(self.spark, draft.folder)


class StagedReport:
    """Tracks the ``tables`` written to the staging ``folder`` for each date, and their ``schemas``."""

    def __init__(self, store: ReportStore, folder: str, dates: Iterable[date]):
        self._reports = store
        self.folder = folder
        self.schemas: dict[str, dict] = {}
        self.tables: dict[str, list[str]] = {day.isoformat(): [] for day in dates}

    def add(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage ``tables`` for a single-date draft. Return the staged copies for reuse within the draft."""
        (day,) = self.tables

        def stage_table(name: str) -> DataFrame:
            path = f"{self.folder}/{name}/report_date={day}"
            tables[name].write.parquet(path)
            self.schemas[name] = tables[name].schema.jsonValue()
            self.tables[day].append(name)
            return self._reports.spark.read.schema(tables[name].schema).parquet(path)

        return dict(zip(tables, map_concurrently(stage_table, tables)))

    def add_by_date(self, name: str, df: DataFrame) -> None:
        """Stage one table for all of the draft's dates in a single pass, partitioned by ``report_date``."""
        df.write.partitionBy("report_date").parquet(f"{self.folder}/{name}")
        self.schemas[name] = df.drop("report_date").schema.jsonValue()
        written_partitions = set(
            files.list_folder(self._reports.spark, f"{self.folder}/{name}")
        )
        for day, tables in self.tables.items():
            if f"report_date={day}" in written_partitions:
                tables.append(name)

    def discard_unchanged(self) -> None:
        """Delete staged partitions whose rows match the published version."""

        def discard_if_unchanged(partition: PublishedOutput) -> None:
            if partition.equals(f"{self.folder}/{partition.name}"):
                files.remove_temp_folder(
                    partition.spark, f"{self.folder}/{partition.name}"
                )

        partitions = [
            self._reports.part(name, day, self.schemas)
            for day, names in self.tables.items()
            for name in names
        ]
        map_concurrently(discard_if_unchanged, partitions)


def write_report(
    tables: Mapping[str, DataFrame], path: str, report_date: date
) -> ReportStore:
    """Publish ``tables`` as the report for ``report_date``."""
    store = ReportStore(next(iter(tables.values())).sparkSession, path)
    with store.draft([report_date]) as draft:
        draft.add(tables)
    return store

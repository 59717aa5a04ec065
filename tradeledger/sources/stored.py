"""Mutable tables with snapshot isolation: readers see the old version or the new one, never a mix."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeledger import files
from tradeledger.functions.expressions import derive, literal
from tradeledger.functions.times import date_range_predicate
from tradeledger.scratch import COMPRESSION, is_broadcastable, materialize_if_large
from tradeledger.sieves import BloomFilter, split_duplicate_candidates, anti_join
from tradeledger.sources.commits import CommitLog

# Number of small writes compacted into one folder, which keeps reads of a long-lived table fast.
WRITES_PER_MERGE = 8
# Upserts are compacted into the base data only once they reach this fraction of its row count.
_FOLD_AT_SHARE = 0.25
# A page is the smallest unit that a Parquet scan can skip.
_PAGE_ROWS = 2000


class StoredTable:
    """A table of immutable data folders, where the latest commit lists the active ones.

    Every write accepts metadata as ``notes``, such as an input offset. It is committed atomically
    with the rows, so a restarted job can resume without losing or duplicating data.
    ``key`` names the non-null columns that ``upsert`` matches on. If a ``time`` column is given,
    files are sorted by it and also store its date, because Spark can skip Parquet pages by date
    but not by ``timestamp_ntz``. All rows ever written for a key must then fall on the same date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        time: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._commits = CommitLog(spark, folder)
        self.key = list(key) or self._commits.current.get("key", [])
        self.time = time or self._commits.current.get("time")

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return bool(self._commits.current)

    @property
    def notes(self) -> dict:
        """The metadata committed with the latest write."""
        return self._commits.current.get("notes", {})

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return self._schema.names

    @property
    def paths(self) -> list[str]:
        """The base data folders, oldest first. They hold the whole table unless upserts are pending."""
        return self._absolute(self._parts)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read_where("true")

    def read_days(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows for the dates in the ``time`` column of ``lookup_df``. Other rows are pruned where possible."""
        return self._read_where(self._days_of(lookup_df))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read rows whose keys are in ``lookup_df``. Nearly all other rows are filtered out before any shuffle."""
        is_large = not is_broadcastable(lookup_df) and not is_broadcastable(
            self._read_parts([*self._parts, *self._upserts])
        )
        rows = self._read_where(
            self._days_of(lookup_df),
            BloomFilter.of(lookup_df, self.key) if is_large else None,
        )
        return rows.join(lookup_df.select(*self.key), self.key, "left_semi").select(
            *rows.columns
        )

    def read_span(
        self, first: date | None, last: date | None = date.max, is_reused: bool = False
    ) -> DataFrame:
        """Read rows dated ``first`` to ``last``, inclusive. The range is empty if either bound is None.

        With ``is_reused``, the result can be rescanned without a shuffle while the scratch folder exists.
        """
        return self._read_where(
            f"_day >= {literal(first)} AND _day <= {literal(last)}", is_reused=is_reused
        )

    def last_written(self) -> DataFrame:
        """Read the rows stored by the latest write."""
        if self._upserts:
            return (
                self._read_upserts(self._upserts[-1:])
                .where("NOT _removed")
                .select(*self._schema.names)
            )
        return self._read_parts(list(self._parts)[-1:])

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        self._commit(rows.schema, {self._write(rows): 1}, [], notes)
        return self.read()

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows``, whose keys must never have been in the table.

        Compaction is tiered: only folders with the same number of appends are merged, so old rows are rarely rewritten.
        """
        parts = dict(self._parts)
        while len(parts) >= WRITES_PER_MERGE:
            latest_parts = list(parts)[-WRITES_PER_MERGE:]
            if parts[latest_parts[0]] != parts[latest_parts[-1]]:
                break
            compacted_part = self._rewrite(self._read_parts(latest_parts))
            parts[compacted_part] = sum(parts.pop(name) for name in latest_parts)
        self._commit(rows.schema, {**parts, self._write(rows): 1}, self._upserts, notes)

    def upsert(self, rows: DataFrame, removed: str | None = None, **notes) -> None:
        """Replace all stored rows for the keys in ``rows``. Rows flagged in the ``removed`` column are tombstones.

        Changes are stored separately and merged on read, so a small change to a
        large table needs only a small write.
        """
        flagged = (
            rows.withColumnRenamed(removed, "_removed")
            if removed
            else derive(rows, _removed="false")
        )
        if not self.exists:
            self.replace(flagged.where("NOT _removed").drop("_removed"), **notes)
            return
        parts, upserts = self._parts, self._upserts
        if len(upserts) >= WRITES_PER_MERGE:
            if (
                self._read_parts(upserts).count()
                < _FOLD_AT_SHARE * self._read_parts(parts).count()
            ):
                upserts = [self._rewrite(self._read_upserts(upserts))]
            else:
                parts = {self._rewrite(self.read()): 1}
                upserts = []
        changes = flagged.selectExpr(
            *self._schema.names, "_removed", f"{self._commits.number + 1} AS _commit"
        )
        self._commit(self._schema, parts, [*upserts, self._write(changes)], notes)

    def superseded(self) -> list[str]:
        """List data folders not referenced by the latest commit. Cleanup is left to the owner's retention policy."""
        data_folders = {
            name
            for name in files.list_folder(self.spark, self.folder)
            if name.startswith("data-")
        }
        return self._absolute(sorted(data_folders - {*self._parts, *self._upserts}))

    @property
    def _parts(self) -> dict[str, int]:
        """The base data folders in order, each mapped to the number of writes it contains."""
        return self._commits.current.get("parts", {})

    @property
    def _upserts(self) -> list[str]:
        return self._commits.current.get("upserts", [])

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._commits.current["schema"])

    def _absolute(self, names: Iterable[str]) -> list[str]:
        return [f"{self.folder}/{name}" for name in names]

    def _days_of(self, lookup_df: DataFrame) -> str:
        if not self.time:
            return "true"
        days = lookup_df.selectExpr(f"date({self.time})").dropna().distinct().collect()
        return date_range_predicate("_day", (day for (day,) in days))

    def _read_where(
        self,
        days: str,
        bloom_filter: BloomFilter | None = None,
        is_reused: bool = False,
    ) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"No table has been committed in {self.folder}.")
        rows = self._read_parts(self._parts, days, bloom_filter)
        if not self._upserts:
            return rows
        changes = (
            self._read_upserts(self._upserts, days, bloom_filter)
            .where("NOT _removed")
            .select(*rows.columns)
        )
        changed_keys = self._read_parts(self._upserts, days, bloom_filter).select(
            *self.key
        )
        if bloom_filter:
            return changes.unionByName(rows.join(changed_keys, self.key, "left_anti"))
        if (
            len(self._upserts) > 1
            and not is_broadcastable(rows)
            and not is_broadcastable(changed_keys)
        ):
            # Upserts accumulate keys that are not in the base data, so filter those out before the join.
            changed_keys, _ = BloomFilter.of(rows, self.key).split(changed_keys)
        unchanged = anti_join(rows, changed_keys, self.key, is_reused)
        return (materialize_if_large(changes) if is_reused else changes).unionByName(
            unchanged
        )

    def _read_parts(
        self,
        names: Iterable[str],
        days: str = "true",
        bloom_filter: BloomFilter | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema((schema or self._schema).add("_day", "date"))
        rows = (
            reader.parquet(*self._absolute(names))
            .where(f"{days} OR _day IS NULL")
            .drop("_day")
        )
        return bloom_filter.split(rows)[0] if bloom_filter else rows

    def _read_upserts(
        self,
        names: Sequence[str],
        days: str = "true",
        bloom_filter: BloomFilter | None = None,
    ) -> DataFrame:
        """Read the latest upsert for each key."""
        schema = self._schema.add("_removed", "boolean").add("_commit", "integer")
        changes = self._read_parts(names, days, bloom_filter, schema)
        if len(names) == 1:
            return changes
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY _commit DESC)"
        )
        candidates, unique_rows = (
            (changes, changes.limit(0))
            if bloom_filter
            else split_duplicate_candidates(changes, self.key)
        )
        return (
            derive(candidates, _age=rank_expr)
            .where("_age = 1")
            .drop("_age")
            .union(unique_rows)
        )

    def _write(self, rows: DataFrame) -> str:
        name = f"data-{self._commits.number + 1:06d}-{uuid4().hex[:12]}"
        if self.time:
            rows = derive(rows, _day=f"date({self.time})").sortWithinPartitions(
                self.time
            )
        writer = rows.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(f"{self.folder}/{name}", compression=COMPRESSION)
        return name

    def _rewrite(self, rows: DataFrame) -> str:
        """Write compacted rows, which are long-lived enough to justify range partitioning by time."""
        return self._write(
            rows.repartitionByRange(self.time, *self.key) if self.time else rows
        )

    def _commit(
        self, schema: StructType, parts: dict[str, int], upserts: list[str], notes: dict
    ) -> None:
        table_metadata = {
            "key": self.key,
            "time": self.time,
            "schema": schema.jsonValue(),
        }
        self._commits.add(
            {**table_metadata, "parts": parts, "upserts": upserts, "notes": notes}
        )

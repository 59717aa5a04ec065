"""Read landing zone inputs, always with an explicit schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tradeledger import files
from tradeledger.sources import schemas
from tradeledger.sources.account_exports import SEPARATORS, Exports, read_exports
from tradeledger.sources.formats import DELIMITED_OPTIONS

# The format of an input that is already a Parquet table with the declared column names.
TABLE = "table"


def read_orders(spark: SparkSession, path: str, fmt: str = TABLE) -> DataFrame:
    """Read raw order lines from the landing table, or from a folder of csv, txt or parquet exports."""
    if fmt == TABLE:
        return _read_table(spark, path, "order_exports")
    return read_exports(spark, path, fmt, "order_exports").table()


def read_deposits(spark: SparkSession, path: str, fmt: str = TABLE) -> DataFrame:
    """Read raw deposit lines, like ``read_orders``. Only the timestamp and amount are read from exports."""
    if fmt == TABLE:
        return _read_table(spark, path, "deposit_exports")
    return read_exports(spark, path, fmt, "deposit_exports").table()


def read_price_history(spark: SparkSession, path: str, fmt: str = "txt") -> DataFrame:
    """Read raw price lines from semicolon-separated files with a header, or from the landing table.

    Files are parsed line by line, so large files are splittable and an unbalanced quote corrupts only one line.
    """
    if fmt == TABLE:
        return _read_table(spark, path, "price_history")
    if fmt not in SEPARATORS:
        raise ValueError(
            f"Unknown price file format {fmt!r}; choose from {TABLE}, csv, txt."
        )
    schema = schemas.to_ddl((header, "string") for header in schemas.PRICE_HEADERS)
    lines = spark.read.options(**DELIMITED_OPTIONS).csv(
        path, schema, enforceSchema=False
    )
    return lines.toDF(*schemas.PRICE_HEADERS.values())


def _read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.input_schema(name)).parquet(path)


_FILE_READERS = {
    "order_exports": read_orders,
    "deposit_exports": read_deposits,
    "price_history": read_price_history,
}


@dataclass(frozen=True)
class LandingZone:
    """Input locations and formats. Each input defaults to the Parquet table ``<folder>/<name>.parquet``.

    ``paths`` overrides the location of individual inputs. ``formats`` marks orders, deposits or prices as
    raw files with their own headers.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        unknown = (self.paths.keys() - schemas.INPUT_SCHEMAS.keys()) | (
            self.formats.keys() - _FILE_READERS.keys()
        )
        if unknown:
            raise ValueError(f"Cannot set a path or format for {sorted(unknown)}.")

    @classmethod
    def of(cls, source: Source) -> LandingZone:
        """Return ``source`` if it is a ``LandingZone``, otherwise the default layout under that folder."""
        return source if isinstance(source, LandingZone) else cls(str(source))

    def path(self, name: str) -> str:
        """Return the file or folder path of an input."""
        return self.paths.get(name, f"{self.folder.rstrip('/')}/{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all rows of an input."""
        if name in self.formats:
            return _FILE_READERS[name](
                spark, self.path(name), self.formats[name].lower()
            )
        return _read_table(spark, self.path(name), name)

    def exports(
        self, spark: SparkSession, name: str, file_names: Sequence[str] | None = None
    ) -> Exports | None:
        """Read an input's exports, optionally limited to ``file_names``. Return None if it is not an export folder."""
        fmt = self.formats.get(name, TABLE).lower()
        if fmt == TABLE or name not in schemas.EXPORT_HEADERS:
            return None
        return read_exports(spark, self.path(name), fmt, name, file_names)

    def read_files(
        self, spark: SparkSession, name: str, file_names: Sequence[str]
    ) -> DataFrame:
        """Read the given order or deposit files. ``file_names`` are relative to the input's folder."""
        if file_names and (exports := self.exports(spark, name, file_names)):
            return exports.table()
        # Set basePath to preserve the table's partition columns.
        reader = spark.read.option(
            "basePath", files.base_folder_uri(spark, self.path(name))
        )
        return reader.schema(schemas.input_schema(name)).parquet(
            *files.resolve_read_paths(spark, self.path(name), file_names)
        )

    def stream(
        self, spark: SparkSession, name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read an input table as a file stream."""
        if self.formats.get(name, TABLE) != TABLE:
            raise ValueError(
                f"Only landed tables can be streamed, and {name} is {self.formats[name]}."
            )
        reader = spark.readStream.schema(schemas.input_schema(name))
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path(name)
        if files.is_file(spark, path):
            # The file stream source only accepts folders and glob patterns.
            folder, _, file_name = path.rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        return reader.parquet(path)


Source = str | LandingZone

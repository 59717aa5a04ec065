"""Supported output file formats."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Semicolon-separated UTF-8 with a header. Preserves separators, quotes and surrounding whitespace in values.
DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Files written by this library are properly quoted, so embedded newlines are preserved too.
_TEXT_OPTIONS = {
    **DELIMITED_OPTIONS,
    "multiLine": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_FORMATS = {
    "csv": ("csv", _TEXT_OPTIONS),
    "txt": ("csv", _TEXT_OPTIONS),
    "parquet": ("parquet", {}),
}
# With a null marker absent from the data, quoted empty fields read as empty strings and only unquoted ones as null.
_NULL_SENTINEL = uuid4().hex


def validate_format(name: str) -> str:
    """Return the lowercase format name. Raises ``ValueError`` if the format is not supported."""
    if name.lower() not in _FORMATS:
        raise ValueError(f"Unknown format {name!r}; choose from {', '.join(_FORMATS)}.")
    return name.lower()


def write_files(df: DataFrame, folder: str, fmt: str) -> None:
    """Write ``df`` to a folder that does not exist yet."""
    source, options = _FORMATS[fmt]
    df.write.format(source).options(**options).save(folder)


def read_files(
    spark: SparkSession, folders: list[str], fmt: str, schema: StructType
) -> DataFrame:
    """Read files written by ``write_files``."""
    source, options = _FORMATS[fmt]
    return (
        spark.read.format(source)
        .options(**options, nullValue=_NULL_SENTINEL)
        .schema(schema)
        .load(folders)
    )


def read_file_columns(
    spark: SparkSession, folder: str, fmt: str
) -> list[tuple[str, str]]:
    """Return the column names and types of the files in ``folder``. Text formats report every column as a string."""
    source, options = _FORMATS[fmt]
    return spark.read.format(source).options(**options).load(folder).dtypes

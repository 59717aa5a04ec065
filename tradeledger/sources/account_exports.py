"""Read folders of export files, resolving each file's columns independently from its own header."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tradeledger import files
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    literal,
    aliased_columns,
)
from tradeledger.scratch import materialize
from tradeledger.sources import folders, schemas
from tradeledger.sources.formats import DELIMITED_OPTIONS

# Exports are comma-separated; manually maintained text files use semicolons.
SEPARATORS = {"csv": ",", "txt": ";"}
# Format name suffix, as in csv-multiline, that allows quoted fields to span lines.
MULTILINE_SUFFIX = "-multiline"

# Characters stripped from column names: quotes and the byte order mark that spreadsheets write.
_HEADER_STRIP_CHARS = '"\ufeff'
_ACCOUNT_FOLDER_PATTERN = r"^.*/account_id=(-?[0-9]+)/"
# Surrogate ID for lines without one: file name hash plus row number, offset far above all source IDs.
_DERIVED_ID_EXPR = f"{2**62}L + pmod(xxhash64(file), {2**62 - 2**40}L) + row_no"


@dataclass(frozen=True)
class Exports:
    """Parsed export ``lines`` with the columns of the input table ``name``, plus ``file``, ``row_no`` and ``defect``.

    ``row_no`` starts at the line after the header. ``defect`` holds the reason an entire file is invalid.
    """

    name: str
    lines: DataFrame

    def table(self) -> DataFrame:
        """Return lines that have an account, in the input table's schema. Reading an invalid file raises an error."""
        has_account = "if(defect IS NULL, account_id IS NOT NULL, raise_error(defect))"
        return self.lines.where(has_account).select(*schemas.INPUT_SCHEMAS[self.name])

    def strays(self) -> DataFrame:
        """Return lines from invalid files or with no account, such as a notice in a file with per-line accounts."""
        return self.lines.where("account_id IS NULL OR defect IS NOT NULL")


def read_exports(
    spark: SparkSession,
    folder: str,
    fmt: str,
    name: str,
    selected_files: Sequence[str] | DataFrame | None = None,
) -> Exports:
    """Read the files under ``folder``, or only ``selected_files`` (names or a listing), as the input ``name``.

    Files may differ in extra columns, column order and data types. Missing values are derived:
    the account from the folder name, the landing time from the file's modification time, and the ID
    from the file name and row number. Unless the format ends in ``MULTILINE_SUFFIX``, text is read line
    by line, so large files are split across tasks and an unbalanced quote corrupts only one line.
    """
    headers = schemas.EXPORT_HEADERS[name]
    id_column, *_ = optional_columns = [
        column
        for column in schemas.INPUT_SCHEMAS[name]
        if column not in headers.values()
    ]
    columns = {**headers, **{column: column for column in optional_columns}}
    if fmt.removesuffix(MULTILINE_SUFFIX) in SEPARATORS:
        lines_df = _read_delimited(spark, folder, selected_files, fmt, headers, columns)
    elif fmt == "parquet":
        paths = _resolve_paths(spark, folder, selected_files)
        lineage_exprs = folders.origin(spark, folder)
        normalized_dfs = (
            _read_parquet(df, lineage_exprs, headers, columns)
            for df in _read_parquet_by_schema(spark, paths, columns)
        )
        lines_df = reduce(DataFrame.unionByName, normalized_dfs)
    else:
        raise ValueError(
            f"Unknown export format {fmt!r}; choose from csv, txt, parquet."
        )

    prefix = files.path_prefix(spark, folder)
    path_expr = f"{literal(prefix)} || file"
    lines_df = derive(
        lines_df,
        account_id=f"coalesce(try_cast(account_id AS bigint), {_account_id_expr(prefix)})",
        landed_at="coalesce(try_cast(landed_at AS timestamp_ntz), modified_at)",
        **{id_column: f"coalesce(try_cast({id_column} AS bigint), {_DERIVED_ID_EXPR})"},
    )
    defect_expr = f"""CASE WHEN NOT bool_and(has_header) THEN {path_expr} || {literal(f' lacks one of the columns {[*headers]}')}
                      WHEN count(account_id) = 0 THEN 'No account_id column or account folder for ' || {path_expr} END"""
    defects_df = materialize(
        lines_df.groupBy("file")
        .agg(*aliased_columns(defect=defect_expr))
        .where("defect IS NOT NULL")
    )
    return Exports(
        name,
        lines_df.join(defects_df, "file", "left").select(
            *schemas.INPUT_SCHEMAS[name], "file", "row_no", "defect"
        ),
    )


def _account_id_expr(prefix: str) -> str:
    """Build SQL that extracts a file's account ID from an ``account_id=<n>`` folder or a numeric parent folder."""
    path_expr = f"{literal(prefix)} || file"
    last_folder = literal(prefix.split("/")[-2] + "/")
    is_partitioned = (
        "true" if "account_id=" in prefix else "contains(file, 'account_id=')"
    )
    partition_value = f"if({is_partitioned}, nullif(regexp_extract({path_expr}, r'{_ACCOUNT_FOLDER_PATTERN}'), ''), NULL)"
    parent_folder = (
        f"substring_index(substring_index({last_folder} || file, '/', -2), '/', 1)"
    )
    return rf"try_cast(coalesce({partition_value}, if({parent_folder} RLIKE r'^-?[0-9]+\z', {parent_folder}, NULL)) AS bigint)"


def _resolve_paths(
    spark: SparkSession, folder: str, selected_files: Sequence[str] | DataFrame | None
) -> list[str]:
    return files.resolve_read_paths(
        spark,
        folder,
        (
            folders.collect_file_names(selected_files)
            if isinstance(selected_files, DataFrame)
            else selected_files
        ),
    )


def _is_header(headers: Iterable[str]) -> str:
    return (
        "("
        + " AND ".join(
            f"array_contains(cells, {literal(header)})" for header in headers
        )
        + ") IS TRUE"
    )


def _detect_layouts(
    text_df: DataFrame,
    separator: str,
    headers: Iterable[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Return the field count (``width``) and ``columns`` indexes (``places``) of each file that has all ``headers``."""
    candidates_df = text_df.where(
        " AND ".join(f"contains(value, {literal(header)})" for header in headers)
    )
    unquoted_separator = literal(f'{separator}(?=(?:[^"]*"[^"]*")*[^"]*$)')
    names_expr = f"transform(split(value, {unquoted_separator}), name -> btrim(name, {literal(_HEADER_STRIP_CHARS)}))"
    headers_df = with_columns_evaluated_once(candidates_df, cells=names_expr).where(
        _is_header(headers)
    )
    headers_df = headers_df.groupBy("file").agg(*aliased_columns(cells="min(cells)"))
    indexes_sql = ", ".join(
        f"int(array_position(cells, {literal(name)})) - 1" for name in columns
    )
    return headers_df.select(
        "file", *aliased_columns(width="size(cells)", places=f"array({indexes_sql})")
    )


def _read_delimited(
    spark: SparkSession,
    folder: str,
    selected_files: Sequence[str] | DataFrame | None,
    fmt: str,
    headers: Iterable[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Read delimited fields by position as strings, and map them to columns using each file's header."""
    separator = SEPARATORS[fmt.removesuffix(MULTILINE_SUFFIX)]
    text_df = (
        folders.read_lines(folder, selected_files)
        if isinstance(selected_files, DataFrame)
        else folders.scan_lines(spark, folder, selected_files)
    )
    layouts_df = materialize(
        _detect_layouts(text_df.select("file", "value"), separator, headers, columns)
    )
    # Spark parses lines whose field count differs from the schema correctly, but slowly.
    (n_fields,) = layouts_df.selectExpr(
        "greatest(mode(width), max(array_max(places)) + 1, 1)"
    ).first()
    fields = [f"cell{index}" for index in range(n_fields)]
    schema = schemas.to_ddl((field, "string") for field in fields)
    options = {**DELIMITED_OPTIONS, "sep": separator}

    if fmt.endswith(MULTILINE_SUFFIX):
        paths = _resolve_paths(spark, folder, selected_files)
        df = spark.read.options(**options).csv(
            paths, schema, header=False, multiLine=True, recursiveFileLookup=True
        )
        df = df.selectExpr(
            *folders.origin(spark, folder),
            *folders.PLACE,
            f"array({', '.join(fields)}) AS cells",
        )
    else:
        options_sql = ", ".join(
            literal(item) for option in options.items() for item in option
        )
        parse_expr = (
            f"from_csv(nullif(value, ''), {literal(schema)}, map({options_sql}))"
        )
        df = with_columns_evaluated_once(text_df, parsed=parse_expr)
        fields_sql = ", ".join(f"parsed.{field}" for field in fields)
        df = derive(df, cells=f"if(value = '', NULL, array({fields_sql}))").drop(
            "value", "parsed"
        )
    df = materialize(derive(df, is_header=_is_header(headers)))

    lines_df = _add_block_layouts(df, layouts_df).where(
        "cells IS NOT NULL AND NOT is_header"
    )
    return lines_df.select(
        *("file", "modified_at"),
        *aliased_columns(row_no="place + shift", has_header="places IS NOT NULL"),
        *aliased_columns(
            **{
                column: f"get(cells, places[{index}])"
                for index, column in enumerate(columns.values())
            }
        ),
    )


def _add_block_layouts(df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add the column layout of each file split (``block``) and its offset (``shift``) from positions to row numbers.

    Most splits have the most common layout and a zero offset. Joining only the exceptions avoids shuffling the lines.
    """
    blocks_df = df.groupBy("file", "block").agg(
        *aliased_columns(
            first_place="min(place)",
            n_lines="count(*)",
            header_place="min(place) FILTER (WHERE is_header)",
        )
    )
    blocks_df = derive(
        blocks_df,
        shift="sum(n_lines) OVER (PARTITION BY file ORDER BY block) - n_lines - first_place",
    )
    blocks_df = derive(
        blocks_df,
        shift="shift - coalesce(min(header_place + shift) OVER (PARTITION BY file), -1)",
    )
    (most_common_layout,) = (
        layouts_df.groupBy("places").count().selectExpr("max_by(places, count)").first()
    )
    default_layout_expr = f"CAST(array({', '.join(map(literal, most_common_layout or []))}) AS array<int>)"
    overrides_df = blocks_df.join(layouts_df, "file", "left").where(
        f"shift <> 0 OR NOT places <=> {default_layout_expr}"
    )
    joined_df = df.join(
        materialize(overrides_df.select("file", "block", "shift", "places")),
        ["file", "block"],
        "left",
    )
    return derive(
        joined_df,
        places=f"if(shift IS NULL, {default_layout_expr}, places)",
        shift="coalesce(shift, 0)",
    )


def _read_parquet_by_schema(
    spark: SparkSession, paths: list[str], columns: Iterable[str]
) -> list[DataFrame]:
    """Read Parquet files with a merged schema or, if merging fails, in groups that share the types of ``columns``."""
    try:
        return [spark.read.parquet(*paths, recursiveFileLookup=True, mergeSchema=True)]
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    column_names = set(columns)

    def extract_schemas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_schemas = (
                pq.read_schema(pa.BufferReader(content.as_buffer()))
                for content in batch["content"]
            )
            layouts = [
                str(
                    sorted(
                        f"{f.name} {f.type}" for f in schema if f.name in column_names
                    )
                )
                for schema in file_schemas
            ]
            yield pa.record_batch({"path": batch["path"], "layout": layouts})

    contents_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )
    # Collects only one row per file, comparable to Spark's own file index.
    schema_table = contents_df.mapInArrow(
        extract_schemas, "path string, layout string"
    ).toArrow()
    path_groups = (
        schema_table.group_by("layout")
        .aggregate([("path", "list")])["path_list"]
        .to_pylist()
    )
    return [spark.read.parquet(*map(files.escape_glob, group)) for group in path_groups]


def _read_parquet(
    df: DataFrame,
    lineage_exprs: Sequence[str],
    headers: Iterable[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Project Parquet rows to the output schema of ``_read_delimited``, casting source fields to strings."""
    return df.selectExpr(
        *lineage_exprs,
        "_metadata.row_index + 1 AS row_no",
        f"{set(df.columns).issuperset(headers)} AS has_header",
        *(
            f"string({f'`{name}`' if name in df.columns else 'NULL'}) AS {alias}"
            for name, alias in columns.items()
        ),
    )

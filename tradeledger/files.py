"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, creating parent folders as needed. Fail if ``new_path`` already exists."""
    fs, source = get_fs_and_path(spark, path)
    _, destination = get_fs_and_path(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not rename {path} to {new_path}.")


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a randomly named temporary folder created by the current job."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def temp_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/{uuid4().hex}"
    try:
        yield folder
    finally:
        remove_temp_folder(spark, folder)


def _base_path(spark: SparkSession, path: str):
    """Return the base folder for relative paths: ``path``, or its enclosing folder if it is a file or glob."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path


def base_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of the base folder for ``path``."""
    return _base_path(spark, path).toString()


def path_prefix(spark: SparkSession, folder: str) -> str:
    """Return the absolute path prefix of the files under ``folder``, including the trailing slash."""
    return _base_path(spark, folder).toUri().getPath().rstrip("/") + "/"


def relative_path_expr(spark: SparkSession, folder: str) -> str:
    """Build an expression for a row's source file path relative to ``folder``, which is stable if the folder moves."""
    encoded_path = "regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', '')"
    return f"substring(url_decode(replace({encoded_path}, '+', '%2B')), {len(path_prefix(spark, folder)) + 1})"


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def resolve_read_paths(
    spark: SparkSession, folder: str, names: Iterable[str] | None
) -> list[str]:
    """Resolve ``names`` from ``relative_path_expr`` to reader paths, or return ``[folder]`` if ``names`` is None."""
    if names is None:
        return [folder]
    base_uri = base_folder_uri(spark, folder).rstrip("/")
    return [escape_glob(f"{base_uri}/{name}") for name in names]

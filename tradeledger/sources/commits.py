"""Commit log that makes completed writes visible atomically."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

from tradeledger import files


class CommitLog:
    """Numbered commit records under ``<folder>/_commits``. The latest lists the current data files.

    Writers write data to new folders and commit last, so an interrupted run is invisible to readers
    and nothing is ever overwritten. Only one writer per folder is supported at a time: a writer that
    started from a stale commit fails with ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_commits"
        names = [
            name
            for name in files.list_folder(spark, self._folder)
            if re.fullmatch(r"\d+\.json", name)
        ]
        self.number = max(
            (int(name.removesuffix(".json")) for name in names), default=0
        )
        self.current: dict = (
            json.loads(files.read_text(spark, self._path(self.number))) if names else {}
        )

    def add(self, record: dict) -> None:
        """Commit ``record`` as the next version."""
        files.create_text_file(
            self._spark, self._path(self.number + 1), json.dumps(record)
        )
        self.number += 1
        self.current = record

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"

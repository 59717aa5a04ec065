"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tradeledger import files

# Compression codec for internal files that only this library reads.
COMPRESSION = "zstd"

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeledger-"))
    return sc.getCheckpointDir()


def _get_current_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _run_folders:
        _run_folders.setdefault(
            app_id,
            f"{get_checkpoint_folder(spark).rstrip('/')}/tradeledger-{uuid4().hex}",
        )
    return _scope_folder.get() or _run_folders[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_get_current_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder that is deleted on exit, so that long runs do not accumulate files."""
    with files.temp_folder(spark, _get_current_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder, invalidating any DataFrames that read from it."""
    run_folder = _run_folders.pop(spark.sparkContext.applicationId, None)
    if run_folder:
        files.remove_temp_folder(spark, run_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating lineage and enabling column pruning and size statistics."""
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already a plain Parquet scan, which is cheap to repeat."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_parquet_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    return df if is_parquet_scan else materialize(df)


def is_broadcastable(df: DataFrame) -> bool:
    """Whether every source of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    This asks for file sizes and runs no job. A source of unknown size counts as large.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        leaves.apply(i).computeStats().sizeInBytes() <= threshold
        for i in range(leaves.size())
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse across plan branches, unless its sources are small enough to broadcast."""
    return df if is_broadcastable(df) else ensure_materialized(df)


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a filtered or aggregated lookup table for a join with a much larger, possibly skewed table.

    The lookup is broadcast if its sources are small. Otherwise it is materialized, so Spark either
    broadcasts it based on its actual size or reshuffles it, which lets adaptive query execution split
    skewed partitions. Joining directly to an aggregation on the join key would prevent that.
    """
    return broadcast(df) if is_broadcastable(df) else ensure_materialized(df)


def repartition_payloads(df: DataFrame) -> DataFrame:
    """Repartition large text payloads across all cores when their compressed input is too small to split."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism, df.columns[0]) if is_broadcastable(df) else df

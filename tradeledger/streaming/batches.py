"""Apply each micro-batch to stored tables exactly once.

Spark replays the last batch after an interruption. Every commit records its batch ID, so a table that has
already committed the batch skips it, and any other table applies it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from tradeledger.scratch import materialize_if_large, scratch_scope
from tradeledger.sources.stored import StoredTable

BatchHandler = Callable[[DataFrame, int], None]

_NO_BATCH = -1


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether ``batch_id`` is the latest batch committed to ``table``."""
    return table.notes.get("batch") == batch_id


def merge_batch(
    table: StoredTable,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge ``partials`` with the stored rows for the same keys using ``combine``, and upsert the result."""
    if has_batch(table, batch_id):
        return
    if table.exists:
        partials = materialize_if_large(partials)
        partials = partials.unionByName(materialize_if_large(table.read_keys(partials)))
    table.upsert(combine(partials), batch=batch_id)


def append_new_rows(
    table: StoredTable, rows: DataFrame, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append and return the ``rows`` not yet in ``table``. They must be distinct and derived from ``batch_df``.

    This deduplicates redelivered rows, however late they arrive. Duplicates have the same value
    in the table's time column, so only the dates present in the batch are scanned.
    """
    if not has_batch(table, batch_id):
        if table.exists:
            existing_keys = table.read_days(batch_df).select(*table.key)
            rows = rows.join(existing_keys, table.key, "left_anti").select(
                *rows.columns
            )
        table.append(rows, batch=batch_id)
    return table.last_written()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    target: StoredTable,
    every: timedelta | None = None,
) -> DataFrame:
    """Process ``stream`` with ``handler``, resuming from the checkpoint, and return the contents of ``target``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(target.spark):
            handler(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{every.total_seconds()} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", f"{target.folder}/_progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists:
        handler(target.spark.createDataFrame([], stream.schema), _NO_BATCH)
    return target.read()

"""Block partitioning for all-pairs comparisons, with bounded task sizes and without generating a row per pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive


def assign_to_tiles(
    df: DataFrame, item_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Hash ``item_col`` into ``n_blocks`` blocks and replicate rows so that each tile is in a single partition.

    A tile is a pair of blocks, including a block paired with itself. ``n_blocks`` is a column and
    may vary between the groups defined by ``group_keys``. Each output row has its own ``block``
    and the tile's two block IDs, ``low`` and ``high``.
    """
    replicated = derive(
        df,
        block=f"pmod(xxhash64({item_col}), n_blocks)",
        other="explode(sequence(0L, n_blocks - 1L))",
    )
    tiled = derive(
        replicated, low="least(block, other)", high="greatest(block, other)"
    ).drop("other", "n_blocks")
    # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
    return tiled.repartition(get_tile_partition_count(df), *group_keys, "low", "high")


def get_tile_partition_count(df: DataFrame) -> int:
    """Return the number of partitions to distribute the tiles across."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

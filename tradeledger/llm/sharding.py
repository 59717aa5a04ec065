"""Deterministically shuffle rows into shards using a Feistel permutation of their global row numbers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, struct, to_json, xxhash64

from tradeledger.llm.rows import with_row_numbers
from tradeledger.scratch import ensure_materialized

_FEISTEL_ROUNDS = 6


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)`` that needs no lookup table (Black and Rogaway, 2002).

    The Feistel network permutes all integers of an even bit width. Out-of-range results are permuted
    again until they fall below ``size``. This cycle walking takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = _splitmix64_finalize(np.array([self.seed % 2**64], np.uint64))
        return _splitmix64_finalize(
            seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            left = values[pending_idx] >> half_bits
            right = values[pending_idx] & mask
            for key in round_keys:
                left, right = right, left ^ (_splitmix64_finalize(right + key) & mask)
            # Swap the halves back so that the same network with reversed round keys computes the inverse.
            values[pending_idx] = (right << half_bits) | left
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to each row.

    Rows are numbered from 0 in integer id order, and ``FeistelPermutation`` maps each row number to
    the position ``slot * n_shards + shard``. Shard sizes therefore differ by at most one row, slots
    are contiguous, and the assignment depends only on the row number, row count and seed.

    Every row gets a unique slot regardless of content. Null ids sort first. Rows with duplicate ids
    are ordered by content hash and can be spread across multiple tasks. Empty input returns no rows.
    The added columns overwrite existing columns of the same name.
    """
    if n_shards < 1:
        raise ValueError("At least one shard is needed.")
    rows = ensure_materialized(rows)
    permutation = FeistelPermutation(rows.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    keyed = rows.select(col(id_col).alias("id"), struct("*").alias("row"))
    numbered = with_row_numbers(
        keyed.withColumn("tie", xxhash64(to_json("row"))), ["id", "tie"]
    )
    row = (
        col("row")
        .withField("row_number", col("row_number"))
        .withField("shard", expr(f"int(position % {n_shards})"))
        .withField("slot", expr(f"position DIV {n_shards}"))
    )
    return (
        numbered.withColumn("position", permute("row_number"))
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields rows in slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)

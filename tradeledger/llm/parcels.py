"""Partition large numbers of small integer tuples by key, packing thousands into each Spark row.

A corpus has roughly one shingle per word. Shuffling one row per shingle would take several times
the size of the text itself; compressed chunks take little more space than the hashes alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData

from tradeledger.llm.runs import find_equal_runs

PACKED_TUPLES_SCHEMA = "bucket long, tuples long, content binary"
_PACKED_TUPLES_ARROW_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("tuples", pa.int64()), ("content", pa.binary())]
)

# Modulus and multiplier of a Lehmer generator. One step spreads regularly spaced keys across buckets.
_MODULUS = 2_147_483_647
_MULTIPLIER = 1_583_458_089


@dataclass(frozen=True)
class TuplePartitioner:
    """Hash-partitions tuples of ``width`` integers into ``buckets`` buckets, keyed on the first element.

    Tuples are stored as the columns of a 2D array. Each array is split into at most ``fan_out`` chunks;
    otherwise chunks would shrink to single tuples as the bucket count grows. With more buckets than
    ``fan_out``, the shuffle is multi-stage: chunks are routed to a bucket range, then split again.
    """

    width: int
    buckets: int
    fan_out: int = 4096

    def bucket_of(self, keys: np.ndarray | Column) -> np.ndarray | Column:
        """Return the bucket for each key. The result is the same in NumPy and Spark."""
        return (keys % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % self.buckets

    def pack(self, tuples: np.ndarray) -> pa.Table:
        """Encode ``tuples`` as compressed chunks with schema ``PACKED_TUPLES_SCHEMA``."""
        return self._cut(tuples, self._spans()[0])

    def deliver(self, chunks: DataFrame) -> GroupedData:
        """Shuffle the chunks produced by ``pack`` in any number of tasks and group them by final bucket."""
        for span in self._spans()[1:]:
            chunks = chunks.groupBy("bucket").applyInArrow(
                self._cutter(span), PACKED_TUPLES_SCHEMA
            )
        return chunks.groupBy("bucket")

    def unpack(self, chunks: pa.Table) -> np.ndarray:
        """Decode ``chunks`` into a single array of tuples."""
        byte_planes = [np.empty((self.width, 8, 0), np.uint8)]
        for count, content in zip(chunks["tuples"].to_pylist(), chunks["content"]):
            raw = pa.decompress(content.as_buffer(), 8 * self.width * count, "zstd")
            byte_planes.append(
                np.frombuffer(raw, np.uint8).reshape(self.width, 8, count)
            )
        return (
            np.concatenate(byte_planes, axis=2)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[:, :, 0]
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets a chunk can cover at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _cutter(self, span: int) -> Callable[[pa.Table], pa.Table]:
        return lambda chunks: self._cut(self.unpack(chunks), span)

    def _cut(self, tuples: np.ndarray, span: int) -> pa.Table:
        range_ids = self.bucket_of(tuples[0]) // span
        order = np.argsort(
            (range_ids % self.fan_out).astype(np.min_scalar_type(self.fan_out)),
            kind="stable",
        )
        tuples = tuples.take(order, axis=1)
        range_ids = range_ids[order]
        starts, counts = find_equal_runs(range_ids)
        # Store bytes of equal significance together so that unused high bytes compress to almost nothing.
        byte_planes = (
            tuples.view(np.uint8).reshape(self.width, len(order), 8).transpose(0, 2, 1)
        )
        contents = [
            pa.compress(
                byte_planes[:, :, start : start + count].copy(), "zstd", asbytes=True
            )
            for start, count in zip(starts, counts)
        ]
        bucket_offsets = np.add.reduceat(tuples[0], starts) % span
        return pa.table(
            [range_ids[starts] * span + bucket_offsets, counts, contents],
            schema=_PACKED_TUPLES_ARROW_SCHEMA,
        )

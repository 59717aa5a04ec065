"""Pack documents into training sequences of several allowed lengths using best-fit bin packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tradeledger.functions.expressions import derive
from tradeledger.llm.runs import run_numbers, run_positions
from tradeledger.scratch import materialize

# Training cost for each allowed sequence length: fixed overhead, a linear per-token term and a
# quadratic attention term. The cost per token is lowest at length 2,048.
SEQUENCE_COSTS = {
    length: 256 + length + length**2 / 16_384
    for length in (512, 1024, 2048, 4096, 8192)
}

_COPIES_PER_ROW = 256


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``lengths`` in input order, returning each piece's bin and offset, and each bin's capacity.

    Each piece goes into the open bin with the least remaining space that fits it, regardless of
    capacity. If none fits, a new bin is opened with the lowest cost per token among the capacities
    large enough. Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    by_token_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        best_idx = bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            remaining, bin_id = open_bins.pop(best_idx)
        else:
            remaining = next(
                capacity for capacity in by_token_cost if capacity >= length
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return (
        bins,
        offsets,
        [next(capacity for capacity in by_cost if capacity >= load) for load in loads],
    )


def _pack_pool(pool: pa.Table, n_pools: int, costs: Mapping[int, float]) -> pa.Table:
    copies = pool["copies"].to_numpy()
    pieces = pool.select(["id", "start", "n_tokens"]).take(run_numbers(copies))
    pieces = pieces.add_column(
        1, "copy", pa.array(run_positions(pool["first_copy"].to_numpy(), copies))
    )
    pieces = pieces.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in ("id", "copy", "start")),
        ]
    )
    bins, offsets, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    assignments = {
        "sequence_id": bins * n_pools + pool["pool"][0].as_py(),
        "offset": offsets,
        "capacity": capacities[bins],
    }
    return pa.table({**dict(zip(pieces.column_names, pieces.columns)), **assignments})


def pack_sequences(
    docs: DataFrame,
    length: Column | str,
    id_col: str = "doc_id",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = 10_000,
) -> DataFrame:
    """Assign each document piece to a training sequence. ``length`` is the document's token count.

    Each row maps ``n_tokens`` tokens of a document, beginning at ``start``, to ``offset`` in sequence
    ``sequence_id`` of length ``capacity``. ``costs`` maps each allowed sequence length to its cost.
    Only documents exceeding the maximum length are split. Pieces are hash-partitioned into pools of
    about ``pool_pieces``, and ``pack_best_fit`` packs each pool in descending length order, so the
    result is independent of the partitioning and row order of ``docs``.

    Length ties are broken by id. Duplicate rows are packed once per occurrence, with a zero-based
    ``copy`` index. Null ids are packed normally, while rows with a null or non-positive length are
    dropped. Other columns are ignored and cannot cause name collisions. Empty input returns no rows.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive."
        )
    max_length, costs = max(costs), dict(costs)
    lengths = derive(
        docs.select(id_col, length).toDF("id", "length"), length="bigint(length)"
    )
    doc_counts = materialize(lengths.groupBy("id", "length").count()).where(
        "length > 0"
    )
    n_pieces = (
        doc_counts.selectExpr(f"sum(count * ceil(length / {max_length}))").first()[0]
        or 1
    )
    n_pools = -(-n_pieces // pool_pieces)

    pieces = derive(doc_counts, start=f"explode(sequence(0, length - 1, {max_length}))")
    pieces = derive(
        pieces, first_copy=f"explode(sequence(0, count - 1, {_COPIES_PER_ROW}))"
    )
    pieces = derive(
        pieces,
        n_tokens=f"least(length - start, {max_length})",
        copies=f"least(count - first_copy, {_COPIES_PER_ROW})",
        pool=f"pmod(xxhash64(id, length, start, first_copy), {n_pools})",
    )
    id_type = doc_counts.schema["id"].dataType.simpleString()
    packed = pieces.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, n_pools, costs),
        f"id {id_type}, copy long, start long, n_tokens long, sequence_id long, offset long, capacity long",
    )
    return packed.withColumnRenamed("id", id_col)

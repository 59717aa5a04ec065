"""Assign shingle sets to overlapping cells (blocking) so that every similar pair shares a cell.

A single signature tree over the whole corpus would saturate its upper nodes and prune nothing, so
trees are built per cell. Cells are derived by prefix filtering (Chaudhuri et al., 2006): if all sets
sort their shingles in the same global order, rarest first, the prefixes of any two similar sets
overlap. A shingle's cell is the minimum id of the sets containing it, so most shingles of a shared
passage map to the same cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradeledger.functions.expressions import aliased_columns
from tradeledger.llm.parcels import PACKED_TUPLES_SCHEMA, TuplePartitioner
from tradeledger.llm.rows import top_k_by_count, shuffle_partitions
from tradeledger.llm.runs import to_list_array, find_equal_runs, run_bounds, run_numbers
from tradeledger.llm.shingles import shingle_sets
from tradeledger.llm.texts import split_batches

FREQUENT_SHINGLES_TYPE = "array<struct<shingle: long, holders: long>>"
_MIN_BATCH_FREQUENCY = 3
_CANDIDATE_SETS_SCHEMA = (
    "id long, size long, copies long, shared array<long>, cells array<long>"
)


def find_frequent_shingles(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a batch's frequent shingles as ``FREQUENT_SHINGLES_TYPE``, each under the first set containing it."""
    order = np.argsort(shingles)
    starts, counts = find_equal_runs(shingles[order])
    is_frequent = counts >= _MIN_BATCH_FREQUENCY
    first_idx = np.minimum.reduceat(order, starts)[is_frequent]
    by_set = np.argsort(first_idx)
    frequent = pa.StructArray.from_arrays(
        [shingles[first_idx[by_set]], counts[is_frequent][by_set]],
        ["shingle", "holders"],
    )
    return to_list_array(
        frequent, np.bincount(run_numbers(sizes)[first_idx], minlength=len(sizes))
    )


def _lookup(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` present in ``sorted_keys``, and their indices in ``sorted_keys``."""
    key_idx = np.searchsorted(sorted_keys, values)
    matched_idx = np.flatnonzero(
        (key_idx < len(sorted_keys)) & (np.append(sorted_keys, 0)[key_idx] == values)
    )
    return matched_idx, key_idx[matched_idx]


def _rank_by_frequency(shingles: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Build sort keys by replacing the high bits of each shingle hash with its log-scaled document frequency."""
    log_freqs = np.minimum(2 * np.log2(doc_freqs), 63).astype(np.int64)
    return (log_freqs << 57) | (shingles & (2**57 - 1))


@dataclass(frozen=True)
class ShingleCountConfig:
    """Configuration for counting shingle document frequencies in buckets of about ``bucket_shingles``.

    To avoid skew, hot shingles (observed at least ``hot_holders`` times, e.g. in common boilerplate)
    are salted across all buckets. Only the ``max_hot`` most frequent are salted, which bounds the
    broadcast size. None of these settings affects which sets are found to be similar.
    """

    bucket_shingles: int = 750_000
    hot_holders: int = 500
    max_hot: int = 1 << 18
    fan_out: int = TuplePartitioner.fan_out


def _collect_hot_shingles(
    batch_counts: DataFrame, config: ShingleCountConfig
) -> np.ndarray:
    """Collect the hot shingles as a 3 x N array of (shingle, observed count, cell), sorted by shingle."""
    totals = batch_counts.groupBy("shingle").agg(
        *aliased_columns(holders="sum(holders)", cell="min(id)")
    )
    hottest = top_k_by_count(
        totals.where(col("holders") >= config.hot_holders),
        "holders",
        config.max_hot,
        "shingle",
    )
    return np.stack(
        [column.to_numpy() for column in hottest.toArrow().sort_by("shingle")]
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, hot_shingles: np.ndarray
) -> np.ndarray:
    """Return a 2 x N array of (key, document id) postings, one per distinct shingle of each text.

    The key is the shingle hash with its sign bit cleared. Hot shingles instead get a negative key
    that encodes their index in ``hot_shingles`` and a salt derived from the id.
    """
    shingles, sizes = shingle_sets(batch["text"], width)
    ids = np.repeat(batch["id"].to_numpy(), sizes)
    keys = shingles & (2**63 - 1)
    salted_idx, hot_idx = _lookup(hot_shingles[0], shingles)
    keys[salted_idx] = ~(ids[salted_idx] % 2**31 * hot_shingles.shape[1] + hot_idx)
    return np.stack([keys, ids])


def _shared_postings(
    keys: np.ndarray, ids: np.ndarray, hot_shingles: np.ndarray
) -> np.ndarray:
    """Return a 3 x N array of (document id, shingle rank, cell) for shingles that occur in multiple sets."""
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    n_salted = np.searchsorted(keys, 0)
    shingles, hot_counts, cells = hot_shingles[
        :, ~keys[:n_salted] % hot_shingles.shape[1]
    ]
    hot_postings = np.stack(
        [ids[:n_salted], _rank_by_frequency(shingles, hot_counts), cells]
    )

    keys, ids = keys[n_salted:], ids[n_salted:]
    _, counts = find_equal_runs(keys)
    is_shared = np.repeat(counts > 1, counts)
    keys = keys[is_shared]
    ids = ids[is_shared]
    counts = counts[counts > 1]
    cells = np.repeat(np.minimum.reduceat(ids, run_bounds(counts)[:-1]), counts)
    return np.hstack(
        [
            hot_postings,
            np.stack([ids, _rank_by_frequency(keys, np.repeat(counts, counts)), cells]),
        ]
    )


def _apply_prefix_filter(
    sets: pa.Table,
    ids: np.ndarray,
    ranks: np.ndarray,
    cells: np.ndarray,
    threshold_pct: int,
) -> pa.Table:
    """Return the sets with enough shared shingles to reach the similarity threshold, and their prefix cells.

    Shingles unique to one set are the rarest, so they fill its prefix first. For most texts they
    fill the entire prefix, and the set is pruned.
    """
    sets = sets.select(["id", "size", "copies"]).sort_by("id")
    set_idx = np.searchsorted(sets["id"].to_numpy(), ids)
    n_shared = np.bincount(set_idx, minlength=len(sets))
    min_overlap = -(-threshold_pct * sets["size"].to_numpy() // 100)
    prefix_lengths = n_shared - min_overlap + 1
    is_candidate = prefix_lengths > 0

    indices = np.flatnonzero(is_candidate[set_idx])
    indices = indices[np.lexsort((ranks[indices], set_idx[indices]))]
    starts = run_bounds(n_shared[is_candidate])
    prefix_cells = [
        np.unique(cells[indices[start : start + n]])
        for start, n in zip(starts, prefix_lengths[is_candidate])
    ]
    candidates = sets.filter(is_candidate).append_column(
        "shared", to_list_array(ranks[indices], n_shared[is_candidate])
    )
    return candidates.append_column(
        "cells", pa.array(prefix_cells, pa.list_(pa.int64()))
    )


def find_candidate_sets(
    texts: DataFrame,
    sets: DataFrame,
    batch_counts: DataFrame,
    width: int,
    threshold_pct: int,
    config: ShingleCountConfig,
) -> DataFrame:
    """Return the ``sets`` (id, size, copies) that pass the prefix filter, adding ``shared`` and ``cells``.

    ``texts`` provides the text of each set. ``shared`` lists the shingles that also occur in another
    set, since only those can contribute to an intersection.
    """
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _collect_hot_shingles(batch_counts, config)
    )
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(shuffle_partitions(texts), -(-n_shingles // config.bucket_shingles))
    by_shingle = TuplePartitioner(2, n_buckets, config.fan_out)
    by_set = TuplePartitioner(3, n_buckets, config.fan_out)

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from by_shingle.pack(
                _build_postings(batch, width, hot_shingles.value)
            ).to_batches()

    def find_shared(chunks: pa.Table) -> pa.Table:
        return by_set.pack(
            _shared_postings(*by_shingle.unpack(chunks), hot_shingles.value)
        )

    def filter_candidates(chunks: pa.Table, bucket_sets: pa.Table) -> pa.Table:
        return _apply_prefix_filter(bucket_sets, *by_set.unpack(chunks), threshold_pct)

    shared = by_shingle.deliver(
        texts.mapInArrow(emit_postings, PACKED_TUPLES_SCHEMA)
    ).applyInArrow(find_shared, PACKED_TUPLES_SCHEMA)
    bucketed = sets.select(
        "id", "size", "copies", by_set.bucket_of(col("id")).alias("bucket")
    )
    return (
        by_set.deliver(shared)
        .cogroup(bucketed.groupBy("bucket"))
        .applyInArrow(filter_candidates, _CANDIDATE_SETS_SCHEMA)
    )

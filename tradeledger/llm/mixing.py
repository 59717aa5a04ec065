"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size token blocks.

``plan_mix`` computes an integer block quota for each source and shard. ``sample_blocks`` then
fills those quotas with a seeded sample of blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, xxhash64

from tradeledger.functions.expressions import derive
from tradeledger.llm.rows import broadcast_if_small, deduplicate_by_id, with_offsets
from tradeledger.scratch import materialize

MAX_SOURCES = 100_000
MAX_BLOCK_TOKENS = 2048

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Iterable[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a callable that
    receives the sources in code point order, null last. The target size is ``volume`` times the corpus
    token count, with each source capped at ``max_epochs`` epochs. If ``block_tokens`` is unset, the
    block size is chosen so that the smallest target spans a few hundred blocks, with a lower bound of
    one millionth of the mix and an upper bound of ``MAX_BLOCK_TOKENS``.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 2.0
    shards: int = 16
    block_tokens: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """Per-source ``sizes`` and ``targets`` in tokens, and block ``quotas`` per source and shard."""

    sources: list[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    quotas: np.ndarray
    block_tokens: int


def capped_shares(total: float, weights: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``limits`` while uncapped entries remain."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        shares[is_active] = (
            (total - shares[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_limit = shares > limits
        if not exceeds_limit.any():
            break
        shares[exceeds_limit] = limits[exceeds_limit]
        is_active &= ~exceeds_limit
    return shares


def apportion_sainte_lague(
    votes: np.ndarray, seats: int, limits: np.ndarray, allocated: np.ndarray
) -> np.ndarray:
    """Extend ``allocated`` to ``seats`` in total, awarding each seat to the highest ``votes / (2 * allocated + 1)``.

    Ties go to the lower party index, and no party exceeds its limit. Guaranteed seats are allocated
    up front by rounding, so the running time does not grow with the number of seats.
    """
    guaranteed = np.floor(
        votes * max(seats - len(votes), 0) / (votes.sum() or 1) + 0.5
    ).astype(np.int64)
    allocated = np.clip(guaranteed, allocated, limits)
    quotients = [
        (-votes[party] / (2 * allocated[party] + 1), party)
        for party in np.flatnonzero(allocated < limits)
    ]
    heapq.heapify(quotients)
    for _ in range(seats - allocated.sum()):
        _, party = heapq.heappop(quotients)
        allocated[party] += 1
        if allocated[party] < limits[party]:
            heapq.heappush(
                quotients, (-votes[party] / (2 * allocated[party] + 1), party)
            )
    return allocated


def plan_mix(source_sizes: Mapping[str | None, int], config: MixConfig) -> MixPlan:
    """Compute the block quota for each source and shard.

    Apportionment is cumulative, so each shard reflects the overall mix and rounding errors do not accumulate.
    """
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    sizes = np.array([source_sizes[source] for source in sources], np.int64)
    raw_weights = (
        config.weights(sources)
        if callable(config.weights)
        else (config.weights.get(s, 0) for s in sources)
    )
    weights = np.fromiter(raw_weights, float, len(sources))
    if not np.isfinite(weights).all() or (weights < 0).any():
        raise ValueError("Weights must be finite and not negative.")
    if min(config.volume, config.max_epochs, config.shards) <= 0:
        raise ValueError(
            "The volume and the numbers of epochs and shards must be positive."
        )
    targets = capped_shares(
        config.volume * sizes.sum(), weights, config.max_epochs * sizes
    )

    auto_block_tokens = max(
        min(targets[targets > 0], default=0) / 500, targets.sum() / 1e6, 1
    )
    block_tokens = config.block_tokens or int(min(auto_block_tokens, MAX_BLOCK_TOKENS))
    limits = np.where(targets > 0, config.max_epochs * sizes // block_tokens, 0).astype(
        np.int64
    )
    n_blocks = min(round(targets.sum() / block_tokens), int(limits.sum()))
    allocated = [np.zeros(len(sources), np.int64)]
    for shard in range(config.shards):
        allocated.append(
            apportion_sainte_lague(
                targets, n_blocks * (shard + 1) // config.shards, limits, allocated[-1]
            )
        )
    return MixPlan(sources, sizes, targets, np.diff(allocated, axis=0).T, block_tokens)


def sample_blocks(doc_sizes: DataFrame, plan: MixPlan, config: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target`` and ``spans`` to documents with ``id``, ``source`` and ``size`` columns.

    Each source's documents are shuffled by seed and concatenated into a repeating token stream, which
    is split into blocks. Shards fill their quotas with consecutive blocks. As a result, no token repeats
    until its source is exhausted, and at most one document per source is partially sampled.
    """
    source_columns = {
        "name": pa.array(plan.sources, pa.string()),
        "source_number": np.arange(len(plan.sources)),
        "source_size": plan.sizes,
        "target": plan.targets,
        "shard_ends": pa.array(
            plan.quotas.cumsum(axis=1).tolist(), pa.list_(pa.int64())
        ),
    }
    sources = broadcast(
        doc_sizes.sparkSession.createDataFrame(pa.table(source_columns))
    )
    indexed = doc_sizes.join(
        sources.select("name", "source_number"), expr("source <=> name")
    ).drop("source", "name")
    hashed = indexed.withColumn("draw", xxhash64("id", lit(config.seed)))
    offsets = with_offsets(hashed, ["source_number"], ["draw", "id"], col("size")).join(
        sources, "source_number"
    )

    tokens = plan.block_tokens
    epochs_sql = f"""transform(sequence(0, {ceil(config.max_epochs) - 1}), epoch -> named_struct(
        'epoch', epoch,
        'low', epoch * source_size + offset,
        'high', least(epoch * source_size + offset + size, element_at(shard_ends, -1) * {tokens})))"""
    epoch_spans_sql = f"""transform(sequence(pass.low DIV {tokens}, (pass.high - 1) DIV {tokens}), block -> named_struct(
        'shard', size(filter(shard_ends, shard_end -> shard_end <= block)),
        'block', block,
        'epoch', pass.epoch,
        'start', greatest(block * {tokens} - pass.low, 0),
        'n_tokens', least((block + 1) * {tokens}, pass.high) - greatest(block * {tokens}, pass.low)))"""
    spans_sql = f"flatten(transform(filter({epochs_sql}, pass -> pass.low < pass.high), pass -> {epoch_spans_sql}))"
    return offsets.selectExpr(
        "id", "name AS source", "size", "source_size", "target", f"{spans_sql} AS spans"
    )


def mix_sources(
    docs: DataFrame,
    size: Column | str,
    config: MixConfig,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the token spans sampled from each document. ``size`` is the document's token count.

    Each row has the id, ``source``, ``size``, ``source_size``, the source's ``target``, the sampled
    ``spans`` (shard, block, epoch, start, n_tokens), and ``taken``, their total token count. One total
    per source is collected to the driver; more than ``MAX_SOURCES`` sources raises ``ValueError``.

    Null is treated as a separate source. Null or negative sizes count as 0 and are never sampled, while
    long documents span multiple blocks. Apportionment ties favour the earlier source. Rows are
    deduplicated by id, and null ids are dropped. Other columns are ignored and cannot cause name
    collisions. Empty input returns no rows.
    """
    sizes = docs.select(id_col, source_col, size).toDF("id", "source", "size")
    sizes = deduplicate_by_id(
        materialize(
            derive(sizes, source="string(source)", size="greatest(bigint(size), 0)")
        )
    )
    source_sizes = (
        sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources. Group them more coarsely."
        )
    mixed = sample_blocks(sizes, plan_mix(dict(source_sizes), config), config)
    mixed = derive(
        mixed, taken="aggregate(spans, 0L, (total, span) -> total + span.n_tokens)"
    )
    return mixed.withColumnRenamed("id", id_col)


def sample_mixed_documents(
    docs: DataFrame,
    size: Column | str,
    config: MixConfig,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs`` as many times as ``mix_sources`` samples it, preserving its columns.

    For a partially sampled document (at most one per source), the count is rounded to the nearest integer.
    """
    docs = deduplicate_by_id(docs, id_col)
    mix = mix_sources(docs, size, config, id_col, source_col)
    counts = broadcast_if_small(
        mix.select(
            col(id_col).alias("id"), expr("int(round(try_divide(taken, size))) AS uses")
        )
    )
    sampled = (
        docs.select(col(id_col).alias("id"), struct("*").alias("row"))
        .join(counts, "id")
        .where("uses > 0")
    )
    return derive(sampled, repeat="explode(sequence(1, uses))").select("row.*")

"""Link accounts that contain overlapping parts of the same trade export.

Two accounts are linked when they share enough trade fingerprints (timestamp, pair, side, quantity
and price). Rare fingerprints are self-joined into account pairs. Hot fingerprints, shared by many
accounts, skip that join: accounts with identical hot fingerprints form an equivalence class, and
classes are compared in tiles that return only counts and a spanning forest. Both paths are exact.
A class keeps one row per fingerprint, so any number of them can be streamed through its tiles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    multiset_digest,
    aliased_columns,
    struct_expr,
)
from tradeledger.operators.components import connected_components
from tradeledger.operators.tiles import assign_to_tiles
from tradeledger.scratch import prepare_lookup, materialize
from tradeledger.workers import register_pickle_by_value

register_pickle_by_value(__name__)

FINGERPRINT_COLUMNS = ["ts", "pair", "side", "qty", "price"]
_TILE_KEY = ["cell", "low", "high"]
_TOKENS_PER_MATMUL = 4096


def find_linked_groups(
    trades: DataFrame, min_shared: int = 3, crowd: int = 8, classes_per_block: int = 512
) -> DataFrame:
    """Return each linked account with its group ID (the minimum account ID), group size and link count.

    A fingerprint is hot if more than ``crowd`` accounts share it. ``crowd`` and ``classes_per_block``
    only control how the work is partitioned and do not affect the result.
    """
    shared = _shared_fingerprints(trades)
    pairs = _account_pairs(shared.where(f"n_holders <= {crowd}"))
    hot_fingerprints = shared.where(f"n_holders > {crowd}")
    if hot_fingerprints.isEmpty():
        links = _to_bidirectional_links(pairs.where(f"n_shared >= {min_shared}"))
    else:
        members, class_fingerprints = _build_equivalence_classes(
            hot_fingerprints, min_shared
        )
        links = _find_mixed_fingerprint_links(
            pairs, members, class_fingerprints, min_shared
        ).unionByName(
            _find_hot_fingerprint_links(
                members, class_fingerprints, min_shared, classes_per_block
            )
        )
    links = materialize(links)
    groups = connected_components(links).selectExpr(
        "node AS account_id", "component AS group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*)")
    )
    degrees = links.groupBy(*aliased_columns(account_id="a")).agg(
        *aliased_columns(n_links="sum(n_links)")
    )
    accounts = groups.join(prepare_lookup(group_sizes), "group_id").join(
        degrees, "account_id"
    )
    return accounts.select("account_id", "group_id", "group_size", "n_links")


def _shared_fingerprints(trades: DataFrame) -> DataFrame:
    """Return one row per account and shared fingerprint, with the fingerprint's account count as ``n_holders``."""
    fingerprints = trades.dropna(subset=FINGERPRINT_COLUMNS).select(
        "account_id", *aliased_columns(fingerprint=struct_expr(FINGERPRINT_COLUMNS))
    )
    fingerprints = materialize(fingerprints)
    shared_flags = fingerprints.groupBy("fingerprint").agg(
        *aliased_columns(is_shared="min(account_id) < max(account_id)")
    )
    shared = materialize(
        fingerprints.join(
            prepare_lookup(shared_flags.where("is_shared")), "fingerprint", "left_semi"
        ).distinct()
    )
    return shared.join(
        prepare_lookup(
            shared.groupBy("fingerprint").agg(*aliased_columns(n_holders="count(*)"))
        ),
        "fingerprint",
    )


def _account_pairs(rare_fingerprints: DataFrame) -> DataFrame:
    left, right = (
        rare_fingerprints.selectExpr("fingerprint", f"account_id AS {endpoint}")
        for endpoint in "ab"
    )
    return (
        left.join(right, "fingerprint")
        .where("a < b")
        .groupBy("a", "b")
        .agg(*aliased_columns(n_shared="count(*)"))
    )


def _to_bidirectional_links(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions. A link is an edge from ``a`` to ``b`` adding ``n_links`` to the degree of ``a``."""
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "1L AS n_links")


def _build_equivalence_classes(
    hot_fingerprints: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return each account's class (with ``size`` and ``n_marks``), and one row per class and retained fingerprint.

    Among fingerprints shared by exactly the same classes, keeping ``min_shared`` preserves every link,
    so a duplicated export of any length reduces to that many. Each retained fingerprint gets a
    numeric ID (``mark``), its class count (``n_classes``) and its minimum class ID (``cell``).
    """
    digests = materialize(
        hot_fingerprints.groupBy("account_id").agg(
            *aliased_columns(digest=multiset_digest("fingerprint"))
        )
    )
    class_sizes = materialize(
        digests.groupBy("digest").agg(
            *aliased_columns(class_id="min(account_id)", size="count(*)")
        )
    )

    representative_rows = hot_fingerprints.selectExpr(
        "fingerprint", "account_id AS class_id"
    ).join(class_sizes.drop("digest"), "class_id")
    representative_rows = materialize(representative_rows)
    fingerprint_stats = representative_rows.groupBy("fingerprint").agg(
        *aliased_columns(
            holders=multiset_digest("class_id"),
            n_classes="count(*)",
            cell="min(class_id)",
        )
    )
    ranked = derive(
        fingerprint_stats,
        nth="row_number() OVER (PARTITION BY holders ORDER BY fingerprint)",
    )
    fingerprint_ids = derive(
        ranked.where(f"nth <= {min_shared}"), mark="monotonically_increasing_id()"
    )
    class_fingerprints = materialize(
        representative_rows.join(
            materialize(fingerprint_ids.drop("holders", "nth")), "fingerprint"
        ).drop("fingerprint")
    )
    classes = materialize(
        class_sizes.join(
            class_fingerprints.groupBy("class_id").agg(
                *aliased_columns(n_marks="count(*)")
            ),
            "class_id",
        )
    )
    return (
        materialize(digests.join(classes, "digest").drop("digest")),
        class_fingerprints,
    )


def _find_mixed_fingerprint_links(
    pairs: DataFrame, members: DataFrame, class_fingerprints: DataFrame, min_shared: int
) -> DataFrame:
    """Find links that need at least one rare fingerprint to reach ``min_shared``.

    To count shared hot fingerprints, those of the class with fewer are looked up in the other class.
    """
    classes = members.selectExpr("account_id", "struct(n_marks, class_id)")
    for endpoint in "ab":
        pairs = pairs.join(
            classes.toDF(endpoint, f"class_{endpoint}"), endpoint, "left"
        )
    probe_class_expr = (
        "if(class_a IS NULL OR class_b IS NULL, NULL, least(class_a, class_b).class_id)"
    )
    pairs = materialize(
        pairs.select(
            "a",
            "b",
            "n_shared",
            *aliased_columns(
                few=probe_class_expr, many="greatest(class_a, class_b).class_id"
            ),
        )
    )
    pairs_with_classes = pairs.where("few IS NOT NULL")

    class_pairs = prepare_lookup(pairs_with_classes.select("few", "many").distinct())
    probe_fingerprints = class_pairs.join(
        class_fingerprints.selectExpr("class_id AS few", "mark"), "few"
    )
    matched_fingerprints = probe_fingerprints.join(
        class_fingerprints.selectExpr("class_id AS many", "mark"),
        ["many", "mark"],
        "left_semi",
    )
    overlaps = prepare_lookup(
        matched_fingerprints.groupBy("few", "many").agg(
            *aliased_columns(n_crowded="count(*)")
        )
    )
    pair_counts = pairs_with_classes.join(overlaps, ["few", "many"], "left")
    pair_counts = pair_counts.unionByName(
        pairs.where("few IS NULL"), allowMissingColumns=True
    ).fillna({"n_crowded": 0})
    return _to_bidirectional_links(
        pair_counts.where(
            f"n_crowded < {min_shared} AND n_crowded + n_shared >= {min_shared}"
        )
    )


def _assign_comparison_cells(
    class_fingerprints: DataFrame, min_shared: int, classes_per_block: int
) -> DataFrame:
    """Assign each class to every ``cell`` where it must be compared with others, with the cell's ``n_blocks``."""
    # Prefix filtering: the rarest fingerprint two linked classes share cannot be among either's min_shared - 1 most frequent.
    ranked = derive(
        class_fingerprints,
        nth="row_number() OVER (PARTITION BY class_id ORDER BY n_classes DESC, mark)",
    )
    most_frequent = prepare_lookup(
        ranked.where(f"nth < {min_shared}").select("class_id", "mark")
    )
    candidates = (
        class_fingerprints.join(most_frequent, ["class_id", "mark"], "left_anti")
        .select("class_id", "size", "cell")
        .distinct()
    )
    candidates = materialize(candidates)
    multi_class_cells = candidates.groupBy("cell").count().where("count > 1")
    block_counts = multi_class_cells.selectExpr(
        "cell", f"ceil(count / {classes_per_block}) AS n_blocks"
    )
    return materialize(candidates.join(prepare_lookup(block_counts), "cell"))


def _find_hot_fingerprint_links(
    members: DataFrame,
    class_fingerprints: DataFrame,
    min_shared: int,
    classes_per_block: int,
) -> DataFrame:
    """Find links formed by hot fingerprints alone, returning link counts and enough edges to preserve connectivity."""

    def compare_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keyed_chunks = (
            chunk for batch in batches for chunk in batch.groupby(_TILE_KEY, sort=False)
        )
        for _, tile_chunks in groupby(keyed_chunks, key=itemgetter(0)):
            yield _compare_classes(map(itemgetter(1), tile_chunks), min_shared)

    # Each class has two token types in a tile: its cell IDs up to and including the tile's, and its fingerprint IDs.
    cell_assignments = _assign_comparison_cells(
        class_fingerprints, min_shared, classes_per_block
    )
    tokens = cell_assignments.selectExpr(
        "class_id", "false AS is_mark", "cell AS token"
    ).union(class_fingerprints.selectExpr("class_id", "true", "mark"))
    tiles = assign_to_tiles(
        cell_assignments.join(tokens, "class_id").where("is_mark OR token <= cell"),
        "class_id",
        ["cell"],
    )
    sorted_tiles = tiles.sortWithinPartitions(
        *_TILE_KEY, "is_mark", tiles["token"].desc()
    )
    tile_results = materialize(
        sorted_tiles.mapInPandas(
            compare_tiles, "class_id bigint, root bigint, n_partners bigint"
        )
    )

    cross_class_counts = prepare_lookup(
        tile_results.groupBy("class_id").agg(
            *aliased_columns(n_outside="sum(n_partners)")
        )
    )
    eligible_members = members.where(f"n_marks >= {min_shared}").join(
        cross_class_counts, "class_id", "left"
    )
    return eligible_members.selectExpr(
        "account_id AS a",
        "class_id AS b",
        "size - 1 + coalesce(n_outside, 0) AS n_links",
    ).union(tile_results.selectExpr("class_id", "root", "0L"))


def _rebatch_by_token(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch a tile's sorted rows so that no token is split across batches."""
    pending_rows = None
    for batch in batches:
        rows = pd.concat([pending_rows, batch], ignore_index=True)
        is_last_token = (rows["token"] == rows["token"].iat[-1]) & (
            rows["is_mark"] == rows["is_mark"].iat[-1]
        )
        pending_rows = rows[is_last_token]
        if not is_last_token.all():
            yield rows[~is_last_token]
    yield pending_rows


def _accumulate_overlap_counts(
    overlap_counts: np.ndarray, class_ids: np.ndarray, batch: pd.DataFrame
) -> None:
    """Add each class pair's shared token count in ``batch`` to ``overlap_counts`` in place. ``class_ids`` must be sorted."""
    class_indices = np.searchsorted(class_ids, batch["class_id"])
    unique_tokens, token_indices = np.unique(batch["token"], return_inverse=True)
    for start in range(0, len(unique_tokens), _TOKENS_PER_MATMUL):
        width = min(_TOKENS_PER_MATMUL, len(unique_tokens) - start)
        mask = (start <= token_indices) & (token_indices < start + width)
        has_token = np.zeros((len(class_ids), width), np.float32)
        has_token[class_indices[mask], token_indices[mask] - start] = 1
        overlap_counts += has_token @ has_token.T


def _compare_classes(batches: Iterable[pd.DataFrame], min_shared: int) -> pd.DataFrame:
    """Return each linked class's component root and number of linked accounts within a tile.

    The first token is the tile's own cell, so the first batch contains every class. A pair of classes
    is counted only in the first cell they share, which avoids double counting.
    """
    token_batches = _rebatch_by_token(batches)
    first_batch = next(token_batches)
    classes = first_batch.drop_duplicates("class_id").sort_values("class_id")
    class_ids = classes["class_id"].to_numpy()
    blocks = classes["block"].to_numpy()
    fingerprint_overlaps, cell_overlaps = np.zeros(
        (2, len(class_ids), len(class_ids)), np.float32
    )
    for batch in chain([first_batch], token_batches):
        _accumulate_overlap_counts(
            fingerprint_overlaps, class_ids, batch[batch["is_mark"]]
        )
        _accumulate_overlap_counts(cell_overlaps, class_ids, batch[~batch["is_mark"]])

    adjacency = (fingerprint_overlaps >= min_shared) & (cell_overlaps == 1)
    if first_batch["low"].iat[0] != first_batch["high"].iat[0]:
        adjacency &= blocks[:, None] != blocks
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(class_ids))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = min_roots[min_roots]
    result = pd.DataFrame(
        {
            "class_id": class_ids,
            "root": class_ids[roots],
            "n_partners": adjacency @ classes["size"].to_numpy(),
        }
    )
    return result[result["n_partners"] > 0]

"""Exact Jaccard similarity self-join on word shingles, using signature trees.

Identical shingle sets are deduplicated, and ``neighbourhoods`` assigns the sets to cells. Each cell is
split into tiles of bounded size; a task builds signature trees for a pair of tiles and traverses them
together. It emits a spanning forest and link counts instead of the matching pairs. In an oversized
cell, sets close enough to the same centre are guaranteed to match, so their links are only counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from xxhash import xxh3_128_digest

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.llm.neighbourhoods import (
    FREQUENT_SHINGLES_TYPE,
    ShingleCountConfig,
    find_candidate_sets,
    find_frequent_shingles,
)
from tradeledger.llm.rows import (
    select_id_and_text,
    deduplicate_by_id,
    shuffle_partitions,
    exclude_ids,
)
from tradeledger.llm.runs import from_list_array, run_bounds
from tradeledger.llm.shingles import shingle_sets
from tradeledger.llm.signature_trees import SignatureTree, common_bits, token_bitmaps
from tradeledger.llm.texts import split_batches
from tradeledger.operators.components import connected_components
from tradeledger.scratch import materialize


def _summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each text's shingle set ``size``, 128-bit ``fingerprint`` and frequent shingles (``sightings``)."""

    def summarize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], width)
            fingerprints = [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(run_bounds(sizes))
            ]
            columns = [
                batch["id"],
                sizes,
                fingerprints,
                find_frequent_shingles(shingles, sizes),
            ]
            yield pa.record_batch(columns, ["id", "size", "fingerprint", "sightings"])

    return texts.mapInArrow(
        summarize_batches,
        f"id long, size long, fingerprint binary, sightings {FREQUENT_SHINGLES_TYPE}",
    )


def _with_cliques(
    candidates: DataFrame, cell_size_threshold: int, percent: int
) -> DataFrame:
    """Add ``clique``: the id of a sufficiently close centre, falling back to the set's own id.

    Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a
    centre match each other. The lowest id in each cell with more than ``cell_size_threshold`` sets is a centre.
    """
    members = candidates.select("id", explode("cells").alias("cell"))
    oversized_cells = materialize(
        members.groupBy("cell")
        .agg(*aliased_columns(n="count(*)", centre="min(id)"))
        .where(f"n > {cell_size_threshold}")
    )
    if oversized_cells.isEmpty():
        return derive(candidates, clique="id")
    candidate_centres = (
        members.join(oversized_cells, "cell")
        .groupBy("id")
        .agg(*aliased_columns(centre="max_by(centre, struct(n, cell))"))
    )
    centres = candidates.join(
        oversized_cells.selectExpr("centre AS id"), "id", "left_semi"
    )
    centres = materialize(
        centres.selectExpr(
            "id AS centre", "size AS centre_size", "shared AS centre_shared"
        )
    )
    set_centre_pairs = candidates.join(candidate_centres, "id").join(centres, "centre")
    overlap = "size(array_intersect(shared, centre_shared))"
    is_close = f"{300 + percent}L * {overlap} >= {100 + percent} * (size + centre_size)"
    clique_members = materialize(
        set_centre_pairs.where(is_close).select("id", "centre")
    )
    return materialize(
        derive(
            candidates.join(clique_members, "id", "left"), clique="coalesce(centre, id)"
        ).drop("centre")
    )


def _links_within_cliques(candidates: DataFrame) -> DataFrame:
    """Count the links within each clique without comparing sets, in the output format of ``_join_tiles``."""
    member_counts = (
        candidates.where("id <> clique")
        .groupBy("clique")
        .agg(*aliased_columns(n_followers="sum(copies)"))
    )
    centre_counts = candidates.where("id = clique").selectExpr(
        "clique", "copies AS n_centres"
    )
    clique_sizes = member_counts.join(centre_counts, "clique", "left").selectExpr(
        "clique", "n_followers + coalesce(n_centres, 0) AS n"
    )
    return candidates.join(materialize(clique_sizes), "clique").selectExpr(
        "id", "clique", "n - copies"
    )


def _replicate_to_tile_pairs(
    candidates: DataFrame, tile_sets: int, tile_shingles: int
) -> DataFrame:
    """Replicate each set to every tile pair (``cell``, ``low``, ``high``) that includes its ``tile``.

    A cell's largest clique is its core. Core tiles have negative indices and are not paired with each other.
    """

    def tile_count_sql(n_sets: str, n_shingles: str) -> str:
        return f"int(least({n_sets}, ceil(greatest(({n_sets}) / {tile_sets}, ({n_shingles}) / {tile_shingles}))))"

    members = candidates.withColumn("cell", explode("cells"))
    clique_stats = members.groupBy("cell", "clique").agg(
        *aliased_columns(n="count(*)", load="sum(size)")
    )
    cell_stats = clique_stats.groupBy("cell").agg(
        *aliased_columns(
            n="sum(n)", load="sum(load)", core="max(struct(n, load, clique))"
        )
    )
    layouts = derive(
        cell_stats.where("n > 1"), core="if(core.n > 1, core, NULL)"
    ).select(
        "cell",
        *aliased_columns(
            core="core.clique", core_tiles=tile_count_sql("core.n", "core.load")
        ),
        *aliased_columns(
            tiles=tile_count_sql(
                "n - coalesce(core.n, 0)", "load - coalesce(core.load, 0)"
            )
        ),
    )
    members = derive(
        members.join(materialize(layouts.where("tiles > 0")), "cell"),
        tile="if(clique = core, -1 - pmod(xxhash64(id), core_tiles), pmod(xxhash64(id), tiles))",
        earlier_cells="filter(cells, other -> other < cell)",
    )
    replicated = derive(
        members,
        partner="explode(sequence(if(tile < 0, 0, -coalesce(core_tiles, 0)), tiles - 1))",
    )
    pair_cols = aliased_columns(
        low="least(tile, partner)", high="greatest(tile, partner)"
    )
    return replicated.select(
        "cell",
        *pair_cols,
        "tile",
        "id",
        "size",
        "copies",
        "clique",
        "shared",
        "earlier_cells",
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _join_tiles(sets: pa.Table, percent: int) -> pa.Table:
    """Join one tile pair and return each linked set's lowest reachable id and link count within that pair."""
    sets = sets.sort_by("id")
    ids, sizes, copies, cliques, tiles = (
        sets[name].to_numpy() for name in ("id", "size", "copies", "clique", "tile")
    )
    low = sets["low"][0].as_py()
    high = sets["high"][0].as_py()
    bitmaps = token_bitmaps(*from_list_array(sets["shared"]))
    trees = {
        tile: SignatureTree(np.flatnonzero(tiles == tile), bitmaps, sizes)
        for tile in {low, high}
    }
    links = trees[low].join(trees[high], percent)

    # Two sets may share several cells, so count their link only in the first. Clique links are counted separately.
    earlier_cells = token_bitmaps(*from_list_array(sets["earlier_cells"]))
    src, dst = links[
        :,
        (common_bits(earlier_cells, links[0], earlier_cells, links[1]) == 0)
        & np.not_equal(*cliques[links]),
    ]
    n_links = (
        np.bincount(src, copies[dst], len(ids))
        + np.bincount(dst, copies[src], len(ids))
    ).astype(np.int64)
    linked_indices = np.flatnonzero(n_links)
    roots = _label_components(len(ids), src, dst)
    return pa.table(
        {
            "set_id": ids[linked_indices],
            "reached_id": ids[roots[linked_indices]],
            "n_links": n_links[linked_indices],
        }
    )


def _find_linked_sets(
    candidates: DataFrame, percent: int, tile_sets: int, tile_shingles: int
) -> DataFrame:
    """Return each linked ``set_id`` with its ``component`` and number of linked documents (``n_links``)."""
    candidates = _with_cliques(candidates, tile_sets, percent)
    tile_pairs = _replicate_to_tile_pairs(candidates, tile_sets, tile_shingles)
    # Tiles are small but compute-heavy, so set the partition count to stop AQE from coalescing by size.
    partition_cols = ["cell", "low", "high"]
    grouped = tile_pairs.repartition(
        shuffle_partitions(tile_pairs), *partition_cols
    ).groupBy(*partition_cols)
    forests = grouped.applyInArrow(
        lambda sets: _join_tiles(sets, percent),
        "set_id long, reached_id long, n_links long",
    )
    forests = materialize(forests.union(_links_within_cliques(candidates)))
    components = connected_components(
        forests.selectExpr("set_id AS a", "reached_id AS b")
    ).toDF("set_id", "component")
    return materialize(
        forests.groupBy("set_id")
        .agg(*aliased_columns(n_links="sum(n_links)"))
        .join(components, "set_id")
    )


def group_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    tile_sets: int = 512,
    tile_shingles: int = 250_000,
    census: ShingleCountConfig = ShingleCountConfig(),
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct sequences of ``width`` words, with ASCII letters lowercased; a
    shorter text is one shingle. Two documents are linked if their Jaccard similarity is at least ``percent``
    percent. ``n_links`` counts a document's matches, including exact duplicates, and ``component_id`` is the
    lowest id in its connected component. Shingles are compared by 57-bit hashes. The last three
    arguments limit per-task memory and do not affect the result.

    Text that is null or has no words has an empty set and matches nothing. Texts are never truncated.
    Rows are deduplicated by id, and rows with a null id are dropped. Other columns are ignored
    regardless of their names. Empty input returns no rows.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be from 1 to 100 percent."
        )
    texts = derive(select_id_and_text(docs, id_col, text_col), id="bigint(id)")
    summaries = materialize(_summarize_shingle_sets(texts, width))
    distinct_sets = (
        summaries.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(*aliased_columns(id="min(id)", copies="count(*)"))
    )
    distinct_sets = materialize(distinct_sets)
    members = summaries.join(
        distinct_sets.selectExpr("fingerprint", "id AS set_id", "copies"),
        "fingerprint",
        "left",
    )
    members = materialize(
        members.selectExpr("id", "size", "coalesce(set_id, id) AS set_id", "copies")
    )

    distinct_texts = exclude_ids(
        texts, "id", members.where("id <> set_id").select("id")
    )
    frequent_shingles = summaries.selectExpr("id", "inline(sightings)")
    candidates = materialize(
        find_candidate_sets(
            distinct_texts, distinct_sets, frequent_shingles, width, percent, census
        )
    )
    linked_sets = _find_linked_sets(candidates, percent, tile_sets, tile_shingles)
    return members.join(linked_sets, "set_id", "left").select(
        col("id").alias(id_col),
        *aliased_columns(
            n_shingles="size",
            component_id="coalesce(component, set_id)",
            n_links="coalesce(copies - 1, 0) + coalesce(n_links, 0)",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Keep the lowest-id row of each component from ``group_near_duplicates``, with all columns unchanged."""
    docs = deduplicate_by_id(docs, id_col)
    groups = group_near_duplicates(docs, id_col, text_col, width, percent)
    return exclude_ids(
        docs, id_col, groups.where(col(id_col) != col("component_id")).select(id_col)
    )

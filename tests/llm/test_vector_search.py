"""Tests for binary-quantized vector search against brute-force inner products."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tradeledger.llm.vector_search import EntryBlock, build_index, search_index

RNG = np.random.default_rng(7)
# Vectors with varying norms around a common mean. The first 300 are identical.
VECTORS = (
    (RNG.standard_normal((4000, 48)) * RNG.uniform(0.5, 1.5, (4000, 1)) + 0.3)
    .astype(np.float32)
    .astype(float)
)
VECTORS[:300] = VECTORS[0]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


def collect_neighbours(results_df) -> dict[int, list[tuple]]:
    neighbours_by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


@pytest.fixture(scope="module")
def indexed(spark):
    embeddings_df = table(spark, enumerate(VECTORS.tolist()))
    return embeddings_df, build_index(embeddings_df)


@pytest.mark.parametrize("blocks", [{}, {"block_entries": 900, "block_queries": 70}])
def test_search_has_high_recall_exact_scores_and_breaks_ties_by_id(indexed, blocks):
    embeddings_df, index = indexed
    actual = collect_neighbours(
        search_index(index, embeddings_df.where("vec_id % 20 = 0"), **blocks)
    )
    assert index.size == len(VECTORS) and sorted(actual) == list(
        range(0, len(VECTORS), 20)
    )
    recalls = []
    for query_id, neighbours in actual.items():
        scores = (VECTORS * VECTORS[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:20]
        assert len(neighbours) == 20 and neighbours == sorted(
            neighbours, key=lambda pair: (-pair[1], pair[0])
        )
        assert dict(neighbours) == pytest.approx(
            {vec_id: scores[vec_id] for vec_id, _ in neighbours}, rel=1e-12
        )
        recalls.append(len(set(expected_ids) & dict(neighbours).keys()) / 20)
    assert np.mean(recalls) > 0.98 and min(recalls) > 0.8


def test_error_bounds_hold_and_prune_most_candidates_before_reranking(indexed):
    _, index = indexed
    block = EntryBlock(index.entries.toArrow(), index.quantizer, deviations=2.5)
    queries = VECTORS[1000:1100]
    normalized_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    estimates = normalized_queries @ index.quantizer.rotation @ block.scaled_signs.T
    exact = normalized_queries @ (block.vectors - index.quantizer.mean).T / block.unit
    assert 0.97 < np.mean(abs(estimates - exact) <= block.margins) < 1
    assert block.worth_reranking(queries, 20).mean() < 0.1


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 2.0**120]),
        (4, [0.0, 3.0]),
    ]
    embeddings_df = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, start=10),
        ],
    )
    assert collect_neighbours(
        search_index(
            build_index(embeddings_df), embeddings_df.where("vec_id NOT IN (3, 4)")
        )
    ) == {
        1: [(3, 0), (4, 0), (2, -2)],
        2: [(3, 2.0**120), (4, 3), (1, -2)],
    }


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search_index(build_index(table(spark, rows)), table(spark, rows)).collect()
        == []
    )

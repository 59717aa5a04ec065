"""Tests for best-fit bin packing against a brute-force search, and end-to-end sequence packing invariants."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import with_conflicting_columns
from tradeledger.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences

COSTS = {4: 6, 8: 9, 16: 20}


def test_opens_bins_with_lowest_cost_per_token_then_shrinks_to_fit():
    bins, offsets, capacities = pack_best_fit([11, 7, 6, 5, 3, 2, 1], COSTS)
    assert (bins, offsets, capacities) == (
        [0, 1, 2, 0, 3, 2, 1],
        [0, 0, 0, 11, 0, 6, 7],
        [16, 8, 8, 4],
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16)))
def test_best_fit_matches_brute_force(lengths):
    free_space, expected = [], []
    for length in lengths:
        if all(space < length for space in free_space):
            free_space.append(8 if length <= 8 else 16)
        expected.append(
            free_space.index(min(space for space in free_space if space >= length))
        )
        free_space[expected[-1]] -= length
    assert pack_best_fit(lengths, COSTS)[0] == expected


def run_packing(spark, rows: list[tuple], **options) -> list:
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, n_tokens int")
    )
    return pack_sequences(docs, "n_tokens", **options).collect()


def test_packs_every_token_once_with_low_padding(spark, strained):
    rng = random.Random(5)
    rows = [(n, int(rng.lognormvariate(5.5, 1.2)) + 1) for n in range(4000)]
    rows += [
        (-1, 8192),
        (-2, 8193),
        (-3, 1_000_000),
        (None, 7),
        (-4, 0),
        (-5, None),
        (-6, -3),
        *[(-7, 100)] * 700,
    ]
    chunks = run_packing(spark, rows, pool_pieces=1000)
    assert set(chunks) == set(run_packing(strained, rows[::-1], pool_pieces=1000))

    expected_chunks = Counter(
        (doc_id, start, min(size - start, 8192))
        for doc_id, size in rows
        for start in range(0, size or 0, 8192)
    )
    assert (
        Counter((chunk.doc_id, chunk.start, chunk.n_tokens) for chunk in chunks)
        == expected_chunks
    )
    assert sorted(chunk["copy"] for chunk in chunks if chunk.doc_id == -7) == list(
        range(700)
    )

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id, chunk.capacity]
        sequence_lengths[chunk.sequence_id, chunk.capacity] += chunk.n_tokens
    assert len(sequence_lengths) == len(
        {sequence_id for sequence_id, _ in sequence_lengths}
    )
    assert all(
        capacity == min(n for n in SEQUENCE_COSTS if n >= length)
        for (_, capacity), length in sequence_lengths.items()
    )
    assert sum(sequence_lengths.values()) > 0.99 * sum(
        capacity for _, capacity in sequence_lengths
    )


def test_handles_empty_input(spark):
    assert run_packing(spark, []) == []

"""Tests for the Feistel permutation and the shard and slot assignment derived from it."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tradeledger.llm.sharding import FeistelPermutation, assign_shards, write_shards


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_invertible_for_any_size_and_seed(size, seed):
    permutation = FeistelPermutation(size, seed)
    positions = permutation.positions(np.arange(size))
    assert (
        sorted(positions)
        == permutation.row_numbers(positions).tolist()
        == list(range(size))
    )


def test_positions_are_uncorrelated_across_rows_and_seeds():
    row_numbers = np.arange(20_000)
    seed0_positions, seed1_positions = (
        FeistelPermutation(len(row_numbers), seed).positions(row_numbers)
        for seed in (0, 1)
    )
    for a, b in (
        (row_numbers, seed0_positions),
        (seed0_positions, seed1_positions),
        (seed0_positions[1:], seed0_positions[:-1]),
    ):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.03


def test_permutation_scales_to_trillions_without_lookup_table():
    permutation = FeistelPermutation(3 * 10**12)
    row_numbers = np.array([0, 1, 3 * 10**12 - 1])
    assert (
        permutation.row_numbers(permutation.positions(row_numbers)).tolist()
        == row_numbers.tolist()
    )
    with pytest.raises(ValueError):
        permutation.positions([-1])


def test_shard_and_slot_are_derived_from_id_rank(either_session):
    ids = [None, -(2**63), *(n**3 for n in range(-40, 500)), 2**62, 2**62 + 1]
    docs = create_documents_df(
        either_session, [(doc_id, "text") for doc_id in ids[::-1]]
    ).repartition(5)
    positions = FeistelPermutation(len(ids), seed=3).positions(np.arange(len(ids)))
    actual = {
        row.doc_id: (row.slot, row.shard)
        for row in assign_shards(docs, 16, seed=3).collect()
    }
    assert actual == {
        doc_id: divmod(position, 16) for doc_id, position in zip(ids, positions)
    }


def test_edge_case_and_duplicate_rows_get_unique_slots_regardless_of_order(spark):
    rows = [(n // 3, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    forward_result, reversed_result = (
        assign_shards(create_documents_df(spark, ordered), 4).collect()
        for ordered in (rows, rows[::-1])
    )
    assert set(forward_result) == set(reversed_result)
    assert sorted(4 * row.slot + row.shard for row in forward_result) == list(
        range(len(rows))
    )
    assert {(row.doc_id, row.text, row.position) for row in forward_result} == {
        (*row, "extra") for row in rows
    }


def test_slots_for_skewed_input_are_independent_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(2000).selectExpr(
        "if(id % 2 = 0, 1000, id) AS doc_id", "map('a', 1) AS tags"
    )
    single_partition, multi_partition = (
        assign_shards(docs.repartition(n), 16)
        .select("slot", "shard", "doc_id")
        .collect()
        for n in (1, 7)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert sorted(16 * row.slot + row.shard for row in single_partition) == list(
        range(2000)
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard, n_rows in enumerate([34, 33, 33]):
        files = sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), 16).collect() == []

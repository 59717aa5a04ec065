"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    tokenize,
)
from tradeledger.llm import signature_trees
from tradeledger.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from tradeledger.llm.neighbourhoods import ShingleCountConfig
from tradeledger.llm.parcels import TuplePartitioner
from tradeledger.llm.shingles import shingle_sets
from tradeledger.llm.signature_trees import SignatureTree, token_bitmaps


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tokenize(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)


def brute_force_groups(rows: list[tuple], width: int = 5, percent: int = 80) -> dict:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    adjacency = {
        a: {
            b
            for b in shingles
            if a != b and meets_jaccard_threshold(shingles[a], shingles[b], percent)
        }
        for a in shingles
    }
    result = {}
    for doc_id in shingles:
        component = {doc_id}
        while (
            expanded := component.union(*map(adjacency.get, component))
        ) != component:
            component = expanded
        result[doc_id] = (len(shingles[doc_id]), min(component), len(adjacency[doc_id]))
    return result


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate clusters by making small edits to earlier texts. Half the base texts share a header."""
    rng = random.Random(seed)
    header = generate_text(rng, "aa", 30)
    texts = [
        (
            f"{header} {generate_text(rng, 'aa', n)}"
            if n % 2
            else generate_text(rng, "aa", 4 * n)
        )
        for n in range(1, 30)
    ]
    for _ in range(220):
        words = rng.choice(texts).split()
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng, "aa", rng.randint(0, 2)
        ).split()
        texts.append(rng.choice([" ", "\n"]).join(words or ["ka"]))
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "rule, tuning",
    [
        ({}, {}),
        (
            {},
            {
                "tile_sets": 4,
                "census": ShingleCountConfig(
                    bucket_shingles=700, hot_holders=3, max_hot=40, fan_out=3
                ),
            },
        ),
        ({"width": 2, "percent": 55}, {"tile_shingles": 500}),
    ],
    ids=["usual", "small tiles, salts and stopovers", "loose"],
)
def test_groups_match_brute_force_regardless_of_partitioning(spark, rule, tuning):
    rows = generate_near_duplicates(1)
    expected = brute_force_groups(rows, **rule)
    assert 5 < len({component for _, component, _ in expected.values()}) < 200
    assert (
        collect_by_id(
            group_near_duplicates(create_documents_df(spark, rows), **rule, **tuning)
        )
        == expected
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    short_texts = [
        "a b",
        "A\tB",
        "a b c",
        "b a",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    # These have four, five and six shingles. The middle text matches the other two, which do not match each other.
    nested_texts = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8 9 10"]
    rows = list(
        enumerate(
            [
                *nested_texts,
                *short_texts,
                *EDGE_CASE_TEXTS * 2,
                f"other start {LONG_TEXT}",
            ]
        )
    )
    actual = collect_by_id(
        group_near_duplicates(
            create_documents_df(spark, [*rows, *rows[:2], (None, "a b")])
        )
    )
    assert actual == brute_force_groups(rows)
    assert [actual[n] for n in range(3)] == [(4, 0, 1), (5, 0, 2), (6, 0, 1)]


def test_counts_links_in_large_cluster_without_enumerating_pairs(spark):
    text = generate_text(random.Random(2), "aa", 60)
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"'{text} ' || (id % 40000) AS text"
    )
    assert group_near_duplicates(docs).groupBy(
        "component_id", "n_links"
    ).count().collect() == [(0, 59_999, 60_000)]


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(random.Random(3), "bb", 60)
    docs = create_documents_df(
        spark, [(5, text), (5, text), (7, f"{text} more"), (8, None), (9, None)]
    )
    assert collect_by_id(drop_near_duplicates(docs)) == collect_by_id(
        docs.where("doc_id <> 7").distinct()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_words(spark, rows):
    assert collect_by_id(
        group_near_duplicates(create_documents_df(spark, rows))
    ) == brute_force_groups(rows)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \n\x00é", max_size=30), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [
        set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    raw_sets = [get_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, raw_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(raw_sets, 2)
    ]


def self_join(sets: list[set], percent: int) -> set[tuple]:
    sizes = np.array(list(map(len, sets)))
    bitmaps = token_bitmaps(
        np.array([token for token_set in sets for token in token_set]), sizes
    )
    tree = SignatureTree(np.arange(len(sets)), bitmaps, sizes)
    return {tuple(sorted(pair)) for pair in tree.join(tree, percent).T.tolist()}


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=40),
    st.integers(1, 100),
)
def test_tree_join_matches_brute_force(sets, percent):
    pairs = combinations(range(len(sets)), 2)
    assert self_join(sets, percent) == {
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], percent)
    }


def test_tree_join_prunes_most_dissimilar_pairs():
    duplicated_sets = [
        set(range(10 * (n // 2), 10 * (n // 2) + 10)) for n in range(512)
    ]
    with mock.patch.object(
        signature_trees, "common_bits", wraps=signature_trees.common_bits
    ) as common_bits_spy:
        assert len(self_join(duplicated_sets, 80)) == 256
    assert (
        sum(len(call.args[1]) for call in common_bits_spy.call_args_list)
        < 0.05 * 512 * 511 / 2
    )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_partitioner_round_trip_preserves_tuples(tuples):
    partitioner = TuplePartitioner(width=2, buckets=7)
    packed = partitioner.pack(np.array(tuples, np.int64).reshape(-1, 2).T)
    assert sorted(map(tuple, partitioner.unpack(packed).T.tolist())) == sorted(tuples)

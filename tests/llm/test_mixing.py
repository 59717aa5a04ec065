"""Tests for source mixing: Sainte-Lague apportionment against a brute-force reference, and block allocation."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    tokenize,
)
from tradeledger.llm.mixing import (
    MixConfig,
    mix_sources,
    sample_mixed_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tradeledger.llm.queries import TRAINING_MIX
from tradeledger.llm.texts import word_count

RNG = random.Random(8)
ROWS = [
    (
        n,
        "w " * RNG.randint(0, 90),
        None,
        RNG.choice(["web", "web", "books", "code", None]),
    )
    for n in range(400)
]
RECIPE = MixConfig(
    {"web": 1, "books": 9, None: 1}, volume=0.9, max_epochs=2, shards=4, block_tokens=32
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 30), st.integers(0, 40)), min_size=1, max_size=6),
    st.integers(0, 100),
)
def test_apportionment_selects_highest_quotients(sources, n_blocks):
    weights, limits = np.array(sources).T
    quotients = [
        (-weight / (2 * n + 1), source)
        for source, (weight, limit) in enumerate(sources)
        for n in range(limit)
    ]
    expected = Counter(source for _, source in sorted(quotients)[:n_blocks])
    actual = apportion_sainte_lague(
        weights.astype(float), expected.total(), limits, np.zeros_like(limits)
    )
    assert actual.tolist() == [expected[source] for source in range(len(sources))]


def test_caps_targets_and_redistributes_excess():
    # The weights in source order are 5, 2, 1 and 5. "Z" hits its cap immediately, "a" only after redistribution.
    plan = plan_mix({None: 600, "a": 140, "é": 240, "Z": 20}, TRAINING_MIX)
    assert plan.sources == ["Z", "a", "é", None]
    assert plan.targets == pytest.approx([40, 280, 1180 / 6, 5 * 1180 / 6])
    assert plan.quotas.sum(axis=1).tolist() == [40, 280, 197, 983]


def test_balances_trillions_of_tokens_across_shards():
    plan = plan_mix({"a": 10**13, "b": 3 * 10**12, "c": 10**6, "d": 0}, TRAINING_MIX)
    assert np.ptp(plan.quotas.sum(axis=0)) <= 1
    ideal_cumulative_quotas = np.outer(
        plan.targets / plan.targets.sum(), plan.quotas.sum(axis=0).cumsum()
    )
    assert abs(plan.quotas.cumsum(axis=1) - ideal_cumulative_quotas).max() < 1
    assert plan.quotas.sum(axis=1) * plan.block_tokens == pytest.approx(
        plan.targets, abs=2 * plan.block_tokens
    )


def test_blocks_have_equal_size_and_fill_shard_quotas(either_session):
    mix = mix_sources(
        create_documents_df(either_session, ROWS), word_count("text"), RECIPE
    ).collect()
    plan = plan_mix({row.source: row.source_size for row in mix}, RECIPE)
    block_sizes, token_usage = Counter(), Counter()
    for row in mix:
        assert row.taken == sum(span.n_tokens for span in row.spans) <= 2 * row.size
        for span in row.spans:
            assert 0 <= span.start < span.start + span.n_tokens <= row.size
            block_sizes[row.source, span.shard, span.block] += span.n_tokens
            token_usage.update(
                (row.doc_id, span.epoch, token)
                for token in range(span.start, span.start + span.n_tokens)
            )
    assert set(block_sizes.values()) == {32} and set(token_usage.values()) == {1}
    block_counts = Counter(key[:2] for key in block_sizes)
    assert [
        [block_counts[source, shard] for shard in range(4)] for source in plan.sources
    ] == plan.quotas.tolist()
    assert plan.quotas.sum(axis=1) * 32 == pytest.approx(plan.targets, abs=32)
    assert plan.targets[plan.sources.index("code")] == 0


def test_sampling_depends_on_seed_but_not_row_order(spark):
    def collect_mix(rows: list[tuple], seed: int) -> dict:
        return collect_by_id(
            mix_sources(
                create_documents_df(spark, rows),
                word_count("text"),
                replace(RECIPE, seed=seed),
            )
        )

    assert collect_mix(ROWS, 1) == collect_mix(ROWS[::-1], 1) != collect_mix(ROWS, 2)


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    mix = mix_sources(
        create_documents_df(spark, [*rows * 2, (None, "no id")]),
        word_count("text"),
        TRAINING_MIX,
    ).collect()
    assert sorted((row.doc_id, row.size) for row in mix) == [
        (n, len(tokenize(text))) for n, text in rows
    ]
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(row.size for row in mix), rel=0.002
    )


def test_samples_whole_documents_by_source_weight(spark):
    docs = create_documents_df(
        spark,
        [
            (n, "a b c", None, source)
            for n, source in enumerate("x" * 10 + "y" * 10 + "z" * 4)
        ],
    )
    sample_counts = Counter(
        sample_mixed_documents(
            docs, word_count("text"), MixConfig({"x": 5, "y": 1})
        ).collect()
    )
    assert sample_counts.keys() <= set(docs.collect())
    assert Counter((row.source, count) for row, count in sample_counts.items()) == {
        ("x", 2): 10,
        ("y", 1): 4,
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_words(spark, rows):
    mix_df = mix_sources(
        create_documents_df(spark, rows), word_count("text"), TRAINING_MIX
    )
    assert [(row.target, row.taken) for row in mix_df.collect()] == [(0, 0)] * len(rows)

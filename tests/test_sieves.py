"""Tests that prefiltered joins match regular joins, even when the filter is saturated."""

from __future__ import annotations

import pytest

from tests.comparison import assert_same_rows
from tradeledger import sieves

KEY = ["number", "text"]


@pytest.mark.parametrize("max_words", [1, sieves.MAX_WORDS])
def test_prefiltering_preserves_results_with_null_and_duplicate_keys(
    strained, monkeypatch, max_words
):
    monkeypatch.setattr(sieves, "MAX_WORDS", max_words)
    df = strained.range(0, 900, 1, 2).selectExpr(
        "id", "nullif(id % 800, 7) AS number", "string(id % 2) AS text"
    )
    keys_df = df.where("id % 7 = 0").select(*KEY)
    assert_same_rows(
        sieves.semi_join(df, keys_df, KEY), df.join(keys_df, KEY, "left_semi")
    )
    assert_same_rows(
        sieves.anti_join(df, keys_df, KEY), df.join(keys_df, KEY, "left_anti")
    )
    candidates_df, unique_df = sieves.split_duplicate_candidates(df, KEY)
    assert_same_rows(candidates_df.union(unique_df), df)
    assert unique_df.where("id % 800 < 100").isEmpty()

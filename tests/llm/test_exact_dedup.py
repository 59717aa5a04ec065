"""Tests for exact deduplication against a reference implementation that groups by full text."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from unittest import mock

import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
)
from tradeledger.llm import exact_dedup
from tradeledger.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates

TEXTS = [
    "a b",
    "a\t\n b",
    "a\x0bb",
    "A b",
    " a b",
    "a b ",
    "a\u00a0b",
    "a\x1cb",
    "b a",
    " ",
    f"{LONG_TEXT}!",
]
ROWS = [
    (100 - n, text)
    for n, text in enumerate([*TEXTS, *EDGE_CASE_TEXTS * 2, *["hot copy"] * 40])
]


def normalise_whitespace(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_exact_groups(rows: list[tuple]) -> dict:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[normalise_whitespace(text)].append(doc_id)
    return {
        doc_id: (min(group), len(group), doc_id == min(group))
        for group in ids_by_text.values()
        for doc_id in group
    }


def test_groups_and_digests_with_duplicate_rows_and_null_ids(either_session):
    actual = collect_by_id(
        group_exact_duplicates(
            create_documents_df(either_session, [*ROWS, *ROWS[:3], (None, "a b")])
        )
    )
    assert {
        doc_id: row[:3] for doc_id, row in actual.items()
    } == reference_exact_groups(ROWS)
    assert all(
        actual[doc_id][3] == sha256(normalise_whitespace(text).encode()).hexdigest()
        for doc_id, text in ROWS
    )


@pytest.mark.parametrize("salted_digests", [0, 1, 100])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salted_digests):
    docs = create_documents_df(spark, ROWS)
    groups_df = group_exact_duplicates(
        docs,
        salts=3,
        salted_digests=salted_digests,
        digest=lambda content: length(content) % 5,
    )
    assert collect_by_id(groups_df.drop("digest")) == reference_exact_groups(ROWS)


def test_physical_plans_contain_no_python_udfs(spark):
    with mock.patch.object(
        exact_dedup, "materialize", wraps=exact_dedup.materialize
    ) as materialize_spy:
        result = group_exact_duplicates(create_documents_df(spark, ROWS[:5]))
    for df in [result, *(call.args[0] for call in materialize_spy.call_args_list)]:
        assert not re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = create_documents_df(
        spark,
        [
            (2, "a  b", "aa"),
            (1, "a b", None, "web"),
            (1, "a b", None, "web"),
            (3, None),
        ],
    )
    assert collect_by_id(drop_exact_duplicates(docs)) == collect_by_id(
        docs.where("doc_id <> 2").distinct()
    )


def test_handles_empty_input(spark):
    assert group_exact_duplicates(create_documents_df(spark, [])).collect() == []

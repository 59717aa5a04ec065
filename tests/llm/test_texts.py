"""Tests for word counting and whitespace normalization."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    tokenize,
)
from tradeledger.llm.exact_dedup import group_exact_duplicates
from tradeledger.llm.texts import word_count

# ASCII whitespace, adjacent code points, Unicode-only whitespace, and a letter.
CHARACTERS = " \t\n\x0b\x0c\r\x08\x0e\x1f\x85\xa0\u2003a"
SHORT_TEXTS = [
    "".join(chars)
    for length in range(4)
    for chars in product(CHARACTERS, repeat=length)
]


@pytest.mark.parametrize(
    "texts",
    [[*SHORT_TEXTS, *EDGE_CASE_TEXTS, "last"], [None, ""], []],
    ids=["mixed", "blank", "none"],
)
def test_word_count_matches_regex_tokenizer(spark, texts):
    actual = collect_by_id(
        create_documents_df(spark, enumerate(texts)).select(
            "doc_id", word_count("text")
        )
    )
    assert actual == {
        doc_id: (len(tokenize(text)),) for doc_id, text in enumerate(texts)
    }


def test_only_ascii_whitespace_is_normalized(spark):
    actual = collect_by_id(
        group_exact_duplicates(
            create_documents_df(spark, enumerate(SHORT_TEXTS))
        ).select("doc_id", "digest")
    )
    normalized = (re.sub(r"[\x20\x09-\x0D]+", " ", text) for text in SHORT_TEXTS)
    assert actual == {
        doc_id: (sha256(text.encode()).hexdigest(),)
        for doc_id, text in enumerate(normalized)
    }

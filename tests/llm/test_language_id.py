"""Tests for cross parsing against a brute-force substring search, and language identification on held-out texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tradeledger.llm.cross_parsing import (
    WINDOW_BYTES,
    count_phrases,
    letter_windows,
    build_phrase_tables,
)
from tradeledger.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_profiles,
)

RNG = random.Random(9)
# The training set is imbalanced: one language is underrepresented and one text is heavily duplicated.
TRAINING_ROWS = [
    (n, generate_text(RNG, lang, 150), lang)
    for n, lang in enumerate(["aa"] * 300 + ["bb"] * 3 + ["cc"] * 30)
]
TRAINING_ROWS += [
    (-1, None, "dd"),
    (-2, "123", "dd"),
    (-3, "no label", None),
    *[(-4, "ka ri to", "aa")] * 300,
]


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    n_phrases = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in sample)
        text, n_phrases = text[max(match_length, 1) :], n_phrases + 1
    return n_phrases


@settings(deadline=None)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", min_size=1, max_size=400), min_size=1),
)
def test_phrase_counts_match_brute_force(sample, texts):
    windows, _ = letter_windows(pa.array(texts))
    chunks = [
        raw[start : start + WINDOW_BYTES]
        for raw in map(str.encode, texts)
        for start in range(0, len(raw), WINDOW_BYTES)
    ]
    actual = count_phrases(windows, *build_phrase_tables(sample.encode()))
    assert actual.tolist() == [
        brute_force_phrase_count(chunk, sample.encode()) for chunk in chunks
    ]


def test_windows_contain_lowercased_letters_of_each_text():
    windows, text_indices = letter_windows(pa.array(["Ab,\x00 12 É.", None, "", "?!x"]))
    assert [window.tobytes().rstrip(b"\0").decode() for window in windows] == [
        "ab é ",
        " x",
    ]
    assert text_indices.tolist() == [0, 3]


@pytest.fixture(scope="module")
def languages(spark):
    return train_language_profiles(create_documents_df(spark, TRAINING_ROWS))


def collect_predictions(spark, profiles, texts: list) -> list[tuple]:
    docs = create_documents_df(spark, [(n, text, "cc") for n, text in enumerate(texts)])
    predictions = collect_by_id(
        identify_languages(docs, profiles).select("doc_id", "lang_pred", "score")
    )
    return [predictions[n] for n in range(len(texts))]


def test_classifies_held_out_texts_regardless_of_label(spark, languages):
    expected_langs = [*SYLLABLES] * 100
    predictions = collect_predictions(
        spark,
        languages,
        [generate_text(RNG, lang, 8).upper() for lang in expected_langs],
    )
    assert languages.names == ["aa", "bb", "cc"]
    assert [lang for lang, _ in predictions] == expected_langs
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_long_texts_are_not_truncated(spark, languages):
    text = (
        f"{generate_text(RNG, 'aa', 300) * 500} {generate_text(RNG, 'bb', 300) * 2000}"
    )
    assert collect_predictions(spark, languages, [text]) == [("bb", 1)]


def test_texts_without_letters_are_undetermined(spark, languages):
    predictions = collect_predictions(
        spark, languages, ["12 + 3 …😀", *EDGE_CASE_TEXTS]
    )
    assert predictions[:4] == [("und", 0)] * 4
    assert all(lang in SYLLABLES and 0 < score <= 1 for lang, score in predictions[4:])


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    profiles, reordered_profiles = (
        train_language_profiles(create_documents_df(spark, rows), sample_bytes=500)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1])
    )
    assert all(len(table) < 1100 for _, table in profiles.automata.value)
    assert [table.tolist() for _, table in profiles.automata.value] == [
        table.tolist() for _, table in reordered_profiles.automata.value
    ]


def test_breaks_ties_alphabetically(spark):
    identical_profiles = train_language_profiles(
        create_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    )
    assert collect_predictions(spark, identical_profiles, ["same"]) == [("yy", 0.5)]


def test_drops_only_unidentified_texts(spark, languages):
    gibberish = "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz ", k=500))
    valid_rows = [
        (None, "Ka."),
        *((n, generate_text(RNG, lang, 40)) for n, lang in enumerate(SYLLABLES)),
    ] * 2
    docs = create_documents_df(
        spark,
        [*valid_rows, (7, gibberish), (8, "δοκιμή κειμένου"), (9, None), (10, "42")],
    )
    filtered_df = drop_unidentified(docs, languages)
    assert filtered_df.columns == docs.columns
    assert [(row.doc_id, row.text) for row in filtered_df.collect()] == valid_rows


def test_handles_empty_input_and_empty_training_set(spark, languages):
    assert collect_predictions(spark, languages, []) == []
    empty_profiles = train_language_profiles(create_documents_df(spark, []))
    assert collect_predictions(spark, empty_profiles, ["ka"]) == [("und", 0)]
    assert (
        drop_unidentified(
            create_documents_df(spark, [(1, "ka"), (2, "7")]), empty_profiles
        ).count()
        == 1
    )

"""Tests for the language model: exact counts, normalized probabilities and likelihood gain on held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
    tokenize,
)
from tradeledger.llm.lm_scoring import score_texts, train_language_model
from tradeledger.llm.log_bilinear import END_SYMBOL, LogBilinear, build_contexts

RNG = random.Random(4)
TRAINING_ROWS = [
    (n, generate_text(RNG, lang, 200)) for n, lang in enumerate([*SYLLABLES] * 200)
] + [(-1, None), (-2, "X ka KA")]
HELD_OUT_ROWS = [
    (1000 + n, generate_text(RNG, lang, 60)) for n, lang in enumerate([*SYLLABLES] * 5)
]
SETTINGS = {"lesson_tokens": 30_000, "listed_words": 1100}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_documents_df(spark, [*TRAINING_ROWS, *TRAINING_ROWS[:5], (None, "ka")]),
        **SETTINGS,
    )


def test_counts_and_base_scores_are_exact_for_frequent_rare_and_unseen_words(
    spark, model
):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.lexicon.n_tokens == counts.total() and len(counts) > len(
        model.lexicon.words
    )

    rows = [*HELD_OUT_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    actual = collect_by_id(
        score_texts(create_documents_df(spark, [*rows, rows[0]]), model)
    )
    assert actual.keys() == dict(rows).keys()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        expected = (
            len(token_counts),
            np.count_nonzero(token_counts),
            sum(log10((count + 0.5) / smoothed_total) for count in token_counts),
        )
        assert actual[doc_id][:3] == pytest.approx(expected, rel=1e-10)
        assert -np.inf < actual[doc_id][3] < 0


def test_scores_match_full_softmax_per_token(spark, model):
    network = model.network
    lexicon = model.lexicon
    counts = collect_by_id(model.counts.select("word", "count"))
    text = f"{HELD_OUT_ROWS[0][1]} never seen {HELD_OUT_ROWS[1][1]}"
    words = pa.array(tokenize(text))
    expected, context = 0.0, [END_SYMBOL, END_SYMBOL]
    for word, symbol in zip(
        [*tokenize(text), None],
        lexicon.symbols(words, lexicon.places(words), [len(words)]),
    ):
        predicted = network.context_vectors[context].ravel() @ network.positions
        weights = network.prior * np.exp(
            network.target_vectors @ predicted + network.biases
        )
        emission_prob = (
            1
            if word is None
            else (counts.get(word, [0])[0] + 0.5) / lexicon.masses[symbol]
        )
        expected = expected + log10(emission_prob * weights[symbol] / weights.sum())
        context = [symbol, context[0]]
    scored_df = score_texts(
        create_documents_df(spark, [(0, "ka ri"), (1, text)]).coalesce(1), model
    )
    assert collect_by_id(scored_df)[1][3] == pytest.approx(expected, rel=1e-6)


def test_smoothed_word_counts_sum_to_symbol_mass(model):
    counts = model.counts.toArrow()
    words = counts["word"].combine_chunks()
    lexicon = model.lexicon
    symbols = lexicon.symbols(words, lexicon.places(words), [len(words)])[:-1]
    unseen_mass = lexicon.masses - np.bincount(
        symbols, counts["count"].to_numpy() + 0.5, len(lexicon.masses)
    )
    assert set(unseen_mass[END_SYMBOL + 1 :]) == {0, 0.5}


def test_context_raises_held_out_scores_and_lowers_mixed_language_scores(spark, model):
    mixed_text = " ".join(
        word
        for words in zip(*(text.split() for _, text in HELD_OUT_ROWS[:3]))
        for word in words
    )
    scores = collect_by_id(
        score_texts(
            create_documents_df(spark, [*HELD_OUT_ROWS, (0, mixed_text)]), model
        )
    )
    gains = {
        doc_id: (score - base_score) / n_tokens
        for doc_id, (n_tokens, _, base_score, score) in scores.items()
    }
    assert gains.pop(0) < 0
    assert min(gains.values()) > 0.3


def test_training_is_independent_of_row_order_and_partitioning(strained, model):
    retrained = train_language_model(
        create_documents_df(strained, TRAINING_ROWS[::-1]).repartition(3), **SETTINGS
    )
    assert np.allclose(
        retrained.network.parameters, model.network.parameters, atol=1e-4
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    untrained = train_language_model(create_documents_df(spark, []))
    ((n_tokens, n_known, base_score, score),) = collect_by_id(
        score_texts(create_documents_df(spark, [(1, "a b")]), untrained)
    ).values()
    assert (n_tokens, n_known, base_score) == pytest.approx((3, 0, 0)) and score < 0


def test_contexts_do_not_cross_document_boundaries():
    assert build_contexts(
        np.array([5, 6, END_SYMBOL, END_SYMBOL, 7, END_SYMBOL])
    ).tolist() == [[0, 0], [5, 0], [6, 5], [0, 0], [0, 0], [7, 0]]


def test_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    prior = np.full(5, 0.2)
    contexts = rng.integers(0, 5, (9, 2))
    targets = rng.integers(0, 5, 9)
    noise = np.array([1, 1, 3])
    parameters = rng.normal(0, 0.5, len(LogBilinear.untrained(prior, 3, 0).parameters))

    def log_likelihood(values: np.ndarray) -> float:
        network = LogBilinear(values, prior, 3)
        predicted = network.context_vectors[contexts].reshape(9, -1) @ network.positions
        log_odds = (
            predicted @ network.target_vectors.T + network.biases - np.log(len(noise))
        )
        return (
            -np.logaddexp(0, -log_odds[np.arange(9), targets]).sum()
            - np.logaddexp(0, log_odds[:, noise]).sum()
        )

    gradient = LogBilinear(np.zeros_like(parameters), prior, 3)
    LogBilinear(parameters, prior, 3).contrast(contexts, targets, noise, gradient)
    steps = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (log_likelihood(parameters + step) - log_likelihood(parameters - step)) / 2e-6
        for step in steps
    ]
    assert gradient.parameters == pytest.approx(numerical_gradient, abs=1e-5)

"""Text scoring with a log-bilinear language model trained on the full corpus.

The network predicts the probability of a token's symbol (see ``lexicon``). Words that share a symbol
split its probability in proportion to their smoothed counts, so the model is normalised over the entire
vocabulary, even though the vocabulary stays in a DataFrame and is never collected to one machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log10, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from tradeledger.functions.expressions import literal, aliased_columns
from tradeledger.llm.lexicon import SMOOTHING, Lexicon, count_words, build_lexicon
from tradeledger.llm.log_bilinear import END_SYMBOL, LogBilinear, build_contexts
from tradeledger.llm.rows import select_id_and_text, shuffle_partitions
from tradeledger.llm.runs import to_list_array, run_bounds, run_numbers
from tradeledger.llm.texts import split_batches, split_words
from tradeledger.scratch import materialize, scratch_scope

_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, log_symbols double, unlisted array<string>"


@dataclass(frozen=True)
class LanguageModel:
    """Corpus word ``counts``, the ``lexicon`` built from them, and the trained ``network``."""

    counts: DataFrame
    lexicon: Lexicon
    network: LogBilinear


def _encode(texts: DataFrame, lexicon: Lexicon, seed: int) -> DataFrame:
    """Encode each text as uint16 ``symbols``, with a seeded id hash (``draw``) that determines its training shard."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, n_words = split_words(batch["text"])
            symbols = lexicon.symbols(words, lexicon.places(words), n_words)
            encoded_texts = [
                symbols[start:end].tobytes()
                for start, end in pairwise(run_bounds(n_words + 1))
            ]
            yield pa.record_batch({"draw": batch["draw"], "symbols": encoded_texts})

    keyed_texts = texts.select(xxhash64("id", lit(seed)).alias("draw"), "text")
    return keyed_texts.mapInArrow(encode_batches, "draw long, symbols binary")


def _train_and_average(
    network: LogBilinear, shards: DataFrame, learning_rate: float, seed: int
) -> LogBilinear:
    """Train a copy of ``network`` on each shard (``lesson``) and average the parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols = np.frombuffer(
            b"".join(shard.sort_by("draw")["symbols"].to_pylist()), np.uint16
        )
        rng = np.random.default_rng([seed, shard["lesson"][0].as_py()])
        params = network.trained(symbols, learning_rate, rng).parameters
        weights = np.full(len(params), len(symbols))
        return pa.table(
            {"place": np.arange(len(params)), "value": params, "weight": weights}
        )

    # Shards are small but compute-heavy, so set the partition count to stop AQE from coalescing by size.
    grouped = shards.repartition(shuffle_partitions(shards), "lesson").groupBy("lesson")
    shard_params = grouped.applyInArrow(
        train_shard, "place long, value float, weight long"
    )
    mean_params = (
        shard_params.groupBy("place")
        .agg(*aliased_columns(value="sum(double(value) * weight) / sum(weight)"))
        .toArrow()
    )
    return (
        network.replaced(mean_params.sort_by("place")["value"].to_numpy())
        if len(mean_params)
        else network
    )


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    dimensions: int = 32,
    learning_rate: float = 0.05,
    n_rounds: int = 3,
    lesson_tokens: int = 1_000_000,
    listed_words: int = 131_072,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in ``docs`` and train the network for one epoch.

    Tokens are words with ASCII letters lowercased, plus one end-of-text token per text. Documents are
    hash-partitioned by id into shards of about ``lesson_tokens`` tokens. Shards are trained in parallel over
    ``n_rounds`` rounds, each starting from the previous round's averaged parameters. The model therefore
    depends on the documents and these settings, but not on the cluster. ``listed_words`` limits how many
    word counts are sent to tasks and does not affect scores.

    Null text is treated as empty. Rows are deduplicated by id, and rows with a null id are dropped.
    Other columns are ignored. Empty input produces a model in which every word is out of vocabulary.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    word_counts = materialize(count_words(texts))
    lexicon = build_lexicon(word_counts, texts.count(), listed_words)
    network = LogBilinear.untrained(
        lexicon.masses / lexicon.masses.sum(), dimensions, seed
    )
    n_shards = n_rounds * (lexicon.n_tokens // (n_rounds * lesson_tokens) + 1)
    with scratch_scope(docs.sparkSession):
        shards = materialize(_encode(texts, lexicon, seed)).withColumn(
            "lesson", pmod("draw", lit(n_shards))
        )
        for round_index in range(n_rounds):
            round_shards = shards.where(col("lesson") % n_rounds == round_index)
            network = _train_and_average(
                network, round_shards, learning_rate / sqrt(1 + round_index), seed
            )
    return LanguageModel(word_counts, lexicon, network)


def _partial_scores(
    texts: pa.Array, lexicon: Lexicon, network: LogBilinear, normalisers: np.ndarray
) -> dict:
    """Compute the ``_PARTIAL_SCORES_SCHEMA`` columns, omitting counts of words outside the lexicon (``unlisted``)."""
    words, n_words = split_words(texts)
    word_indices = lexicon.places(words)
    symbols = lexicon.symbols(words, word_indices, n_words)
    log_symbols = (
        network.log_probabilities(build_contexts(symbols), symbols, normalisers)
        - np.log(lexicon.masses)[symbols]
    )

    in_lexicon = word_indices >= 0
    text_indices = run_numbers(n_words)[in_lexicon]
    n_in_lexicon = np.bincount(text_indices, minlength=len(texts))
    log_counts = np.bincount(
        text_indices,
        np.log10(lexicon.counts + SMOOTHING)[word_indices[in_lexicon]],
        len(texts),
    )
    return {
        "n_tokens": n_words + 1,
        "n_known": n_in_lexicon + (lexicon.n_tokens > 0),
        "log_counts": log_counts + np.log10(lexicon.masses[END_SYMBOL]),
        "log_symbols": np.add.reduceat(log_symbols, run_bounds(n_words + 1)[:-1])
        / np.log(10),
        "unlisted": to_list_array(words.filter(~in_lexicon), n_words - n_in_lexicon),
    }


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the full text, including the end-of-text token.
    ``base_score`` is the same under a unigram model, where a token with count ``c`` has weight ``c + 0.5``.
    ``n_known`` counts the tokens seen in training.

    Null or empty text is scored as a single end-of-text token, and texts are never truncated. Rows are
    deduplicated by id, and rows with a null id are dropped. Other columns are ignored regardless of
    their names. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    lexicon = model.lexicon
    network = model.network
    normalisers = docs.sparkSession.sparkContext.broadcast(network.log_normalisers())

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = _partial_scores(batch["text"], lexicon, network, normalisers.value)
            yield pa.record_batch({"id": batch["id"], **scores})

    id_type = texts.schema["id"].dataType.simpleString()
    partial_scores = materialize(
        texts.mapInArrow(score_batches, f"id {id_type}, {_PARTIAL_SCORES_SCHEMA}")
    )
    # Frequent training words are already in the lexicon, so they skip this join.
    unlisted_counts = partial_scores.select(
        "id", explode("unlisted").alias("word")
    ).join(model.counts, "word")
    unlisted_scores = unlisted_counts.groupBy("id").agg(
        *aliased_columns(
            n_found="count(*)", log_found=f"sum(log10(count / {SMOOTHING}D + 1))"
        )
    )
    log_counts = f"log_counts + size(unlisted) * {literal(log10(SMOOTHING))}"
    partial_scores = partial_scores.select(
        "id",
        "n_tokens",
        "n_known",
        "log_symbols",
        *aliased_columns(log_counts=log_counts),
    )
    log_total = literal(log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_types + 1)))
    return partial_scores.join(unlisted_scores, "id", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        *aliased_columns(
            n_known="n_known + coalesce(n_found, 0)",
            base_score=f"log_counts + coalesce(log_found, 0) - n_tokens * {log_total}",
            score="log_counts + coalesce(log_found, 0) + log_symbols",
        ),
    )

"""Exact word counts for a corpus, and the mapping from words to the network's bounded symbol vocabulary.

The end-of-text token and each of the most frequent words get a dedicated symbol. All other words,
including out-of-vocabulary ones, are hashed into shared symbols by prefix and suffix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tradeledger.functions.expressions import aliased_columns
from tradeledger.llm.log_bilinear import END_SYMBOL
from tradeledger.llm.rows import top_k_by_count
from tradeledger.llm.runs import run_bounds
from tradeledger.llm.texts import CHUNK_BYTES, split_batches, split_words, utf8_bytes

SMOOTHING = 0.5
_HASH_BUCKETS = 1024
_DEDICATED_SYMBOLS = 1024
# A prime near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2_654_435_761)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte to a shared symbol."""
    raw, lengths = utf8_bytes(words)
    starts = run_bounds(lengths)[:-1]
    first, second, last = (
        raw[starts + offset].astype(np.uint32)
        for offset in (0, lengths > 1, lengths - 1)
    )
    hashes = (first << 16 | second << 8 | last) * _HASH_MULTIPLIER
    return 1 + (hashes // (2**32 // _HASH_BUCKETS)).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in the ``text`` column, with its hash bucket (``shape``) and ``count``."""

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 * CHUNK_BYTES):
            words, counts = split_words(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch(
                {"word": words, "shape": _hash_word_shapes(words), "count": counts}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_words, "word string, shape int, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(
        *aliased_columns(count="sum(count)")
    )


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary statistics that are sent to every task.

    ``words`` and ``counts`` hold the most frequent words. ``masses`` holds the total smoothed count per
    symbol, where each shared symbol also includes one out-of-vocabulary word. ``n_tokens`` and
    ``n_types`` cover the whole corpus and include the end-of-text token.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_types: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def symbols(
        self, words: pa.Array, word_indices: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Encode the words of a batch of texts as symbols, appending ``END_SYMBOL`` to each text."""
        symbols = np.where(
            (word_indices >= 0) & (word_indices < _DEDICATED_SYMBOLS),
            1 + _HASH_BUCKETS + word_indices,
            _hash_word_shapes(words),
        )
        return np.insert(symbols.astype(np.uint16), np.cumsum(n_words), END_SYMBOL)


def build_lexicon(word_counts: DataFrame, n_texts: int, lexicon_size: int) -> Lexicon:
    """Build a lexicon of the most frequent words and corpus totals from the output of ``count_words``."""
    top_words = top_k_by_count(
        word_counts, "count", max(lexicon_size, _DEDICATED_SYMBOLS), "word"
    ).toArrow()
    bucket_stats = (
        word_counts.groupBy("shape")
        .agg(*aliased_columns(tokens="sum(count)", types="count(*)"))
        .toArrow()
    )
    buckets, token_counts, type_counts = (column.to_numpy() for column in bucket_stats)

    dedicated_words = top_words[:_DEDICATED_SYMBOLS]
    dedicated_masses = dedicated_words["count"].to_numpy() + SMOOTHING
    masses = np.concatenate([np.full(1 + _HASH_BUCKETS, SMOOTHING), dedicated_masses])
    masses[END_SYMBOL] += n_texts
    masses[buckets] += token_counts + SMOOTHING * type_counts
    np.subtract.at(masses, dedicated_words["shape"].to_numpy(), dedicated_masses)
    totals = int(token_counts.sum()) + n_texts, int(type_counts.sum()) + (n_texts > 0)
    return Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        masses,
        *totals,
    )

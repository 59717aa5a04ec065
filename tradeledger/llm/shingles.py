"""Word shingling for text similarity comparison."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tradeledger.llm.runs import run_bounds, run_numbers, run_positions
from tradeledger.llm.texts import split_words

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        encoded.indices.to_numpy()
    ]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the count per text.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words, n_words = split_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    bounds = run_bounds(n_words + width)
    padded_hashes = np.zeros(bounds[-1] + width, np.uint64)
    padded_hashes[run_positions(bounds[:-1], n_words)] = _word_hashes(words)
    window_hashes = np.zeros(bounds[-1], np.uint64)
    for offset in range(width):
        window_hashes += padded_hashes[offset : offset + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[run_positions(bounds[:-1], n_shingles)].view(np.int64)
    for start, end in pairwise(run_bounds(n_shingles).tolist()):
        shingles[start:end].sort()
    text_idx = run_numbers(n_shingles)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))

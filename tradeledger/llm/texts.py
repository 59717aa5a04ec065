"""Text tokenization and chunking. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from tradeledger.llm.runs import run_bounds

CHUNK_BYTES = 2 << 20


def _count_words(texts: pa.Array) -> np.ndarray:
    raw_bytes, lengths = utf8_bytes(texts)
    in_word = (raw_bytes != 0x20) & ((raw_bytes < 0x09) | (raw_bytes > 0x0D))
    prev_in_word = np.roll(in_word, 1)
    text_starts = run_bounds(lengths)[:-1][lengths > 0]
    prev_in_word[text_starts] = False
    counts = np.zeros(len(texts), np.int64)
    counts[lengths > 0] = np.add.reduceat(
        in_word & ~prev_in_word, text_starts, dtype=np.int32
    )
    return counts


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null.

    Counts word-start bytes because ``regexp_count`` would allocate a string for every word.
    """

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [_count_words(texts[span]) for span in chunk_slices(texts)], pa.int64()
        ).combine_chunks()

    return count(coalesce(text, lit("")))


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole ``texts``, each at most ``max_bytes`` excluding its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
    yield from (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
    # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the byte size of their ``text`` column to keep per-word arrays small."""
    for batch in batches:
        yield from (batch[span] for span in chunk_slices(batch["text"], max_bytes))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of ``texts`` as a flat array, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts``, and the byte length of each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)

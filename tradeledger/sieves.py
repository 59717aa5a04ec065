"""Exact semi joins, anti joins and duplicate detection that use a Bloom filter to shuffle only candidate rows.

Each key sets a few bits in a broadcast table of bounded size. A row whose bits are not all set cannot match
any key and skips the shuffle. The remaining rows are joined as usual, so false positives from a saturated filter
cost time but do not affect results. Inputs are read more than once and should be cheap to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.scratch import is_broadcastable, materialize

MAX_WORDS = 1 << 20
_KEYS_PER_WORD = 8
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the key columns ``on``, stored as a DataFrame of 64-bit ``words``."""

    words: DataFrame
    n_words: int
    on: Sequence[str]

    @classmethod
    def of(cls, keys: DataFrame, on: Sequence[str]) -> BloomFilter:
        """Build a filter from ``keys``. Probed rows must have the same data types in the ``on`` columns."""
        return cls._of_hashes(
            _hash_keys(keys, on), min(MAX_WORDS, 1 + keys.count() // _KEYS_PER_WORD), on
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, on: Sequence[str]) -> BloomFilter:
        """Build a filter from the duplicate keys in ``rows``, shuffling only key hashes to find them."""
        return cls._of_hashes(
            _hash_keys(rows, on).groupBy("_hash").count().where("count > 1"),
            MAX_WORDS,
            on,
        )

    @classmethod
    def _of_hashes(
        cls, hashes_df: DataFrame, n_words: int, on: Sequence[str]
    ) -> BloomFilter:
        words_df = hashes_df.groupBy(
            *aliased_columns(_word=f"pmod(_hash, {n_words})")
        ).agg(*aliased_columns(_bits=f"bit_or({_BITS})"))
        return cls(words_df, n_words, on)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        hashed_df = derive(
            derive(rows, _hash=_hash(self.on)), _word=f"pmod(_hash, {self.n_words})"
        )
        probed_df = hashed_df.join(broadcast(self.words), "_word", "left")
        might_match = f"(({_BITS}) & ~coalesce(_bits, 0L)) = 0"
        return probed_df.where(might_match).select(*rows.columns), probed_df.where(
            f"NOT {might_match}"
        ).select(*rows.columns)


def semi_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left semi join ``rows`` with ``keys``, prefiltering with a Bloom filter if neither side is broadcastable."""
    if not is_broadcastable(rows) and not is_broadcastable(keys):
        rows, _ = BloomFilter.of(keys, on).split(rows)
    return rows.join(keys, list(on), "left_semi").select(*rows.columns)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], is_reused: bool = False
) -> DataFrame:
    """Left anti join ``rows`` with ``keys``. If ``is_reused`` is set, materialize the part that needs a shuffle."""
    if is_broadcastable(rows) or is_broadcastable(keys):
        return rows.join(keys, list(on), "left_anti").select(*rows.columns)
    candidates_df, unmatched_df = BloomFilter.of(keys, on).split(rows)
    false_positives_df = candidates_df.join(keys, list(on), "left_anti")
    return unmatched_df.unionByName(
        materialize(false_positives_df) if is_reused else false_positives_df
    )


def split_duplicate_candidates(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and definitely unique rows, keyed by the ``on`` columns."""
    return (
        (rows, rows.limit(0))
        if is_broadcastable(rows)
        else BloomFilter.of_repeats(rows, on).split(rows)
    )


def _hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"


def _hash_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.select(*aliased_columns(_hash=_hash(on)))

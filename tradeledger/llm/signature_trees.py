"""Signature trees over a bounded number of sets, with a dual-tree traversal for set similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tradeledger.llm.runs import run_numbers

_FAN_OUT = 4
_WORDS_PER_STEP = 1 << 20
_NODE_PAIRS_PER_STEP = 4096


def token_bitmaps(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token that occurs in at least two sets."""
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    has_bit = is_shared[token_ids]
    bit_indices = (np.cumsum(is_shared) - 1)[token_ids[has_bit]]
    bitmaps = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    word_indices = run_numbers(lengths)[has_bit] * bitmaps.shape[1] + bit_indices // 64
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitmaps


def common_bits(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count the bits set in both ``left[a]`` and ``right[b]`` for each pair, in batches to bound memory use."""
    counts = np.empty(len(a), np.int64)
    batch_size = _WORDS_PER_STEP // left.shape[1] + 1
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(left[a[batch]] & right[b[batch]]).sum(axis=1)
    return counts


@dataclass(frozen=True)
class TreeLevel:
    """One tree level. Each node stores the bitwise OR of its subtree's bitmaps and its min and max set size."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level. The children of node ``n`` start at index ``n * _FAN_OUT``."""
        starts = np.arange(0, len(self.bitmaps), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.min_sizes, starts),
            np.maximum.reduceat(self.max_sizes, starts),
        )

    def may_link(
        self, a: np.ndarray, other: TreeLevel, b: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether each node pair's Jaccard upper bound reaches ``percent``. The bound is exact for leaves."""
        overlap = common_bits(self.bitmaps, a, other.bitmaps, b)
        overlap = np.minimum(overlap, np.minimum(self.max_sizes[a], other.max_sizes[b]))
        min_union = (
            np.maximum(self.min_sizes[a], overlap)
            + np.maximum(other.min_sizes[b], overlap)
            - overlap
        )
        return 100 * overlap >= percent * min_union


class SignatureTree:
    """A tree over the sets indexed by ``members``, with leaves grouped by similar size and leading bits."""

    def __init__(
        self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray
    ) -> None:
        size_buckets = np.round(2 * np.log2(sizes[members]))
        self.leaves = members[
            np.lexsort((sizes[members], bitmaps[members, 0], size_buckets))
        ]
        self.levels = [
            TreeLevel(bitmaps[self.leaves], sizes[self.leaves], sizes[self.leaves])
        ]
        # Derive the height from the total set count so any two trees over these sets can be traversed in lockstep.
        while _FAN_OUT ** (len(self.levels) - 1) < len(sizes):
            self.levels.append(self.levels[-1].parents())

    def join(self, other: SignatureTree, percent: int) -> np.ndarray:
        """Return all cross-tree set pairs with Jaccard similarity of at least ``percent``, as a (2, n) array.

        A self-join returns each unordered pair once and excludes self-pairs.
        """
        root = np.zeros(1, np.int64)
        matches = self._descend(other, percent, len(self.levels) - 1, root, root)
        return np.concatenate([np.empty((2, 0), np.int64), *matches], axis=1)

    def _descend(
        self,
        other: SignatureTree,
        percent: int,
        height: int,
        a: np.ndarray,
        b: np.ndarray,
    ) -> Iterator[np.ndarray]:
        level_a = self.levels[height]
        level_b = other.levels[height]
        is_valid = (a < len(level_a.bitmaps)) & (b < len(level_b.bitmaps))
        if other is self:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]
        is_candidate = level_a.may_link(a, level_b, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if not height:
            yield np.stack([self.leaves[a], other.leaves[b]])
            return
        offsets_a, offsets_b = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        for start in range(0, len(a), _NODE_PAIRS_PER_STEP):
            batch = slice(start, start + _NODE_PAIRS_PER_STEP)
            children_a = _FAN_OUT * a[batch, None] + offsets_a
            children_b = _FAN_OUT * b[batch, None] + offsets_b
            yield from self._descend(
                other, percent, height - 1, children_a.ravel(), children_b.ravel()
            )

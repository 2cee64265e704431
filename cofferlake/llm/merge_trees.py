"""Byte-pair encoding (BPE) merges using segment trees.

Each piece has a tree with one leaf per byte position, storing the rank of the pair that starts there. The
root holds the leftmost pair of lowest rank. A merge updates three leaves, so a piece of n bytes takes
O(n log n) steps in the worst case.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from cofferlake.llm.batches import to_list_array, lengths_to_offsets

_EMPTY_SLOT = -1
_NO_RANK = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_LEAVES_PER_BATCH = 1 << 17
_SMALL_FOREST_THRESHOLD = 24


class MergeRules:
    """BPE merge rules, given as ``(left id, right id, rank, merged id)``. Lower ranks merge first."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(rank, _NO_RANK)
        self.merged_by_rank = np.zeros(rank.max(initial=0) + 1, np.int64)
        self.merged_by_rank[rank] = merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, _NO_RANK)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))


class _TournamentForest:
    """Equal-width tournament trees over a single token array, in which each piece ends with an empty slot.

    Each node stores ``rank << 32 | position``, so rank ties resolve to the leftmost pair. The methods accept
    either arrays, to vectorise across trees, or plain integers.
    """

    def __init__(self, tokens: np.ndarray, width: int, rules: MergeRules):
        positions = np.arange(len(tokens))
        self.rules = rules
        self.rank_of = rules.ranks
        self.least = np.minimum
        self.merged = rules.merged_by_rank
        self.tokens = tokens
        self.after = positions + 1
        self.before = positions - (positions % width > 0)
        self.levels = [rules.ranks(tokens, np.roll(tokens, -1)) << 32 | positions]
        while len(self.levels[-1]) * width > len(tokens):
            self.levels.append(np.minimum(self.levels[-1][::2], self.levels[-1][1::2]))
        self.roots = self.levels.pop()

    def _update(self, position, rank) -> None:
        value, min_fn = rank << 32 | position, self.least
        for level in self.levels:
            level[position] = value
            value = min_fn(value, level[position ^ 1])
            position = position >> 1
        self.roots[position] = value

    def _merge(self, best_pair) -> None:
        position = best_pair & _POSITION_MASK
        token = self.merged[best_pair >> 32]
        removed_position = self.after[position]
        left = self.before[position]
        right = self.after[removed_position]
        self.tokens[position], self.tokens[removed_position] = token, _EMPTY_SLOT
        self.after[position], self.before[right] = right, position
        self._update(removed_position, _NO_RANK)
        # A piece's first position is its own left neighbour, so its correct rank must be written last.
        self._update(left, self.rank_of(self.tokens[left], token))
        self._update(position, self.rank_of(token, self.tokens[right]))

    def merge_all(self) -> None:
        """Apply all merges, one per active tree per step. The last few trees are faster with scalar operations."""
        while (
            len(active_trees := np.flatnonzero(self.roots >> 32 < _NO_RANK))
            > _SMALL_FOREST_THRESHOLD
        ):
            self._merge(self.roots[active_trees])
        self.rank_of, self.least = self.rules.rank, min
        self.tokens, self.after, self.before, self.merged, self.roots, *self.levels = (
            map(
                memoryview,
                (
                    self.tokens,
                    self.after,
                    self.before,
                    self.merged,
                    self.roots,
                    *self.levels,
                ),
            )
        )
        for tree in active_trees.tolist():
            while self.roots[tree] >> 32 < _NO_RANK:
                self._merge(self.roots[tree])


def merge_pieces(
    byte_tokens: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> pa.ListArray:
    """Apply BPE merges to each piece of ``byte_tokens``, delimited by ``offsets``, and return its token ids."""
    tokens = byte_tokens.astype(np.int32)
    lengths = np.diff(offsets)
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        pieces = np.flatnonzero(widths == width)
        batch_size = max(1, _LEAVES_PER_BATCH // width)
        for start in range(0, len(pieces), batch_size):
            batch = pieces[start : start + batch_size, None]
            token_mask = np.arange(width) < lengths[batch]
            source_indices = (offsets[batch] + np.arange(width))[token_mask]
            leaves = np.full(token_mask.shape, _EMPTY_SLOT, np.int64)
            leaves[token_mask] = tokens[source_indices]
            _TournamentForest(leaves.reshape(-1), width, rules).merge_all()
            tokens[source_indices] = leaves[token_mask]
    is_occupied = tokens != _EMPTY_SLOT
    return to_list_array(tokens[is_occupied], lengths_to_offsets(is_occupied)[offsets])

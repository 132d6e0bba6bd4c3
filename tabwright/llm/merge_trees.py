"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a word's tree holds ``rank * width + i`` for the pair that starts at symbol ``i``, and every internal node
holds the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge
updates three leaves, each in logarithmic time, and merging stops when the root holds no valid rank.
"""

from collections.abc import Sequence

import numpy as np

from tabwright.llm.arrays import lengths_to_offsets, concat_ranges

_REMOVED = -1
_ID_BITS = 32

# Below this many words of the same width, vectorization overhead outweighs the speedup.
_MIN_VECTORIZED_WORDS = 16


class MergeTable:
    """A vocabulary's BPE merge rules ``(left id, right id, merged id)``, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._no_rank = len(merges)
        self._rank_of = {
            (left << _ID_BITS) | right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int64)
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max], np.int64)
        self._ranks = np.array(
            [*map(self._rank_of.get, pairs), self._no_rank], np.int64
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to words given as concatenated symbol ids. Return the token ids and per-word offsets."""
        tokens = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        # Pad each word to a power of two, leaving at least one empty slot as a sentinel for both ends.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths[lengths > 1]).tolist():
            words = np.flatnonzero(widths == width)
            positions = concat_ranges(offsets[words], lengths[words])
            symbol_mask = np.arange(width) < lengths[words, None]
            padded = np.full(symbol_mask.shape, _REMOVED)
            padded[symbol_mask] = tokens[positions]
            if len(words) < _MIN_VECTORIZED_WORDS:
                padded = np.array([self._merge_word(word) for word in padded.tolist()])
            else:
                self._merge_in_lockstep(padded)
            tokens[positions] = padded[symbol_mask]
        keep_mask = tokens != _REMOVED
        return (
            tokens[keep_mask].astype(np.int32),
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _merge_word(self, word: list[int]) -> list[int]:
        width = len(word)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                self._rank_of.get(
                    (word[pos] << _ID_BITS) | word[next_pos[pos]], self._no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            word[left], word[right] = int(self._merged[rank]), _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left, right):
                node, value = width + pos, compute_leaf(pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return word

    def _merge_in_lockstep(self, padded: np.ndarray) -> None:
        """Merge equal-width words in place. Each vectorized step applies one merge to every unfinished word."""
        n_words, width = padded.shape
        symbols = padded.reshape(-1)
        flat_indices = np.arange(padded.size).reshape(padded.shape)
        next_pos = np.roll(flat_indices, -1, axis=1).ravel()
        prev_pos = np.roll(flat_indices, 1, axis=1).ravel()

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            pairs = (symbols[positions] << _ID_BITS) | symbols[next_pos[positions]]
            idx = np.searchsorted(self._pairs, pairs)
            return (
                np.where(self._pairs[idx] == pairs, self._ranks[idx], self._no_rank)
                * width
                + positions % width
            )

        trees = np.zeros((n_words, 2 * width), np.int64)
        trees[:, width:] = compute_leaves(flat_indices)
        level_starts = [width >> height for height in range(1, width.bit_length())]
        for start in level_starts:
            children = trees[:, 2 * start : 4 * start]
            trees[:, start : 2 * start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes = trees.reshape(-1)
        active_words = np.arange(n_words)
        while len(
            active_words := active_words[trees[active_words, 1] < self._no_rank * width]
        ):
            rank, pos = np.divmod(trees[active_words, 1], width)
            left = active_words * width + pos
            right = next_pos[left]
            symbols[left], symbols[right] = self._merged[rank], _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.stack([prev_pos[left], left, right])
            tree_offsets = active_words * 2 * width
            node = width + changed % width
            nodes[tree_offsets + node] = compute_leaves(changed)
            for _ in level_starts:
                child = tree_offsets + node
                node >>= 1
                nodes[tree_offsets + node] = np.minimum(nodes[child], nodes[child ^ 1])

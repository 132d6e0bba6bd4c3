"""Executor-side helpers for passage deduplication: suffix selection, per-prefix subtrees, and span removal."""

import numpy as np
import pyarrow as pa

from tabwright.llm.arrays import (
    combine,
    from_raw_bytes,
    lengths_to_offsets,
    rolling_reduce,
    concat_ranges,
    to_raw_bytes,
    run_start_mask,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


def select_anchored_suffixes(
    word_hashes: np.ndarray, n_words: np.ndarray, window: int, prefix_lengths: list[int]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Select the suffixes to index from concatenated word hashes and return their text indices and columns.

    Each window is anchored at its minimizer: the seed (``prefix_lengths[-1]`` consecutive words) with the smallest
    hash. Identical windows therefore have the same anchor, and adjacent windows usually share one. The word span
    ``start`` to ``stop`` covers all windows of an ``anchor``, and ``context`` is its hash. ``prefix_<n>`` is the
    hash of the suffix's first ``n`` words.
    """
    offsets = lengths_to_offsets(n_words)
    seeds = rolling_reduce(word_hashes, prefix_lengths[-1])
    starts = concat_ranges(offsets[:-1], np.maximum(n_words - window + 1, 0))
    seed_keys = (seeds & ~_POSITION_MASK) | np.arange(len(seeds), dtype=np.uint64)
    anchors = (
        rolling_reduce(seed_keys, window - prefix_lengths[-1] + 1, np.minimum)[starts]
        & _POSITION_MASK
    ).astype(np.int64)
    is_first = run_start_mask(anchors)
    anchor = anchors[is_first]
    first_start = starts[is_first]
    last_start = starts[np.roll(is_first, -1)]
    text_idx = np.searchsorted(offsets, anchor, "right") - 1
    window_hashes = rolling_reduce(word_hashes, window)
    context = combine(
        combine(window_hashes[first_start], window_hashes[last_start]),
        (last_start - first_start).astype(np.uint64),
    )
    positions = {"start": first_start, "anchor": anchor, "stop": last_start + window}
    columns = {
        name: (position - offsets[text_idx]).astype(np.int32)
        for name, position in positions.items()
    }
    columns |= {"seed": seeds[anchor].view(np.int64), "context": context.view(np.int64)}
    return text_idx, columns | {
        f"prefix_{n}": rolling_reduce(word_hashes, n)[anchor].astype(np.int32)
        for n in prefix_lengths[:-1]
    }


class Subtree:
    """A trie of word sequences, stored as their lexicographic order and a longest common prefix (LCP) array.

    An internal node of depth ``d`` is a maximal run of adjacent sequences sharing a prefix of at least ``d`` words.
    """

    def __init__(self, sequences: np.ndarray):
        self._order = np.argsort(
            np.ascontiguousarray(sequences).view(f"V{sequences[0].nbytes}").ravel()
        )
        leaves = sequences[self._order]
        self._common = np.concatenate(
            [
                [0],
                np.logical_and.accumulate(leaves[1:] == leaves[:-1], axis=1).sum(
                    axis=1
                ),
            ]
        )

    def nodes(self, depth: int) -> np.ndarray:
        """Return the ID of each sequence's highest ancestor that is at least ``depth`` deep."""
        node_ids = np.empty(len(self._order), np.int64)
        node_ids[self._order] = np.cumsum(self._common < depth)
        return node_ids


def find_repeats(
    contexts: pa.Array, n_before: np.ndarray, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find suffixes whose anchor lies in a window that also occurs in an earlier document.

    Returns the suffix indices and how far each match extends to the left and right of its anchor.

    ``contexts`` holds each suffix's word hashes, preceded by ``n_before`` hashes of left context. A deep internal
    node of the suffix tree is a right-maximal repeat, and the tree of the reversed left contexts extends it to the
    left. A window that starts ``shift`` words before the anchor is shared by exactly the suffixes that share a node
    of depth ``window - shift`` in the forward tree and a node of depth ``shift`` in the backward tree.
    """
    data, offsets = to_raw_bytes(contexts)
    word_hashes = data.copy().view(np.uint64)
    anchors = offsets[:-1] // 8 + n_before
    n_after = offsets[1:] // 8 - anchors
    steps = np.arange(window)
    forward_tree = Subtree(
        word_hashes.take(anchors[:, None] + steps, mode="clip")
        * (steps < n_after[:, None])
    )
    backward_tree = Subtree(
        word_hashes.take(anchors[:, None] - 1 - steps, mode="clip")
        * (steps < n_before[:, None])
    )
    doc_order = np.argsort(doc_ids, kind="stable")
    left_extent, right_extent = np.zeros((2, len(doc_ids)), np.int32)
    for shift in range(n_before.max() + 1):
        leaves = doc_order[
            ((n_before >= shift) & (n_after >= window - shift))[doc_order]
        ]
        node_keys = (
            forward_tree.nodes(window - shift) << 32 | backward_tree.nodes(shift)
        )[leaves]
        _, first_idx, node_idx = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        duplicates = leaves[doc_ids[leaves] > doc_ids[leaves[first_idx]][node_idx]]
        left_extent[duplicates] = shift
        right_extent[duplicates] = np.maximum(right_extent[duplicates], window - shift)
    match_idx = np.flatnonzero(right_extent)
    return match_idx, left_extent[match_idx], right_extent[match_idx]


def remove_word_spans(
    texts: pa.Array, text_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Remove disjoint word spans and their trailing whitespace. Return the new texts and original word counts."""
    data, offsets = to_raw_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_space])
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    first_word = np.searchsorted(word_starts, offsets)
    byte_starts = word_starts[first_word[text_idx] + start]
    byte_lengths = (
        np.minimum(word_starts[first_word[text_idx] + stop], offsets[text_idx + 1])
        - byte_starts
    )
    n_removed_bytes = np.bincount(text_idx, byte_lengths, len(texts)).astype(np.int64)
    cleaned_texts = from_raw_bytes(
        np.delete(data, concat_ranges(byte_starts, byte_lengths)),
        offsets - lengths_to_offsets(n_removed_bytes),
        pa.string(),
    )
    return cleaned_texts, np.diff(first_word)

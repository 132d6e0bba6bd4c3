"""Word shingle sets, their sketches, and the Jaccard similarity checks that run on executors."""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.arrays import (
    MEGABYTE,
    byte_lengths,
    combine,
    from_raw_bytes,
    lengths_to_offsets,
    rolling_reduce,
    concat_ranges,
    to_raw_bytes,
    run_start_mask,
    hash_words,
)

NUM_PERMUTATIONS = 128

_PERMUTATIONS = (
    combine(np.arange(NUM_PERMUTATIONS, dtype=np.uint64), np.uint64(1)) | np.uint64(1)
).astype(np.uint32)


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus the set offsets.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    word_hashes, n_words = hash_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = word_hashes
    counts = np.minimum(n_words, np.maximum(n_words - shingle_words + 1, 1))
    shingles = rolling_reduce(padded, shingle_words)[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each set, or null for an empty set."""
    sets = np.split(shingles, offsets[1:-1])
    return pa.array(
        [
            hashlib.blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in sets
        ],
        pa.binary(),
    )


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each set's MinHash signature: 16 bits of the minimum under each of ``NUM_PERMUTATIONS`` permutations."""
    is_nonempty = np.diff(offsets) > 0
    keys = shingles.astype(np.uint32)
    starts = offsets[:-1][is_nonempty]
    signatures = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint16)
    signatures[is_nonempty] = np.stack(
        [
            np.minimum.reduceat(keys * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ],
        axis=1,
    )
    return from_raw_bytes(
        signatures, np.arange(len(is_nonempty) + 1) * 2 * NUM_PERMUTATIONS, pa.binary()
    )


def build_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap for each set, sized at four to eight bits per shingle, in which each shingle toggles one bit."""
    sizes = np.diff(offsets)
    n_bits = np.maximum(64, 4 << np.frexp(sizes)[1].astype(np.int64))
    starts = lengths_to_offsets(n_bits)
    bit_positions = np.repeat(starts[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    return from_raw_bytes(
        np.packbits(np.bincount(bit_positions, minlength=starts[-1]) & 1),
        starts // 8,
        pa.binary(),
    )


def may_be_similar(
    left: np.ndarray,
    right: np.ndarray,
    sizes: np.ndarray,
    bitmaps: pa.Array,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the set pairs that could meet the Jaccard threshold, with no false negatives.

    Shared shingles cancel out when two parity bitmaps are XORed, so each differing bit implies an unshared shingle.
    """
    widths = byte_lengths(bitmaps) // 8
    total_size = sizes[left] + sizes[right]
    min_unshared = np.abs(sizes[left] - sizes[right])
    common_width = np.minimum(widths[left], widths[right]) * _meets_jaccard_threshold(
        total_size, min_unshared, threshold
    )
    for width in np.unique(widths):
        pairs = np.flatnonzero(common_width == width)
        is_needed = (
            np.bincount(np.append(left[pairs], right[pairs]), minlength=len(widths)) > 0
        )
        folded = _fold_bitmaps(bitmaps.filter(is_needed), width)
        row_indices = np.cumsum(is_needed) - 1
        for chunk in np.array_split(pairs, 1 + 32 * len(pairs) * width // MEGABYTE):
            min_unshared[chunk] = np.bitwise_count(
                folded[row_indices[left[chunk]]] ^ folded[row_indices[right[chunk]]]
            ).sum(axis=1)
    return _meets_jaccard_threshold(total_size, min_unshared, threshold)


def _fold_bitmaps(bitmaps: pa.Array, width: int) -> np.ndarray:
    """XOR-fold parity bitmaps to ``width`` 64-bit words, which is equivalent to building them at that width."""
    data, offsets = to_raw_bytes(bitmaps)
    return np.bitwise_xor.reduceat(
        data.copy().view(np.uint64).reshape(-1, width), offsets[:-1] // (8 * width)
    )


def are_similar(
    left: pa.Array, right: pa.Array, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair of texts meets the Jaccard threshold, comparing their full shingle sets."""
    (left_shingles, left_offsets), (right_shingles, right_offsets) = build_shingle_sets(
        left, shingle_words
    ), build_shingle_sets(right, shingle_words)
    pairs = zip(
        np.split(left_shingles, left_offsets[1:-1]),
        np.split(right_shingles, right_offsets[1:-1]),
        strict=True,
    )
    n_shared = np.array(
        [
            len(np.intersect1d(left_set, right_set, assume_unique=True))
            for left_set, right_set in pairs
        ]
    )
    total_size = np.diff(left_offsets) + np.diff(right_offsets)
    return _meets_jaccard_threshold(total_size, total_size - 2 * n_shared, threshold)


def _meets_jaccard_threshold(
    total_size: np.ndarray, n_unshared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check the Jaccard threshold in integer arithmetic, given the summed set sizes and symmetric difference size."""
    return (total_size - n_unshared) * threshold.denominator >= (
        total_size + n_unshared
    ) * threshold.numerator

"""Array routines that tasks use to work on whole Arrow batches, never row by row."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

MEGABYTE = 1 << 20


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of unsigned 64-bit values."""
    mixed = first * GOLDEN_RATIO_64 + second
    for multiplier in _HASH_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def rolling_reduce(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Fold every run of ``width`` consecutive values, by default into a hash, in log(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = merge(values[:-step], values[step:])
        covered += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items of these lengths laid end to end, the item that each position belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh at most ``limit``. A heavier item is a slice of its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def chunk_texts(
    columns: Iterable[pa.Array], max_bytes: int = MEGABYTE
) -> Iterator[pa.Array]:
    """Cut batches of texts by their bytes, so that memory does not depend on how long the texts are."""
    for texts in columns:
        for part in slice_by_weight(byte_lengths(texts), max_bytes):
            yield texts[part]


def chunk_rows(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Cut batches of rows by the bytes of their column ``text``."""
    for batch in batches:
        for part in slice_by_weight(byte_lengths(batch["text"]), max_bytes):
            yield batch[part]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Re-cut batches that are sorted by ``key`` so that no group is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last_start = np.flatnonzero(run_start_mask(batch[key].to_numpy())).max(
            initial=0
        )
        if last_start:
            yield pa.concat_batches([*held, batch[:last_start]])
            held = []
        held.append(batch[last_start:])
    if sum(map(len, held)):
        yield pa.concat_batches(held)


def columns_to_numpy(
    batch: pa.RecordBatch | pa.StructArray, *names: str
) -> list[np.ndarray]:
    """The named columns or fields, which hold no nulls, as numpy arrays."""
    column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return [column(name).to_numpy(zero_copy_only=False) for name in names]


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries laid end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The inverse of :func:`raw_bytes`, for the ``kind`` string or binary."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def lists_overlap(lists: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of positions, whether the lists of numbers there have one in common."""
    lengths = list_lengths(lists)
    codes = lists.flatten().dictionary_encode().indices.to_numpy()
    held = np.sort(parent_indices(lengths) << 32 | codes)
    pair = parent_indices(lengths[left])
    sought = (
        right[pair] << 32
        | codes[concat_ranges(lengths_to_offsets(lengths)[left], lengths[left])]
    )
    return (
        np.bincount(
            pair[held.take(np.searchsorted(held, sought), mode="clip") == sought],
            minlength=len(left),
        )
        > 0
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, the index of each occurrence, and the count per text."""
    pieces = pc.ascii_split_whitespace(texts)
    encoded = pieces.flatten().dictionary_encode()
    occurrences = encoded.indices.to_numpy()
    is_word = (byte_lengths(encoded.dictionary) > 0)[occurrences]
    counts = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(pieces))]
    )
    return encoded.dictionary, occurrences[is_word], counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, laid end to end, and the number of words per text."""
    words, occurrences, counts = split_words(texts)
    spellings = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(spellings, categorize=False)[occurrences], counts

"""Split texts at safe token boundaries so that each piece can be encoded independently."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.errors import MissingInputError
from tabwright.llm.arrays import MEGABYTE, from_raw_bytes, to_raw_bytes, chunk_texts

TEXT_BATCH_BYTES = 4 * MEGABYTE

# Covers the whitespace, script and punctuation edge cases where splitting could change a tokenizer's output.
PROBE_TEXT = (
    " One  of the in a café's, 12 345 \t rows \n\n in New York  и мир 世界 . . . é ́x "
)

_ENCODE_BATCH_BYTES = MEGABYTE // 4
_CACHE_BYTES = 32 * MEGABYTE


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``TOKENIZER_DIR``."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    )
    if not file.is_file():
        raise MissingInputError(
            f"Tokenizer not found: {file}. Give its path or set TOKENIZER_DIR."
        )
    return file.read_bytes()


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible character. Return the flattened pieces and per-text offsets."""
    data, offsets = to_raw_bytes(texts)
    spaces = np.flatnonzero(data[1:-1] == 0x20) + 1
    # In UTF-8, non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1, E2 or E3 (three-byte sequences).
    third_last = data[spaces - 3]
    after_visible = (
        (data[spaces - 1] > 0x20)
        & (data[spaces - 2] != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[after_visible]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_raw_bytes(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


class PieceCache:
    """Memoizes an expensive per-piece function in bounded memory, computing misses in batches of similar byte size."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], result_type: pa.DataType
    ):
        self._compute = compute
        self._pieces = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._results.nbytes > _CACHE_BYTES:
            self._pieces, self._results = self._pieces[:0], self._results[:0]
        encoded = pieces.cast(pa.string()).dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._pieces)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = encoded.dictionary.take(misses)
        self._results = pa.concat_arrays(
            [
                self._results,
                *map(self._compute, chunk_texts([new_pieces], _ENCODE_BATCH_BYTES)),
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._results.take(cache_indices[encoded.indices.to_numpy()])

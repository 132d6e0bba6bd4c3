"""Exact token counts computed with the tokenizer's own library, without returning the tokens.

An Arrow UDF batches texts by byte size, splits them at boundaries that no token spans, and passes the pieces to the
library's batch encoder, again batched by size. A very long text therefore needs no more memory than many short
ones, and repeated pieces are encoded once per task. No shuffle is required.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabwright.errors import InputError
from tabwright.llm.arrays import lengths_to_offsets, chunk_texts
from tabwright.llm.frames import sanitize_text
from tabwright.llm.pieces import (
    PROBE_TEXT,
    TEXT_BATCH_BYTES,
    PieceCache,
    read_tokenizer_file,
    split_into_pieces,
)
from tabwright.session import register_pickle_by_value


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text; both are 0 for null or empty text.

    The tokenizer is a ``.json`` file from the tokenizers library or a SentencePiece ``.model``. No BOS or EOS
    tokens are added, and truncation and padding are disabled. If a probe shows that tokens can span spaces, texts
    are encoded without splitting.
    """
    counter_cls = {"json": _JsonTokenCounter, "model": _SentencePieceTokenCounter}.get(
        tokenizer_path.rpartition(".")[2]
    )
    if counter_cls is None:
        raise InputError(
            f"A tokenizer is a .json or .model file, which {tokenizer_path} is not."
        )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_path)
    )
    can_split = counter_cls(tokenizer_broadcast.value).may_cut()
    register_pickle_by_value()

    @F.arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Avoid oversubscription: each task has one core, and Spark uses the rest for other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counter = counter_cls(tokenizer_broadcast.value)
        for texts in chunk_texts(batches, TEXT_BATCH_BYTES):
            yield (
                counter.count_by_pieces(texts)
                if can_split
                else counter.count_whole(texts)
            )

    text = sanitize_text()
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )


class _TokenCounter:
    def __init__(self):
        self._piece_counts = PieceCache(self._count_pieces, pa.int64())

    def count_whole(self, texts: pa.Array) -> pa.Array:
        raise NotImplementedError

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        return self.count_whole(pieces)

    def _trial_texts(self) -> list[str]:
        return [PROBE_TEXT, PROBE_TEXT.strip()]

    def count_by_pieces(self, texts: pa.Array) -> pa.Array:
        pieces, offsets = split_into_pieces(texts)
        return pa.array(
            np.diff(lengths_to_offsets(self._piece_counts(pieces).to_numpy())[offsets])
        )

    def may_cut(self) -> bool:
        texts = pa.array(self._trial_texts())
        return self.count_by_pieces(texts).equals(self.count_whole(texts))


class _JsonTokenCounter(_TokenCounter):
    def __init__(self, tokenizer_bytes: bytes):
        super().__init__()
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count_whole(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int64())

    def _trial_texts(self) -> list[str]:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return [
            *super()._trial_texts(),
            *(f"a {token.content} b" for token in added_tokens),
        ]


class _SentencePieceTokenCounter(_TokenCounter):
    """Token counter that strips each piece's leading space, because SentencePiece prepends one to its input."""

    def __init__(self, tokenizer_bytes: bytes):
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=tokenizer_bytes)

    def count_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, self._processor.encode(texts.to_pylist(), num_threads=1)),
            pa.int64(),
        )

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        return self.count_whole(pc.utf8_slice_codeunits(pieces, 1))

    def count_by_pieces(self, texts: pa.Array) -> pa.Array:
        return super().count_by_pieces(pc.utf8_replace_slice(texts, 0, 0, " "))

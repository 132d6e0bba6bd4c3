"""Byte-pair encoding and decoding with the vocabulary of a ``.json`` tokenizer file.

BPE merges (see :mod:`tabwright.llm.merge_trees`) and decoding are implemented here. Only normalization and
pre-tokenization are delegated to the tokenizers library, because they depend on its Unicode tables. Token ids
match that library's output without BOS or EOS tokens. No shuffle is required.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.errors import InputError
from tabwright.llm.arrays import (
    MEGABYTE,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    chunk_texts,
    slice_by_weight,
)
from tabwright.llm.frames import sanitize_text, flatten_struct
from tabwright.llm.merge_trees import MergeTable
from tabwright.llm.pieces import (
    PROBE_TEXT,
    TEXT_BATCH_BYTES,
    PieceCache,
    read_tokenizer_file,
    split_into_pieces,
)
from tabwright.session import register_pickle_by_value

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each text into ``token_ids`` without truncation. Null or empty text produces an empty array."""
    codec_broadcast = _broadcast_codec(docs, tokenizer_path)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            cloudpickle.loads(codec_broadcast.value).encoder(),
            chunk_texts(batches, TEXT_BATCH_BYTES),
        )

    return docs.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Special tokens are kept; null and unknown ids are skipped."""
    codec_broadcast = _broadcast_codec(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = cloudpickle.loads(codec_broadcast.value)
        for ids in batches:
            yield from (
                codec.decode(ids[chunk])
                for chunk in slice_by_weight(list_lengths(ids), MEGABYTE)
            )

    return df.withColumn("decoded", decode_udf(F.col("token_ids").cast("array<long>")))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, so ids move between Python and the JVM only once."""
    codec_broadcast = _broadcast_codec(docs, tokenizer_path)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = cloudpickle.loads(codec_broadcast.value)
        for ids in map(codec.encoder(), chunk_texts(batches, TEXT_BATCH_BYTES)):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    return flatten_struct(docs, round_trip_udf(sanitize_text()))


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the vocabulary-sized codec, pickled by value so executors need neither this package nor the file."""
    register_pickle_by_value()
    return df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(Codec(read_tokenizer_file(tokenizer_path)))
    )


class Codec:
    """Encodes and decodes Arrow arrays with the vocabulary and merges of one tokenizer file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        tokenizer = Tokenizer.from_buffer(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_ids = _build_char_id_table(vocabulary, "")
        self._final_ids = _build_char_id_table(
            vocabulary, model.get("end_of_word_suffix") or ""
        )
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merge_pairs]
        )
        self._decodes_bytes = spec["decoder"] is not None
        self._spellings = _spellings(vocabulary | self._added, self._decodes_bytes)
        piecewise_words, _ = self._words(
            split_into_pieces(pa.array([PROBE_TEXT]))[0].to_pylist()
        )
        self._may_cut = piecewise_words == self._words([PROBE_TEXT])[0] and not any(
            " " in token for token in self._added
        )

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts to token ids, caching per piece when the text can be split safely."""
        cache = PieceCache(self._encode_pieces, pa.list_(pa.int32()))

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            pieces, offsets = split_into_pieces(texts)
            return _concat_lists(cache(pieces), offsets)

        return encode_texts if self._may_cut else self._encode_pieces

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text. A byte-level decoder concatenates token bytes; otherwise tokens are joined by spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(list_lengths(ids))
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._decodes_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _words(self, pieces: list[str]) -> tuple[list[str | int], list[int]]:
        """Normalize and pre-tokenize pieces. Return the words, with added tokens as ids, and each piece's offset."""
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        words, offsets = [], [0]
        for piece in pieces:
            for part in self._added_pattern.split(piece):
                if part in self._added:
                    words.append(self._added[part])
                else:
                    words += [
                        word
                        for word, _ in self._splitter.pre_tokenize_str(normalize(part))
                    ]
            offsets.append(len(words))
        return words, offsets

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        words, offsets = self._words(pieces.to_pylist())
        word_to_index = {
            token_id: index for index, token_id in enumerate(self._added.values())
        }
        word_indices = [
            word_to_index.setdefault(word, len(word_to_index)) for word in words
        ]
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [added_ids, self._encode_words(list(word_to_index)[len(added_ids) :])]
        )
        return _concat_lists(
            encoded.take(pa.array(word_indices, pa.int64())), np.array(offsets)
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words to token ids, dropping out-of-vocabulary characters before applying merges."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self._final_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        in_vocab = symbols >= 0
        return to_list_array(
            *self._merges.apply(
                symbols[in_vocab], np.diff(lengths_to_offsets(in_vocab)[offsets])
            )
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(
        lists.flatten(), lengths_to_offsets(list_lengths(lists))[offsets]
    )


def _validate_tokenizer_spec(spec: dict) -> None:
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in spec["added_tokens"])
    ]
    if spec["model"].get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if spec["pre_tokenizer"] is None:
        unsupported.append("text that is not split into words")
    if spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise InputError(
            f"The tokenizer uses what is not supported: {', '.join(unsupported)}."
        )


def _build_char_id_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character plus ``suffix``, or -1 if absent. The last entry is always -1."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1)
    table[list(ids)] = list(ids.values())
    return table


def _spellings(vocabulary: dict[str, int], byte_level: bool) -> pa.Array:
    """Build a lookup table from token id to decoded bytes."""
    # Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }
    token_bytes = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_bytes = byte_level and all(character in char_to_byte for character in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_bytes else token.encode()
        )
    return pa.array(token_bytes, pa.binary())

"""Tests that token counts, token IDs and decoded texts match the reference tokenizer libraries."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tabwright.errors import InputError, MissingInputError
from tabwright.llm.bpe import Codec, decode, encode, round_trip
from tabwright.llm.merge_trees import MergeTable
from tabwright.llm.pieces import read_tokenizer_file
from tabwright.llm.token_counts import count_tokens
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    make_documents_df,
    with_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files"
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\u0301",
    "a",
    "the",
    "É",
    "Σ",
    "'s",
    "7",
    "!",
    "世",
    "😀",
]


def texts():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=n % 25))
        for n in range(1500)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        TextGenerator(1).text(100_000),
        "".join(rng.choices("abcde", k=20_000)),
    ]


def load_reference_tokenizer(name):
    return Tokenizer.from_buffer(read_tokenizer_file(name))


def reference_token_ids(name, input_texts):
    non_null_texts = [text or "" for text in input_texts]
    if name == PIECES:
        return SentencePieceProcessor(model_proto=read_tokenizer_file(name)).encode(
            non_null_texts
        )
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            non_null_texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_token_and_byte_counts_match_reference(spark, name):
    input_texts = texts()

    rows_by_id = by_id(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, input_texts)), name
        )
    )

    assert [rows_by_id[i].n_tokens for i in range(len(input_texts))] == [
        len(ids) for ids in reference_token_ids(name, input_texts)
    ]
    assert [rows_by_id[i].n_bytes for i in range(len(input_texts))] == [
        len((text or "").encode()) for text in input_texts
    ]


def test_texts_are_not_split_when_tokens_span_spaces(spark, tmp_path):
    tokenizer = load_reference_tokenizer(BYTES)
    tokenizer.add_special_tokens(["<end of turn>"])
    tokenizer.save(path := str(tmp_path / "spanning.json"))
    docs = make_documents_df(spark, ["<end of turn>"])

    assert (
        count_tokens(docs, path).first().n_tokens
        == len(encode(docs, path).first().token_ids)
        == 1
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_token_ids_and_decoded_texts_match_reference(spark, name):
    input_texts = texts()
    expected_ids = reference_token_ids(name, input_texts)

    rows_by_id = by_id(
        round_trip(
            with_conflicting_columns(make_documents_df(spark, input_texts)), name
        )
    )

    assert [rows_by_id[i].token_ids for i in range(len(input_texts))] == expected_ids
    assert [
        rows_by_id[i].decoded for i in range(len(input_texts))
    ] == load_reference_tokenizer(name).decode_batch(
        expected_ids, skip_special_tokens=False
    )


def test_byte_level_round_trip_is_lossless(spark):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, *[7] * (2 * len(EDGE_CASE_TEXTS) - 1)]
    )

    rows = decode(encode(docs, BYTES), BYTES).collect()

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        row.decoded == (row.text or "") for row in rows
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_small_df(
        spark,
        [(None,), ([],), ([64, None, -1, 2**40, 65],), ([158],)],
        "token_ids array<long>",
    )

    assert [row.decoded for row in decode(df, BYTES).collect()] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoder_and_library(request):
    return Codec(
        read_tokenizer_file(request.param)
    ).encoder(), load_reference_tokenizer(request.param)


@settings(deadline=None, database=None, derandomize=True)
@given(
    own=st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(encoder_and_library, own):
    encoder, tokenizer = encoder_and_library

    assert encoder(pa.array(own)).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in own
    ]


@pytest.mark.parametrize("n_words", [1, 40])
def test_leftmost_lowest_rank_pair_merges_first(n_words):
    merge_table = MergeTable([(1, 2, 3), (0, 0, 4), (0, 1, 5), (0, 3, 6)])

    tokens, offsets = merge_table.apply(
        np.array([0, 0, 0, 1, 2, 0, 1] * n_words), np.array([7] * n_words)
    )

    assert tokens.tolist() == [4, 6, 5] * n_words and offsets[1] == 3


def test_empty_table(spark):
    assert (
        round_trip(count_tokens(make_documents_df(spark, []), WORDS), WORDS).collect()
        == []
    )


def test_rejects_missing_and_unsupported_tokenizers(spark):
    spec = json.loads(read_tokenizer_file(WORDS))
    spec["model"]["dropout"] = 0.1

    with pytest.raises(InputError, match="dropout"):
        Codec(json.dumps(spec).encode())
    with pytest.raises(MissingInputError):
        count_tokens(make_documents_df(spark, []), "absent.json")

"""Tests the built-in corpus queries on the provided tables against SQL, the reference tokenizer and held-out labels."""

import hashlib
import os
import zlib

import pandas as pd
import pytest

from tabwright.llm import queries
from tests.llm.corpora import by_id, make_documents_df
from tests.llm.test_secret_scan import HEX, brute_force_scan, make_fuzz_texts
from tests.llm.test_tokens import load_reference_tokenizer, reference_token_ids
from tests.support import assert_matches_sql, executed_plan


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(medium_data):
    return pd.read_parquet(f"{medium_data}/documents.parquet")


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.nearest_embeddings, queries.repeated_passages],
)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(
        query(spark, medium_data),
        medium_data,
        getattr(queries, f"{query.__name__.upper()}_SQL"),
    )


def format_expected_matches(text):
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind, start, end in brute_force_scan(text, whole_matches=True)
    )


def test_secret_report(spark, medium_data, docs):
    rows_by_id = by_id(queries.secret_report(spark, medium_data))

    expected_spans = [format_expected_matches(text) for text in docs.text]
    assert [rows_by_id[i].base_sha256 for i in docs.doc_id] == list(
        map(sha256, expected_spans)
    )
    assert [rows_by_id[i].n_assign for i in docs.doc_id] == [
        spans.count("assign") for spans in expected_spans
    ]


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are synthetic test data.
    texts = [f'😀 token = "{HEX}"', f"{HEX}api_key=abcdef", *make_fuzz_texts()]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows_by_id = by_id(queries.secret_report(spark, str(tmp_path)))

    assert rows_by_id[0].spans == "assign:2:39,hex:11:39"
    assert [rows_by_id[i].base_sha256 for i in range(len(texts))] == [
        sha256(format_expected_matches(text)) for text in texts
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files"
)
def test_token_counts_and_digests(spark, medium_data, docs):
    expected_ids = reference_token_ids(queries.TOKENIZER, docs.text)
    expected_texts = load_reference_tokenizer(queries.TOKENIZER).decode_batch(
        expected_ids, skip_special_tokens=False
    )

    counts, encoded = (
        by_id(query(spark, medium_data))
        for query in (queries.token_counts, queries.bpe_round_trip)
    )

    assert [counts[i][2:] for i in docs.doc_id] == [
        (len(ids), len(ids) > 2048) for ids in expected_ids
    ]
    assert [encoded[i].ids_sha256 for i in docs.doc_id] == [
        sha256(" ".join(map(str, ids))) for ids in expected_ids
    ]
    assert [encoded[i].decoded_sha256 for i in docs.doc_id] == list(
        map(sha256, expected_texts)
    )


def test_toxicity_on_held_out_labels(spark, medium_data):
    labels = pd.read_parquet(f"{medium_data}/labels.parquet")

    scored = queries.toxicity_scores(spark, medium_data).toPandas()

    assert list(scored.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(labels)
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.9 * held_out.predicted.sum()
        and true_positives >= 0.6 * held_out.toxic.sum()
    )


def test_mixing_rates_yield_target_weights_for_true_languages(spark, medium_data, docs):
    rates = queries.mixing_rates(spark, medium_data).toPandas().merge(docs)

    tokens_by_lang = (rates.rate * rates.n_tokens).groupby(rates.lang).sum()
    assert (tokens_by_lang / rates.n_tokens.sum()).to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.005
    )


@pytest.mark.parametrize(
    "query", [queries.secret_report, queries.url_verdicts, queries.mixing_rates]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data, query):
    plan = executed_plan(query(spark, small_data))

    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )

"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import os

import pytest

import corpus_pipeline
from tabwright.llm.frames import materialize
from tabwright.llm.queries import LANGUAGE_WEIGHTS
from tabwright.session import create_small_df
from tests.llm.corpora import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    with_conflicting_columns,
    words_of,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer files"
)

# The credential and the insults are synthetic test data.
SECRET = "4f1c09be77d2a6e83b5c90d1f2a7"
INSULTS = " grobnik zarfhead grobnik"


def write_data_dir(spark, data_dir, docs, labels):
    create_small_df(spark, docs, DOCUMENTS_DDL).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_small_df(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_every_stage_takes_effect(spark, tmp_path):
    generators = {
        "en": TextGenerator(1),
        "de": TextGenerator(2, "sch ung keit ber ü", "der die und"),
    }
    languages = ["en", "de"] * 300
    texts = [
        generators[lang].text(120) + (INSULTS if i % 9 == 0 else "")
        for i, lang in enumerate(languages)
    ]
    texts[2] += f" token = {SECRET}"
    texts[10], texts[14] = texts[4], texts[4] + " more"
    rows = [
        (i, text, lang, "web", len(text))
        for i, (text, lang) in enumerate(zip(texts, languages, strict=True))
    ]
    edge_case_rows = [
        (1000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*rows, rows[1], *edge_case_rows],
        [(i, 1, int(i % 9 == 0)) for i in range(300)],
    )
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    results = []
    for name, run_stage in corpus_pipeline.STAGES:
        results.append(
            materialize(
                run_stage(spark, results[-1] if results else docs, data_dir), name
            )
        )

    deduplicated, redacted, mixed, encoded = map(by_id, results[1:])

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    non_toxic_ids = {i for i in range(600) if i % 9} | {
        row[0] for row in edge_case_rows
    }
    assert {row.doc_id for row in results[0].collect()} == non_toxic_ids
    assert set(deduplicated) == non_toxic_ids - {10, 14}
    assert [i for i in deduplicated if redacted[i] != deduplicated[i]] == [2]
    assert SECRET not in redacted[2].text and redacted[2].n_chars == len(
        redacted[2].text
    )
    tokens_by_lang = {
        lang: sum(len(words_of(row.text)) for row in mixed.values() if row.lang == lang)
        for lang in generators
    }
    assert tokens_by_lang["de"] / tokens_by_lang["en"] == pytest.approx(
        LANGUAGE_WEIGHTS["de"] / LANGUAGE_WEIGHTS["en"], abs=0.08
    )
    assert set(encoded) == set(mixed) and all(
        row.n_tokens == len(row.token_ids) for row in encoded.values()
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_dir(spark, tmp_path, [], [])
        ).count()
        == 0
    )

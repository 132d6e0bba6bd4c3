"""Tests that spot signatures, their Jaccard similarity and their classes match a pure-Python reference."""

import pytest
import regex
from pyspark.sql import functions as F

from tabwright.llm.spot_signatures import (
    ANCHOR_WORDS,
    STOP_WORDS,
    jaccard_similarity,
    signature_classes,
    spot_signatures,
    with_fingerprints,
)
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_components,
    by_id,
    make_documents_df,
    with_conflicting_columns,
)


def reference_signatures(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    common_words = {*ANCHOR_WORDS, *STOP_WORDS}
    signatures = set()
    for i, word in enumerate(words):
        chain = [
            next_word
            for next_word in words[i + 1 : i + 100]
            if next_word not in common_words
        ][1:6:2]
        if word in ANCHOR_WORDS and chain:
            signatures.add((word, *chain))
    return signatures or {tuple(words[i : i + 3]) for i in range(len(words))}


def test_signature_counts_and_jaccard_similarity_match_reference(spark):
    generator = TextGenerator(1)
    long_text = generator.text(20_000)
    pairs = [
        (long_text, generator.edited(long_text, 0.1)),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, strict=True),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    signature_sets = [
        (reference_signatures(first), reference_signatures(second))
        for first, second in pairs
    ]
    df = create_small_df(spark, pairs, "first string, second string")
    df = df.select(*(spot_signatures(F.col(name)).alias(name) for name in df.columns))

    actual = df.select(
        F.size("first"), jaccard_similarity(F.col("first"), F.col("second"))
    ).collect()

    assert [row[0] for row in actual] == [len(first) for first, _ in signature_sets]
    assert [row[1] for row in actual] == pytest.approx(
        [len(a & b) / len(a | b) if a | b else 1 for a, b in signature_sets]
    )


def test_fingerprint_ignores_case_whitespace_and_navigation_boilerplate(spark):
    text = TextGenerator(2).text(200)
    texts = [
        text,
        text.upper().replace(" ", " \n"),
        f"Home | News | Contact {text}",
        text + " the very last words",
    ]

    rows_by_id = by_id(
        with_fingerprints(with_conflicting_columns(make_documents_df(spark, texts)))
    )

    assert (
        rows_by_id[0].fingerprint
        == rows_by_id[1].fingerprint
        == rows_by_id[2].fingerprint
        != rows_by_id[3].fingerprint
    )


@pytest.mark.parametrize(("percent", "block_rows"), [(50, 1024), (80, 1024), (50, 3)])
def test_signature_classes_match_brute_force(spark, as_if_large, percent, block_rows):
    generator = TextGenerator(3)
    base_words = generator.text(400).split()
    truncated_texts = [" ".join(base_words[:n]) for n in range(100, 400, 45)]
    texts = [
        *generator.families(10, 10, 150, 0.1),
        *generator.families(1, 80, 150, 0.1),
        *truncated_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(
        spark, [*texts, texts[0], texts[1]], [*range(len(texts)), 0, None]
    )

    classes_df = signature_classes(
        with_fingerprints(with_conflicting_columns(docs)), percent / 100, block_rows
    )

    expected = brute_force_components(
        [reference_signatures(text) for text in texts], percent
    )
    assert sorted(map(tuple, classes_df.collect())) == list(enumerate(expected))


def test_empty_table(spark):
    assert (
        signature_classes(with_fingerprints(make_documents_df(spark, []))).count() == 0
    )

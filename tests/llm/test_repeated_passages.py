"""Tests that suffix-tree deduplication removes exactly the same words as a brute-force sliding-window lookup."""

import pytest

from tabwright.llm.repeated_passages import remove_repeated_passages, repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import settings


def brute_force_remove_repeats(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results.append(
            (
                len(words),
                len(repeated_positions),
                [word for i, word in enumerate(words) if i not in repeated_positions],
            )
        )
        seen.update(ngrams)
    return results


def assert_matches_brute_force(spark, texts, window, **options):
    rows_by_id = by_id(
        remove_repeated_passages(
            with_conflicting_columns(make_documents_df(spark, texts)), window, **options
        )
    )

    actual = [
        (rows_by_id[i].n_words, rows_by_id[i].n_removed, words_of(rows_by_id[i].text))
        for i in range(len(texts))
    ]
    assert actual == brute_force_remove_repeats(texts, window)
    assert all(
        row.text == (texts[i] or "")
        for i, row in rows_by_id.items()
        if not row.n_removed
    )
    assert any(row.n_removed for row in rows_by_id.values())


def corpus():
    generator = TextGenerator(1)
    passage = generator.text(120).split()
    long_text = generator.text(40_000)
    excerpts = [
        " ".join(passage[start : start + n])
        for start in (0, 7, 30)
        for n in (48, 49, 50, 51, 90)
    ]
    padded_excerpts = [
        f"{generator.text(n % 4 * 20)}\n{excerpt}\t{generator.text(n % 3 * 20)}"
        for n, excerpt in enumerate(excerpts * 2)
    ]
    periodic_texts = ["la " * 49, "la " * 200, "la " * 50, "a b c " * 40, "c a b " * 17]
    return [
        *padded_excerpts,
        *generator.families(4, 6, 300, 0.04),
        *periodic_texts,
        long_text,
        generator.edited(long_text, 0.01),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_matches_brute_force_on_repeats_and_edge_cases(spark):
    assert_matches_brute_force(spark, corpus(), 50)


def test_skewed_prefixes_are_extended_up_to_window_size(spark, as_if_large):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_matches_brute_force(spark, corpus(), 50, group_suffixes=4)


@pytest.mark.parametrize("window", [1, 12])
def test_matches_brute_force_on_two_word_vocabulary(spark, window):
    generator = TextGenerator(2)

    assert_matches_brute_force(
        spark,
        [" ".join(generator.random.choices("ab", k=n)) for n in range(70)],
        window,
    )


def test_spans_are_maximal_and_ignore_repeats_within_same_doc_id(spark):
    generator = TextGenerator(3)
    passage = generator.text(200)
    other_passage = generator.text(60)
    texts = [
        passage,
        f"{other_passage} {other_passage}",
        other_passage,
        f"x y {passage} z",
        f"x y {passage} z",
        "short",
        passage,
    ]
    docs = make_documents_df(spark, texts, [-5, 1, 1, 2, 2, 2, None])

    assert [tuple(row) for row in repeated_spans(docs).collect()] == [(2, 2, 202)]
    assert sorted(
        row.text for row in remove_repeated_passages(docs).collect()
    ) == sorted([*texts[:3], "x y z", "x y z", *texts[5:]])


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0

"""Tests for domain classifier accuracy on held-out texts and the token totals produced by fitted sampling rates."""

import numpy as np
import pytest

from tabwright.errors import InputError
from tabwright.llm.domains import DomainClassifier
from tabwright.llm.mixing import (
    Mixture,
    fit_rates,
    resample_documents,
    build_mixing_plan,
)
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)

GENERATORS_BY_DOMAIN = {
    "tales": TextGenerator(1),
    "code": TextGenerator(2, "fn var int ka lo", "if else the"),
    "law": TextGenerator(3, "lex jus to", "of"),
}
DOMAIN_ASSIGNMENTS = ["tales"] * 4 + ["code"] * 2 + ["law"]
WEIGHTS = {"tales": 2, "code": 1, "law": 1, "absent": 5}


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        GENERATORS_BY_DOMAIN[DOMAIN_ASSIGNMENTS[i % 7]].text(5 + i % 60)
        for i in range(2100)
    ]
    edge_case_ids = [None, None, *range(-len(EDGE_CASE_TEXTS) + 2, 0)]
    return with_conflicting_columns(
        make_documents_df(
            spark,
            [*texts, texts[0], *EDGE_CASE_TEXTS],
            [*range(2100), 0, *edge_case_ids],
        )
    )


def fit_classifier(docs_df, labels):
    return DomainClassifier.fit(
        docs_df,
        create_small_df(docs_df.sparkSession, labels, "doc_id long, domain string"),
        WEIGHTS,
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    return fit_classifier(
        corpus,
        [
            *((i, DOMAIN_ASSIGNMENTS[i % 7]) for i in range(280)),
            (None, "law"),
            (300, None),
            (301, "?"),
        ],
    )


def test_plan_has_accurate_posteriors_and_matches_target_token_shares(
    corpus, classifier
):
    plan = build_mixing_plan(corpus, classifier, Mixture(WEIGHTS)).collect()

    held_out = [row for row in plan if (row.doc_id or 0) >= 280]
    assert (
        np.mean(
            [
                max(row.memberships, key=row.memberships.get)
                == DOMAIN_ASSIGNMENTS[row.doc_id % 7]
                for row in held_out
            ]
        )
        > 0.98
    )
    assert len(plan) == corpus.count() and all(
        row.n_tokens == len(words_of(row.text)) for row in plan
    )
    assert all(
        sum(row.memberships.values()) == pytest.approx(1)
        and abs(row.n_copies - row.rate) < 1
        for row in plan
    )
    total_tokens = sum(row.n_tokens for row in plan)
    for column, tolerance in (("rate", 2e-4), ("n_copies", 0.02)):
        token_shares = {
            d: sum(row[column] * row.n_tokens * row.memberships[d] for row in plan)
            / total_tokens
            for d in GENERATORS_BY_DOMAIN
        }
        assert token_shares == pytest.approx(
            {"tales": 0.5, "code": 0.25, "law": 0.25}, abs=tolerance
        )


def test_resampling_matches_plan_regardless_of_partitioning(
    corpus, classifier, as_if_large
):
    mixture = Mixture(WEIGHTS, max_rate=1.0)
    expected_ids = [
        row.doc_id
        for row in build_mixing_plan(corpus, classifier, mixture).collect()
        for _ in range(row.n_copies)
    ]

    resampled_df = resample_documents(corpus.repartition(5), classifier, mixture)

    assert (
        resampled_df.columns == corpus.columns
        and resampled_df.exceptAll(corpus).isEmpty()
    )
    assert sorted((row.doc_id for row in resampled_df.collect()), key=str) == sorted(
        expected_ids, key=str
    )
    assert 1000 < len(expected_ids) < 1400


@pytest.mark.parametrize(
    ("weights", "rates"), [([0.7, 0.3], [10 / 7, 4 / 7]), ([1.0, 0.0], [81 / 37, 0.0])]
)
def test_fit_rates_solves_non_negative_least_squares(spark, weights, rates):
    posteriors_df = create_small_df(
        spark,
        [(1, 100, [0.9, 0.1]), (1, 100, [0.2, 0.8])],
        "n_rows long, n_tokens long, posteriors array<double>",
    )

    fitted_df = fit_rates(
        posteriors_df, weights, Mixture(WEIGHTS, max_steps=20)
    ).orderBy("posteriors", ascending=False)

    assert [row.rate for row in fitted_df.collect()] == pytest.approx(rates, abs=1e-3)


def test_keeps_all_rows_when_there_are_no_labels_or_tokens(spark, classifier):
    docs_df = make_documents_df(spark, [None, "", " "])

    assert resample_documents(docs_df, classifier, Mixture(WEIGHTS)).count() == 3
    assert [
        row.rate
        for row in build_mixing_plan(
            docs_df, fit_classifier(docs_df, []), Mixture(WEIGHTS)
        ).collect()
    ] == [1.0] * 3
    assert (
        resample_documents(
            docs_df, fit_classifier(docs_df, [(0, "law")]), Mixture(WEIGHTS)
        ).count()
        == 3
    )
    assert (
        resample_documents(
            make_documents_df(spark, []), classifier, Mixture(WEIGHTS)
        ).count()
        == 0
    )


def test_rejects_negative_weights():
    with pytest.raises(InputError):
        Mixture({"tales": -1.0, "law": 2.0})

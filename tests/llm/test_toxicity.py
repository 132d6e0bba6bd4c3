"""Tests the toxicity classifier on held-out texts."""

import pytest

from tabwright.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    by_id,
    make_documents_df,
    with_conflicting_columns,
)

# These insults are synthetic test data.
INSULTS = ["grobnik", "Zarfhead", "blätzer", "fuzzwit!"]


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def make_toxic_text(generator, n_words):
    words = generator.text(n_words).split()
    for _ in range(2 + n_words // 70):
        words.insert(
            generator.random.randint(0, n_words), generator.random.choice(INSULTS)
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    generator = TextGenerator(1)
    word_counts = [generator.random.randint(5, 400) for _ in range(600)]
    return make_documents_df(
        spark,
        [
            make_toxic_text(generator, n) if i % 5 == 0 else generator.text(n)
            for i, n in enumerate(word_counts)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        *((i, int(i % 5 == 0)) for i in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(corpus),
        make_labels_df(spark, labels),
        max_examples=300,
    )


def test_held_out_accuracy(corpus, model):
    held_out = score_toxicity(corpus.filter("doc_id >= 400"), model).collect()

    assert sum(
        row.predicted == (row.doc_id % 5 == 0) for row in held_out
    ) >= 0.99 * len(held_out)


def test_edge_cases_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    generator = TextGenerator(2)
    long_text = generator.text(50_000)
    texts = [
        f"{long_text} {' '.join(INSULTS * 100).upper()}",
        long_text,
        *EDGE_CASE_TEXTS,
    ]

    rows_by_id = by_id(
        score_toxicity(with_conflicting_columns(make_documents_df(spark, texts)), model)
    )

    assert [i for i, row in rows_by_id.items() if row.predicted] == [0]
    assert (
        all(0 <= row.score <= 1 for row in rows_by_id.values())
        and rows_by_id[2].score == rows_by_id[3].score
    )


def test_learns_insult_that_also_appears_in_long_non_toxic_texts(spark):
    generator = TextGenerator(3)
    toxic_texts = [f"{generator.text(20)} grobnik grobnik" for _ in range(20)]
    docs = make_documents_df(
        spark,
        [
            *toxic_texts,
            *(f"{generator.text(3000)} grobnik" for _ in range(20)),
            *map(generator.text, [20] * 20),
        ],
    )
    labels_df = make_labels_df(spark, [(i, int(i < 20)) for i in range(60)])

    model = train_toxicity(docs, labels_df, max_features=20)

    held_out_df = make_documents_df(
        spark,
        [
            f"grobnik {generator.text(20)} grobnik",
            f"grobnik {generator.text(3000)}",
            generator.text(20),
        ],
    )
    assert {
        i: row.predicted for i, row in by_id(score_toxicity(held_out_df, model)).items()
    } == {0: 1, 1: 0, 2: 0}
    assert train_toxicity(docs.repartition(5), labels_df, max_features=20) == model


def test_drop_toxic_leaves_non_toxic_rows_unchanged(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, ["kalo mi", "kalo mi", None, " ".join(INSULTS)], [1, 1, None, 2]
        )
    )

    assert sorted(drop_toxic(docs, model).collect(), key=str) == sorted(
        docs.filter("not doc_id <=> 2").collect(), key=str
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))

    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model


@pytest.mark.parametrize("marks", [[], [(0, 1)], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, marks):
    docs = make_documents_df(spark, ["some words", None])

    assert (
        drop_toxic(docs, train_toxicity(docs, make_labels_df(spark, marks))).count()
        == 2
    )


def test_training_on_empty_texts_predicts_base_rate(spark):
    docs = make_documents_df(spark, [None, "", " ", "", "unlabelled words"])

    scored_df = score_toxicity(
        docs,
        train_toxicity(docs, make_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])),
    )

    assert [row.score for row in scored_df.collect()] == pytest.approx([0.25] * 5)


def test_empty_table(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []

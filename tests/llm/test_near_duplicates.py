"""Tests that the Chosen Path similarity join finds the same groups as a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tabwright.errors import InputError
from tabwright.llm import shingles
from tabwright.llm.linking import connected_components
from tabwright.llm.near_duplicates import (
    ChosenPathSpec,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tabwright.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_components,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)


def shingle_set(text, width):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def assert_matches_brute_force(spark, texts, spec):
    shingle_sets = [shingle_set(text, spec.shingle_words) for text in texts]
    group_ids = brute_force_components(shingle_sets, round(100 * spec.threshold))

    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(spark, texts)), spec
    )

    assert sorted(map(tuple, groups_df.collect())) == [
        (i, len(shingle_sets[i]), group_id, group_id == i)
        for i, group_id in enumerate(group_ids)
    ]
    return group_ids


@pytest.mark.parametrize(
    "search",
    [
        ChosenPathSpec(shingle_words=2),
        ChosenPathSpec(),
        ChosenPathSpec(3, threshold=0.6),
    ],
)
def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, search):
    generator = TextGenerator(1)
    long_text = generator.text(30_000)
    texts = [
        *generator.families(20, 10, 120, 0.12),
        long_text,
        generator.edited(long_text, 0.005),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
    ]

    group_ids = assert_matches_brute_force(spark, texts, search)

    assert 30 < len(set(group_ids)) < len(texts) - 30


def test_large_nodes_are_split_and_compared_in_blocks(spark, as_if_large):
    assert_matches_brute_force(
        spark,
        TextGenerator(2).families(1, 200, 80, 0.15),
        ChosenPathSpec(2, leaf_size=3, max_rounds=2),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"w{pair}_{i}" for i in range(n))
        for pair in range(40)
        for n in (11, 9, 7)
    ]

    group_ids = assert_matches_brute_force(
        spark, texts, ChosenPathSpec(shingle_words=2)
    )

    assert group_ids[:3] == [0, 0, 2]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        "a b",
        "A  b",
        "c",
        "c",
        "short",
        "a longer text of seven words here",
        "a b",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [-(2**63), 2**63 - 1, 3, 3, 4, 4, None, 5, 6])
    )

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    expected = [
        (-(2**63), "a b"),
        (3, "c"),
        (4, texts[5]),
        (None, "a b"),
        (5, None),
        (6, None),
    ]
    assert sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_parity_bitmaps_prune_only_dissimilar_pairs():
    generator = TextGenerator(3)
    base_words = generator.text(300).split()
    texts = [
        generator.edited(
            " ".join(base_words[: generator.random.randint(200, 300)]), 0.02
        )
        for _ in range(60)
    ]
    shingle_sets = [shingle_set(text, 2) for text in texts]
    hashed_shingles = shingles.build_shingle_sets(pa.array(texts), 2)
    left, right = np.triu_indices(len(texts), 1)
    similarity = np.array(
        [
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j])
            for i, j in zip(left, right, strict=True)
        ]
    )

    is_candidate = shingles.may_be_similar(
        left,
        right,
        np.diff(hashed_shingles[1]),
        shingles.build_parity_bitmaps(*hashed_shingles),
        Fraction(4, 5),
    )

    assert is_candidate[similarity >= 0.8].all() and is_candidate.any()
    assert not is_candidate[similarity < 0.74].any()


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathSpec(recall=0.9).n_trees
        < ChosenPathSpec(recall=0.999).n_trees
        < ChosenPathSpec(recall=0.99999).n_trees
    )
    with pytest.raises(InputError):
        ChosenPathSpec(recall=1.0)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    ids = random.Random(4).sample(range(100), 100)
    edges_df = create_small_df(
        spark, [*zip(ids, ids[1:]), (200, 201), (300, 300)], "left long, right long"
    )

    assert dict(connected_components(edges_df).collect()) == {
        doc_id: 0 for doc_id in range(1, 100)
    } | {201: 200}

"""Tests that multi-index hashing returns exactly the same neighbours as a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from tabwright.llm.hamming_search import nearest_codes, binarize_vector
from tabwright.session import create_small_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import settings


def table(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "id long, code binary")
    )


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in queries:
        candidates = [
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), i)
            for i, code in rows
            if i != query_id
        ]
        results += [
            (query_id, rank, i, distance)
            for rank, (distance, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("n_bytes", "n_rows", "cell_rows"),
    [(8, 3000, 16_384), (5, 1500, 100), (1, 300, 50)],
)
def test_matches_brute_force_with_skewed_codes_and_buckets(
    spark, n_bytes, n_rows, cell_rows
):
    rng = random.Random(n_bytes)
    hot_code = rng.randbytes(n_bytes)
    generators = (
        lambda: hot_code,
        lambda: (hot_code[:2] + rng.randbytes(n_bytes))[:n_bytes],
        lambda: rng.randbytes(n_bytes),
    )
    rows = [(i, generators[i % 3]()) for i in range(n_rows)]
    queries = [*rows[::50], (-1, rng.randbytes(n_bytes))]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        neighbours = nearest_codes(
            table(spark, rows), table(spark, queries), k=5, cell_rows=cell_rows
        ).collect()

    assert sorted(map(tuple, neighbours)) == brute_force_top_k(rows, queries, 5)


def test_handles_edge_case_rows_and_fewer_than_k_rows(spark):
    rows = [
        (1, b"\0\0"),
        (1, b"\0\0"),
        (1, b"\7\7"),
        (2, b"\xff\xff"),
        (3, b"\1"),
        (4, None),
        (5, b""),
        (None, b"\0\0"),
    ]
    cleaned_rows = [(1, b"\0\0"), (2, b"\xff\xff"), (3, b"\1\0")]

    neighbours_df = nearest_codes(table(spark, rows), table(spark, rows))

    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_top_k(
        cleaned_rows, cleaned_rows, 10
    )


def test_empty_input_returns_no_neighbours(spark):
    non_empty_df = table(spark, [(1, b"a")])
    empty_df = table(spark, [])

    assert (
        nearest_codes(empty_df, non_empty_df).count()
        == nearest_codes(non_empty_df, empty_df).count()
        == 0
    )


def test_binarize_vector_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.5, -0.0, 2.0],),
        ([],),
        (None,),
    ]

    codes = (
        create_small_df(spark, vectors, "v array<float>")
        .select(binarize_vector(F.col("v")))
        .collect()
    )

    assert [row[0] for row in codes] == [bytes([0b10000110, 0b10000000]), None, None]

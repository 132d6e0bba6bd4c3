from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators.splitting import (
    SEED,
    assign_folds,
    assign_split,
    random_sort_key,
)
from tabwright.queries.cleaning import stratified_split
from tests.support import assert_rows, executed_plan


def train_quotas(sizes):
    """Return per-class row counts for an 80% train split, using the largest remainder method in integer arithmetic."""
    total = sum(sizes.values())
    n_train = 4 * total // 5
    quotas = {label: size * n_train // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_train % total), label)
    )
    for label in labels_by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def classes(spark, sizes):
    labels = [label for label, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "row_id bigint, label string")


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, dict.fromkeys("edcba", 1), {"a": 700, "b": 211, "": 3, "junk": 1}],
)
def test_split_matches_ranking_each_class_by_random_sort_key(spark, as_if_large, sizes):
    df = classes(spark, sizes)
    quotas = train_quotas(sizes)
    ranked_df = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("label").orderBy(random_sort_key(SEED))),
    )
    expected = [
        (i, label, "train" if rank <= quotas[label] else "test")
        for i, label, rank in ranked_df.collect()
    ]

    assert_rows(assign_split(df, "label"), expected)


def test_quotas_are_exact_for_dirty_labels(spark, odd_data):
    rows = stratified_split(spark, odd_data).collect()

    assert (
        len(rows)
        == spark.read.parquet(f"{odd_data}/census_targets.parquet").dropna().count()
    )
    assert Counter(row.label for row in rows if row.split == "train") == +Counter(
        train_quotas(Counter(row.label for row in rows))
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = classes(spark, {"a": 300, "b": 90})
    baseline = set(assign_split(df, "label").collect())

    assert (
        set(
            assign_split(df.orderBy(F.desc("row_id")).repartition(5), "label").collect()
        )
        == baseline
    )
    assert set(assign_split(df, "label", seed=1).collect()) != baseline


def test_split_samples_test_rows_uniformly_without_a_shuffle(spark):
    split_df = assign_split(
        spark.range(20_000).selectExpr("id as row_id", "'a' as label"), "label"
    )
    shares_df = split_df.groupBy(F.expr("row_id div 2000")).agg(
        F.avg(F.expr("int(split = 'test')"))
    )

    assert all(0.17 < share < 0.23 for _, share in shares_df.collect())
    assert "ShuffleQueryStage" not in executed_plan(split_df)


def test_custom_test_share_rounds_row_count_up(spark):
    assert (
        assign_split(classes(spark, {"a": 7, "b": 4}), "label", test_share=0.3)
        .filter("split = 'test'")
        .count()
        == 4
    )


def test_split_of_empty_table_is_empty(spark, empty_data):
    assert stratified_split(spark, empty_data).isEmpty()


def test_fold_sizes_per_class_differ_by_at_most_one_row(spark, as_if_large):
    sizes = {"a": 503, "b": 77, "c": 2}
    counts = Counter(
        (row.label, row.fold)
        for row in assign_folds(classes(spark, sizes), "label", 5).collect()
    )

    for label, size in sizes.items():
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1

"""Stratified random splits with exact per-class counts that are deterministic on any cluster.

Each row gets a random key by hashing its id with the seed, and within a class the lowest keys go to the first
part. This avoids sorting or shuffling the full dataset: a histogram of the keys identifies the bucket that
contains the boundary between two parts, and only that bucket is ranked.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.values import count_true
from tabwright.operators.joins import join_group_summary, broadcast_if_small
from tabwright.operators.running import add_row_numbers
from tabwright.session import checkpoint

SEED = 42
TEST_FRACTION = 0.2

# Use about sqrt(n) buckets, capped to keep each task's histogram small. For a trillion rows, that leaves
# 15 million keys to rank per bucket.
_MAX_BUCKET_BITS = 16


def assign_split(
    df: DataFrame,
    stratify_col: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified train/test ``split`` column. Requires a unique ``row_id`` and a non-null ``stratify_col``.

    The test size is rounded up. Train rows are allocated to classes by the largest remainder method, with ties
    broken by ascending class name.
    """
    if not 0 < test_share < 1:
        raise InputError(f"test_share must lie between 0 and 1, not {test_share}.")
    keyed_df, histogram, n_rows = _assign_random_keys(df, stratify_col, seed)
    n_train = math.floor(n_rows * (1 - Fraction(str(test_share))))
    # Cast to decimal because the product of two row counts can overflow a bigint.
    quota_numerator = f"cast(sum(n) as decimal(19, 0)) * {n_train}"
    class_quotas = histogram.groupBy(stratify_col).agg(
        F.expr(f"{quota_numerator} div {max(n_rows, 1)} as whole"),
        F.expr(f"-bigint({quota_numerator} % {max(n_rows, 1)}) as shortfall"),
    )
    ranked_df = add_row_numbers(
        class_quotas, [], ["shortfall", stratify_col], "place", sums=["whole"]
    )
    start_ranks = ranked_df.select(
        stratify_col,
        F.expr(f"array(whole + if(place < {n_train} - whole_total, 1, 0)) as starts"),
    )
    assigned_df = _assign_parts_by_rank(
        keyed_df, histogram, start_ranks, stratify_col, n_parts=2
    )
    return assigned_df.withColumn(
        "split", F.expr("if(_part = 0, 'train', 'test')")
    ).drop("_part")


def assign_folds(
    df: DataFrame, stratify_col: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one row."""
    if n_folds < 2:
        raise InputError(f"At least two folds are needed, not {n_folds}.")
    keyed_df, histogram, _ = _assign_random_keys(df, stratify_col, seed)
    rank_exprs = ", ".join(
        f"sum(n) * {fold} div {n_folds}" for fold in range(1, n_folds)
    )
    start_ranks = histogram.groupBy(stratify_col).agg(
        F.expr(f"array({rank_exprs}) as starts")
    )
    return _assign_parts_by_rank(
        keyed_df, histogram, start_ranks, stratify_col, n_folds
    ).withColumnRenamed("_part", "fold")


def split_composition(df: DataFrame, stratify_col: str) -> DataFrame:
    """Return ``n_rows`` per split and class, the class's share of the split, and the split's share of all rows."""
    counts = checkpoint(
        df.groupBy("split", stratify_col).agg(F.count("*").alias("n_rows"))
    )
    split_totals = counts.groupBy("split").agg(F.sum("n_rows").alias("n_rows_total"))
    return join_group_summary(counts, split_totals, ["split"]).select(
        *counts.columns,
        F.expr("n_rows / n_rows_total as class_share"),
        F.try_divide("n_rows_total", counts.agg(F.sum("n_rows")).scalar()).alias(
            "split_share"
        ),
    )


def random_sort_key(seed: int) -> Column:
    """Return a deterministic random bigint per row. The hash is a bijection, so distinct ids never collide."""
    return F.xxhash64(F.lit(seed), F.col("row_id").cast("bigint"))


def _assign_random_keys(
    df: DataFrame, stratify_col: str, seed: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with random keys and buckets added, the per-class key histogram, and the row count."""
    n_rows = df.count()
    bucket_bits = min(max(n_rows.bit_length() // 2, 1), _MAX_BUCKET_BITS)
    keyed_df = df.withColumn("_draw", random_sort_key(seed)).withColumn(
        "_bucket", F.shiftright("_draw", 64 - bucket_bits)
    )
    return (
        keyed_df,
        checkpoint(
            keyed_df.groupBy(stratify_col, "_bucket").agg(F.count("*").alias("n"))
        ),
        n_rows,
    )


def _assign_parts_by_rank(
    keyed_df: DataFrame,
    histogram: DataFrame,
    start_ranks: DataFrame,
    stratify_col: str,
    n_parts: int,
) -> DataFrame:
    """Add ``_part``. ``start_ranks`` holds, per class, the zero-based start rank of each part after the first."""
    bucket_offset = F.sum("n").over(
        Window.partitionBy(stratify_col).orderBy("_bucket")
    ) - F.col("n")
    boundaries = (
        histogram.withColumn("earlier", bucket_offset)
        .join(start_ranks, stratify_col)
        .withColumn("start", F.explode("starts"))
        .filter("start >= earlier and start < earlier + n")
        .select(stratify_col, "_bucket", F.expr("start - earlier + 1 as wanted"))
    )
    # Two parts may start at the same rank; dense_rank preserves both cutoffs.
    rank_in_bucket = F.dense_rank().over(
        Window.partitionBy(stratify_col, "_bucket").orderBy("_draw")
    )
    cutoffs = (
        keyed_df.select(stratify_col, "_bucket", "_draw")
        .join(broadcast_if_small(boundaries), [stratify_col, "_bucket"])
        .withColumn("in_bucket", rank_in_bucket)
        .filter("in_bucket = wanted")
        .groupBy(stratify_col)
        .agg(F.collect_list("_draw").alias("_cuts"))
    )
    part_index = count_true(f"get(_cuts, {i}) <= _draw" for i in range(n_parts - 1))
    return (
        join_group_summary(keyed_df, cutoffs, [stratify_col])
        .withColumn("_part", part_index)
        .drop("_draw", "_bucket", "_cuts")
    )

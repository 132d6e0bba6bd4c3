"""Exact running totals over groups of any size.

A window partitioned by group sorts each entire group in one task. Ranks, quantiles, ROC curves and
distribution distances all need to order groups that can contain most of a table, so they use this
operator instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.joins import join_null_safe
from tabwright.session import checkpoint

# Session config key and default: the target number of rows per slice (range partition).
SLICE_ROWS = ("spark.tabwright.sliceRows", "250000")

_SLICE = "_slice"
_SAMPLES_PER_SLICE = 100


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, sorted ascending by ``order_by``.

    Each column ``c`` in ``sums`` adds ``c_before``, the sum over preceding rows, and ``c_total``, the sum
    over the group. Each column in ``maxima`` adds ``c_before``, the maximum preceding value or null. The order
    of rows tied on ``order_by`` is nondeterministic, so aggregate ties first where they matter.

    Rows are range-partitioned into slices of similar size, regardless of group boundaries. Each slice is
    aggregated independently, and groups that span slices carry their subtotals forward as offsets. The
    rows are shuffled once, or not at all if they fit in one slice.
    """
    df, conf = checkpoint(df), df.sparkSession.conf
    # Skip the count for a single partition: one task produced it, so it fits in one task.
    n_rows = df.count() if df.rdd.getNumPartitions() > 1 else 0
    max_slices = int(conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = int(conf.get(*SLICE_ROWS))
    n_slices = min(max_slices, math.ceil(n_rows / rows_per_slice))
    slice_exprs = _window_totals([*keys, _SLICE], order_by, sums, maxima)
    if n_slices <= 1:
        return (
            df.coalesce(1)
            .withColumn(_SLICE, F.spark_partition_id())
            .withColumns(slice_exprs)
            .drop(_SLICE)
        )

    sliced_df = _assign_slices(df, F.struct(*keys, *order_by), n_rows, n_slices)
    local_totals = sliced_df.repartitionById(n_slices, _SLICE).withColumns(slice_exprs)
    offsets = F.broadcast(_compute_slice_offsets(sliced_df, keys, sums, maxima))
    merge_exprs = {
        f"{name}_before": F.greatest(f"{name}_before", f"_carried.{name}_before")
        for name in maxima
    }
    for name in sums:
        merge_exprs[f"{name}_before"] = F.col(f"{name}_before") + F.zeroifnull(
            f"_carried.{name}_before"
        )
        merge_exprs[f"{name}_total"] = F.coalesce(
            f"_carried.{name}_total", f"{name}_total"
        )
    return (
        join_null_safe(local_totals, offsets, [_SLICE, *keys], "left")
        .withColumns(merge_exprs)
        .drop(_SLICE, "_carried")
    )


def _assign_slices(
    df: DataFrame, sort_key: Column, n_rows: int, n_slices: int
) -> DataFrame:
    """Assign each row a slice ID by binary search over sampled range bounds, which are checkpointed for all later steps."""
    sample = df.sample(min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), seed=0)
    bounds_sql = f"transform(sequence(1L, {n_slices - 1}), no -> get(positions, int(no * size(positions) div {n_slices})))"
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(sort_key)).alias("positions")
    )
    bounds = checkpoint(sorted_sample.selectExpr(bounds_sql)).scalar()
    df = df.withColumns({_SLICE: F.lit(0), "_bounds": bounds})
    slice_id = F.col(_SLICE)
    for bit in reversed(range((n_slices - 1).bit_length())):
        exceeds_bound = F.get("_bounds", slice_id + (2**bit - 1)) < sort_key
        df = df.withColumn(
            _SLICE, slice_id + F.when(exceeds_bound, 2**bit).otherwise(0)
        )
    return df.drop("_bounds")


def _window_totals(
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {f"{name}_before": F.max(name).over(preceding_frame) for name in maxima}
    for name in sums:
        totals[f"{name}_before"] = F.coalesce(
            F.sum(name).over(preceding_frame), F.lit(0)
        )
        totals[f"{name}_total"] = F.sum(name).over(full_frame)
    return totals


def _compute_slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span multiple slices.

    Only a slice's first and last groups can extend into another slice, so the result has at most two rows per slice.
    """
    subtotals = sliced_df.groupBy(_SLICE, *keys).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
        F.lit(1).alias("_pieces"),
    )
    offset_exprs = _window_totals(keys, [_SLICE], [*sums, "_pieces"], maxima)
    spanning_groups = subtotals.withColumns(offset_exprs).filter("_pieces_total > 1")
    return spanning_groups.select(
        _SLICE, *keys, F.struct(*offset_exprs).alias("_carried")
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number within each group as ``output_col``, along with running totals for ``sums``."""
    numbered = running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, sums=["_row", *sums]
    )
    return numbered.withColumnRenamed("_row_before", output_col).drop(
        "_row", "_row_total"
    )

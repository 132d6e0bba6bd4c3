"""Outlier detection using Tukey's fences: values strictly more than 1.5 interquartile ranges outside the quartiles.

If a column's quartiles are equal, as in a mostly zero column, every value that differs from them is an outlier.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions.values import known_number, name_at, quoted
from tabwright.operators.joins import join_group_summary
from tabwright.operators.quantiles import quantiles, rank_values
from tabwright.operators.reshape import fill_missing_features
from tabwright.operators.running import running_totals
from tabwright.operators.sketches import build_quantile_sketch

IQR_MULTIPLIER = 1.5
_QUARTILES = {"q1": 0.25, "q3": 0.75}


def _compute_iqr_bounds(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    margin = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fence_exprs = {
        "lower_fence": F.col("q1") - margin,
        "upper_fence": F.col("q3") + margin,
    }
    return quantiles(ranked, _QUARTILES, by).withColumns(fence_exprs)


def summarize_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact quartiles, fences and counts of values below and above the fences in one scan."""
    ranked = rank_values(df, columns)
    fences = _compute_iqr_bounds(ranked)
    # Safe to broadcast: there is only one row of fences per column.
    summary = (
        ranked.join(F.broadcast(fences), "feature")
        .groupBy(*fences.columns)
        .agg(
            F.expr("sum(if(value < lower_fence, n, 0)) as n_below"),
            F.expr("sum(if(value > upper_fence, n, 0)) as n_above"),
        )
    )
    full_summary = fill_missing_features(
        summary, columns, counts=["n_values", "n_below", "n_above"]
    )
    return full_summary.withColumnRenamed("feature", "column_name")


def approx_summarize_outliers(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's approximate quartiles, their fences and the exact count of values outside the fences.

    Each quartile is within ``rank_error`` of its true rank. Takes two scans and shuffles only sketches.
    """
    n_points = math.ceil(1 / rank_error)
    fences = _compute_iqr_bounds(
        running_totals(
            build_quantile_sketch(df, columns, n_points),
            ["feature"],
            ["value"],
            sums=["n"],
        )
    )
    stats_by_column = {row.feature: row.asDict() for row in fences.collect()}

    def summarize_column(name: str) -> Column:
        stats = {
            stat: F.lit(stats_by_column.get(name, {}).get(stat))
            .cast("double")
            .alias(stat)
            for stat in (*_QUARTILES, "lower_fence", "upper_fence")
        }
        value = F.expr(known_number(name))
        n_outliers = F.count_if(
            ~value.between(stats["lower_fence"], stats["upper_fence"])
        )
        n_values = F.count(value).alias("n_values")
        return F.struct(
            F.lit(name).alias("column_name"),
            n_values,
            *stats.values(),
            n_outliers.alias("n_outliers"),
        )

    return df.agg(F.array(*map(summarize_column, columns)).alias("summaries")).select(
        F.inline("summaries")
    )


def find_outlier_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per outlier cell: ``row_id``, ``column_name``, ``cell_value`` and ``side`` (low or high)."""
    fences = _compute_iqr_bounds(rank_values(df, columns)).select(
        "feature", F.array("lower_fence", "upper_fence")
    )
    bounds = dict.fromkeys(columns, (None, None)) | dict(fences.collect())
    lower_bounds, upper_bounds = map(list, zip(*bounds.values(), strict=True))
    lower, upper = (
        F.get(F.lit(values).cast("array<double>"), "position")
        for values in (lower_bounds, upper_bounds)
    )
    value = F.col("cell_value")
    cells = df.select(
        "row_id", F.posexplode(F.array(*columns)).alias("position", "cell_value")
    )
    return cells.filter(~value.between(lower, upper) & ~F.isnan(value)).select(
        "row_id",
        name_at(columns, "position").alias("column_name"),
        value,
        F.when(value < lower, "low").otherwise("high").alias("side"),
    )


def first_outlier_ids(cells: DataFrame, limit: int) -> DataFrame:
    """Return the lowest ``limit`` row IDs per column from :func:`find_outlier_cells`. Each task shuffles only its lowest."""
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy("row_id")
    )
    first_cells = cells.withColumn("position", row_number).filter(
        F.col("position") <= limit
    )
    return first_cells.groupBy("column_name").agg(
        F.sort_array(F.collect_list("row_id")).alias("outlier_ids")
    )


def flag_outlier_rows(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``is_outlier``, which is true if any of ``columns`` is outside the fences for the row's group."""
    fences = _compute_iqr_bounds(rank_values(df, columns, by), by)
    bounds = {
        f"_{fence}_{i}": F.max(F.when(F.col("feature") == name, F.col(fence)))
        for i, name in enumerate(columns)
        for fence in ("lower_fence", "upper_fence")
    }
    group_bounds = fences.groupBy(*by).agg(
        *(bound.alias(name) for name, bound in bounds.items())
    )
    outlier_sql = " or ".join(
        f"({name} not between _lower_fence_{i} and _upper_fence_{i} and not isnan({name}))"
        for i, name in enumerate(map(quoted, columns))
    )
    return (
        join_group_summary(df, group_bounds, by)
        .withColumn("is_outlier", F.expr(f"({outlier_sql}) is true"))
        .drop(*bounds)
    )

"""Distribution drift metrics. All are exact and computed from value counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import all_finite
from tabwright.operators.joins import join_group_summary, lookup_join
from tabwright.operators.reshape import fill_missing_features, value_counts
from tabwright.operators.running import running_totals
from tabwright.session import checkpoint, run_concurrently
from tabwright.specs import TableSpec

# Lower bound on a bin's share, which keeps the PSI log term finite for empty bins.
MIN_SHARE = 0.0001

_NON_NULL_COUNT_SQL = "if(value is null, 0, n)"


def _counts_by_split(df: DataFrame, features: Sequence[str]) -> DataFrame:
    train_test = df.filter("split in ('train', 'test')").withColumn(
        "_is_train", F.col("split") == "train"
    )
    measures = [
        F.expr("count_if(_is_train) as n_train"),
        F.expr("count_if(not _is_train) as n_test"),
    ]
    return value_counts(train_test, features, measures=measures)


def population_stability_index(
    df: DataFrame, table: TableSpec, n_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between the train and test splits.

    Null and each text value get their own bin. Numeric values are binned at the training quantiles.
    Returns no rows if either split is empty.
    """
    n_train, n_test = df.selectExpr(
        "count_if(split = 'train')", "count_if(split = 'test')"
    ).first()
    numeric_counts = _counts_by_split(df, table.numeric).withColumn(
        "ranked", F.expr("if(value is null, 0, n_train)")
    )
    # Bin edge k is the training value at rank ceil(k * n / n_bins). It is below a value exactly when at least that
    # many training values are, so the bin can be derived from the value's rank without looking up the edges.
    bin_index = (
        f"least({n_bins - 1}, {n_bins} * ranked_before div greatest(ranked_total, 1))"
    )
    numeric_bins = (
        running_totals(numeric_counts, ["feature"], ["value"], sums=["ranked"])
        .groupBy("feature", F.expr(f"if(value is null, null, {bin_index}) as value"))
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    )
    bins = numeric_bins.drop("value").unionByName(
        _counts_by_split(df, table.text).drop("value")
    )
    train_share = F.greatest(F.try_divide("n_train", F.lit(n_train)), F.lit(MIN_SHARE))
    test_share = F.greatest(F.try_divide("n_test", F.lit(n_test)), F.lit(MIN_SHARE))
    psi = F.sum((test_share - train_share) * F.log(test_share / train_share))
    result = bins.groupBy("feature").agg(F.count("*").alias("n_bins"), psi.alias("psi"))
    return result.filter(F.lit(n_train > 0 and n_test > 0))


def ks_between_splits(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the finite train and test values of each numeric feature."""
    counts = _counts_by_split(df, features).filter(all_finite("value"))
    diff = "try_divide(n_train_before + n_train, n_train_total) - try_divide(n_test_before + n_test, n_test_total)"
    distances = (
        running_totals(counts, ["feature"], ["value"], sums=["n_train", "n_test"])
        .groupBy("feature")
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            F.expr(f"max(abs({diff})) as ks"),
        )
    )
    return fill_missing_features(distances, features, counts=["n_train", "n_test"])


def category_distance(
    counts: DataFrame, baseline_counts: DataFrame, by: str
) -> DataFrame:
    """Compute the total variation distance from a baseline per group and text feature, ignoring nulls.

    Both inputs come from ``value_counts``. Baseline categories absent from a group are not materialized for it:
    their combined contribution is the baseline probability mass that the group's categories do not cover.
    """
    counts, baseline = run_concurrently(
        counts.sparkSession,
        lambda: checkpoint(counts),
        lambda: checkpoint(
            baseline_counts.filter("value is not null").withColumnRenamed("n", "n_base")
        ),
    )
    # One row per feature, so it is safe to broadcast.
    baseline_sizes = baseline.groupBy("feature").agg(F.sum("n_base").alias("base_size"))
    group_sizes = counts.groupBy(by, "feature").agg(
        F.expr(f"sum({_NON_NULL_COUNT_SQL}) as present_total")
    )
    joined = (
        join_group_summary(
            lookup_join(counts, baseline, ["value", "feature"], "left"),
            group_sizes,
            [by, "feature"],
        )
        .join(F.broadcast(baseline_sizes), "feature", "left")
        .withColumns(
            {
                "present": F.expr(_NON_NULL_COUNT_SQL),
                "n_base": F.expr("coalesce(n_base, 0)"),
            }
        )
    )
    abs_diff_sum = "sum(abs(try_divide(present, present_total) - n_base / base_size))"
    unmatched_share = "(max(base_size) - sum(n_base)) / max(base_size)"
    distances = joined.groupBy(by, "feature").agg(
        F.expr("sum(n - present) as n_missing"),
        F.expr("sum(present) as n_values"),
        F.expr("sum(if(n_base = 0, present, 0)) as n_unseen"),
        F.expr(f"({abs_diff_sum} + {unmatched_share}) / 2 as distance"),
    )
    # Cap the distance at 1 to guard against floating-point error in the sum.
    return distances.withColumn("distance", F.expr("if(distance > 1, 1, distance)"))


def numeric_distance(
    counts: DataFrame, baseline_counts: DataFrame, by: str
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from a baseline per group and numeric feature, ignoring nulls.

    Both inputs come from ``value_counts``. The difference between the two CDFs peaks at or just below one of the
    group's values, so the baseline CDF is evaluated only at those points and never replicated per group.
    """
    counts = checkpoint(counts)
    baseline = baseline_counts.withColumnRenamed("n", "n_base")
    values = (
        counts.selectExpr("feature", "value", "0L as n_base")
        .unionByName(baseline)
        .filter("value is not null")
    )
    cdf_steps = values.groupBy("feature", "value").agg(F.sum("n_base").alias("n_base"))
    cdf = running_totals(cdf_steps, ["feature"], ["value"], sums=["n_base"]).select(
        "feature",
        "value",
        F.expr("try_divide(n_base_before + n_base, n_base_total) as share_up_to"),
        F.expr("try_divide(n_base_before, n_base_total) as share_below"),
    )
    joined = lookup_join(counts, cdf, ["value", "feature"], "left").withColumn(
        "present", F.expr(_NON_NULL_COUNT_SQL)
    )
    diff_at = "abs(try_divide(present_before + present, present_total) - share_up_to)"
    diff_below = "abs(try_divide(present_before, present_total) - share_below)"
    return (
        running_totals(joined, [by, "feature"], ["value"], sums=["present"])
        .groupBy(by, "feature")
        .agg(
            F.sum("present").alias("n_values"),
            F.expr(f"max(greatest({diff_at}, {diff_below})) as distance"),
        )
    )


def distance_from_baseline(
    df: DataFrame, baseline: DataFrame, table: TableSpec, by: str
) -> DataFrame:
    """Compute ``n_values`` and ``distance`` per group and feature: total variation for text, KS for numeric."""
    text_distances, numeric_distances = run_concurrently(
        df.sparkSession,
        lambda: category_distance(
            value_counts(df, table.text, [by]), value_counts(baseline, table.text), by
        ),
        lambda: numeric_distance(
            value_counts(df, table.numeric, [by]),
            value_counts(baseline, table.numeric),
            by,
        ),
    )
    return numeric_distances.unionByName(
        text_distances.select(*numeric_distances.columns)
    )

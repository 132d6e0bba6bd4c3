"""Fit the encoder's statistics on the training data: means, scales, modes and category dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.labels import INCOME
from tabwright.functions.values import known_number
from tabwright.operators.joins import join_group_summary
from tabwright.operators.reshape import fill_missing_features, value_counts
from tabwright.operators.running import add_row_numbers
from tabwright.operators.splitting import assign_folds
from tabwright.session import checkpoint, run_concurrently
from tabwright.specs import Classes, EncodingSpec


def fit_numeric_stats(train: DataFrame, encoding: EncodingSpec) -> DataFrame:
    """Compute each numeric feature's counts and mean, plus the standard deviation and scale for scaled features.

    Uses the population standard deviation after imputation. Mean imputation adds rows without changing the sum
    of squared deviations, so it can be computed in the same scan as the mean.
    """

    def build_stats_struct(name: str) -> Column:
        value = known_number(name)
        stddev = f"sqrt(var_pop({value}) * try_divide(count({value}), count(*)))"
        return F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"count({value}) as n_values"),
            F.expr(f"count(*) - count({value}) as n_missing"),
            F.expr(f"avg({value}) as mean_value"),
            F.expr(
                f"{stddev if name in encoding.scaled else 'double(null)'} as std_value"
            ),
        )

    fields = "feature: string, n_values: bigint, n_missing: bigint, mean_value: double, std_value: double"
    per_feature = F.array(*map(build_stats_struct, encoding.numeric)).cast(
        f"array<struct<{fields}>>"
    )
    stats = train.agg(per_feature.alias("state")).select(F.inline("state"))
    return stats.withColumn("scale_value", F.expr("if(std_value = 0, 1, std_value)"))


def category_modes(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's non-null mode from ``value_counts``, breaking ties by ascending code point order."""
    modes = counts.groupBy("feature").agg(
        F.expr(
            "(min(struct(-n, value)) filter (where value is not null)).value as mode_value"
        ),
        F.expr("max(if(value is null, 0, n)) as n_mode"),
        F.expr("sum(if(value is null, n, 0)) as n_missing"),
        F.count("value").alias("n_categories"),
    )
    return fill_missing_features(
        modes, features, counts=["n_mode", "n_missing", "n_categories"]
    )


def smoothed_target_rate(n_positive: Column, n_rows: Column, prior: Column) -> Column:
    """Return a category's positive rate, shrunk towards the overall ``prior`` rate.

    Uses empirical Bayes shrinkage (Micci-Barreca, 2001): the smaller a category and the higher its label
    variance, the less weight its own rate gets.
    """
    rate = F.try_divide(n_positive, n_rows)
    rate_weight = prior * (1 - prior) * n_rows
    prior_weight = rate * (1 - rate)
    return F.coalesce(
        F.try_divide(
            rate_weight * rate + prior_weight * prior, rate_weight + prior_weight
        ),
        prior,
    )


@dataclass(frozen=True)
class CategoryStatistics:
    """Modes of text features and their category counts after mode imputation.

    ``counts`` has ``feature``, ``category``, ``n_rows`` and ``n_positive``. Free-text values make it grow with
    the data, so it stays distributed. ``positive_rate`` is the overall rate, or None if there are no features.
    """

    modes: dict[str, str | None]
    counts: DataFrame
    positive_rate: float | None

    @classmethod
    def of(
        cls, train: DataFrame, features: Sequence[str], classes: Classes = INCOME
    ) -> "CategoryStatistics":
        """Compute the statistics in one scan, imputing nulls in the aggregated counts instead of the input rows."""
        flagged = train.select(
            *features, (F.col("income") == classes.positive).alias("_positive")
        )
        measures = [
            F.count("*").alias("n"),
            F.count_if("_positive").alias("n_positive"),
        ]
        raw = checkpoint(value_counts(flagged, features, measures=measures))
        modes_df = category_modes(raw, features)
        rate_df = raw.select(F.try_divide(F.sum("n_positive"), F.sum("n")))
        mode_rows, (positive_rate,) = run_concurrently(
            train.sparkSession, modes_df.collect, rate_df.first
        )
        modes = {row.feature: row.mode_value for row in mode_rows}
        mode_map = F.create_map(
            *(F.lit(text) for pair in modes.items() for text in pair)
        )
        mode = mode_map.cast("map<string, string>")[F.col("feature")]
        imputed = raw.groupBy(
            "feature", F.coalesce("value", mode).alias("category")
        ).agg(F.sum("n").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
        return cls(modes, imputed.filter("category is not null"), positive_rate)

    def ordinal_codes(self, features: Sequence[str]) -> DataFrame:
        """Assign each category a zero-based ``code`` in code point order."""
        codes = add_row_numbers(self._only(features), ["feature"], ["category"], "code")
        return codes.select("feature", "category", "code", "n_rows")

    def target_encoding(self, features: Sequence[str]) -> DataFrame:
        """Return each category's :func:`smoothed_target_rate`.

        ``default_value`` is the overall positive rate, used for unseen categories.
        """
        counts = self._only(features)
        # One row per feature, so it is safe to broadcast.
        priors = counts.groupBy("feature").agg(
            F.expr("sum(n_positive) / sum(n_rows) as default_value")
        )
        rate = smoothed_target_rate(
            F.col("n_positive"), F.col("n_rows"), F.col("default_value")
        )
        return counts.join(F.broadcast(priors), "feature").select(
            "feature",
            "category",
            "n_rows",
            "n_positive",
            rate.alias("encoded_value"),
            "default_value",
        )

    def _only(self, features: Sequence[str]) -> DataFrame:
        return self.counts.filter(F.col("feature").isin(list(features)))


def target_encode_out_of_fold(
    train: DataFrame, feature: str, n_folds: int = 5, classes: Classes = INCOME
) -> DataFrame:
    """Target-encode each training row using only the other folds, to prevent target leakage.

    Returns ``row_id``, ``fold``, the imputed ``category`` and ``encoded_value``.
    """
    mode = category_modes(value_counts(train, [feature]), [feature]).first().mode_value
    if mode is None:
        raise InputError(f"The train rows have no value for {feature}.")
    category = F.coalesce(feature, F.lit(mode))
    actual = F.col("income").eqNullSafe(classes.positive)
    df = assign_folds(
        train.select("row_id", category.alias("category"), actual.alias("actual")),
        "actual",
        n_folds,
    )
    counts = df.groupBy("category", "fold").agg(
        F.count("*").alias("n"), F.count_if("actual").alias("high")
    )
    category_counts = checkpoint(counts)

    def sum_other_folds(name: str, *keys: str) -> Column:
        """Sum a column over all other folds. Each window partition has at most one row per fold."""
        return F.sum(name).over(Window.partitionBy(*keys)) - F.col(name)

    fold_totals = category_counts.groupBy("fold").agg(
        F.sum("n").alias("n"), F.sum("high").alias("high")
    )
    priors = fold_totals.select(
        "fold",
        F.try_divide(sum_other_folds("high"), sum_other_folds("n")).alias("prior"),
    )
    rate = smoothed_target_rate(
        sum_other_folds("high", "category"),
        sum_other_folds("n", "category"),
        F.col("prior"),
    )
    rates = category_counts.join(F.broadcast(priors), "fold").select(
        "category", "fold", rate.alias("encoded_value")
    )
    return join_group_summary(df, rates, ["category", "fold"]).select(
        "row_id", "fold", "category", "encoded_value"
    )


def find_unseen_categories(
    df: DataFrame, train: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's non-null categories absent from ``train``, with row and batch counts and first row ID."""
    measures = [F.count("*").alias("n"), F.min("row_id").alias("row_id")]
    observed = (
        value_counts(df, features, by=["batch_id"], measures=measures)
        .filter("value is not null")
        .groupBy("feature", "value")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_batches"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    train_counts = value_counts(train, features)
    return observed.join(
        train_counts, ["feature", "value"], "left_anti"
    ).withColumnRenamed("value", "category")

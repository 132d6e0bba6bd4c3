"""Exact quantiles that, unlike Spark's ``percentile``, avoid collecting all of a group's distinct values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.reshape import value_counts
from tabwright.operators.running import running_totals


def rank_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct values of numeric columns with their count ``n``, running count ``n_before`` and ``n_total``.

    Nulls and NaN are excluded.
    """
    counts = value_counts(df, columns, by).filter(
        "value is not null and not isnan(value)"
    )
    return running_totals(counts, [*by, "feature"], ["value"], sums=["n"])


def quantiles(
    ranked: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values`` and each named quantile, linearly interpolated, per group and feature of :func:`rank_values`."""

    def build_value_at_rank_sql(rank: str) -> str:
        return f"max(if(n_before <= {rank}, double(value), null))"

    def build_quantile_sql(probability: float) -> str:
        position = f"({probability!r}d * (n_total - 1))"
        low = build_value_at_rank_sql(f"floor({position})")
        high = build_value_at_rank_sql(f"ceil({position})")
        return (
            f"if({low} = {high}, {low}, {low} + ({high} - {low}) * max({position} % 1))"
        )

    return ranked.groupBy(*by, "feature").agg(
        F.sum("n").alias("n_values"),
        *(
            F.expr(build_quantile_sql(probability)).alias(name)
            for name, probability in probabilities.items()
        ),
    )

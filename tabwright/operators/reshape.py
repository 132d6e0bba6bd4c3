"""Unpivot columns into rows so that one scan and one aggregation cover all features of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import name_at, quoted
from tabwright.session import create_small_df


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate columns of the same type by distinct value, including null.

    Returns ``by``, ``feature``, ``value`` and the measures, which default to the count ``n``. Partial aggregation
    runs before the shuffle, so skewed values add no extra cost.
    """
    array_sql = (
        f"array({', '.join(map(quoted, columns))})"
        if columns
        else "cast(array() as array<string>)"
    )
    unpivoted = df.selectExpr("*", f"posexplode({array_sql}) as (_position, _value)")
    counts = unpivoted.groupBy(*by, "_position", "_value").agg(
        *(measures or [F.count("*").alias("n")])
    )
    feature_counts = counts.withColumn("_position", name_at(columns, "_position"))
    return feature_counts.withColumnsRenamed(
        {"_position": "feature", "_value": "value"}
    )


def fill_missing_features(
    summary: DataFrame, features: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Add missing features to a summary of at most one row per ``feature``, with 0 in ``counts`` and null elsewhere."""
    names_df = create_small_df(
        summary.sparkSession, [(name,) for name in features], "feature string"
    )
    return names_df.join(F.broadcast(summary), "feature", "left").fillna(
        0, list(counts)
    )

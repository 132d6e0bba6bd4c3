"""Sketches merged in two stages to avoid a single-reducer bottleneck.

A plain global aggregate sends every task's sketch to one reducer, which for a million tasks is hundreds
of gigabytes. Here adjacent tasks form shards that are merged in parallel, and only the shard results are combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import known_number, name_at
from tabwright.session import checkpoint

TASKS_PER_SHARD = 256

# 2^17 HyperLogLog registers give a relative standard error of 0.3%.
_REGISTER_BITS = 17


def _with_shard_id(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_shard", F.expr(f"spark_partition_id() div {TASKS_PER_SHARD}")
    )


def approx_distinct_counts(df: DataFrame, hashes: Mapping[str, Column]) -> DataFrame:
    """Return ``feature``, the exact non-null count ``n_values`` and the estimated ``n_distinct`` for each named hash."""
    hashed = df.select(
        *(hash_expr.alias(f"h{i}") for i, hash_expr in enumerate(hashes.values()))
    )
    sketches = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(f"h{i}").alias("n"),
            F.hll_sketch_agg(f"h{i}", _REGISTER_BITS).alias("sketch"),
        )
        for i, name in enumerate(hashes)
    ]
    shards = (
        _with_shard_id(hashed)
        .groupBy("_shard")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
    )
    estimate = F.least(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("n"))
    return shards.groupBy("feature").agg(
        F.sum("n").alias("n_values"), estimate.alias("n_distinct")
    )


def build_quantile_sketch(
    df: DataFrame, columns: Sequence[str], n_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build a weighted quantile sketch of numeric columns: ``by``, ``feature``, ``value`` and the weight ``n``.

    Each shard is reduced to ``n_points`` evenly spaced quantiles, each weighted by the shard's row count, so the
    weights sum to ``n_points`` times the number of values. The spacing adds at most 0.5 / ``n_points`` of CDF error
    and ``percentile_approx`` at most another 0.25 / ``n_points``, regardless of ties or clustering.
    """
    # Encode the grid as a string so that it takes one query plan node rather than thousands.
    probabilities = ",".join(repr((i + 0.5) / n_points) for i in range(n_points))
    grid = f"cast(split('{probabilities}', ',') as array<double>)"
    values = map(known_number, columns)
    sketches = [
        f"struct(count({v}) as n, percentile_approx({v}, {grid}, {4 * n_points}) as points)"
        for v in values
    ]
    # A sketch depends on merge order, so checkpoint it to prevent recomputation after it has been read.
    shards = checkpoint(
        _with_shard_id(df)
        .groupBy(*by, "_shard")
        .agg(F.array(*map(F.expr, sketches)).alias("sketches"))
    )
    return shards.select(
        *by, F.posexplode("sketches").alias("position", "sketch")
    ).select(
        *by,
        name_at(columns, "position").alias("feature"),
        F.explode("sketch.points").alias("value"),
        "sketch.n",
    )

"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.values import quoted
from tabwright.session import TASK_ROWS, checkpoint, compute_num_partitions

# Session config keys and defaults: the minimum row count of a hot key, and the maximum broadcast size.
HOT_KEY_ROWS = ("spark.tabwright.hotKeyRows", "50000")
BROADCAST_BYTES = ("spark.tabwright.broadcastBytes", str(32 * 1024 * 1024))

# Any key outside this many most frequent keys holds under 0.1% of the rows and uses the regular join.
_MAX_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_HITS = 50

_MAX_LISTED_KEYS = 200


def broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(*BROADCAST_BYTES))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit. Uses its JSON size, which overestimates its in-memory size."""
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))) + 16)").first()[0]
    return (size_bytes or 0) <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits the limit. For joins without hot keys."""
    df = checkpoint(df)
    return F.broadcast(df) if fits_broadcast(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = " and ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def prepare_hash_join(
    rows: DataFrame, build_df: DataFrame, key: str, n_build_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides for a shuffle hash join, bounding each task's share of the narrow ``build_df``.

    For joins without hot keys. This avoids sorting and spilling. If all ``n_build_rows`` rows fit in one task,
    the join strategy is left to Spark.
    """
    spark = rows.sparkSession
    if n_build_rows <= int(spark.conf.get(*TASK_ROWS)):
        return rows, build_df
    n_partitions = compute_num_partitions(spark, n_build_rows)
    return rows.repartition(n_partitions, key), build_df.repartition(
        n_partitions, key
    ).hint("shuffle_hash")


def hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> list[int]:
    """Return the hashes of keys that reach the hot key threshold and would fill at least half a shuffle partition.

    Counts are estimated from a sample. They affect only the join strategy, never the join result.
    """
    conf = rows.sparkSession.conf
    hot_key_threshold = int(conf.get(*HOT_KEY_ROWS))
    n_partitions = n_partitions or int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_key_threshold)
    hashes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
    )
    frequent_keys = (
        hashes.rollup("key_hash")
        .count()
        .filter(F.col("count") >= hot_key_threshold * fraction)
    )
    sample_counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    samples_per_partition = sample_counts.pop(None, 0) / n_partitions
    return [
        key_hash
        for key_hash, count in sample_counts.items()
        if count >= samples_per_partition / 2
    ]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup_df`` of any size that has at most one row per key.

    Rows with a hot key are never shuffled: they are broadcast-joined to the lookup rows for those keys, of which
    there are at most 1,000. All other rows use a regular join. Detecting hot keys takes an extra pass over the key
    columns of ``rows``, so pass a scan or a checkpoint rather than an expensive plan.
    """
    hot_hashes = [] if _is_auto_broadcast(lookup_df) else hot_key_hashes(rows, keys)
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    hot_joined, remaining_rows = _join_hot_rows(rows, lookup_df, keys, how, hot_hashes)
    return hot_joined.unionByName(remaining_rows.join(lookup_df, list(keys), how))


def lookup_join_parts(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> list[DataFrame]:
    """Return the result of :func:`lookup_join` as parts with disjoint keys, so each can be grouped by key separately.

    The regular join's partition count is based on the combined row count of both sides. Spark would size tasks by
    compressed bytes, a poor estimate of memory use for narrow rows. Grouping that part needs no further shuffle.
    """
    n_partitions = compute_num_partitions(
        rows.sparkSession, rows.count() + lookup_df.count()
    )
    parts = []
    if hot_hashes := hot_key_hashes(rows, keys, n_partitions):
        hot_joined, rows = _join_hot_rows(rows, lookup_df, keys, how, hot_hashes)
        parts.append(hot_joined)
    return [
        *parts,
        rows.repartition(n_partitions, *keys).join(
            lookup_df.repartition(n_partitions, *keys), list(keys), how
        ),
    ]


def _join_hot_rows(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_hashes: Sequence[int],
) -> tuple[DataFrame, DataFrame]:
    """Broadcast-join the rows whose key hash is in ``hot_hashes``. Return the result and the remaining rows, unjoined."""
    # Equal keys have equal hashes only if their data types match.
    dtypes = dict(rows.dtypes)
    is_hot = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys)).isin(
        hot_hashes
    )
    return rows.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), list(keys), how
    ), rows.filter(~is_hot)


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``lookup_df`` to the keys present in ``rows`` before joining the two.

    If the keys of ``rows`` fit in a broadcast, they filter the table as it is read, so a small update or
    micro-batch avoids shuffling the whole table and skips files with non-matching key ranges. Otherwise
    ``lookup_df`` is returned unchanged.
    """
    keys_df = rows.select(*keys)
    if _is_auto_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    if dict(keys_df.dtypes)[keys[0]] in ("int", "bigint"):
        lookup_df = lookup_df.filter(_scan_filter(keys_df, keys[0]))
    return lookup_df.join(F.broadcast(keys_df), list(keys), "left_semi").select(
        *lookup_df.columns
    )


def _scan_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown predicate covering the values of ``key`` that Parquet can check against file statistics."""
    key_values = [
        value
        for (value,) in rows.select(key)
        .distinct()
        .limit(_MAX_LISTED_KEYS + 1)
        .collect()
    ]
    if len(key_values) <= _MAX_LISTED_KEYS:
        return F.col(key).isin(key_values)
    return F.col(key).between(*rows.select(F.min(key), F.max(key)).first())


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast threshold, in which case key skew does not matter."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to its group's summary, using a broadcast if the summary fits and a lookup join otherwise."""
    summary = checkpoint(summary)
    if fits_broadcast(summary):
        joined = rows.join(F.broadcast(summary), list(keys), "left")
    else:
        joined = lookup_join(rows, summary, keys, "left")
    return joined.select(
        *rows.columns, *(name for name in summary.columns if name not in keys)
    )

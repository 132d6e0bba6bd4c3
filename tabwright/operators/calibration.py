"""Calibrate scores to observed probabilities with exact isotonic regression.

Adjacent scores whose positive rates do not increase belong to the same step, regardless of the surrounding scores.
Each range partition is therefore pooled independently, and only the remaining steps are merged across partitions.
Few remain: steps have distinct rates, and ``n`` pairs allow at most about ``n ** (2 / 3)`` distinct rates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import register_pickle_by_value

_RANGES_PER_MERGE = 64
_STEP = ("model_name", "lowest_score", "highest_score", "n_pairs", "n_positive")


def fit_isotonic_calibration(pairs: DataFrame) -> DataFrame:
    """Fit a non-decreasing step function from ``score`` to ``actual`` for each ``model_name``.

    Returns one row per step: ``lowest_score``, ``highest_score``, ``n_pairs``, ``n_positive`` and the positive
    rate as ``probability``.
    """
    register_pickle_by_value()
    counts = pairs.groupBy("model_name", "score").agg(
        F.count("*").alias("n"), F.count_if("actual").alias("n_high")
    )
    steps = counts.select("model_name", "score", "score", "n", "n_high").toDF(*_STEP)
    schema = steps.schema.toNullable()
    sort_cols = _STEP[:2]
    steps = steps.repartitionByRange(*sort_cols)
    n_ranges = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        steps = steps.sortWithinPartitions(*sort_cols).mapInArrow(
            _pool_adjacent_violators, schema
        )
        if n_ranges == 1:
            return steps.withColumn("probability", F.expr("n_positive / n_pairs"))
        n_ranges = -(-n_ranges // _RANGES_PER_MERGE)
        target_partition = (F.spark_partition_id() / _RANGES_PER_MERGE).cast("int")
        repartitioned = (
            steps.withColumn("range", target_partition)
            .repartitionById(n_ranges, "range")
            .drop("range")
        )
        steps = repartitioned if n_ranges > 1 else steps.repartition("model_name")


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent steps with non-increasing rates, cross-multiplying integer counts to avoid rounding errors."""
    stack: list[tuple] = []
    for batch in batches:
        for model, min_score, max_score, n_pairs, n_positive in zip(
            *_pool_vectorized(batch), strict=True
        ):
            while (
                stack
                and stack[-1][0] == model
                and stack[-1][4] * n_pairs >= n_positive * stack[-1][3]
            ):
                _, min_score, _, prev_n_pairs, prev_n_positive = stack.pop()
                n_pairs = n_pairs + prev_n_pairs
                n_positive = n_positive + prev_n_positive
            stack.append((model, min_score, max_score, n_pairs, n_positive))
    if stack:
        yield pa.record_batch(list(map(list, zip(*stack, strict=True))), list(_STEP))


def _pool_vectorized(batch: pa.RecordBatch) -> list[list]:
    """Do most of the pooling in NumPy by merging steps where the rate strictly decreases or stays at 0 or 1."""
    names = batch["model_name"].dictionary_encode()
    model, min_score, max_score, n_pairs, n_positive = (
        col.to_numpy() for col in [names.indices, *batch.columns[1:]]
    )
    while True:
        rate = n_positive / n_pairs
        n_negative = n_pairs - n_positive
        merges = (model[1:] == model[:-1]) & (
            (rate[1:] < rate[:-1]) | (n_positive[1:] == 0) | (n_negative[:-1] == 0)
        )
        if merges.sum() <= len(model) // 10:
            numeric_cols = (
                col.tolist() for col in (min_score, max_score, n_pairs, n_positive)
            )
            return [names.dictionary.take(model).to_pylist(), *numeric_cols]
        starts = np.flatnonzero(np.append(True, ~merges))
        model, min_score, max_score = (
            model[starts],
            min_score[starts],
            np.maximum.reduceat(max_score, starts),
        )
        n_pairs, n_positive = np.add.reduceat(n_pairs, starts), np.add.reduceat(
            n_positive, starts
        )

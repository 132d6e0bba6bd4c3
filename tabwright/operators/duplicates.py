"""Detect duplicate records and deduplicate redelivered messages.

Comparisons are null-safe. Every operator aggregates map-side before shuffling, so a record with millions of
duplicates produces one row per task. Records are compared by SHA-256 digest to avoid shuffling wide rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import concat_digest
from tabwright.operators.joins import lookup_join, prepare_hash_join
from tabwright.operators.labelling import join_labels, clean_labels
from tabwright.session import checkpoint
from tabwright.sources.tables import stage_table


def find_first_occurrences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lowest ``row_id`` and the row count ``n_copies`` for each distinct combination of ``columns``."""
    groups = replace_with_digest(df, columns).groupBy("digest")
    return groups.agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("n_copies")
    ).drop("digest")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a numeric ``key``, assuming rows with the same key are identical.

    Streaming deduplication shuffles every row, so a frequently redelivered message would skew one task.
    Duplicates within an Arrow batch are therefore dropped before the shuffle. Only the key is sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[
            np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return stream.filter(is_first_in_batch.asNondeterministic()(key)).dropDuplicates(
        [key]
    )


def replace_with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with a single ``digest`` column."""
    return df.withColumn("digest", concat_digest(df.select(*columns).schema)).drop(
        *columns
    )


def count_duplicates(
    features: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Count ``duplicates`` (repeated rows, compared on ``columns`` and raw label) and ``n_unlabelled`` per group.

    Additional ``measures`` can aggregate each distinct record's ``count`` and first ``row_id``.
    """
    join_inputs = prepare_hash_join(
        replace_with_digest(features, columns), labels, "row_id", labels.count()
    )
    groups = join_labels(*join_inputs).groupBy("digest", "income", *by)
    record_counts = groups.agg(
        F.count("*").alias("count"), F.min("row_id").alias("row_id")
    )
    return record_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(count - 1), 0) as duplicates"),
        F.expr("coalesce(sum(if(income is null, count, 0)), 0) as n_unlabelled"),
        *measures,
    )


def find_duplicate_groups(
    features: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the row ID range, row count, batch count and label of each group of duplicates.

    Rows are compared on ``columns`` and raw label.
    """
    labelled = join_labels(replace_with_digest(features, columns), labels)
    groups = labelled.groupBy("digest", "income").agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("n_rows"),
        F.count_distinct("batch_id").alias("n_batches"),
    )
    return groups.filter("n_rows > 1").select(
        "first_row_id", "last_row_id", "n_rows", "n_batches", "income"
    )


def find_dropped_duplicates(
    features: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pair each row dropped by :func:`find_first_occurrences` with the retained row, including both cleaned labels."""
    digests = stage_table(
        replace_with_digest(features, columns).select("row_id", "digest"), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("row_id").alias("kept_row_id"), F.count("*").alias("n_rows")
    )
    duplicates = lookup_join(digests, groups.filter("n_rows > 1"), ["digest"])
    dropped = checkpoint(
        duplicates.filter("row_id > kept_row_id").select("row_id", "kept_row_id")
    )
    cleaned_labels = clean_labels(labels, "label")
    return (
        lookup_join(
            dropped,
            cleaned_labels.toDF("kept_row_id", "kept_label"),
            ["kept_row_id"],
            "left",
        )
        .join(cleaned_labels, "row_id", "left")
        .selectExpr(
            "row_id",
            "kept_row_id",
            "label",
            "kept_label",
            "(label != kept_label) is true as label_conflict",
        )
    )

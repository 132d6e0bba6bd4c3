"""Streaming validation, deduplication, encoding and drift monitoring for the feed of new and corrected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.functions.labels import clean_label, unwrap_label
from tabwright.functions.values import (
    UNKNOWN_MARKER,
    count_true,
    markers_to_null,
    record_digest,
)
from tabwright.operators.drift import category_distance
from tabwright.operators.duplicates import deduplicate_stream
from tabwright.operators.encoding import FeatureEncoder
from tabwright.operators.reshape import value_counts
from tabwright.operators.rules import NOT_NULL, RANGE, failure_count, is_invalid
from tabwright.sources.tables import read_table
from tabwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_counts_into_current,
    append_tables,
    computed_once,
    start_foreach_batch,
    upsert_aggregates,
    read_current,
    read_stream,
)

_CATEGORY_KEYS = ("sent_date", "feature", "value")


def _read_messages(
    spark: SparkSession, feed_path: str, pace: TriggerConfig, *columns: Column | str
) -> DataFrame:
    """Stream ``message_id`` and the given columns, deduplicated by ``message_id``. Only the IDs are kept in state."""
    feed_df = read_stream(spark, feed_path, census.FEED_DDL, pace).withColumn(
        "sent_date", F.col("sent_at").cast("date")
    )
    return deduplicate_stream(feed_df.select("message_id", *columns), "message_id")


def start_validation(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the messages that break a declared rule to ``quarantine``, and keep a tally per day."""
    table_spec = census.TABLE_SPEC

    @computed_once
    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        daily_counts_df = batch_df.groupBy("sent_date").agg(
            F.count("*").alias("n_messages"),
            F.count("invalid").alias("n_invalid"),
            *(
                F.sum(name).alias(name)
                for name in ("n_null_failures", "n_range_failures", "n_marked")
            ),
        )
        quarantine_df = batch_df.filter("invalid is not null").select(
            "message_id", "invalid.*"
        )
        append_tables({"quarantine": quarantine_df}, output_dir, batch_no)
        merge_counts_into_current(daily_counts_df, batch_no, output_dir, ["sent_date"])

    # Shuffle the full payload only for invalid messages; valid ones need just their counts.
    messages_df = _read_messages(
        spark,
        feed_path,
        pace,
        "sent_date",
        failure_count(table_spec, NOT_NULL).alias("n_null_failures"),
        failure_count(table_spec, RANGE).alias("n_range_failures"),
        count_true(f"{name} = '{UNKNOWN_MARKER}'" for name in table_spec.text).alias(
            "n_marked"
        ),
        F.when(
            is_invalid(table_spec),
            F.struct("row_id", "sent_at", *table_spec.names, "income"),
        ).alias("invalid"),
    )
    return start_foreach_batch(messages_df, output_dir, process_batch, pace)


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current daily counts from :func:`start_validation` and add a ``schema_valid`` flag."""
    return read_current(spark, output_dir, ["sent_date"]).withColumn(
        "schema_valid", F.col("n_invalid") == 0
    )


def start_deduplication(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate records by feature values, keeping the row with the lowest ``message_id`` even if it arrives last."""
    features = census.TABLE_SPEC.names
    label = clean_label(unwrap_label("income")).alias("label")
    first_message = F.min_by(
        F.struct("message_id", "row_id", "label", *features), "message_id"
    )
    deduplicated_df = (
        _read_messages(spark, feed_path, pace, "row_id", label, *features)
        .withColumns(markers_to_null(census.TABLE_SPEC.text))
        .groupBy(record_digest(features).alias("digest"))
        .agg(first_message.alias("first"), F.count("*").alias("n_messages"))
    )
    return upsert_aggregates(
        deduplicated_df.select("digest", "first.*", "n_messages"),
        output_dir,
        ["digest"],
        pace,
    )


def read_survivors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated records, each with its first message's ID and label, and its message count."""
    return read_current(spark, output_dir, ["digest"]).drop("digest")


def start_encoding(
    spark: SparkSession,
    feed_path: str,
    encoder_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Transform each message with a saved encoder and append it to ``encoded``. The encoder is never refitted."""
    encoder = FeatureEncoder.load(spark, encoder_path)

    @computed_once
    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_tables(
            {"encoded": encoder.transform(batch_df, ["message_id", "row_id"])},
            output_dir,
            batch_no,
        )

    messages_df = _read_messages(
        spark, feed_path, pace, "row_id", *encoder.encoding.features
    )
    return start_foreach_batch(
        messages_df.withColumns(markers_to_null(encoder.encoding.text)),
        output_dir,
        process_batch,
        pace,
    )


def read_encoded(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages encoded so far, one row per message."""
    return read_table(spark, f"{output_dir}/encoded")


def start_category_counts(
    spark: SparkSession,
    feed_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain message counts per day, text feature and category, for measuring drift against any baseline."""
    text_columns = census.TABLE_SPEC.text
    # Key columns cannot be null, so count all missing values under UNKNOWN_MARKER.
    messages_df = _read_messages(
        spark, feed_path, pace, "sent_date", *text_columns
    ).fillna(UNKNOWN_MARKER)
    return upsert_aggregates(
        value_counts(messages_df, text_columns, by=["sent_date"]),
        output_dir,
        _CATEGORY_KEYS,
        pace,
    )


def read_category_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current category counts, with missing values counted under a null ``value``."""
    return read_current(spark, output_dir, _CATEGORY_KEYS).withColumns(
        markers_to_null(["value"])
    )


def read_daily_drift(baseline_df: DataFrame, output_dir: str) -> DataFrame:
    """Compute each text feature's daily drift from ``baseline_df``, using the current category counts."""
    text_columns = census.TABLE_SPEC.text
    counts_df = read_category_counts(baseline_df.sparkSession, output_dir)
    return category_distance(
        counts_df,
        value_counts(
            baseline_df.withColumns(markers_to_null(text_columns)), text_columns
        ),
        "sent_date",
    )

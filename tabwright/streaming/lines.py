"""Streaming ingestion of raw source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.sources.lines import (
    OK,
    labels_and_quarantine,
    select_valid_features,
    parse_lines,
)
from tabwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_counts_into_current,
    append_tables,
    computed_once,
    start_foreach_batch,
    read_current,
    read_stream,
)


def start_landing(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Parse each line once, append it to ``features`` and ``labels`` or to ``quarantine``, and update line counts."""

    @computed_once
    def process_batch(parsed_df: DataFrame, batch_no: int) -> None:
        is_valid = F.col("status") == OK
        counts_df = parsed_df.groupBy("batch_id").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_valid).alias("n_landed"),
            F.count_if(~is_valid).alias("n_rejected"),
            F.count_if(is_valid & F.isnull("income")).alias("n_unlabelled"),
        )
        tables = {
            "features": select_valid_features(parsed_df, census.TABLE_SPEC),
            **labels_and_quarantine(parsed_df),
        }
        append_tables(tables, output_dir, batch_no)
        merge_counts_into_current(counts_df, batch_no, output_dir, ["batch_id"])

    lines_df = read_stream(spark, lines_path, census.SOURCE_LINES_DDL, pace)
    return start_foreach_batch(
        parse_lines(lines_df, census.TABLE_SPEC), output_dir, process_batch, pace
    )


def read_delivery_tally(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current total, ingested, rejected and unlabelled line counts per source ``batch_id``."""
    return read_current(spark, output_dir, ["batch_id"])

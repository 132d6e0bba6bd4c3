"""Readers for files whose rows have no key and are identified only by position: text downloads and DataFrame dumps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.joins import join_group_summary
from tabwright.operators.running import running_totals
from tabwright.sources.locations import resolve_input_path
from tabwright.sources.tables import stage_table


def number_in_file_order(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number, ordered by file name and position, and a per-file ``batch_id`` to a file scan.

    File names use natural sort order, so ``part.2`` comes before ``part.10``.

    Spark does not guarantee row order, so call this before any shuffle. Rows are numbered within each file block
    and offset by the row count of preceding blocks, so the result does not depend on how files are split into tasks.
    """
    indexed_df = scan_df.selectExpr(
        "*",
        "_metadata.file_path as _file",
        "_metadata.file_block_start as _block",
        "monotonically_increasing_id() as _no",
    )
    return _add_global_row_numbers(
        stage_table(indexed_df, "numbering"),
        ["_file", "_block"],
        output_col,
        scan_df.columns,
    )


def number_parquet_rows(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Number Parquet rows like ``number_in_file_order``, using the per-file row index to avoid staging a copy."""
    indexed_df = scan_df.selectExpr(
        "*", "_metadata.file_path as _file", "_metadata.row_index as _no"
    )
    return _add_global_row_numbers(indexed_df, ["_file"], output_col, scan_df.columns)


def _add_global_row_numbers(
    df: DataFrame, block_keys: list[str], output_col: str, columns: list[str]
) -> DataFrame:
    """Convert the per-block index ``_no`` into a consecutive row number across all blocks."""
    block_stats_df = df.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("_no").alias("first_no")
    )
    totals_df = running_totals(
        block_stats_df.withColumn("rank", _zero_pad_numbers("_file")),
        [],
        ["rank", *block_keys],
        ["n"],
    )
    offsets_df = totals_df.select(*block_keys, F.expr("n_before - first_no as _offset"))
    return join_group_summary(df, offsets_df, block_keys).select(
        F.expr("_no + _offset").alias(output_col),
        F.xxhash64("_file").alias("batch_id"),
        *columns
    )


def _zero_pad_numbers(path: str) -> Column:
    """Build a natural sort key by zero-padding each number in the ``path`` column to at least 20 digits."""
    padded = F.regexp_replace(
        F.coalesce(F.try_url_decode(path), path), "[0-9]+", "0" * 20 + "$0"
    )
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files as ``line_id``, ``batch_id`` and ``raw_line`` columns."""
    numbered_df = number_in_file_order(
        spark.read.text(resolve_input_path(spark, path).path, lineSep="\n"), "line_id"
    )
    return numbered_df.withColumnRenamed("value", "raw_line")

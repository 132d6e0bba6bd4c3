"""Stage 1: ingest the source data into a features table and a labels table, both keyed by ``row_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.errors import InputError
from tabwright.session import run_concurrently
from tabwright.sources.lines import (
    labels_and_quarantine,
    select_valid_features,
    parse_lines,
)
from tabwright.sources.locations import new_version
from tabwright.sources.positional import number_parquet_rows, read_text_lines
from tabwright.sources.tables import (
    read_labels,
    read_table,
    stage_table,
    write_table,
    write_tables,
)
from tabwright.specs import TableSpec

# pandas stores any index other than a RangeIndex as a column with this name.
_PANDAS_INDEX = "__index_level_0__"


def ingest(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    text_files: bool = False,
    table: TableSpec = census.TABLE_SPEC,
) -> DataFrame:
    """Write ``features``, ``labels`` and a ``quarantine`` table of malformed lines, replacing any previous output.

    The input is a table of lines or, with ``text_files``, the raw text files. Returns the line count per raw label,
    with the counts of ingested rows, features and rejected lines.
    """
    columns = ["line_id", "batch_id", "raw_line"]
    lines = (
        read_text_lines(spark, lines_path)
        if text_files
        else read_table(spark, lines_path, columns)
    )
    parsed_df = parse_lines(lines, table)
    with new_version(spark, output_dir) as version:
        # Write the wide feature rows directly. Stage only the remaining columns, to split into labels and quarantine.
        _, written_tables = run_concurrently(
            spark,
            lambda: write_table(
                select_valid_features(parsed_df, table), version / "features"
            ),
            lambda: write_tables(
                labels_and_quarantine(
                    stage_table(parsed_df.drop(*table.names), "lines")
                ),
                version,
            ),
        )
    return _build_ingest_summary(
        written_tables["labels"],
        len(table.columns),
        written_tables["quarantine"].count(),
    )


def ingest_unkeyed_tables(
    spark: SparkSession, features_path: str, labels_path: str, output_dir: str
) -> DataFrame:
    """Ingest two Parquet tables that are aligned by row position but have no join key, as written by pandas.

    A row's position becomes its ``row_id``, hyphens in column names become underscores, and the single column
    of the labels table becomes ``income``. Raises ``InputError`` if the row counts differ. Returns the same
    summary as :func:`ingest`.
    """
    features, labels = (
        read_table(spark, path).drop(_PANDAS_INDEX)
        for path in (features_path, labels_path)
    )
    if len(labels.columns) != 1:
        raise InputError(
            f"The table {labels_path} must have exactly one column, but has {labels.columns}."
        )
    n_records, n_labels = run_concurrently(spark, features.count, labels.count)
    if n_records != n_labels:
        raise InputError(
            f"The tables cannot be matched by position: {n_records} records but {n_labels} labels."
        )
    keyed_df = number_parquet_rows(features, "row_id")
    tables = {
        "features": keyed_df.toDF(
            *(name.replace("-", "_") for name in keyed_df.columns)
        ),
        "labels": number_parquet_rows(labels, "row_id")
        .drop("batch_id")
        .toDF("row_id", "income"),
    }
    with new_version(spark, output_dir) as version:
        write_tables(tables, version)
    return _build_ingest_summary(
        read_labels(spark, f"{version}/labels"), len(features.columns), n_rejected=0
    )


def _build_ingest_summary(
    labels: DataFrame, n_features: int, n_rejected: int
) -> DataFrame:
    return (
        labels.where("income is not null")
        .groupBy("income")
        .agg(
            F.count("*").alias("n_lines"),
            F.lit(labels.count()).cast("bigint").alias("n_rows"),
            F.lit(n_features).alias("n_features"),
            F.lit(n_rejected).cast("bigint").alias("n_rejected"),
        )
    )

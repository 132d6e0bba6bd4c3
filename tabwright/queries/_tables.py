"""Helpers for locating and loading the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.functions.values import markers_to_null
from tabwright.models.training import prepare_examples
from tabwright.sources.tables import read_table


def get_table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, get_table_path(data_dir, table))


def load_train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned training records, used to fit encoders and as the drift baseline."""
    return load(spark, data_dir, "split_records").filter("split = 'train'")


def load_model_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the processed rows that are valid model inputs, across all splits."""
    return prepare_examples(
        load(spark, data_dir, "model_inputs"), census.MODEL_FEATURES
    )


def without_markers(records: DataFrame) -> DataFrame:
    return records.withColumns(markers_to_null(census.TABLE_SPEC.text))

"""Model interpretation: per-prediction feature attribution and score calibration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.errors import MissingInputError
from tabwright.functions.values import all_finite
from tabwright.models.explanation import explain
from tabwright.models.terms import load_models
from tabwright.operators.calibration import fit_isotonic_calibration
from tabwright.operators.prediction_log import build_score_label_pairs
from tabwright.sources.locations import new_version
from tabwright.sources.tables import (
    read_labels,
    read_split_rows,
    read_table,
    require_columns,
    write_table,
)


def explain_table(
    spark: SparkSession,
    input_path: str,
    models_path: str,
    output_dir: str,
    model_name: str = census.GLOBAL_MODEL.name,
    features: Sequence[str] = census.MODEL_FEATURES,
) -> DataFrame:
    """Write ``contributions``: each feature's contribution to one model's margin, per row with all-finite features.

    Contributions are exact Shapley values, using the train rows as the background dataset.
    """
    models = load_models(spark, models_path, features, [model_name])
    if not models:
        raise MissingInputError(
            f"Input not found: {models_path} holds no usable model named {model_name}."
        )
    df = read_split_rows(spark, input_path)
    require_columns(df, features, f"The table {input_path}")
    complete_df = df.filter(all_finite(*features))
    contributions = explain(
        complete_df, complete_df.filter("split = 'train'"), models[0], features
    )
    with new_version(spark, output_dir) as version:
        return write_table(contributions, version / "contributions")


def calibrate(
    spark: SparkSession, log_path: str, labels_path: str, output_dir: str
) -> DataFrame:
    """Write ``calibration``: each model's score ranges and their observed positive rates."""
    calibration = fit_isotonic_calibration(
        build_score_label_pairs(
            read_table(spark, log_path), read_labels(spark, labels_path)
        )
    )
    with new_version(spark, output_dir) as version:
        return write_table(calibration, version / "calibration")

"""Diagnostics to run before trusting a high macro F1: train/test drift detection and model smoke tests."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.models.inspection import smoke_test
from tabwright.models.terms import read_models
from tabwright.models.training import prepare_examples
from tabwright.operators.drift import ks_between_splits
from tabwright.sources.locations import new_version
from tabwright.sources.tables import read_split_rows, require_columns, write_table

# Threshold on the KS distance rather than on a p-value, which would flag every feature on large tables.
MAX_DISTANCE = 0.1

# Scores below the minimum variance are effectively constant. Scores fitted to -1/+1 targets should not exceed
# the maximum.
MIN_VARIANCE = 1e-6
MAX_VARIANCE = 1.0


def check_drift(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    max_distance: float = MAX_DISTANCE,
    features: Sequence[str] = census.MODEL_FEATURES,
) -> DataFrame:
    """Write ``drift``: each encoded feature's train/test Kolmogorov-Smirnov distance and pass/fail result.

    A feature with no values in one of the splits has no distance and fails the check.
    """
    df = read_split_rows(spark, input_path)
    require_columns(df, features, f"The table {input_path}")
    results = ks_between_splits(df, features).withColumn(
        "passed", (F.col("ks") <= max_distance).eqNullSafe(True)
    )
    with new_version(spark, output_dir) as version:
        return write_table(results, version / "drift")


def check_models(
    spark: SparkSession,
    test_path: str,
    models_path: str,
    output_dir: str,
    min_variance: float = MIN_VARIANCE,
    max_variance: float = MAX_VARIANCE,
    features: Sequence[str] = census.MODEL_FEATURES,
    margin_models: Collection[str] = census.MARGIN_MODELS,
) -> DataFrame:
    """Write ``models``: whether each saved model loads, scores every test row, and has score variance within bounds."""
    test_df = read_split_rows(spark, test_path, only="test")
    available_features = [name for name in features if name in test_df.columns]
    checks = smoke_test(
        prepare_examples(test_df, available_features),
        read_models(spark, models_path),
        available_features,
        margin_models,
    )
    is_stable = (
        F.col("score_variance").between(min_variance, max_variance).eqNullSafe(True)
    )
    results = checks.withColumns(
        {"stable": is_stable, "passed": F.col("intact") & is_stable}
    )
    with new_version(spark, output_dir) as version:
        return write_table(results, version / "models")

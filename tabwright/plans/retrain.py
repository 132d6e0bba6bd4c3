"""Convenience workflows that train and gate a model, either after merging a change feed or from a pre-split table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from tabwright import census
from tabwright.models.scoring import predict
from tabwright.models.terms import read_models
from tabwright.operators.gating import MIN_F1
from tabwright.plans.upserts import merge_feed
from tabwright.plans.workflow import (
    Settings,
    read_gate_results,
    run_stages,
    stages_from_splits,
    stages_from_tables,
)
from tabwright.sources.class_names import read_classes
from tabwright.sources.tables import read_split_rows, read_table
from tabwright.specs import BoostingSpec, EncodingSpec


def retrain_on_feed(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    feed_path: str,
    work_dir: str,
    min_f1: float = MIN_F1,
    n_trees: int = BoostingSpec.n_trees,
) -> DataFrame:
    """Merge the feed into ``store``, validate, clean and split the data, then retrain and gate the global model.

    No stages are rerun if the feed changes no records. Returns the model's test metrics and gate result.
    """
    store_dir = f"{work_dir}/store"
    spec = replace(census.GLOBAL_MODEL, boosting=BoostingSpec(n_trees))
    merge_feed(spark, features_path, labels_path, feed_path, store_dir)
    settings = Settings(models=(spec,), min_f1=min_f1)
    run_stages(
        spark,
        stages_from_tables(
            f"{store_dir}/features", f"{store_dir}/labels", work_dir, settings
        ),
    )
    return read_gate_results(spark, work_dir)


def train_on_table(
    spark: SparkSession,
    table_path: str,
    label_column: str,
    work_dir: str,
    min_f1: float = MIN_F1,
    n_trees: int = BoostingSpec.n_trees,
    encoding: EncodingSpec | None = None,
) -> DataFrame:
    """Run the encode, train, evaluate and gate stages on any table with ``row_id``, ``split`` and a binary label.

    The label may be a string, array or struct, and its classes are inferred from the train rows. If ``encoding``
    is omitted, census tables use the default census encoding; for other tables, numeric columns are scaled and
    string columns are ordinal-encoded. Returns the model's test metrics and gate result.
    """
    encoding = encoding or _infer_encoding_spec(
        read_table(spark, table_path).drop("row_id", "split", label_column)
    )
    spec = replace(
        census.GLOBAL_MODEL,
        features=tuple(encoding.features),
        boosting=BoostingSpec(n_trees),
    )
    settings = Settings(classes=None, encoding=encoding, models=(spec,), min_f1=min_f1)
    run_stages(spark, stages_from_splits(table_path, work_dir, settings, label_column))
    return read_gate_results(spark, work_dir)


def read_scored_rows(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return a completed workflow's processed rows with the ``score`` and ``predicted`` class from its global model."""
    (model,) = read_models(spark, f"{work_dir}/train", [census.GLOBAL_MODEL.name])
    return predict(
        read_split_rows(spark, f"{work_dir}/features"),
        model,
        read_classes(spark, f"{work_dir}/train"),
    )


def _infer_encoding_spec(features: DataFrame) -> EncodingSpec:
    if set(census.MODEL_FEATURES) <= set(features.columns):
        return census.ENCODING_SPEC
    # The pipeline reserves ``income`` for the label column, so exclude any feature with that name.
    fields = [field for field in features.schema if field.name.lower() != "income"]
    return EncodingSpec(
        scaled=tuple(
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ),
        ordinal=tuple(
            field.name for field in fields if isinstance(field.dataType, StringType)
        ),
    )

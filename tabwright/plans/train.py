"""Stage 5: train and save the models."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright import census
from tabwright.errors import InputError
from tabwright.functions.labels import INCOME
from tabwright.models.terms import Model, read_models, read_specs, save_models
from tabwright.models.training import fit_models, prepare_examples
from tabwright.sources.class_names import read_classes, save_classes
from tabwright.sources.locations import current_version, new_version
from tabwright.sources.tables import read_split_rows, require_columns
from tabwright.specs import Classes, ModelSpec

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    specs: Sequence[ModelSpec] = census.MODELS,
    features: Sequence[str] = census.MODEL_FEATURES,
    only: Sequence[str] | None = None,
) -> list[Model]:
    """Fit the models in ``specs`` on the processed train rows and save them together.

    To keep them comparable, all models are trained on the same rows: those in which all ``features`` are finite.
    If ``only`` is set, just the named models are fitted; other models already in ``model_dir`` are preserved.
    """
    specs_by_name = {spec.name: spec for spec in specs}
    if unknown_names := set(only or ()) - set(specs_by_name):
        raise InputError(f"There is no model named {', '.join(sorted(unknown_names))}.")
    train_df = read_split_rows(spark, input_path, only="train")
    require_columns(train_df, features, f"The table {input_path}")
    classes = read_classes(spark, input_path)
    selected_specs = [spec for spec in specs if not only or spec.name in only]
    models = fit_models(prepare_examples(train_df, features, classes), selected_specs)
    if only and (version := current_version(spark, model_dir)):
        retained_specs = {
            name: spec for name, spec in read_specs(version).items() if name not in only
        }
        models += read_models(spark, version.path, list(retained_specs))
        specs_by_name |= retained_specs
    publish_models(
        spark,
        model_dir,
        [specs_by_name[model.name] for model in models],
        models,
        classes,
    )
    return models


def publish_models(
    spark: SparkSession,
    model_dir: str,
    specs: Sequence[ModelSpec],
    models: Sequence[Model],
    classes: Classes = INCOME,
) -> None:
    """Publish the models and their class names as the current version of ``model_dir``."""
    with new_version(spark, model_dir) as version:
        save_models(version, specs, models)
        save_classes(version, classes)
    log.info("Saved %s in %s.", ", ".join(model.name for model in models), version)

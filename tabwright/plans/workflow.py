"""Run the pipeline stages in order, skipping any that already completed with the same inputs and settings.

A completed stage writes a fingerprint of its input files and settings next to its output. This supports both
resuming an interrupted run and rerunning only the stages affected by new data or changed settings.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import __version__, census
from tabwright.functions import confusion
from tabwright.functions.labels import INCOME, is_positive
from tabwright.operators.gating import MIN_F1
from tabwright.operators.splitting import SEED, TEST_FRACTION
from tabwright.plans.clean import clean
from tabwright.plans.evaluate import COMBINED_METRICS_FILE, evaluate
from tabwright.plans.features import encode
from tabwright.plans.gate import gate
from tabwright.plans.ingest import ingest
from tabwright.plans.train import train
from tabwright.plans.validate import validate
from tabwright.sources.class_names import read_classes
from tabwright.sources.locations import current_version, resolve_input_path, new_version
from tabwright.sources.tables import compute_files_fingerprint, read_table
from tabwright.specs import EncodingSpec, ModelSpec, TableSpec

log = logging.getLogger(__name__)

STAGE_NAMES = ("ingest", "validate", "clean", "features", "train", "evaluate", "gate")


@dataclass(frozen=True)
class Settings:
    """Pipeline configuration that, together with the input data, determines the stage outputs.

    ``classes`` names the negative and positive classes; records with other labels are excluded. If it is None,
    the data must have exactly two labels, and the one that sorts last is the positive class.
    """

    text_files: bool = False
    table: TableSpec = census.TABLE_SPEC
    classes: Sequence[str] | None = INCOME
    test_share: float = TEST_FRACTION
    seed: int = SEED
    encoding: EncodingSpec = census.ENCODING_SPEC
    models: tuple[ModelSpec, ...] = census.MODELS
    min_f1: float = MIN_F1


@dataclass(frozen=True)
class Stage:
    """A job and its arguments, invoked as ``job(spark, *inputs, output_dir, **settings)``."""

    name: str
    job: Callable[..., Any]
    inputs: Sequence[str]
    output_dir: str
    settings: dict[str, Any] = field(default_factory=dict)


def stages_from_lines(
    lines_path: str, work_dir: str, settings: Settings
) -> list[Stage]:
    """Build all seven stages. Each writes to a subdirectory of ``work_dir`` named after the stage."""
    ingest_dir = f"{work_dir}/ingest"
    ingest_settings = {"text_files": settings.text_files, "table": settings.table}
    ingest_stage = Stage("ingest", ingest, [lines_path], ingest_dir, ingest_settings)
    return [
        ingest_stage,
        *stages_from_tables(
            f"{ingest_dir}/features", f"{ingest_dir}/labels", work_dir, settings
        ),
    ]


def stages_from_tables(
    features_path: str, labels_path: str, work_dir: str, settings: Settings
) -> list[Stage]:
    """Build the six stages that run after the raw tables have been ingested."""
    raw_paths = [features_path, labels_path]
    clean_settings = {
        "backup_dir": f"{work_dir}/clean_backup",
        "test_share": settings.test_share,
        "seed": settings.seed,
        "classes": settings.classes and tuple(settings.classes),
        "write_labelled": True,
        "table": settings.table,
    }
    return [
        Stage(
            "validate",
            _validate_into_folder,
            raw_paths,
            f"{work_dir}/validate",
            {"table": settings.table},
        ),
        Stage("clean", clean, raw_paths, f"{work_dir}/clean", clean_settings),
        *stages_from_splits(f"{work_dir}/clean", work_dir, settings),
    ]


def stages_from_splits(
    path: str, work_dir: str, settings: Settings, label_column: str | None = None
) -> list[Stage]:
    """Build the four stages that run after the train/test split, whether made by the clean stage or upstream."""
    features_dir, model_dir, metrics_dir = (
        f"{work_dir}/{name}" for name in ("features", "train", "evaluate")
    )
    features = settings.encoding.features
    model_names = [model.name for model in settings.models]
    encode_settings = {
        "zero_undefined_logs": True,
        "write_labelled": True,
        "encoding": settings.encoding,
        "classes": settings.classes and tuple(settings.classes),
        "label_column": label_column,
    }
    gate_settings = {"min_f1": settings.min_f1, "json_files": True}
    return [
        Stage("features", encode, [path], features_dir, encode_settings),
        Stage(
            "train",
            train,
            [features_dir],
            model_dir,
            {"specs": settings.models, "features": features},
        ),
        Stage(
            "evaluate",
            evaluate,
            [features_dir, model_dir],
            metrics_dir,
            {"features": features, "names": model_names},
        ),
        Stage(
            "gate",
            gate,
            [f"{metrics_dir}/{COMBINED_METRICS_FILE}"],
            f"{work_dir}/gate",
            gate_settings,
        ),
    ]


def _validate_into_folder(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    output_dir: str,
    table: TableSpec,
) -> None:
    with new_version(spark, output_dir) as version:
        validate(spark, features_path, labels_path, f"{version}/report.json", table)


def run_stages(spark: SparkSession, stages: Sequence[Stage]) -> list[str]:
    """Run the stages in order, skipping those that are up to date, and return the names of those that ran."""
    executed_stages = []
    for stage in stages:
        cache_key = (
            __version__,
            [compute_files_fingerprint(spark, path) for path in stage.inputs],
            stage.settings,
        )
        fingerprint = (
            f"_FINGERPRINT-{hashlib.sha256(repr(cache_key).encode()).hexdigest()}"
        )
        version = current_version(spark, stage.output_dir)
        if version is not None and (version / fingerprint).exists():
            log.info("Stage %s is up to date in %s.", stage.name, version)
            continue
        log.info("Running stage %s.", stage.name)
        stage.job(spark, *stage.inputs, stage.output_dir, **stage.settings)
        metadata = {
            "inputs": stage.inputs,
            "settings": {name: repr(value) for name, value in stage.settings.items()},
        }
        (current_version(spark, stage.output_dir) / fingerprint).write_json(metadata)
        executed_stages.append(stage.name)
    return executed_stages


def read_gate_results(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read each model's test counts, metrics and quality gate result from a completed workflow's outputs.

    A model that could not be scored fails the gate and has null counts and metrics.
    """
    counts = read_table(spark, f"{work_dir}/evaluate/confusion")
    classes = read_classes(spark, f"{work_dir}/train")
    confusion_counts = (
        counts.withColumns(
            {
                "actual": is_positive("truth", classes),
                "called": is_positive("predicted", classes),
            }
        )
        .groupBy("model_name")
        .agg(
            *(
                F.expr(f"sum(if({condition}, n_pairs, 0)) as {cell}")
                for cell, condition in confusion.CONFUSION_CELLS.items()
            )
        )
    )
    results_schema = (
        "details map<string, struct<passed: boolean, metrics: struct<roc_auc: double>>>"
    )
    results = spark.read.json(
        resolve_input_path(spark, f"{work_dir}/gate/results").path,
        schema=results_schema,
    )
    model_results = results.select(F.explode("details").alias("model_name", "verdict"))
    return model_results.join(confusion_counts, "model_name", "left").select(
        "model_name",
        F.lit(read_table(spark, f"{work_dir}/features/train_labels").count())
        .cast("bigint")
        .alias("n_train"),
        confusion.n_pairs().alias("n_test"),
        *confusion.CONFUSION_CELLS,
        confusion.accuracy(),
        confusion.f1_macro(),
        "verdict.metrics.roc_auc",
        "verdict.passed",
    )

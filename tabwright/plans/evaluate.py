"""Stage 6: score the test rows with the saved models and write their metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.errors import MissingInputError
from tabwright.models.scoring import predict_per_model
from tabwright.models.terms import (
    Model,
    sanitize_model_name,
    read_models,
    split_usable_models,
)
from tabwright.models.training import prepare_examples
from tabwright.operators.classification import (
    binary_metrics,
    class_metrics,
    confusion_counts,
    build_classification_report,
)
from tabwright.operators.gating import MIN_F1
from tabwright.operators.prediction_log import (
    RUN_MODEL_KEYS,
    build_prediction_label_pairs,
)
from tabwright.operators.ranking import F1_ROUND_DECIMALS, exact_auc
from tabwright.session import checkpoint, run_concurrently, create_small_df
from tabwright.sources.class_names import read_classes
from tabwright.sources.locations import Location, new_version
from tabwright.sources.metric_files import ClassReportPlaceholder, write_metric_files
from tabwright.sources.tables import (
    read_labels,
    read_split_rows,
    read_table,
    write_table,
)
from tabwright.specs import Classes

COMBINED_METRICS_FILE = "metrics.json"
NO_TEST_ROWS_REASON = "has no test rows to score"


def evaluate(
    spark: SparkSession,
    test_path: str,
    models_path: str,
    output_dir: str,
    features: Sequence[str] = census.MODEL_FEATURES,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the saved models in one pass over the test rows and return the metrics per model and label.

    Writes ``metrics_<model>.json`` per model, the combined ``metrics.json``, the tables ``confusion`` and
    ``class_metrics``, and ``left_out.json`` with the models that could not be scored and why. If ``names`` is set,
    only those models are evaluated and all are required: each must exist, and one that cannot be scored gets an
    entry with a null macro F1 and the reason, which fails the quality gate.
    """
    saved_models = read_models(spark, models_path, names)
    if missing_names := set(names or ()) - {model.name for model in saved_models}:
        raise MissingInputError(
            f"Input not found: {models_path} holds no model named {', '.join(sorted(missing_names))}."
        )
    test_df = read_split_rows(spark, test_path, only="test")
    classes = read_classes(spark, models_path)
    available_features = [name for name in features if name in test_df.columns]
    models, skip_reasons = split_usable_models(saved_models, available_features)
    prediction_counts = count_predictions(
        prepare_examples(test_df, available_features, classes), models, classes
    )

    with new_version(spark, output_dir) as version:
        metrics, entries = write_metric_tables(prediction_counts, version)
        skip_reasons |= {
            model.name: NO_TEST_ROWS_REASON
            for model in models
            if model.name not in entries
        }
        entries |= {
            name: build_unscored_entry(name, skip_reasons[name])
            for name in names or ()
            if name in skip_reasons
        }
        files = {
            f"metrics_{sanitize_model_name(name)}.json": entry
            for name, entry in entries.items()
        }
        write_metric_files(
            version,
            files | {COMBINED_METRICS_FILE: entries},
            build_classification_report(metrics, ["model_name"]),
        )
        (version / "left_out.json").write_json(skip_reasons)
    return metrics


def count_predictions(
    examples: DataFrame, models: Sequence[Model], classes: Classes
) -> DataFrame:
    """Count the examples (``n``) per model, margin (``score``) and true label (``truth``).

    A model produces far fewer distinct margins than rows, so predictions are aggregated during scoring and never
    materialized per row.
    """
    predictions = predict_per_model(examples, models, classes=classes)
    pairs = predictions.selectExpr(
        "model_name", "income as truth", "predicted", "actual", "margin as score"
    )
    return checkpoint(pairs.groupBy(*pairs.columns).agg(F.count("*").alias("n")))


def write_metric_tables(
    prediction_counts: DataFrame, folder: Location
) -> tuple[DataFrame, dict[str, dict]]:
    """Write ``confusion`` and ``class_metrics``; return the class metrics and each model's metrics file entry."""
    confusion, auc_df = run_concurrently(
        folder.spark,
        lambda: write_table(
            confusion_counts(prediction_counts, ["model_name"], weight="n"),
            folder / "confusion",
        ),
        lambda: exact_auc(prediction_counts, ["model_name"], weight="n").select(
            "model_name", "roc_auc"
        ),
    )
    per_class_df = class_metrics(confusion, ["model_name"])
    overall_df = per_class_df.groupBy("model_name").agg(
        F.expr("sum(n_correct) / sum(support) as accuracy"),
        F.avg("class_f1").alias("f1_macro"),
    )
    # Safe to collect: there is only one row per loaded model.
    summary_df = overall_df.join(auc_df, "model_name")
    summary_rows = sorted(summary_df.collect())
    per_model_df = F.broadcast(
        create_small_df(folder.spark, summary_rows, summary_df.schema.toDDL())
    )
    metrics = write_table(
        per_class_df.join(per_model_df, "model_name").drop("n_correct"),
        folder / "class_metrics",
    )
    reports = {
        row.model_name: {
            "classification_report": ClassReportPlaceholder(
                row.model_name, row.accuracy
            )
        }
        for row in summary_rows
    }
    return metrics, {
        row.model_name: row.asDict() | reports[row.model_name] for row in summary_rows
    }


def build_unscored_entry(model_name: str, reason: str) -> dict:
    """Build the metrics entry for a required model that could not be scored."""
    return {
        "model_name": model_name,
        "f1_macro": None,
        "reason": f"The model {reason}.",
    }


def evaluate_log(
    spark: SparkSession,
    log_path: str,
    labels_path: str,
    output_dir: str,
    min_f1: float = MIN_F1,
) -> DataFrame:
    """Evaluate each scoring run's models against the quality gate; write ``runs``, one JSON record per run."""
    pairs = build_prediction_label_pairs(
        read_table(spark, log_path), read_labels(spark, labels_path)
    )
    metrics = binary_metrics(pairs, RUN_MODEL_KEYS).withColumn(
        "passed", F.round("f1_macro", F1_ROUND_DECIMALS) >= min_f1
    )
    metrics_struct = F.struct("n_pairs", "accuracy", "f1_macro", "roc_auc", "passed")
    # Metrics are already aggregated to one row per run and model, so collect_list stays small.
    metrics_by_model = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model_name", metrics_struct)))
    )
    runs = checkpoint(
        metrics.groupBy("run_id").agg(
            F.every("passed").alias("run_passed"), metrics_by_model.alias("models")
        )
    )
    with new_version(spark, output_dir) as version:
        runs.write.json(f"{version}/runs", ignoreNullFields=False)
    per_model_df = runs.select(
        "run_id", "run_passed", F.explode("models").alias("model_name", "figures")
    )
    return per_model_df.select(*RUN_MODEL_KEYS, "figures.*", "run_passed")

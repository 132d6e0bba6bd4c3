"""Release quality gate: every model that a release requires must be scored and meet the macro F1 threshold."""

from collections import Counter
from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.functions.labels import class_name
from tabwright.functions.values import all_finite
from tabwright.models.terms import Model, collect_model_parts, models_from_terms
from tabwright.models.training import prepare_examples
from tabwright.operators.classification import build_classification_report
from tabwright.operators.gating import MIN_F1
from tabwright.operators.ranking import F1_ROUND_DECIMALS
from tabwright.plans.evaluate import (
    COMBINED_METRICS_FILE,
    NO_TEST_ROWS_REASON,
    count_predictions,
    build_unscored_entry,
    write_metric_tables,
)
from tabwright.session import create_small_df
from tabwright.sources.class_names import read_classes
from tabwright.sources.locations import new_version
from tabwright.sources.metric_files import write_metric_files
from tabwright.sources.tables import read_split_rows, read_table

_VERDICTS_DDL = (
    "model_id bigint, release_id bigint, model_name string, scored boolean, f1_macro double, passed boolean, "
    "release_passed boolean"
)


def gate_releases(
    spark: SparkSession,
    test_path: str,
    releases_path: str,
    terms_path: str,
    output_dir: str,
    min_f1: float = MIN_F1,
    features: Sequence[str] = census.MODEL_FEATURES,
) -> DataFrame:
    """Evaluate the models of all releases in one pass over the test rows and return a gate result per model.

    ``releases_path`` lists each ``model_id`` with its ``release_id``, ``model_name`` and ``features``, and
    ``terms_path`` holds their terms. A model that cannot be scored fails only its own release. Each release
    gets a directory with a ``metrics.json`` and a ``gate.json`` covering all of its models.
    """
    releases_df = read_table(
        spark, releases_path, ["model_id", "release_id", "model_name", "features"]
    )
    required_models = sorted(
        collect_model_parts(releases_df, "required models"),
        key=lambda row: (row.release_id, row.model_id),
    )
    terms = read_table(spark, terms_path, ["model_id"]).join(
        releases_df, "model_id", "left_semi"
    )
    # Model names are not unique across releases, so key models by id until the files are written.
    saved_models = {
        model.name: model
        for model in models_from_terms(
            terms.withColumn("model_name", F.expr("string(model_id)"))
        )
    }
    test_df = read_split_rows(spark, test_path, only="test")
    classes = read_classes(spark, test_path)
    available_features = [name for name in features if name in test_df.columns]
    errors = {
        str(row.model_id): _get_model_error(
            row, saved_models.get(str(row.model_id)), available_features
        )
        for row in required_models
    }

    examples = prepare_examples(test_df, available_features, classes).withColumn(
        "income", class_name("actual", classes)
    )
    prediction_counts = count_predictions(
        examples,
        [saved_models[key] for key, error in errors.items() if not error],
        classes,
    )
    non_finite_ids = [
        key
        for (key,) in prediction_counts.filter(~all_finite("score"))
        .select("model_name")
        .distinct()
        .collect()
    ]
    errors |= dict.fromkeys(non_finite_ids, "gives margins that are not finite")

    result_rows, files = [], {}
    with new_version(spark, output_dir) as version:
        metrics, scored_entries = write_metric_tables(
            prediction_counts.filter(~F.col("model_name").isin(non_finite_ids)), version
        )
        entries = {
            key: scored_entries.get(key)
            or build_unscored_entry(key, error or NO_TEST_ROWS_REASON)
            for key, error in errors.items()
        }
        for release_id, release_rows in groupby(
            required_models, key=lambda row: row.release_id
        ):
            rows_by_name = _index_by_unique_name(list(release_rows))
            report = {
                name: entries[str(row.model_id)] | {"model_name": row.model_name}
                for name, row in rows_by_name.items()
            }
            release_result = _gate_result(report, min_f1)
            files[f"release_{release_id}/{COMBINED_METRICS_FILE}"] = report
            (version / f"release_{release_id}/gate.json").write_json(release_result)
            for row, model_result in zip(
                rows_by_name.values(), release_result["details"].values(), strict=True
            ):
                gate_fields = (
                    model_result["scored"],
                    model_result["f1_macro"],
                    model_result["passed"],
                    release_result["passed"],
                )
                result_rows.append(
                    (row.model_id, release_id, row.model_name, *gate_fields)
                )
        write_metric_files(
            version, files, build_classification_report(metrics, ["model_name"])
        )
    return create_small_df(spark, result_rows, _VERDICTS_DDL)


def _get_model_error(
    release_row: Row, model: Model | None, available_features: Collection[str]
) -> str | None:
    declared_features = set(release_row.features or ())
    if model is None:
        return "has no terms"
    if missing_features := declared_features - set(available_features):
        return f"lists features that the table lacks: {', '.join(sorted(map(repr, missing_features)))}"
    if (
        undeclared_features := (model.features & set(available_features))
        - declared_features
    ):
        return f"uses features that it does not list: {', '.join(sorted(undeclared_features))}"
    return model.defect(declared_features)


def _index_by_unique_name(release_rows: Sequence[Row]) -> dict[str, Row]:
    """Index a release's rows by model name, appending the model id to disambiguate duplicate names."""
    name_counts = Counter(row.model_name for row in release_rows)
    return {
        row.model_name
        + (f"#{row.model_id}" if name_counts[row.model_name] > 1 else ""): row
        for row in release_rows
    }


def _gate_result(report: dict[str, dict], min_f1: float) -> dict:
    def evaluate_entry(entry: dict) -> dict:
        f1_macro = entry["f1_macro"]
        passed = f1_macro is not None and round(f1_macro, F1_ROUND_DECIMALS) >= min_f1
        return {
            "scored": f1_macro is not None,
            "f1_macro": f1_macro,
            "passed": passed,
            "reason": entry.get("reason"),
        }

    details = {name: evaluate_entry(entry) for name, entry in report.items()}
    n_passed = sum(model_result["passed"] for model_result in details.values())
    totals = {
        "total_models": len(details),
        "models_passed": n_passed,
        "passed": n_passed == len(details),
    }
    return {"threshold": min_f1, **totals, "details": details}

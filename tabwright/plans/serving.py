"""Inference: score raw records with a saved encoder and model, or route encoded records to their segment's model."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.functions.labels import INCOME
from tabwright.functions.values import markers_to_null
from tabwright.models.routing import select_validated_routes, route_predictions
from tabwright.models.scoring import predict
from tabwright.models.terms import load_models, read_models, save_models
from tabwright.models.training import fit_models, prepare_examples
from tabwright.operators.encoding import FeatureEncoder, fill_undefined_logs
from tabwright.operators.labelling import infer_classes
from tabwright.sources.class_names import read_classes, save_classes
from tabwright.sources.locations import resolve_input_path, new_version
from tabwright.sources.tables import read_split_rows, read_table, write_table
from tabwright.specs import Classes, EncodingSpec, ModelSpec, Route

PREDICTION_COLUMNS = ("reason", "model_name", "score", "score_kind", "predicted")


def train_scorer(
    spark: SparkSession,
    input_path: str,
    scorer_dir: str,
    spec: ModelSpec = census.GLOBAL_MODEL,
    encoding: EncodingSpec = census.ENCODING_SPEC,
    classes: Sequence[str] | None = INCOME,
) -> None:
    """Fit an encoder and a model on the cleaned train rows and publish them as one version to keep them in sync.

    ``classes`` names the negative and positive classes; if None, they are inferred from the train rows.
    """
    train_df = read_split_rows(spark, input_path, only="train")
    classes = infer_classes(train_df) if classes is None else Classes(*classes)
    with new_version(spark, scorer_dir) as version:
        encoder = FeatureEncoder.fit(train_df, encoding, classes).save(
            version / "encoder"
        )
        encoded_df = fill_undefined_logs(
            encoder.transform(train_df, ["income"]), encoding
        )
        save_models(
            version,
            [spec],
            fit_models(prepare_examples(encoded_df, spec.features, classes), [spec]),
        )
        save_classes(version, classes)


def score_records(
    records: DataFrame, scorer_dir: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return ``passthrough_cols``, ``score`` and ``predicted`` for raw records, even with missing or unseen values."""
    spark = records.sparkSession
    encoder_location = resolve_input_path(spark, f"{scorer_dir}/encoder")
    encoder = FeatureEncoder.load(spark, encoder_location.path)
    (model,) = read_models(spark, encoder_location.parent.path)
    encoded_df = encoder.transform(
        records.withColumns(markers_to_null(encoder.encoding.text)), passthrough_cols
    )
    classes = read_classes(spark, encoder_location.parent.path)
    return predict(
        fill_undefined_logs(encoded_df, encoder.encoding), model, classes
    ).select(*passthrough_cols, "score", "predicted")


def score_table(
    spark: SparkSession, records_path: str, scorer_dir: str, output_dir: str
) -> DataFrame:
    """Score a table of raw records with a saved encoder and model, and write ``scores``."""
    scores = score_records(
        read_table(spark, records_path, ["row_id"]), scorer_dir, ["row_id"]
    )
    with new_version(spark, output_dir) as version:
        return write_table(scores, version / "scores")


def predict_with_routing(
    spark: SparkSession,
    rows_path: str,
    evidence_path: str,
    models_path: str,
    routes: Sequence[Route] = census.ROUTES,
    default_model: str = census.GLOBAL_MODEL.name,
    features: Sequence[str] = census.MODEL_FEATURES,
    margin_models: Collection[str] = census.MARGIN_MODELS,
) -> DataFrame:
    """Score each encoded row using the routes that pass validation on the labelled train rows in ``evidence_path``."""
    df = read_table(spark, rows_path, ["row_id", *features])
    models = load_models(spark, models_path, features)
    classes = read_classes(spark, models_path)
    examples = prepare_examples(
        read_split_rows(spark, evidence_path, only="train"), features, classes
    )
    return route_predictions(
        df,
        models,
        select_validated_routes(examples, models, routes, default_model),
        margin_models,
        classes,
    )


def route_table(
    spark: SparkSession,
    rows_path: str,
    evidence_path: str,
    models_path: str,
    output_dir: str,
) -> DataFrame:
    """Score each encoded row with the best saved model for its segment, and write ``answers``.

    A segment model is used only if it performs at least as well as the global model on the train rows in
    ``evidence_path``.
    """
    predictions = predict_with_routing(
        spark, rows_path, evidence_path, models_path
    ).select("row_id", *PREDICTION_COLUMNS)
    with new_version(spark, output_dir) as version:
        return write_table(predictions, version / "answers")

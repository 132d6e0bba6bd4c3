"""Training, cross-validation and tuning queries for the global and specialist models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.models.linear import (
    LinearFit,
    fit_logistic,
    fit_logistic_per_segment,
    fit_ridge,
)
from tabwright.models.scoring import predict, predict_per_model
from tabwright.models.selection import out_of_fold_predictions
from tabwright.models.terms import Model, read_models
from tabwright.plans.serving import score_records, train_scorer
from tabwright.plans.train import publish_models, train
from tabwright.plans.tune import tune
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, load_model_examples, get_table_path
from tabwright.session import new_scratch_path, create_small_df
from tabwright.specs import ModelSpec

SEGMENT_FEATURES = (
    "age",
    "hours_per_week",
    "capital_gain",
    "capital_loss",
    "education",
)


def _load_train_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_examples(spark, data_dir).filter("split = 'train'")


def _train_and_reload(
    spark: SparkSession, data_dir: str, *specs: ModelSpec
) -> list[Model]:
    """Train, save and reload the models, so predictions match those of downstream jobs."""
    model_dir = new_scratch_path(spark, "models")
    train(spark, get_table_path(data_dir, "model_inputs"), model_dir, specs)
    return read_models(spark, model_dir)


def _save_and_summarize(
    spark: SparkSession, spec: ModelSpec, fit: LinearFit | None, loss_name: str
) -> DataFrame:
    rows = []
    if fit is not None:
        publish_models(
            spark,
            new_scratch_path(spark, "models"),
            [spec],
            [Model(spec.name, fit.terms)],
        )
        rows.append((fit.n_train, fit.intercept, *fit.weights.values(), fit.mean_loss))
    weights_ddl = ", ".join(f"w_{name} double" for name in spec.features)
    return create_small_df(
        spark,
        rows,
        f"n_train bigint, intercept double, {weights_ddl}, {loss_name} double",
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training stage and return the test set predictions of all four models."""
    models = _train_and_reload(spark, data_dir, *census.MODELS)
    test_df = load_model_examples(spark, data_dir).filter("split = 'test'")
    return predict_per_model(test_df, models, census.MARGIN_MODELS).select(
        "model_name", "row_id", "score", "predicted"
    )


def train_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain only the global boosted tree model and score all splits."""
    (model,) = _train_and_reload(spark, data_dir, census.GLOBAL_MODEL)
    return predict(load_model_examples(spark, data_dir), model).select(
        "row_id", "split", "score", "predicted"
    )


def train_capital_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression on capital gains and losses; return its coefficients and log loss."""
    spec = census.CAPITAL_LOGIT
    return _save_and_summarize(
        spark,
        spec,
        fit_logistic(_load_train_examples(spark, data_dir), spec.features),
        "log_loss",
    )


def train_time_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge classifier on age and working hours; return its coefficients and mean squared error."""
    spec = census.TIME_LINEAR
    return _save_and_summarize(
        spark,
        spec,
        fit_ridge(_load_train_examples(spark, data_dir), spec.features),
        "mean_squared_error",
    )


TRAIN_TIME_LINEAR_SQL = f"""
with examples as (
    select age as a, hours_per_week as h, if(income = '>50K', 1e0, -1e0) as y
    from model_inputs where split = 'train' and {sql.ALL_FEATURES_FINITE}),
fit as (
    select count(*) as n_train, n_train * var_pop(a) + 1 as aa, n_train * var_pop(h) + 1 as hh,
           n_train * covar_pop(a, h) as ah, n_train * covar_pop(a, y) as ay, n_train * covar_pop(h, y) as hy,
           (ay * hh - hy * ah) / (aa * hh - ah * ah) as w_age,
           (hy * aa - ay * ah) / (aa * hh - ah * ah) as w_hours_per_week,
           avg(y) - w_age * avg(a) - w_hours_per_week * avg(h) as intercept
    from examples)
select n_train, intercept, w_age, w_hours_per_week,
       (select avg((y - intercept - w_age * a - w_hours_per_week * h) ** 2) from examples) as mean_squared_error
from fit where n_train > 0
"""


def train_work_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the employment model; return its prediction for each work class and occupation pair."""
    spec = census.WORK_BINARY
    (model,) = _train_and_reload(spark, data_dir, spec)
    pairs_df = (
        load_model_examples(spark, data_dir)
        .groupBy(*spec.features)
        .agg(F.expr("count_if(split = 'train') as n_train"))
    )
    return predict(pairs_df, model).drop("margin")


def train_segment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic regression per occupation to compare feature coefficients across occupations."""
    return fit_logistic_per_segment(
        _load_train_examples(spark, data_dir), "occupation", SEGMENT_FEATURES
    )


def score_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an encoder and the global model on the cleaned training set, then score every raw feed message."""
    scorer_dir = new_scratch_path(spark, "scorer")
    id_columns = ["message_id", "row_id"]
    train_scorer(spark, get_table_path(data_dir, "split_records"), scorer_dir)
    # Redelivered messages get identical scores, so deduplicate after scoring, when there are fewer columns to shuffle.
    return score_records(
        load(spark, data_dir, "census_feed"), scorer_dir, id_columns
    ).distinct()


def cross_validate_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on the global model and return out-of-fold predictions for the training set."""
    scored_df = out_of_fold_predictions(
        _load_train_examples(spark, data_dir), census.GLOBAL_MODEL
    )
    return scored_df.select("row_id", "income", "fold", "score", "predicted")


def tune_global_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth, step size and number of trees on a validation split of the training set.

    The best configuration is refitted on the full training set and saved. Returns one row per depth and step size,
    with its best number of trees. Only the ``chosen`` configuration is evaluated on the test set.
    """
    return tune(
        spark,
        get_table_path(data_dir, "model_inputs"),
        new_scratch_path(spark, "models"),
    )

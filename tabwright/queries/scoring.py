"""Queries that score encoded rows with the saved models, evaluate the models and explain their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.models.explanation import explain
from tabwright.models.inspection import loss_curve, shuffle_importance, smoke_test
from tabwright.models.scoring import predict_per_model
from tabwright.models.terms import Model, load_models, read_models
from tabwright.plans.evaluate import evaluate
from tabwright.plans.releases import gate_releases
from tabwright.plans.serving import PREDICTION_COLUMNS, predict_with_routing
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load_model_examples, get_table_path
from tabwright.session import new_scratch_path, create_small_df, repartition_if_small


def _load_saved_models(
    spark: SparkSession, data_dir: str, names: list[str] | None = None
) -> list[Model]:
    return load_models(
        spark, get_table_path(data_dir, "model_terms"), census.MODEL_FEATURES, names
    )


def _feature_value_sql(feature_name_expr: str) -> str:
    return (
        f"case {feature_name_expr} "
        + sql.format_each("when '{0}' then {0}", census.MODEL_FEATURES, " ")
        + " end"
    )


_KNOWN = "(" + sql.format_each("'{0}'", census.MODEL_FEATURES) + ")"

# CTEs ending in ``parts``: per-tree margin contributions of each valid model, for rows whose features are all finite.
_TREE_PARTS = f"""
usable as (
    select * from model_terms
    qualify bool_and(isfinite(weight) and coalesce(feature in {_KNOWN}, true) and coalesce(list_bool_and([
        coalesce(c.feature in {_KNOWN}, false) and isfinite(coalesce(c.above, 0)) and isfinite(coalesce(c.up_to, 0))
        for c in conditions]), true)) over (partition by model_name)),
parts as (
    select model_name, tree_no, row_id, split, income,
           sum(if(coalesce(list_bool_and([
                      coalesce({_feature_value_sql("c.feature")} > c.above, true)
                      and coalesce({_feature_value_sql("c.feature")} <= c.up_to, true) for c in conditions]), true),
                  weight * coalesce({_feature_value_sql("feature")}, 1), 0)) as part
    from model_inputs join usable on {sql.ALL_FEATURES_FINITE} group by all)
"""


def predict_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete encoded row with each valid saved model."""
    scored_df = predict_per_model(
        load_model_examples(spark, data_dir),
        _load_saved_models(spark, data_dir),
        census.MARGIN_MODELS,
    )
    return scored_df.select("model_name", "row_id", "margin", "score", "predicted")


PREDICT_SAVED_MODELS_SQL = f"""
with {_TREE_PARTS}
select model_name, row_id, sum(part) as margin, if(model_name = 'time_linear', margin, 1 / (1 + exp(-margin))) as score,
       if(margin > 0, '>50K', '<=50K') as predicted
from parts group by model_name, row_id
"""


def saved_model_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before deployment that each saved model loads, scores every complete row and predicts both classes."""
    models = read_models(spark, get_table_path(data_dir, "model_terms"))
    checks_df = smoke_test(
        load_model_examples(spark, data_dir),
        models,
        census.MODEL_FEATURES,
        census.MARGIN_MODELS,
    )
    return checks_df.drop("defect")


SAVED_MODEL_INTEGRITY_SQL = f"""
select model_name, n_terms, count(row_id) as n_scored, count(*) filter (margin > 0) as n_high,
       var_pop(score) as score_variance, (select count(*) from model_inputs where {sql.ALL_FEATURES_FINITE}) as n_rows,
       model_name in (with {_TREE_PARTS} select model_name from usable)
           and n_scored = (select count(*) from model_inputs where {sql.ALL_FEATURES_FINITE}) as intact,
       n_high in (0, n_scored) as one_class_only
from (select model_name, count(*) as n_terms from model_terms group by all)
left join (select * from ({PREDICT_SAVED_MODELS_SQL}) where isfinite(margin)) using (model_name)
group by model_name, n_terms
"""


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation stage and return each saved model's per-class and overall test metrics."""
    input_paths = get_table_path(data_dir, "model_inputs"), get_table_path(
        data_dir, "model_terms"
    )
    return evaluate(spark, *input_paths, new_scratch_path(spark, "metrics"))


EVALUATE_MODELS_SQL = f"""
with {_TREE_PARTS},
pairs as materialized (
    select model_name, income as truth, sum(part) as score, if(score > 0, '>50K', '<=50K') as predicted
    from parts where split = 'test' group by model_name, row_id, income)
select model_name, label, support, class_precision, class_recall, class_f1,
       sum(hits) over model / sum(support) over model as accuracy, avg(class_f1) over model as f1_macro, roc_auc
from {sql.per_class_metrics("pairs", "model_name")} join {sql.rank_sum_auc("pairs", "model_name")} using (model_name)
window model as (partition by model_name)
"""


def gate_required_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate on every model a release requires. A model that cannot be scored fails its release."""
    input_paths = (
        get_table_path(data_dir, table)
        for table in ("model_inputs", "release_models", "release_terms")
    )
    return gate_releases(spark, *input_paths, new_scratch_path(spark, "releases"))


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved global model's margin into feature contributions for each complete row."""
    examples_df = load_model_examples(spark, data_dir)
    models = _load_saved_models(spark, data_dir, [census.GLOBAL_MODEL.name])
    background_df = (
        examples_df.filter("split = 'train'") if models else examples_df.limit(0)
    )
    return explain(
        repartition_if_small(examples_df, "row_id"),
        background_df,
        models[0] if models else Model("", ()),
        census.MODEL_FEATURES,
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved global model's loss and accuracy after each tree. Train/test divergence signals overfitting."""
    models = _load_saved_models(spark, data_dir, [census.GLOBAL_MODEL.name])
    if not models:
        return create_small_df(
            spark,
            [],
            "split string, tree_no int, n_rows bigint, log_loss double, accuracy double",
        )
    return loss_curve(load_model_examples(spark, data_dir), models[0])


BOOSTING_LOSS_CURVE_SQL = f"""
with {_TREE_PARTS}
select split, tree_no, count(*) as n_rows, avg(greatest(-y * margin, 0) + ln(1 + exp(-abs(margin)))) as log_loss,
       avg(((margin > 0) = (y = 1))::int) as accuracy
from (select *, if(income = '>50K', 1, -1) as y, sum(part) over (partition by row_id order by tree_no) as margin
      from parts where model_name = 'global')
group by split, tree_no
"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the saved global model's test accuracy when each feature is permuted."""
    models = _load_saved_models(spark, data_dir, [census.GLOBAL_MODEL.name])
    if not models:
        return create_small_df(
            spark,
            [],
            "feature string, n_rows bigint, base_accuracy double, accuracy_drop double",
        )
    return shuffle_importance(
        load_model_examples(spark, data_dir).filter("split = 'test'"),
        models[0],
        census.MODEL_FEATURES,
    )


def route_to_specialists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per encoded row from its segment's specialist model, falling back to the global model.

    ``census.ROUTES`` defines the segments. A route is used only if its specialist does no worse on that segment's
    training rows. A row missing features the global model needs is routed to the best specialist that can score it.
    """
    input_path = get_table_path(data_dir, "model_inputs")
    return predict_with_routing(
        spark, input_path, input_path, get_table_path(data_dir, "model_terms")
    ).select("row_id", "split", *PREDICTION_COLUMNS)

"""Evaluation metrics for deployed models, computed from the prediction log and ground truth labels."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.functions.labels import class_name
from tabwright.functions.values import UNKNOWN_MARKER
from tabwright.operators import classification, ranking
from tabwright.operators.calibration import fit_isotonic_calibration
from tabwright.operators.joins import lookup_join
from tabwright.operators.labelling import select_binary_labels
from tabwright.operators.prediction_log import (
    RUN_MODEL_KEYS,
    build_prediction_label_pairs,
    get_latest_outcomes,
    compare_to_baseline,
    build_score_label_pairs,
    with_ground_truth,
    filter_valid_predictions,
)
from tabwright.plans.evaluate import evaluate_log
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, get_table_path
from tabwright.session import new_scratch_path

SLICING_FEATURES = ("workclass", "occupation", "race", "sex")

_SCORED = f"""(
    select * from prediction_log join {sql.GROUND_TRUTH} using (row_id) where truth in {sql.CLASSES} and isfinite(score))"""


def _load_predictions_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "prediction_log"), load(
        spark, data_dir, "census_targets"
    )


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest prediction per run, model and record, with its ground truth label and outcome."""
    outcomes = get_latest_outcomes(*_load_predictions_and_labels(spark, data_dir))
    return outcomes.select(
        *RUN_MODEL_KEYS, "row_id", "predicted", "truth", "outcome", "n_attempts"
    )


PAIR_PREDICTIONS_SQL = f"""
select run_id, model_name, row_id, predicted, truth,
       case when truth is null or truth not in {sql.CLASSES} then 'no_truth'
            when predicted is null or predicted not in {sql.CLASSES} then 'no_prediction'
            else if(truth = predicted, 't', 'f') || if(predicted = '>50K', 'p', 'n') end as outcome,
       count(*) over attempts as n_attempts
from prediction_log left join {sql.GROUND_TRUTH} using (row_id)
window attempts as (partition by run_id, model_name, row_id)
qualify row_number() over (attempts order by scored_at desc, predicted desc nulls last) = 1
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and model. Invalid labels are included rather than filtered out."""
    pairs = with_ground_truth(*_load_predictions_and_labels(spark, data_dir)).filter(
        "truth is not null and predicted is not null"
    )
    return classification.normalize_confusion_counts(
        classification.confusion_counts(pairs, RUN_MODEL_KEYS), RUN_MODEL_KEYS
    )


CONFUSION_MATRIX_SQL = f"""
select run_id, model_name, truth, predicted, count(*) as n_pairs,
       count(*) / sum(count(*)) over (partition by run_id, model_name, truth) as truth_share
from prediction_log join {sql.GROUND_TRUTH} using (row_id) where truth is not null and predicted is not null
group by run_id, model_name, truth, predicted
"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per run, model and class, with macro and weighted averages."""
    pairs = build_prediction_label_pairs(
        *_load_predictions_and_labels(spark, data_dir)
    ).withColumn("truth", class_name("actual"))
    class_metrics = classification.class_metrics(
        classification.confusion_counts(pairs, RUN_MODEL_KEYS), RUN_MODEL_KEYS
    )
    return classification.build_classification_report(
        class_metrics, RUN_MODEL_KEYS
    ).drop("is_average")


CLASS_REPORT_SQL = f"""
with classes as {sql.per_class_metrics(sql.LABELLED_PREDICTIONS, "run_id, model_name")}
select run_id, model_name, label as entry_name, class_precision, class_recall, class_f1, support from classes
union all
select run_id, model_name, 'macro avg', {sql.format_each("avg({0})", classification.CLASS_METRICS)}, sum(support)::bigint
from classes group by run_id, model_name
union all
select run_id, model_name, 'weighted avg',
       {sql.format_each("sum({0} * support) / sum(support)", classification.CLASS_METRICS)}, sum(support)::bigint
from classes group by run_id, model_name
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC per run and model, giving tied scores half credit."""
    return ranking.exact_auc(
        build_score_label_pairs(*_load_predictions_and_labels(spark, data_dir)),
        RUN_MODEL_KEYS,
    )


ROC_AUC_SQL = f"select * from {sql.rank_sum_auc(_SCORED, 'run_id, model_name')}"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC across all runs to within 0.002, without ranking the prediction log."""
    return ranking.approx_auc(
        build_score_label_pairs(*_load_predictions_and_labels(spark, data_dir)),
        ["model_name"],
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve across all runs, with one point per distinct score."""
    return ranking.curve_points(
        build_score_label_pairs(*_load_predictions_and_labels(spark, data_dir)),
        ["model_name"],
    )


ROC_CURVE_SQL = f"""
select model_name, score, sum(y)::bigint as n_positive, sum(1 - y)::bigint as n_negative, avg(place) as average_rank,
       max(tpr) as true_positive_rate, max(fpr) as false_positive_rate
from (select *, row_number() over (model order by score) as place,
             sum(y) over (model order by score desc) / nullif(sum(y) over model, 0) as tpr,
             sum(1 - y) over (model order by score desc) / nullif(sum(1 - y) over model, 0) as fpr
      from (select *, (truth = '>50K')::int as y from {_SCORED}) window model as (partition by model_name))
group by model_name, score
"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes macro F1 per run and model, with its confusion counts."""
    return ranking.find_best_threshold(
        build_score_label_pairs(*_load_predictions_and_labels(spark, data_dir)),
        RUN_MODEL_KEYS,
    )


BEST_THRESHOLD_SQL = f"""
select run_id, model_name, score as threshold, {sql.F1_MACRO} as f1_macro, tn, fp, fn, tp
from (select run_id, model_name, score,
             count(*) filter (truth = '>50K') over (pairs order by score desc) as tp,
             count(*) filter (truth = '<=50K') over (pairs order by score desc) as fp,
             count(*) filter (truth = '>50K') over pairs - tp as fn,
             count(*) filter (truth = '<=50K') over pairs - fp as tn
      from {_SCORED} window pairs as (partition by run_id, model_name))
where tp + fn > 0 and tn + fp > 0
qualify row_number() over (partition by run_id, model_name order by round(f1_macro, 12) desc, score desc) = 1
"""


def evaluate_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics and quality gate results per scoring run and model, and write one JSON record per run."""
    inputs = get_table_path(data_dir, "prediction_log"), get_table_path(
        data_dir, "census_targets"
    )
    return evaluate_log(spark, *inputs, new_scratch_path(spark, "run-metrics"))


EVALUATE_LOGGED_RUNS_SQL = f"""
select run_id, model_name, tn + fp + fn + tp as n_pairs, {sql.ACCURACY} as accuracy, {sql.F1_MACRO} as f1_macro,
       if(all_finite, areas.roc_auc, null) as roc_auc, round(f1_macro, 12) >= 0.75 as passed,
       bool_and(passed) over (partition by run_id) as run_passed
from (select run_id, model_name, {sql.CONFUSION}, bool_and(coalesce(isfinite(score), false)) as all_finite
      from {sql.LABELLED_PREDICTIONS} group by all)
join {sql.rank_sum_auc(sql.LABELLED_PREDICTIONS, "run_id, model_name")} areas using (run_id, model_name)
"""


def bootstrap_f1_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for macro F1 per run and model.

    If the interval contains the quality gate threshold, the gate result may be due to sampling noise.
    """
    return classification.bootstrap_f1_intervals(
        build_prediction_label_pairs(*_load_predictions_and_labels(spark, data_dir)),
        RUN_MODEL_KEYS,
    )


def compare_with_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment model with the global baseline on the records both scored, to measure any improvement."""
    comparison = compare_to_baseline(
        get_latest_outcomes(*_load_predictions_and_labels(spark, data_dir)),
        census.GLOBAL_MODEL.name,
    )
    return comparison.withColumnRenamed("n_only_baseline_right", "n_only_global_right")


COMPARE_WITH_GLOBAL_SQL = f"""
with final as (
    select *, predicted = truth as hit from ({PAIR_PREDICTIONS_SQL}) where outcome in ('tp', 'fp', 'fn', 'tn'))
select run_id, m.model_name, count(*) as n_common, count(*) filter (m.hit and g.hit) as n_both_right,
       count(*) filter (m.hit and not g.hit) as n_only_model_right,
       count(*) filter (not m.hit and g.hit) as n_only_global_right,
       count(*) filter (not m.hit and not g.hit) as n_both_wrong, avg((m.predicted = g.predicted)::int) as agreement
from final m join final g using (run_id, row_id) where g.model_name = 'global' and m.model_name != 'global'
group by all
"""


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by work class, occupation, race and sex to identify underperforming slices."""
    predictions, labels = _load_predictions_and_labels(spark, data_dir)
    slices = (
        load(spark, data_dir, "census_features")
        .select("row_id", *SLICING_FEATURES)
        .fillna(UNKNOWN_MARKER)
    )
    pairs = filter_valid_predictions(
        lookup_join(
            predictions, slices.join(select_binary_labels(labels), "row_id"), ["row_id"]
        )
    )
    return classification.sliced_metrics(pairs, ["model_name"], SLICING_FEATURES)


SLICE_METRICS_SQL = f"""
select model_name, feature, category, tn + fp + fn + tp as n_pairs, {sql.ACCURACY} as accuracy,
       {sql.F1_MACRO} as f1_macro, (tp + fn) / n_pairs as true_high_rate, (tp + fp) / n_pairs as predicted_high_rate
from (select model_name, feature, coalesce(value, '?') as category, {sql.CONFUSION}
      from {sql.LABELLED_PREDICTIONS} join {sql.unpivot("census_features", SLICING_FEATURES)} using (row_id) group by all)
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration table mapping each model's scores or raw margins to observed high-income rates."""
    return fit_isotonic_calibration(
        build_score_label_pairs(*_load_predictions_and_labels(spark, data_dir))
    )

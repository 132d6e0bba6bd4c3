"""Queries that monitor data drift and the predictions of deployed models. None of them require labels."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.operators.drift import (
    distance_from_baseline,
    ks_between_splits,
    population_stability_index,
)
from tabwright.operators.prediction_log import check_log_integrity, score_stability
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, load_train_records, without_markers


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each raw feature between the train and test splits."""
    return population_stability_index(
        load(spark, data_dir, "split_records"), census.TABLE_SPEC
    )


TRAIN_TEST_DRIFT_SQL = f"""
with numbers as {sql.unpivot("split_records", sql.NUMERIC_COLUMNS, "split")},
edges as (
    select feature, [ordered[(k * len(ordered) + 9) // 10] for k in range(1, 10)] as edges
    from (select feature, list(value order by value) as ordered from numbers
          where split = 'train' and value is not null group by feature)),
binned as (
    select split, feature, if(value is null, null, coalesce(len([e for e in edges if e < value]), 0))::varchar as bin
    from numbers left join edges using (feature)
    union all select * from {sql.unpivot("split_records", sql.TEXT_COLUMNS, "split")}),
counts as (
    select feature, count(*) filter (split = 'train') as a, count(*) filter (split = 'test') as b
    from binned where split in ('train', 'test') group by feature, bin),
shares as (
    select feature, greatest(a / sum(a) over own, 1e-4) as p, greatest(b / sum(b) over own, 1e-4) as q from counts
    window own as (partition by feature) qualify sum(a) over own > 0 and sum(b) over own > 0)
select feature, count(*) as n_bins, sum((q - p) * ln(q / p)) as psi from shares group by feature
"""


def train_test_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic of each encoded feature between the train and test splits."""
    return ks_between_splits(
        load(spark, data_dir, "model_inputs"), census.MODEL_FEATURES
    )


TRAIN_TEST_KS_SQL = f"""
select feature, count(*) filter (split = 'train') as n_train, count(*) filter (split = 'test') as n_test,
       max(abs(p - q)) as ks
from {sql.names(census.MODEL_FEATURES)} left join (
    select *, count(a) over (own order by value) / nullif(count(a) over own, 0) as p,
              count(b) over (own order by value) / nullif(count(b) over own, 0) as q
    from (select *, if(split = 'train', 1, null) as a, if(split = 'test', 1, null) as b
          from {sql.unpivot("model_inputs", census.MODEL_FEATURES, "split")} where isfinite(value))
    window own as (partition by feature)) using (feature)
group by feature
"""


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift from the training distribution per batch and feature, from 0 (identical) to 1 (disjoint)."""
    records_df = without_markers(load(spark, data_dir, "census_features"))
    return distance_from_baseline(
        records_df,
        without_markers(load_train_records(spark, data_dir)),
        census.TABLE_SPEC,
        "batch_id",
    )


BATCH_DRIFT_SQL = f"""
select batch_id, feature, sum(n)::bigint as n_values, sum(abs(p - q)) / 2 as distance
from {sql.proportions_vs_train("census_features", "batch_id", sql.TEXT_COLUMNS)} group by all
union all
select batch_id, feature, sum(n)::bigint, max(abs(gap))
from (select *, sum(p - q) over (partition by batch_id, feature order by value) as gap
      from {sql.proportions_vs_train("census_features", "batch_id", sql.NUMERIC_COLUMNS)})
group by all
"""


def prediction_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs where a model's score variance is far above or below its median across runs."""
    return score_stability(load(spark, data_dir, "prediction_log"))


PREDICTION_STABILITY_SQL = """
select *, median(score_variance) over (partition by model_name) as usual_variance,
       score_variance between usual_variance / 2 and usual_variance * 2 as stable
from (select run_id, model_name, count(*) as n_scores, avg(score) as mean_score, var_pop(score) as score_variance
      from prediction_log where isfinite(score) group by all)
"""


def prediction_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each of the four models logged exactly one valid prediction per record in every run."""
    log_df = load(spark, data_dir, "prediction_log")
    records_df = load(spark, data_dir, "census_features")
    return check_log_integrity(
        log_df, records_df, [model.name for model in census.MODELS]
    )


PREDICTION_INTEGRITY_SQL = """
with expected as (
    select run_id, unnest(['global', 'capital_logit', 'time_linear', 'work_binary']) as model_name,
           count(distinct row_id) as n_expected
    from prediction_log group by run_id)
select run_id, model_name, n_expected, count(row_id) as n_logged, n_expected - count(distinct row_id) as n_missing,
       n_logged - count(distinct row_id) as n_repeated,
       n_logged - count(*) filter (predicted in ('<=50K', '>50K')) as n_bad_label,
       n_logged - count(*) filter (isfinite(score)) as n_bad_score, n_logged - count(batch_id) as n_unknown,
       n_missing + n_repeated + n_bad_label + n_bad_score + n_unknown = 0 as intact
from expected left join prediction_log using (run_id, model_name) left join census_features using (row_id)
group by run_id, model_name, n_expected
"""

"""Data quality queries that validate ingested data before training and locate any failures."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.operators.duplicates import find_duplicate_groups
from tabwright.operators.labelling import find_unmatched_rows
from tabwright.operators.outliers import (
    approx_summarize_outliers,
    summarize_outliers,
    find_outlier_cells,
)
from tabwright.operators.profiling import (
    estimated_distinct_counts,
    count_missing_values,
    quality_by_group,
)
from tabwright.operators.rules import first_failures, rule_summary
from tabwright.plans.validate import quarantine_invalid_rows, validate
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, get_table_path, without_markers
from tabwright.session import new_scratch_path

_RULES = [
    (name, "not_null", f"{name} is null", "null::bigint")
    for name in sql.REQUIRED_COLUMNS
]
_RULES += [
    (name, "range", failure_condition, name)
    for name, failure_condition in sql.OUT_OF_RANGE.items()
]
_NUMBERS = sql.unpivot("census_features", sql.NUMERIC_COLUMNS, "row_id, batch_id")
_FENCES = """quantile_cont(value::double, 0.25) as q1, quantile_cont(value::double, 0.75) as q3,
    q1 - 1.5e0 * (q3 - q1) as lower_fence, q3 + 1.5e0 * (q3 - q1) as upper_fence"""


def schema_check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every declared rule, how many raw records break it and which does so first."""
    return rule_summary(load(spark, data_dir, "census_features"), census.TABLE_SPEC)


SCHEMA_CHECK_SUMMARY_SQL = " union all ".join(
    f"""select '{column}' as column_name, '{rule}' as rule_name, count(*) as n_failed, min(row_id) as first_row_id,
               count(*) = 0 as passed from census_features where {failure_condition}"""
    for column, rule, failure_condition, _ in _RULES
)


def schema_failure_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that fail a validation rule and return each failing cell."""
    failures_df = quarantine_invalid_rows(
        spark,
        get_table_path(data_dir, "census_features"),
        new_scratch_path(spark, "checked"),
    )
    return failures_df.select(
        "row_id", "column_name", "batch_id", "rule_name", "failure_value"
    )


SCHEMA_FAILURE_CELLS_SQL = " union all ".join(
    f"""select row_id, '{column}' as column_name, batch_id, '{rule}' as rule_name, {value} as failure_value
        from census_features where {failure_condition}"""
    for column, rule, failure_condition, value in _RULES
)


def failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five failing cells, which the validation stage logs as examples."""
    return first_failures(load(spark, data_dir, "census_features"), census.TABLE_SPEC)


FAILURE_SAMPLE_SQL = f"select * exclude (batch_id) from ({SCHEMA_FAILURE_CELLS_SQL}) order by 1, 2 limit 5"


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value markers per feature. Validation treats the markers as ordinary values."""
    return count_missing_values(
        load(spark, data_dir, "census_features"), census.TABLE_SPEC.names
    )


MISSING_VALUE_PROFILE_SQL = sql.format_each(
    """select '{0}' as column_name, count(*) as n_rows, n_rows - count({0}) as n_null,
              count(*) filter ({0}::varchar = '?') as n_marked, 100 * n_null / nullif(n_rows, 0) as null_pct,
              100 * (n_null + n_marked) / nullif(n_rows, 0) as missing_pct from census_features""",
    sql.RAW_COLUMNS,
    " union all ",
)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and low and high outlier counts for each numeric feature."""
    return summarize_outliers(
        load(spark, data_dir, "census_features"), census.TABLE_SPEC.numeric
    )


IQR_FENCES_SQL = f"""
select feature as column_name, count(value) as n_values, q1, q3, lower_fence, upper_fence,
       count(*) filter (value < lower_fence) as n_below, count(*) filter (value > upper_fence) as n_above
from {sql.names(sql.NUMERIC_COLUMNS)} left join {_NUMBERS} using (feature)
left join (select feature, {_FENCES} from {_NUMBERS} group by feature) using (feature)
group by all
"""


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles. Use when shuffling every distinct value is too expensive."""
    return approx_summarize_outliers(
        load(spark, data_dir, "census_features"), census.TABLE_SPEC.numeric
    )


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every outlier value with its row ID. The validation report lists only the first few."""
    return find_outlier_cells(
        load(spark, data_dir, "census_features"), census.TABLE_SPEC.numeric
    )


OUTLIER_CELLS_SQL = f"""
select row_id, feature as column_name, value as cell_value, if(value < lower_fence, 'low', 'high') as side
from {_NUMBERS} join (select feature, {_FENCES} from {_NUMBERS} group by feature) using (feature)
where value < lower_fence or value > upper_fence
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of raw records with identical features and the same raw label."""
    features_df = load(spark, data_dir, "census_features")
    labels_df = load(spark, data_dir, "census_targets")
    return find_duplicate_groups(features_df, labels_df, census.TABLE_SPEC.names)


DUPLICATE_GROUPS_SQL = f"""
select min(row_id) as first_row_id, max(row_id) as last_row_id, count(*) as n_rows,
       count(distinct batch_id) as n_batches, income
from {sql.LABELLED} group by {sql.RAW_COLUMNS_SQL}, income having count(*) > 1
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts to estimate the sizes of the category mappings and deduplicated table."""
    return estimated_distinct_counts(
        without_markers(load(spark, data_dir, "census_features")),
        census.TABLE_SPEC.names,
    )


def label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records without a label and labels without a record. Equal row counts do not rule these out."""
    records_df = load(spark, data_dir, "census_features").select("row_id", "batch_id")
    unmatched_df = find_unmatched_rows(
        records_df, load(spark, data_dir, "census_targets")
    )
    return unmatched_df.select("row_id", "problem", "batch_id", "income")


LABEL_ALIGNMENT_SQL = """
select row_id, 'no_label_row' as problem, batch_id, null::varchar as income
from census_features anti join census_targets using (row_id)
union all select row_id, 'no_feature_row', null, income from census_targets anti join census_features using (row_id)
union all select row_id, 'null_label', batch_id, income
from census_features join census_targets using (row_id) where income is null
"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation stage and return its report as one row per column."""
    input_paths = get_table_path(data_dir, "census_features"), get_table_path(
        data_dir, "census_targets"
    )
    return validate(
        spark, *input_paths, f"{new_scratch_path(spark, 'validation')}/report.json"
    ).as_table(spark)


_NULL_COUNTS = sql.format_each(
    "select '{0}' as column_name, count(*) - count({0}) as n_null, count(*) as n_rows from labelled",
    [*sql.RAW_COLUMNS, "income"],
    " union all ",
)
VALIDATE_RECORDS_SQL = f"""
with labelled as {sql.LABELLED}
select column_name, round_even(1000000 * n_null / n_rows, 0) / 10000 as null_pct, coalesce(ids, []) as outlier_ids,
       n_rows, 14 as n_features,
       n_rows - (select count(*) from (select distinct {sql.RAW_COLUMNS_SQL}, income from labelled)) as duplicates,
       n_rows = (select count(*) from census_targets) as aligned,
       n_rows = (select count(*) from census_targets) and not exists ({SCHEMA_FAILURE_CELLS_SQL}) as schema_valid
from ({_NULL_COUNTS})
left join (select column_name, list(row_id order by row_id)[:50] as ids from ({OUTLIER_CELLS_SQL}) group by 1)
    using (column_name)
where n_rows > 0
"""


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics per batch, so that a bad batch can be traced and rejected."""
    features_df = load(spark, data_dir, "census_features")
    labels_df = load(spark, data_dir, "census_targets")
    return quality_by_group(features_df, labels_df, census.TABLE_SPEC, ["batch_id"])


VALIDATE_BATCHES_SQL = f"""
with outlying as (
    select distinct row_id, 1 as outlier
    from {_NUMBERS}
    join (select batch_id, feature, {_FENCES} from {_NUMBERS} group by batch_id, feature) using (batch_id, feature)
    where value < lower_fence or value > upper_fence)
select batch_id, count(*) as n_rows, count(*) filter ({sql.NULL_FAILURES} + {sql.RANGE_FAILURES} > 0) as n_invalid,
       n_invalid = 0 as schema_valid, sum({sql.format_each("({0} is null)::int", sql.RAW_COLUMNS, " + ")})::bigint as n_null_cells,
       n_rows - count(income) as n_unlabelled, n_rows - count(distinct ({sql.RAW_COLUMNS_SQL}, income)) as duplicates,
       count(outlier) as n_outlier_rows
from {sql.LABELLED} left join outlying using (row_id) group by batch_id
"""

"""Queries for label cleaning, deduplication and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession

from tabwright import census
from tabwright.functions.labels import clean_label, is_positive, unwrap_label
from tabwright.operators.duplicates import find_dropped_duplicates
from tabwright.operators.labelling import clean_labels, rank_classes
from tabwright.operators.splitting import assign_split, split_composition
from tabwright.plans.clean import clean, clean_and_deduplicate
from tabwright.queries import _sql as sql
from tabwright.queries._tables import load, get_table_path, without_markers
from tabwright.session import new_scratch_path


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the classes by row count after label cleaning, and count the distinct raw spellings of each."""
    return rank_classes(load(spark, data_dir, "census_targets"))


CLASS_DISTRIBUTION_SQL = f"""
select label, n_rows, n_rows / sum(n_rows) over () as class_share, n_spellings,
       row_number() over (order by n_rows desc, label) as class_rank
from (select {sql.label("income")} as label, count(*) as n_rows, count(distinct income) as n_spellings
      from census_targets where income is not null group by 1)
"""


def unwrap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean each feed message's label, and encode it as a 0/1 target if it is one of the two classes."""
    feed = load(spark, data_dir, "census_feed")
    labels = feed.select(
        "message_id", "row_id", clean_label(unwrap_label("income")).alias("label")
    ).distinct()
    return labels.withColumn("target", is_positive("label").cast("int"))


UNWRAP_LABELS_SQL = f"""
select message_id, row_id, {sql.label("income[1]")} as label,
       case label when '>50K' then 1 when '<=50K' then 0 end as target
from {sql.MESSAGES}
"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records with cleaned labels, before the train/test split."""
    records = clean_and_deduplicate(
        load(spark, data_dir, "census_features"),
        load(spark, data_dir, "census_targets"),
    )
    return records.withColumnRenamed("income", "label")


_WITH_KEPT_ID = f"""(
    select *, min(row_id) over (partition by {sql.RAW_COLUMNS_SQL}) as kept_row_id from {sql.nullify_missing_markers("census_features")})"""
CLEAN_RECORDS_SQL = f"""
select row_id, {sql.RAW_COLUMNS_SQL}, truth as label from {_WITH_KEPT_ID} left join {sql.GROUND_TRUTH} using (row_id)
where row_id = kept_row_id
"""


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dropped duplicate, the record retained in its place, and whether their labels conflict."""
    features = without_markers(load(spark, data_dir, "census_features"))
    return find_dropped_duplicates(
        features, load(spark, data_dir, "census_targets"), census.TABLE_SPEC.names
    )


DROPPED_DUPLICATES_SQL = f"""
select r.row_id, kept_row_id, own.truth as label, kept.truth as kept_label,
       coalesce(own.truth != kept.truth, false) as label_conflict
from {_WITH_KEPT_ID} r
left join {sql.GROUND_TRUTH} own on own.row_id = r.row_id left join {sql.GROUND_TRUTH} kept on kept.row_id = kept_row_id
where r.row_id != kept_row_id
"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled records to train or test using a reproducible random split with exact 80/20 quotas per class."""
    labelled = load(spark, data_dir, "census_targets").filter("income is not null")
    return assign_split(clean_labels(labelled, "label"), "label").select(
        "row_id", "label", "split"
    )


def clean_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage and return train/test counts per class, plus raw, cleaned and unlabelled row counts."""
    inputs = get_table_path(data_dir, "census_features"), get_table_path(
        data_dir, "census_targets"
    )
    return clean(
        spark,
        *inputs,
        new_scratch_path(spark, "split"),
        new_scratch_path(spark, "split-backup"),
    )


CLEAN_AND_SPLIT_SQL = f"""
with cleaned as ({CLEAN_RECORDS_SQL}),
classes as (select label, count(*) as c, sum(count(*)) over () as n from cleaned where label is not null group by 1),
shares as (select *, 4 * n // 5 as t, c * t // n as whole, c * t % n as remainder from classes)
select label,
       (whole + (row_number() over (order by remainder desc, label) <= t - sum(whole) over ())::int)::bigint as n_train,
       c - n_train as n_test, (select count(*) from census_features) as n_rows_raw,
       (select count(*) from cleaned) as n_rows_clean, (select count(*) - count(label) from cleaned) as n_unlabelled
from shares
"""


def split_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split and class proportions, to check that a split made upstream is 80/20 and stratified."""
    return split_composition(load(spark, data_dir, "split_records"), "income")


SPLIT_SHARE_SQL = """
select *, n_rows / sum(n_rows) over (partition by split) as class_share,
       sum(n_rows) over (partition by split) / sum(n_rows) over () as split_share
from (select split, income, count(*) as n_rows from split_records group by all)
"""

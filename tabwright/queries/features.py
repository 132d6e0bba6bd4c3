"""Queries that fit the feature encoder on the training set and apply it to all rows."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.census import ENCODING_SPEC
from tabwright.operators.encoding import FeatureEncoder, fill_gaps
from tabwright.operators.fitting import (
    CategoryStatistics,
    category_modes,
    fit_numeric_stats,
    target_encode_out_of_fold,
    find_unseen_categories,
)
from tabwright.operators.reshape import value_counts
from tabwright.plans.features import encode
from tabwright.queries import _sql as sql
from tabwright.queries._tables import (
    load,
    get_table_path,
    load_train_records,
    without_markers,
)
from tabwright.session import new_scratch_path
from tabwright.sources.locations import Location


def fit_numeric_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means (for imputation) and standard deviations (for scaling) of the numeric features."""
    return fit_numeric_stats(load_train_records(spark, data_dir), ENCODING_SPEC)


FIT_NUMERIC_STATE_SQL = f"""
select feature, count(value) as n_values, count(row_id) - count(value) as n_missing, avg(value) as mean_value,
       if(feature in ('age', 'hours_per_week'), stddev_pop(filled), null) as std_value,
       if(std_value = 0, 1, std_value) as scale_value
from {sql.names(ENCODING_SPEC.numeric)}
left join (select *, coalesce(value, avg(value) over (partition by feature)) as filled
           from {sql.unpivot(sql.TRAIN, ENCODING_SPEC.numeric)}) using (feature)
group by feature
"""


def fit_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each categorical feature, used to impute missing values."""
    return category_modes(
        value_counts(load_train_records(spark, data_dir), ENCODING_SPEC.text),
        ENCODING_SPEC.text,
    )


_TEXT_CELLS = sql.unpivot(sql.TRAIN, ENCODING_SPEC.text, "row_id, income")
FIT_CATEGORY_MODES_SQL = f"""
select feature, first(value order by n desc, value) filter (value is not null) as mode_value,
       coalesce(max(n) filter (value is not null), 0) as n_mode,
       coalesce(max(n) filter (value is null), 0) as n_missing,
       count(value) as n_categories
from {sql.names(ENCODING_SPEC.text)}
left join (select feature, value, count(*) as n from {_TEXT_CELLS} group by all) using (feature)
group by feature
"""
_FILLED_TEXT = f"""(
    select row_id, feature, coalesce(value, mode_value) as category, (income = '>50K')::int as y
    from {_TEXT_CELLS} join ({FIT_CATEGORY_MODES_SQL}) using (feature) where category is not null)"""


def fit_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category-to-code mapping for each ordinal feature."""
    return CategoryStatistics.of(
        load_train_records(spark, data_dir), ENCODING_SPEC.ordinal
    ).ordinal_codes(ENCODING_SPEC.ordinal)


FIT_ORDINAL_CODES_SQL = f"""
select feature, category, row_number() over (partition by feature order by category) - 1 as code, count(*) as n_rows
from {_FILLED_TEXT} where feature != 'education' group by feature, category
"""


def fit_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target encoding (smoothed high-income rate) for each education level."""
    category_stats = CategoryStatistics.of(
        load_train_records(spark, data_dir), ENCODING_SPEC.target_encoded
    )
    return category_stats.target_encoding(ENCODING_SPEC.target_encoded).drop("feature")


FIT_TARGET_ENCODING_SQL = f"""
select category, count(*) as n_rows, sum(y)::bigint as n_positive,
       if(v = 0, m, (v * n_rows * avg(y) + var_pop(y) * m) / (v * n_rows + var_pop(y))) as encoded_value,
       m as default_value
from (select *, avg(y) over () as m, var_pop(y) over () as v from {_FILLED_TEXT} where feature = 'education')
group by category, m, v
"""


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode education out of fold for each training row, so rare categories do not leak the label."""
    return target_encode_out_of_fold(load_train_records(spark, data_dir), "education")


def fitted_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the encoder, then return its parameters."""
    path = new_scratch_path(spark, "encoder")
    FeatureEncoder.fit(load_train_records(spark, data_dir), ENCODING_SPEC).save(
        Location(spark, path)
    )
    return FeatureEncoder.load(spark, path).parameters()


FITTED_PARAMS_SQL = f"""
with numbers as ({FIT_NUMERIC_STATE_SQL}), rates as ({FIT_TARGET_ENCODING_SQL})
select feature, 'mean' as parameter, null::varchar as category, mean_value as value from numbers
union all select feature, 'scale', null, scale_value from numbers where scale_value is not null
union all select feature, 'mode', mode_value, null from ({FIT_CATEGORY_MODES_SQL})
union all select feature, 'code', category, code from ({FIT_ORDINAL_CODES_SQL})
union all select feature, 'fallback', null, -1 from {sql.names(ENCODING_SPEC.ordinal)}
union all select 'education', 'rate', category, encoded_value from rates
union all select 'education', 'fallback', null, max(default_value) from rates
"""


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all rows from training statistics, leaving features unencoded for readability."""
    imputed_df = fill_gaps(
        load(spark, data_dir, "split_records"),
        load_train_records(spark, data_dir),
        ENCODING_SPEC,
    )
    return imputed_df.select("row_id", "split", *ENCODING_SPEC.features, "n_filled")


_STATE = f"numbers as materialized ({FIT_NUMERIC_STATE_SQL}), modes as materialized ({FIT_CATEGORY_MODES_SQL})"
_FILLED = sql.format_each(
    "coalesce({0}, (select mean_value from numbers where feature = '{0}')) as {0}, ",
    ENCODING_SPEC.numeric,
    "",
) + sql.format_each(
    "coalesce({0}, (select mode_value from modes where feature = '{0}')) as {0}",
    ENCODING_SPEC.text,
)
_GAPS = sql.format_each("(r.{0} is null)::int", ENCODING_SPEC.features, " + ")
IMPUTE_MISSING_SQL = f"""
with {_STATE}
select * replace (n_filled - ({_GAPS}) as n_filled)
from (select row_id, split, {_FILLED}, {_GAPS} as n_filled from split_records r) r
"""


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage and return the twelve encoded model features for each row."""
    encoded_df = encode(
        spark,
        get_table_path(data_dir, "split_records"),
        new_scratch_path(spark, "features"),
    )
    return encoded_df.select("row_id", "split", *ENCODING_SPEC.features)


_SCALE = "(r.{0} - (select mean_value from numbers where feature = '{0}'))"
_SCALE += " / (select scale_value from numbers where feature = '{0}') as {0}"
_CODE = "coalesce((select code from codes where feature = '{0}' and category = r.{0}), -1)::double as {0}"

# CTEs ending in ``encoded``, which applies the fitted encoder parameters to the rows of ``raw``.
ENCODED_ROWS = f"""
{_STATE}, codes as materialized ({FIT_ORDINAL_CODES_SQL}), rates as materialized ({FIT_TARGET_ENCODING_SQL}),
encoded as (
    select * replace (
        {sql.format_each(_SCALE, ENCODING_SPEC.scaled)},
        {sql.format_each("case when r.{0} > -1 then ln(1 + r.{0}) end as {0}", ENCODING_SPEC.logged)},
        {sql.format_each(_CODE, ENCODING_SPEC.ordinal)},
        coalesce((select encoded_value from rates where category = r.education),
                 (select max(default_value) from rates)) as education)
    from (select * replace ({_FILLED}) from raw) r)
"""
BUILD_FEATURES_SQL = f"""
with raw as (select * from split_records), {ENCODED_ROWS}
select row_id, split, {", ".join(ENCODING_SPEC.features)} from encoded
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in newly ingested records that were unseen in training and would get the fallback encoding."""
    records_df = without_markers(load(spark, data_dir, "census_features"))
    return find_unseen_categories(
        records_df, load_train_records(spark, data_dir), ENCODING_SPEC.text
    )


UNSEEN_CATEGORIES_SQL = f"""
select feature, value as category, count(*) as n_rows, count(distinct batch_id) as n_batches,
       min(row_id) as first_row_id
from {sql.unpivot("census_features", ENCODING_SPEC.text, "row_id, batch_id")} anti join {_TEXT_CELLS} using (feature, value)
where value != '?' group by feature, value
"""

"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from tabwright import census

RAW_COLUMNS = census.TABLE_SPEC.names
NUMERIC_COLUMNS = census.TABLE_SPEC.numeric
TEXT_COLUMNS = census.TABLE_SPEC.text
RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
CLASSES = "('<=50K', '>50K')"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot(source: str, columns: Iterable[str], id_columns: str = "row_id") -> str:
    """Build a subquery that unpivots ``columns`` into ``feature`` and ``value`` rows, keeping ``id_columns``."""
    return (
        "("
        + " union all ".join(
            f"select {id_columns}, '{c}' as feature, {c} as value from {source}"
            for c in columns
        )
        + ")"
    )


def names(features: Iterable[str]) -> str:
    """Build a subquery with one row per feature name, in a ``feature`` column."""
    return "(select unnest([" + format_each("'{0}'", features) + "]) as feature)"


def label(raw_label: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace(replace({raw_label}, '.', ''), '^{whitespace}|{whitespace}$', '', 'g')"


def nullify_missing_markers(source: str) -> str:
    return (
        "(select * replace ("
        + format_each("nullif({0}, '?') as {0}", TEXT_COLUMNS)
        + f") from {source})"
    )


OUT_OF_RANGE = {
    "age": "age not between 17 and 90",
    "fnlwgt": "fnlwgt <= 0",
    "education_num": "education_num not between 1 and 16",
    "capital_gain": "capital_gain < 0",
    "capital_loss": "capital_loss < 0",
    "hours_per_week": "hours_per_week not between 1 and 99",
}
REQUIRED_COLUMNS = [
    name
    for name in RAW_COLUMNS
    if name not in ("workclass", "occupation", "native_country")
]
NULL_FAILURES = format_each("({0} is null)::int", REQUIRED_COLUMNS, " + ")
RANGE_FAILURES = format_each("coalesce({0}, false)::int", OUT_OF_RANGE.values(), " + ")

LABELLED = "(select * from census_features left join census_targets using (row_id))"
GROUND_TRUTH = f"(select row_id, {label('income')} as truth from census_targets)"
TRAIN = "(select * from split_records where split = 'train')"
MESSAGES = "(select distinct * from census_feed)"

ALL_FEATURES_FINITE = format_each(
    "coalesce(isfinite({0}), false)", census.MODEL_FEATURES, " and "
)

LABELLED_PREDICTIONS = f"""(
    select * from prediction_log join {GROUND_TRUTH} using (row_id) where truth in {CLASSES} and predicted in {CLASSES})"""
CONFUSION = """
    count(*) filter (truth = '<=50K' and predicted = '<=50K') as tn,
    count(*) filter (truth = '<=50K' and predicted = '>50K') as fp,
    count(*) filter (truth = '>50K' and predicted = '<=50K') as fn,
    count(*) filter (truth = '>50K' and predicted = '>50K') as tp"""
ACCURACY = "(tn + tp) / (tn + fp + fn + tp)"
F1_MACRO = "list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])"


def rank_sum_auc(source: str, keys: str) -> str:
    """Build a subquery for the Mann-Whitney ``roc_auc`` per group. ``source`` must have ``truth`` and ``score``."""
    return f"""(
    select {keys}, count(*) filter (truth = '>50K') as n_positive, count(*) - n_positive as n_negative,
           count(distinct score) as n_distinct_scores,
           (sum(mid_rank) filter (truth = '>50K') - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) as roc_auc
    from (select *, rank() over (partition by {keys} order by score)
                    + (count(*) over (partition by {keys}, score) - 1) / 2 as mid_rank from {source})
    group by {keys})"""


def per_class_metrics(source: str, keys: str) -> str:
    """Build a subquery for the metrics per group and ``label``. ``source`` must have ``truth`` and ``predicted``."""
    return f"""(
    select {keys}, label, count(*) filter (truth = label) as support, count(*) filter (truth = predicted) as hits,
           coalesce(hits / nullif(count(*) filter (predicted = label), 0), 0) as class_precision,
           coalesce(hits / nullif(support, 0), 0) as class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) as class_f1
    from (select *, unnest(list_distinct([truth, predicted])) as label from {source})
    group by {keys}, label)"""


def proportions_vs_train(source: str, group_key: str, features: Iterable[str]) -> str:
    """Build a subquery for value proportions per group and feature: ``p`` in ``source``, ``q`` in the training set.

    Includes values that occur in either dataset.
    """
    return f"""(
    with own as {unpivot(nullify_missing_markers(source), features, group_key)},
    base as (select feature, value, count(value) as n from {unpivot(nullify_missing_markers(TRAIN), features)} group by all),
    sides as (
        select {group_key}, feature, value, count(*) - count(value) as n_missing, count(value) as n, 0 as n_base
        from own group by all
        union all
        select {group_key}, feature, value, 0, 0, n
        from (select distinct {group_key}, feature from own) join base using (feature))
    select *, n / nullif(sum(n) over totals, 0) as p, n_base / nullif(sum(n_base) over totals, 0) as q
    from (select {group_key}, feature, value, sum(n_missing) as n_missing, sum(n) as n, sum(n_base) as n_base
          from sides group by all)
    window totals as (partition by {group_key}, feature))"""

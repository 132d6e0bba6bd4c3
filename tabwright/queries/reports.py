"""Queries over the metric reports of past evaluation runs: metrics, quality gate results and history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.gating import f1_history, evaluate_model_gates
from tabwright.plans.gate import gate
from tabwright.plans.upserts import merge_metrics
from tabwright.queries._tables import load, get_table_path
from tabwright.session import new_scratch_path
from tabwright.sources.metric_reports import CLASS_METRIC_KEYS, explode_report_models


def _models_cte(bare_infinities: bool = False) -> str:
    """Build the CTEs ``reports`` (with a ``readable`` flag) and ``models`` (with each model's JSON as ``m``)."""
    body_without_strings = r"""regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g')"""
    return f"""
members as (
    select report_id, key as model_name, value as m
    from metric_reports, json_each(if(json_valid(body), body, '[]'))
    qualify row_number() over (partition by report_id, key order by id desc) = 1),
reports as (
    select *, json_type(if(json_valid(body), body, '[]')) = 'OBJECT'
              and report_id not in (select report_id from members where json_type(m) is distinct from 'OBJECT')
              and ({bare_infinities} or not contains({body_without_strings}, 'Infinity')) as readable
    from metric_reports),
models as (
    select report_id, run_id, written_at, model_name, m from reports join members using (report_id) where readable)
"""


_MODELS = _models_cte()


def _json_number_sql(
    json_expr: str, key: str, text_too: bool = False, finite: bool = True
) -> str:
    text = f"""({json_expr} ->> '$."{key}"')"""
    json_type = f"""json_type({json_expr}, '$."{key}"')"""
    is_numeric = f"{json_type} in ('DOUBLE', 'BIGINT', 'UBIGINT')"
    if text_too:
        is_numeric += rf" or regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    value = f"try_cast({text} as double)"
    return f"if(({is_numeric}) and {'isfinite' if finite else 'not isnan'}({value}), {value}, null)"


def flatten_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all classification reports into one row per report, model and class or average."""
    entries_df = explode_report_models(
        load(spark, data_dir, "metric_reports"), "entries"
    ).select("*", F.inline("entries"))
    return entries_df.select(
        "report_id",
        "model_name",
        "entry_name",
        "run_id",
        *CLASS_METRIC_KEYS,
        "accuracy",
        "roc_auc",
    )


FLATTEN_METRIC_REPORTS_SQL = f"""
with {_MODELS}
select report_id, model_name, key as entry_name, run_id,
       {", ".join(_json_number_sql("value", key) + " as " + column for column, key in CLASS_METRIC_KEYS.items())},
       {_json_number_sql("m", "accuracy")} as accuracy, {_json_number_sql("m", "roc_auc")} as roc_auc
from models, json_each(m -> 'classification_report')
where json_type(m, '$.classification_report') = 'OBJECT' and type = 'OBJECT'
"""


def gate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result per report and model, with a warning if there is no usable macro F1."""
    gate_results_df = evaluate_model_gates(load(spark, data_dir, "metric_reports"))
    return gate_results_df.select(
        "report_id", "model_name", "run_id", "f1_macro", "passed", "warning"
    )


GATE_DETAILS_SQL = f"""
with {_MODELS}
select report_id, model_name, run_id, {_json_number_sql("m", "f1_macro", text_too=True)} as f1_macro,
       coalesce(f1_macro >= 0.75, false) as passed,
       f1_macro is null and (m -> 'f1_macro')::varchar is distinct from 'NaN' as warning
from models
"""


def gate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate stage on all metric reports and return the result for each report."""
    return gate(
        spark,
        get_table_path(data_dir, "metric_reports"),
        new_scratch_path(spark, "gate"),
    )


def _gate_results_sql(bare_infinities: bool) -> str:
    return f"""
with {_models_cte(bare_infinities)}
select report_id, run_id, readable, 0.75e0 as threshold, count(model_name) as total_models,
       count(*) filter ({_json_number_sql("m", "f1_macro", text_too=True, finite=False)} >= 0.75) as models_passed,
       readable and models_passed = total_models as passed
from reports left join models using (report_id, run_id) group by report_id, run_id, readable
"""


GATE_MODELS_SQL = _gate_results_sql(bare_infinities=True)
REPORT_VERDICTS_SQL = _gate_results_sql(bare_infinities=False)


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's macro F1 history across reports, flagging when it drops below the gate threshold."""
    return f1_history(load(spark, data_dir, "metric_reports"))


METRIC_HISTORY_SQL = f"""
select report_id, model_name, f1_macro, lag(f1_macro) over history as previous_f1,
       max(f1_macro) over (history rows between unbounded preceding and 1 preceding) as best_before,
       coalesce(previous_f1 >= 0.75 and f1_macro < 0.75, false) as newly_failing
from ({GATE_DETAILS_SQL}) join metric_reports using (report_id) where f1_macro is not null
window history as (partition by model_name order by written_at, report_id)
"""


def upsert_latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metric reports into a stored table and return the latest metrics per run and model."""
    return merge_metrics(
        spark,
        get_table_path(data_dir, "metric_reports"),
        new_scratch_path(spark, "latest-metrics"),
    )


UPSERT_LATEST_METRICS_SQL = f"""
with {_MODELS}
select run_id, model_name, report_id,
       {", ".join(_json_number_sql("m", key, text_too=True) + " as " + key for key in ("accuracy", "f1_macro", "roc_auc"))}
from models qualify row_number() over (partition by run_id, model_name order by written_at desc, report_id desc) = 1
"""

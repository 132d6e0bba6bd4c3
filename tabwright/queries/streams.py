"""Queries that run each streaming job until all available input is processed and return its current results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.operators.encoding import FeatureEncoder
from tabwright.queries import _sql as sql
from tabwright.queries._tables import get_table_path, load_train_records
from tabwright.queries.features import ENCODED_ROWS
from tabwright.queries.ingestion import PARSE_SOURCE_LINES_SQL
from tabwright.queries.reports import REPORT_VERDICTS_SQL
from tabwright.queries.scoring import PREDICT_SAVED_MODELS_SQL
from tabwright.session import new_scratch_path
from tabwright.sources.locations import Location
from tabwright.streaming import feed, lines, predictions, reports

_DATED_MESSAGES = f"(select *, sent_at::date as sent_date from {sql.MESSAGES})"


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], spark: SparkSession, *inputs: str
) -> str:
    """Run a streaming job on all available input, writing to a new scratch directory, and return that directory."""
    output_dir = new_scratch_path(spark, "stream")
    start(spark, *inputs, output_dir).awaitTermination()
    return output_dir


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines as a stream and return line counts per source batch."""
    return lines.read_delivery_tally(
        spark,
        _run_stream_to_completion(
            lines.start_landing, spark, get_table_path(data_dir, "source_lines")
        ),
    )


STREAM_INGEST_LINES_SQL = f"""
select batch_id, count(*) as n_lines, count(*) filter (status = 'ok') as n_landed, n_lines - n_landed as n_rejected,
       n_landed - count(income) as n_unlabelled
from source_lines join ({PARSE_SOURCE_LINES_SQL}) using (line_id) group by batch_id
"""


def stream_validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed against the declared rules as a stream and show the quality counts per day."""
    return feed.read_daily_quality(
        spark,
        _run_stream_to_completion(
            feed.start_validation, spark, get_table_path(data_dir, "census_feed")
        ),
    )


STREAM_VALIDATE_FEED_SQL = f"""
select sent_date, count(*) as n_messages, count(*) filter ({sql.NULL_FAILURES} + {sql.RANGE_FAILURES} > 0) as n_invalid,
       sum({sql.NULL_FAILURES})::bigint as n_null_failures, sum({sql.RANGE_FAILURES})::bigint as n_range_failures,
       {sql.format_each("count(*) filter ({0} = '?')", sql.TEXT_COLUMNS, " + ")} as n_marked, n_invalid = 0 as schema_valid
from {_DATED_MESSAGES} group by sent_date
"""


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed as a stream and return the first message for each distinct record."""
    output_dir = _run_stream_to_completion(
        feed.start_deduplication, spark, get_table_path(data_dir, "census_feed")
    )
    return feed.read_survivors(spark, output_dir).select(
        "message_id", "row_id", "label", "n_messages"
    )


STREAM_DEDUPE_FEED_SQL = f"""
select message_id, row_id, {sql.label("income[1]")} as label, count(*) over record as n_messages
from {sql.nullify_missing_markers(sql.MESSAGES)} window record as (partition by {sql.RAW_COLUMNS_SQL})
qualify message_id = min(message_id) over record
"""


def stream_encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoder on the training set and save it, then use it to encode the feed as a stream."""
    encoder_path = new_scratch_path(spark, "encoder")
    FeatureEncoder.fit(load_train_records(spark, data_dir), census.ENCODING_SPEC).save(
        Location(spark, encoder_path)
    )
    output_dir = _run_stream_to_completion(
        feed.start_encoding,
        spark,
        get_table_path(data_dir, "census_feed"),
        encoder_path,
    )
    return feed.read_encoded(spark, output_dir)


STREAM_ENCODE_FEED_SQL = f"""
with raw as {sql.nullify_missing_markers(sql.MESSAGES)}, {ENCODED_ROWS}
select message_id, row_id, {", ".join(census.MODEL_FEATURES)} from encoded
"""


def stream_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's categories as a stream and return the daily drift from the training distribution."""
    output_dir = _run_stream_to_completion(
        feed.start_category_counts, spark, get_table_path(data_dir, "census_feed")
    )
    return feed.read_daily_drift(load_train_records(spark, data_dir), output_dir)


STREAM_FEED_DRIFT_SQL = f"""
select sent_date, feature, sum(n_missing)::bigint as n_missing, sum(n)::bigint as n_values,
       sum(if(n_base = 0, n, 0))::bigint as n_unseen, sum(abs(p - q)) / 2 as distance
from {sql.proportions_vs_train(_DATED_MESSAGES, "sent_date", sql.TEXT_COLUMNS)} group by sent_date, feature
"""


def stream_score_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the encoded rows as a stream and return each row's positive vote count and global model prediction."""
    input_paths = get_table_path(data_dir, "model_inputs"), get_table_path(
        data_dir, "model_terms"
    )
    return predictions.read_scores(
        spark, _run_stream_to_completion(predictions.start_scoring, spark, *input_paths)
    )


STREAM_SCORE_INPUTS_SQL = f"""
select row_id, scored, if(scored, count(*) filter (margin > 0), null)::int as n_high,
       max(score) filter (model_name = 'global') as global_score,
       max(predicted) filter (model_name = 'global') as global_predicted
from (select row_id, {sql.ALL_FEATURES_FINITE} as scored from model_inputs) left join ({PREDICT_SAVED_MODELS_SQL}) using (row_id)
group by row_id, scored
"""


def stream_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction log as a stream and return each model's metrics over sliding seven-day windows."""
    input_paths = get_table_path(data_dir, "prediction_log"), get_table_path(
        data_dir, "census_targets"
    )
    return predictions.read_rolling_metrics(
        spark,
        _run_stream_to_completion(
            predictions.start_daily_confusion, spark, *input_paths
        ),
    )


STREAM_ROLLING_METRICS_SQL = f"""
select *, {sql.ACCURACY} as accuracy, {sql.F1_MACRO} as f1_macro
from (select model_name, scored_at::date - days_back::int as window_start, {sql.CONFUSION}
      from (select *, unnest(range(7)) as days_back from {sql.LABELLED_PREDICTIONS}) group by all)
"""


def stream_pair_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the prediction log and feed streams to evaluate the prior seven days' predictions against each new label."""
    input_paths = get_table_path(data_dir, "prediction_log"), get_table_path(
        data_dir, "census_feed"
    )
    return predictions.read_label_matches(
        spark,
        _run_stream_to_completion(
            predictions.start_label_matching, spark, *input_paths
        ),
    )


STREAM_PAIR_LATE_LABELS_SQL = f"""
select message_id, model_name, row_id, truth, count(*) as n_predictions,
       count(*) filter (predicted = truth) as n_correct
from (select *, {sql.label("income[1]")} as truth from {sql.MESSAGES}) join prediction_log using (row_id)
where truth in {sql.CLASSES} and predicted in {sql.CLASSES} and sent_at between scored_at and scored_at + interval 7 day
group by all
"""


def stream_gate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric reports through the quality gate and return each run's report counts and latest result."""
    output_dir = _run_stream_to_completion(
        reports.start_gating, spark, get_table_path(data_dir, "metric_reports")
    )
    return reports.read_run_verdicts(spark, output_dir)


STREAM_GATE_REPORTS_SQL = f"""
select run_id, count(*) as n_reports, count(*) filter (not readable) as n_unreadable,
       count(*) filter (verdicts.passed) as n_passed,
       last(report_id order by written_at, report_id) as latest_report_id,
       last(verdicts.passed order by written_at, report_id) as passed
from ({REPORT_VERDICTS_SQL}) verdicts join metric_reports using (report_id, run_id) group by run_id
"""

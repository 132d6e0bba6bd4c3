"""Streaming model scoring, and evaluation of logged predictions as predictions and labels arrive."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.functions import confusion
from tabwright.functions.labels import (
    class_name,
    clean_label,
    is_positive,
    unwrap_label,
)
from tabwright.functions.values import all_finite, sigmoid
from tabwright.models.scoring import margins
from tabwright.models.terms import load_models
from tabwright.operators.joins import lookup_join, prefilter_by_keys
from tabwright.operators.labelling import select_binary_labels
from tabwright.operators.prediction_log import (
    predictions_before_labels,
    filter_valid_predictions,
)
from tabwright.session import checkpoint
from tabwright.sources.class_names import read_classes
from tabwright.sources.daily_table import DailyTable
from tabwright.sources.locations import Location, current_version, new_version
from tabwright.sources.tables import compute_files_fingerprint, read_labels, read_table
from tabwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    merge_counts_into_current,
    append_rows,
    computed_once,
    start_foreach_batch,
    read_current,
    read_stream,
    store_current,
)

WINDOW_DAYS = 7
MAX_LABEL_DELAY_DAYS = 7

_DAY_KEYS = ("model_name", "scored_date")
_MATCH_KEYS = ("message_id", "model_name")


def start_scoring(
    spark: SparkSession,
    inputs_path: str,
    models_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each processed row to ``scores`` with its positive vote count and the global model's prediction.

    Models are loaded once at startup. Rows with a non-finite feature are kept with null predictions.
    """
    models = load_models(spark, models_path, census.MODEL_FEATURES)
    global_index = next(
        (i for i, model in enumerate(models) if model.name == census.GLOBAL_MODEL.name),
        -1,
    )
    global_margin = F.get("margins", global_index)
    scores_df = (
        read_stream(spark, inputs_path, census.MODEL_INPUTS_DDL, pace)
        .select(
            "row_id",
            all_finite(*census.MODEL_FEATURES).alias("scored"),
            margins(models).alias("margins"),
        )
        .withColumn("margins", F.when(F.col("scored"), F.col("margins")))
        .select(
            "row_id",
            "scored",
            F.expr("array_size(filter(margins, margin -> margin > 0)) as n_high"),
            sigmoid(global_margin).alias("global_score"),
            class_name(global_margin > 0, read_classes(spark, models_path)).alias(
                "global_predicted"
            ),
        )
    )
    return append_rows(scores_df, output_dir, "scores", pace)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_table(spark, f"{output_dir}/scores")


def start_daily_confusion(
    spark: SparkSession,
    log_path: str,
    labels_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain confusion matrix counts per model and day by joining predictions to a static labels table."""
    labels_df = _load_sorted_labels(spark, labels_path, f"{output_dir}/labels")

    @computed_once
    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        joined_df = filter_valid_predictions(
            lookup_join(
                batch_df, prefilter_by_keys(labels_df, batch_df, ["row_id"]), ["row_id"]
            )
        )
        merge_counts_into_current(
            joined_df.groupBy(*_DAY_KEYS).agg(*confusion.count_confusion_cells()),
            batch_no,
            output_dir,
            _DAY_KEYS,
        )

    log_df = read_stream(spark, log_path, census.PREDICTION_LOG_DDL, pace)
    predictions_df = log_df.selectExpr(
        "model_name", "row_id", "predicted", "date(scored_at) as scored_date"
    )
    return start_foreach_batch(predictions_df, output_dir, process_batch, pace)


def _load_sorted_labels(
    spark: SparkSession, labels_path: str, cache_dir: str
) -> DataFrame:
    """Load cleaned labels from a copy sorted by ``row_id`` for data skipping, rebuilding it if the source changed."""
    fingerprint = compute_files_fingerprint(spark, labels_path)
    version = current_version(spark, cache_dir)
    if version is None or (version / "source.json").read_json() != fingerprint:
        sorted_df = select_binary_labels(read_labels(spark, labels_path)).orderBy(
            "row_id"
        )
        with new_version(spark, cache_dir) as version:
            sorted_df.write.parquet(f"{version}/classes")
            (version / "source.json").write_json(fingerprint)
    return read_table(spark, f"{version}/classes")


def read_rolling_metrics(
    spark: SparkSession, output_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute per-model metrics over windows that slide by one day, summing daily counts to avoid recounting rows."""
    window_starts = F.explode(
        F.sequence(F.date_sub("scored_date", window_days - 1), "scored_date")
    )
    daily_counts_df = read_current(spark, output_dir, _DAY_KEYS).withColumn(
        "window_start", window_starts
    )
    window_counts_df = daily_counts_df.groupBy("model_name", "window_start").agg(
        *confusion.sum_confusion_cells()
    )
    return window_counts_df.select("*", confusion.accuracy(), confusion.f1_macro())


def start_label_matching(
    spark: SparkSession,
    log_path: str,
    feed_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain total and correct prediction counts per label message and model, over the week before the message.

    A stream-stream join would produce every pair for a hot key in a single task. Instead, both streams are appended
    to the date-partitioned ``history`` table, and each batch recomputes counts only for the messages it can affect.
    """
    log_df = filter_valid_predictions(
        read_stream(spark, log_path, census.PREDICTION_LOG_DDL, pace)
    )
    feed_df = read_stream(spark, feed_path, census.FEED_DDL, pace)
    labelled_df = feed_df.withColumn(
        "actual", is_positive(clean_label(unwrap_label("income")))
    ).filter("actual is not null")
    events_df = log_df.selectExpr(
        "row_id", "scored_at as moment", "model_name", "called"
    ).unionByName(
        labelled_df.selectExpr("row_id", "sent_at as moment", "message_id", "actual"),
        allowMissingColumns=True,
    )
    history = DailyTable(Location(spark, output_dir) / "history", events_df.schema)

    @computed_once
    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        batch_dates = history.append(batch_df, F.to_date("moment"), batch_no)
        store_current(
            _recount_affected(batch_df, batch_dates, history),
            batch_no,
            output_dir,
            _MATCH_KEYS,
        )

    return start_foreach_batch(events_df, output_dir, process_batch, pace)


def _recount_affected(
    batch_df: DataFrame, batch_dates: Sequence[date], history: DailyTable
) -> DataFrame:
    """Recompute counts for records with new events, reading only dates within the maximum label delay of the batch."""

    def read_events(min_offset_days: int) -> DataFrame:
        day_offsets = range(min_offset_days, MAX_LABEL_DELAY_DAYS + 1)
        events_df = history.read(
            day + timedelta(offset) for day in batch_dates for offset in day_offsets
        )
        return prefilter_by_keys(events_df, row_ids_df, ["row_id"])

    row_ids_df = checkpoint(batch_df.select("row_id").distinct())
    affected_df = lookup_join(
        read_events(0).filter("actual is not null"), row_ids_df, ["row_id"]
    )
    messages_df = checkpoint(
        affected_df.select("row_id", "message_id", "moment", "actual").distinct()
    )
    predictions_df = read_events(-MAX_LABEL_DELAY_DAYS).filter("called is not null")
    return predictions_before_labels(predictions_df, messages_df, MAX_LABEL_DELAY_DAYS)


def read_label_matches(spark: SparkSession, output_dir: str) -> DataFrame:
    matches_df = read_current(spark, output_dir, _MATCH_KEYS)
    return matches_df.select(
        *_MATCH_KEYS,
        "row_id",
        class_name("actual").alias("truth"),
        "n_predictions",
        "n_correct",
    )

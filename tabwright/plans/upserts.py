"""Jobs that upsert corrections and metrics files into stored tables, handling late and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.functions.labels import unwrap_label
from tabwright.operators.joins import fits_broadcast
from tabwright.operators.labelling import join_labels
from tabwright.operators.versions import keep_latest
from tabwright.session import run_concurrently
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.metric_reports import explode_report_models
from tabwright.sources.tables import read_labels, read_table, stage_table
from tabwright.specs import TableSpec

_MESSAGE_ORDER = ("sent_at", "message_id")


def merge_feed(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    feed_path: str,
    store_dir: str,
    table: TableSpec = census.TABLE_SPEC,
) -> DataFrame:
    """Upsert feed messages into the stored ``features`` and ``labels`` and return the current labelled records.

    The raw tables are read only to initialize an empty store. The latest message for a record replaces the whole row.
    ``origin`` is ``landed`` for an unchanged record, or ``updated`` or ``inserted`` for one written by the feed.
    ``batch_id`` is preserved from the raw record. Downstream stages can read the stored tables like the raw ones.
    """
    feed = read_table(
        spark, feed_path, ["row_id", *_MESSAGE_ORDER, *table.names, "income"]
    )
    null_message_columns = {
        name: F.lit(None).cast(feed.schema[name].dataType) for name in _MESSAGE_ORDER
    }

    def read_initial_features() -> DataFrame:
        columns = ["row_id", "batch_id", *table.names]
        raw_features = read_table(spark, features_path, columns).select(*columns)
        return raw_features.withColumns(
            {"origin": F.lit("landed"), **null_message_columns}
        )

    def read_initial_labels() -> DataFrame:
        return read_labels(spark, labels_path).withColumns(null_message_columns)

    features = KeyedTable(
        spark, f"{store_dir}/features", ["row_id"], _MESSAGE_ORDER
    ).starting_from(read_initial_features)
    labels = KeyedTable(
        spark, f"{store_dir}/labels", ["row_id"], _MESSAGE_ORDER
    ).starting_from(read_initial_labels)
    messages = feed.select(
        "row_id", *table.names, unwrap_label("income").alias("income"), *_MESSAGE_ORDER
    )
    newer_records = features.newer(
        keep_latest(messages, ["row_id"], _MESSAGE_ORDER),
        stored_columns=["origin", "batch_id"],
    )
    origin = F.expr("if(origin in ('landed', 'updated'), 'updated', 'inserted')")
    changes = stage_table(newer_records.withColumn("origin", origin), "feed-changes")
    new_labels = changes.select("row_id", "income", *_MESSAGE_ORDER)
    new_features = changes.drop("income")
    # Change detection uses the features table, so write it last: if the job fails in between, a retry writes both.
    if fits_broadcast(changes.select("row_id")):
        run_concurrently(spark, features.start, labels.start)
        # Leave the files untouched on a no-op merge so that downstream stages do not rerun.
        if not changes.isEmpty():
            labels.put(new_labels)
            features.put(new_features)
    else:
        labels.rewrite(new_labels)
        features.rewrite(new_features)
    records = join_labels(features.read(), labels.read())
    return records.select("row_id", *table.names, "income", "message_id", "origin")


def merge_metrics(spark: SparkSession, reports_path: str, store_dir: str) -> DataFrame:
    """Upsert the latest metrics per run and model into the stored table, and return that table."""
    keys = ("run_id", "model_name")
    order_columns = ("written_at", "report_id")
    metric_columns = ("accuracy", "f1_macro", "roc_auc")
    reports = read_table(
        spark, reports_path, ["run_id", *order_columns, "body"]
    ).select("run_id", *order_columns, "body")
    store = KeyedTable(spark, store_dir, keys, order_columns)
    store.merge(
        keep_latest(
            explode_report_models(reports, *metric_columns), keys, order_columns
        )
    )
    return store.read().select(*keys, "report_id", *metric_columns)

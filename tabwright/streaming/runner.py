"""Shared source and sinks for the streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.session import run_concurrently
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.locations import Location, resolve_input_path
from tabwright.sources.tables import append_once

BatchHandler = Callable[[DataFrame, int], None]

_MICRO_BATCH = "micro_batch"
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# Without a watermark, state outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. Without an ``interval`` (e.g. "1 minute"), the query stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, ddl: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream a Parquet directory or single file. By default, the batch size limit scales with the cluster size."""
    location = resolve_input_path(spark, path)
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(ddl).option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # The file source accepts directories and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{location.parent}/{{{location.name}}}"
        if location.is_file()
        else location.path
    )


def append_rows(
    stream_df: DataFrame, output_dir: str, table_name: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append every row of the stream to a Parquet table exactly once."""
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/{table_name}"
    )
    return _start_query(stream_df.sparkSession, writer, output_dir, trigger)


def start_foreach_batch(
    stream_df: DataFrame, output_dir: str, handle: BatchHandler, trigger: TriggerConfig
) -> StreamingQuery:
    """Call ``handle`` with each micro-batch and its batch number. The last batch may be replayed after a restart."""
    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(handle),
        output_dir,
        trigger,
    )


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Decorate a batch handler to materialise and cache each micro-batch before processing it.

    A stateful query needs each batch evaluated exactly once, but a handler that writes several tables reads it
    several times, and one that skips an already committed batch does not read it at all.
    """

    def handle_cached(batch_df: DataFrame, batch_no: int) -> None:
        try:
            batch_df.persist().count()
            handle(batch_df, batch_no)
        finally:
            batch_df.unpersist()

    return handle_cached


def append_tables(
    tables: Mapping[str, DataFrame], output_dir: str, batch_no: int
) -> None:
    """Append a batch's rows to several tables, skipping any table that already contains the batch."""
    spark = next(iter(tables.values())).sparkSession
    output = Location(spark, output_dir)
    run_concurrently(
        spark,
        *(
            partial(append_once, df, output / name, batch_no)
            for name, df in tables.items()
        ),
    )


def _current_table(
    spark: SparkSession, output_dir: str, keys: Sequence[str]
) -> KeyedTable:
    """Return a streaming job's ``current`` table, which holds each key's row from the latest batch that wrote it."""
    return KeyedTable(spark, f"{output_dir}/current", keys, [_MICRO_BATCH])


def store_current(
    rows: DataFrame, batch_no: int, output_dir: str, keys: Sequence[str]
) -> None:
    """Idempotently upsert a batch's results into the ``current`` table."""
    versioned_df = rows.withColumn(_MICRO_BATCH, F.lit(batch_no).cast("bigint"))
    _current_table(rows.sparkSession, output_dir, keys).put(versioned_df)


def merge_counts_into_current(
    counts_df: DataFrame, batch_no: int, output_dir: str, keys: Sequence[str]
) -> None:
    """Add a batch's counts to the running totals per key, skipping totals that already include the batch."""
    table = _current_table(counts_df.sparkSession, output_dir, keys)
    if table.exists():
        count_columns = [name for name in counts_df.columns if name not in keys]
        totals = {
            name: F.col(name) + F.zeroifnull(f"stored.{name}") for name in count_columns
        }
        needs_update = F.isnull("stored") | (F.col("stored")[_MICRO_BATCH] < batch_no)
        joined_df = table.with_stored(counts_df, [*count_columns, _MICRO_BATCH])
        counts_df = joined_df.filter(needs_update).withColumns(totals).drop("stored")
    store_current(counts_df, batch_no, output_dir, keys)


def read_current(
    spark: SparkSession, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    return _current_table(spark, output_dir, keys).read().drop(_MICRO_BATCH)


def upsert_aggregates(
    aggregated_df: DataFrame,
    output_dir: str,
    keys: Sequence[str],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Upsert a streaming aggregation into the ``current`` table. Each batch writes only the groups it updated."""
    upsert_batch = partial(store_current, output_dir=output_dir, keys=keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return _start_query(aggregated_df.sparkSession, writer, output_dir, trigger)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{output_dir}/_progress")
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(spark):
        return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query keeps the settings it was started with."""
    defaults = {
        f"spark.sql.streaming.stateStore.{name}": value
        for name, value in _STATE_SETTINGS.items()
    }
    with _SETTINGS_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)

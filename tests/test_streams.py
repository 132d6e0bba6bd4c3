"""Test that streaming jobs match the batch results after failing mid-batch and resuming from a checkpoint."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tabwright import census
from tabwright.operators.duplicates import deduplicate_stream
from tabwright.operators.encoding import FeatureEncoder
from tabwright.queries import streams
from tabwright.sources.daily_table import DailyTable
from tabwright.sources.layers import LayerStore
from tabwright.sources.locations import Location
from tabwright.sources.tables import read_table
from tabwright.streaming import feed, lines, predictions, reports
from tabwright.streaming.runner import TriggerConfig, append_rows, read_stream
from tests.odd_tables import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def interrupted(spark, tmp_path):
    """Run a job on the edge-case tables (three files each), crash after batch two, resume and return the output dir."""

    def write_batch(tables, batch_index):
        for offset, table in enumerate(tables):
            rows = generate_edge_case_tables()[table][(batch_index + offset) % 3 :: 3]
            path = write_rows(tmp_path / table / f"{batch_index}.parquet", table, rows)
            # Set each file's modification time a year earlier than the previous file's.
            os.utime(path, (0, (50 - batch_index) * SECONDS_PER_YEAR))

    def run_with_restart(start_query, tables, *static_inputs):
        args = [
            *(str(tmp_path / table) for table in tables),
            *static_inputs,
            f"{tmp_path}/output",
        ]
        for batch_index in (0, 1):
            write_batch(tables, batch_index)
        start_query(spark, *args, TriggerConfig(files_per_batch=1)).awaitTermination()
        # Delete the second batch's commit log entry to simulate a crash just after its output was written.
        for name in ("1", ".1.crc"):
            Path(args[-1], "_progress", "commits", name).unlink()
        write_batch(tables, 2)
        start_query(spark, *args).awaitTermination()
        return args[-1]

    return run_with_restart


@pytest.fixture
def train(spark, odd_data):
    return spark.read.parquet(f"{odd_data}/split_records.parquet").filter(
        "split = 'train'"
    )


def ids(spark, path, column):
    return [row[column] for row in read_table(spark, path).collect()]


def test_ingestion(spark, odd_data, interrupted):
    output = interrupted(lines.start_landing, ["source_lines"])

    ingested_ids = ids(spark, f"{output}/features", "row_id")
    assert sorted(ingested_ids) == sorted(ids(spark, f"{output}/labels", "row_id"))
    assert sorted(ingested_ids + ids(spark, f"{output}/quarantine", "line_id")) == list(
        range(240)
    )
    assert_matches_sql(
        lines.read_delivery_tally(spark, output),
        odd_data,
        streams.STREAM_INGEST_LINES_SQL,
    )


def test_validation(spark, odd_data, interrupted):
    output = interrupted(feed.start_validation, ["census_feed"])

    daily_df = feed.read_daily_quality(spark, output)
    quarantined_ids = ids(spark, f"{output}/quarantine", "message_id")
    assert (
        len(quarantined_ids)
        == len(set(quarantined_ids))
        == sum(row.n_invalid for row in daily_df.collect())
    )
    assert_matches_sql(daily_df, odd_data, streams.STREAM_VALIDATE_FEED_SQL)


def test_deduplication(spark, odd_data, interrupted):
    deduplicated_df = feed.read_survivors(
        spark, interrupted(feed.start_deduplication, ["census_feed"])
    )

    assert (
        deduplicated_df.select(*census.TABLE_SPEC.names).distinct().count()
        == deduplicated_df.count()
    )
    assert_matches_sql(
        deduplicated_df.drop(*census.TABLE_SPEC.names),
        odd_data,
        streams.STREAM_DEDUPE_FEED_SQL,
    )


def test_encoding(spark, odd_data, interrupted, train, tmp_path):
    FeatureEncoder.fit(train, census.ENCODING_SPEC).save(
        Location(spark, tmp_path / "encoder")
    )

    output = interrupted(feed.start_encoding, ["census_feed"], f"{tmp_path}/encoder")

    assert_matches_sql(
        feed.read_encoded(spark, output), odd_data, streams.STREAM_ENCODE_FEED_SQL
    )


def test_drift(odd_data, interrupted, train):
    output = interrupted(feed.start_category_counts, ["census_feed"])

    assert_matches_sql(
        feed.read_daily_drift(train, output), odd_data, streams.STREAM_FEED_DRIFT_SQL
    )


def test_scoring(spark, odd_data, interrupted):
    output = interrupted(
        predictions.start_scoring, ["model_inputs"], f"{odd_data}/model_terms.parquet"
    )

    assert_matches_sql(
        predictions.read_scores(spark, output),
        odd_data,
        streams.STREAM_SCORE_INPUTS_SQL,
    )


def test_rolling_metrics(spark, odd_data, interrupted):
    output = interrupted(
        predictions.start_daily_confusion,
        ["prediction_log"],
        f"{odd_data}/census_targets.parquet",
    )

    assert_matches_sql(
        predictions.read_rolling_metrics(spark, output),
        odd_data,
        streams.STREAM_ROLLING_METRICS_SQL,
    )


def test_label_matching(spark, odd_data, interrupted):
    output = interrupted(
        predictions.start_label_matching, ["prediction_log", "census_feed"]
    )

    assert_matches_sql(
        predictions.read_label_matches(spark, output),
        odd_data,
        streams.STREAM_PAIR_LATE_LABELS_SQL,
    )


def test_late_row_reads_only_nearby_date_partitions(spark, tmp_path, monkeypatch):
    def day(offset):
        return datetime(2025, 1, 1) + timedelta(offset)

    def write_predictions(name, day_offsets):
        rows = [(1, "global", 7, ">50K", 0.9, day(offset)) for offset in day_offsets]
        write_rows(tmp_path / "log" / f"{name}.parquet", "prediction_log", rows)

    def process_available():
        paths = (f"{tmp_path}/{name}" for name in ("log", "feed", "output"))
        predictions.start_label_matching(
            spark, *paths, TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    def spy_read(table, days):
        df = original_read(table, days)
        scanned_partitions.update(
            Path(path).parents[1].name for path in df.inputFiles()
        )
        return df

    messages = [
        (offset, 7, day(offset), *[None] * 14, [">50K"]) for offset in (3, 50, 99)
    ]
    write_rows(tmp_path / "feed" / "0.parquet", "census_feed", messages)
    for batch_index in range(5):
        write_predictions(
            batch_index, [*range(20 * batch_index, 20 * batch_index + 20, 5), 99]
        )
    process_available()
    scanned_partitions = set()
    original_read = DailyTable.read
    monkeypatch.setattr(DailyTable, "read", spy_read)
    write_predictions("late", [1, 99])
    process_available()

    assert scanned_partitions == {
        str(day(offset).date()) for offset in (0, 1, 3, 5, 95, 99)
    }
    assert (
        len(
            LayerStore(
                Location(spark, f"{tmp_path}/output/history/{day(99).date()}")
            ).paths
        )
        < 4
    )
    matches_df = predictions.read_label_matches(spark, f"{tmp_path}/output")
    assert dict(matches_df.select("message_id", "n_predictions").collect()) == {
        3: 2,
        50: 2,
        99: 7,
    }


def test_gating(spark, odd_data, interrupted):
    output = interrupted(reports.start_gating, ["metric_reports"])

    assert_matches_sql(
        reports.read_run_verdicts(spark, output),
        odd_data,
        streams.STREAM_GATE_REPORTS_SQL,
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) as message_id").write.parquet(
        f"{tmp_path}/feed"
    )
    messages_df = deduplicate_stream(
        read_stream(spark, f"{tmp_path}/feed", "message_id bigint", TriggerConfig()),
        "message_id",
    )

    query = append_rows(messages_df, str(tmp_path), "unique", TriggerConfig())
    query.awaitTermination()

    assert spark.read.parquet(f"{tmp_path}/unique").count() == 40_001
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 100
    )


def test_interval_trigger_keeps_running_and_preserves_session_conf(spark, tmp_path):
    rows = generate_edge_case_tables()["metric_reports"]
    original_conf = spark.conf.getAll
    write_rows(tmp_path / "reports" / "0.parquet", "metric_reports", rows[:10])

    query = reports.start_gating(
        spark,
        f"{tmp_path}/reports",
        f"{tmp_path}/output",
        TriggerConfig(interval="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        Path(write_rows(tmp_path / "1.parquet", "metric_reports", rows[10:])).rename(
            tmp_path / "reports" / "1.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert sum(
        run.n_reports
        for run in reports.read_run_verdicts(spark, f"{tmp_path}/output").collect()
    ) == len(rows)
    assert spark.conf.getAll == original_conf

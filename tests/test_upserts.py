"""Test that upserting out-of-order and replayed batches gives the same table as a single merge of all the data."""

import pytest

from tabwright.plans.upserts import merge_feed, merge_metrics
from tabwright.queries.ingestion import UPSERT_FEED_RECORDS_SQL
from tabwright.queries.reports import UPSERT_LATEST_METRICS_SQL
from tabwright.sources.keyed_table import KeyedTable
from tests.odd_tables import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql


def write_out_of_order_batches(directory, table):
    paths = [
        write_rows(
            directory / f"piece-{i}.parquet",
            table,
            generate_edge_case_tables()[table][i::3],
        )
        for i in range(3)
    ]
    return [paths[2], paths[0], paths[1], paths[0]]


@pytest.fixture
def landed(odd_data):
    return f"{odd_data}/census_features.parquet", f"{odd_data}/census_targets.parquet"


def test_merge_feed_handles_out_of_order_and_replayed_batches(
    spark, odd_data, landed, tmp_path
):
    for batch_path in write_out_of_order_batches(tmp_path, "census_feed"):
        merged_df = merge_feed(spark, *landed, batch_path, f"{tmp_path}/store")

    assert_matches_sql(merged_df, odd_data, UPSERT_FEED_RECORDS_SQL)


def test_merge_retry_recovers_from_failure_between_table_writes(
    spark, odd_data, landed, tmp_path, monkeypatch
):
    args = (*landed, f"{odd_data}/census_feed.parquet", str(tmp_path))
    original_put = KeyedTable.put

    def fail_on_feature_update(table, df):
        if table.path.endswith("features") and table.exists():
            raise RuntimeError("stopped")
        original_put(table, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "put", fail_on_feature_update)
        merge_feed(spark, *args)

    assert_matches_sql(merge_feed(spark, *args), odd_data, UPSERT_FEED_RECORDS_SQL)


def test_merge_metrics_handles_out_of_order_and_replayed_batches(
    spark, odd_data, tmp_path
):
    for batch_path in write_out_of_order_batches(tmp_path, "metric_reports"):
        merged_df = merge_metrics(spark, batch_path, f"{tmp_path}/store")

    assert_matches_sql(merged_df, odd_data, UPSERT_LATEST_METRICS_SQL)

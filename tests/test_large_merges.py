"""Tests that large merges are materialized once on write, so downstream stages avoid the merge-on-read cost."""

import pytest

from tabwright.plans.upserts import merge_feed
from tabwright.queries.ingestion import UPSERT_FEED_RECORDS_SQL
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.locations import current_version
from tabwright.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables, write_rows
from tests.support import assert_matches_sql, executed_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def inputs(odd_data):
    return [
        f"{odd_data}/census_{name}.parquet" for name in ("features", "targets", "feed")
    ]


def test_repeated_merge_writes_store_once_and_reads_without_join(
    spark, odd_data, inputs, tmp_path
):
    for _ in range(2):
        merged_df = merge_feed(spark, *inputs, str(tmp_path))

    assert_matches_sql(merged_df, odd_data, UPSERT_FEED_RECORDS_SQL)
    for table_path in (f"{tmp_path}/features", f"{tmp_path}/labels"):
        assert "Join" not in executed_plan(read_table(spark, table_path))
        assert current_version(spark, table_path).name == "v000001"


def test_incremental_merge_recovers_from_failure_between_table_writes(
    spark, odd_data, inputs, tmp_path, monkeypatch
):
    store_path = f"{tmp_path}/store"
    original_rewrite = KeyedTable.rewrite
    initial_feed = write_rows(
        tmp_path / "earlier.parquet",
        "census_feed",
        generate_edge_case_tables()["census_feed"][:2],
    )
    merge_feed(spark, *inputs[:2], initial_feed, store_path)

    def rewrite_only_labels(table, rows):
        if table.path.endswith("features"):
            raise RuntimeError("stopped")
        original_rewrite(table, rows)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(KeyedTable, "rewrite", rewrite_only_labels)
        merge_feed(spark, *inputs, store_path)

    assert_matches_sql(
        merge_feed(spark, *inputs, store_path), odd_data, UPSERT_FEED_RECORDS_SQL
    )

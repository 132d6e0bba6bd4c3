import pytest
from pyspark.sql import functions as F

from tabwright.operators.joins import join_group_summary, hot_key_hashes, lookup_join
from tests.support import assert_rows, executed_plan, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have join key 7 and 10% have a null key."""
    return spark.range(0, 4000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 7, if(id % 10 = 1, null, id)) as key"
    )


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("int(id) as key", "concat('v', id) as value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(skewed, table, as_if_large, how):
    assert_rows(
        lookup_join(skewed, table, ["key"], how),
        skewed.join(table, "key", how).collect(),
    )


def test_lookup_join_spreads_hot_keys_across_partitions(skewed, table, as_if_large):
    counts_df = (
        lookup_join(skewed, table, ["key"], "left")
        .groupBy(F.spark_partition_id())
        .agg(F.count("value"), F.count("*"))
    )

    assert len(hot_key_hashes(skewed, ["key"])) == 2
    assert max(row[2] for row in counts_df.collect()) < 400


def test_lookup_join_uses_single_join_without_hot_keys(table, as_if_large):
    assert "Union" not in executed_plan(
        lookup_join(table.select("key"), table, ["key"])
    )


def test_small_lookup_table_is_fully_broadcast_despite_hot_keys(spark, skewed, table):
    with settings(spark, {"spark.tabwright.hotKeyRows": "12"}):
        plan = executed_plan(lookup_join(skewed, table, ["key"], "left"))

    assert "BroadcastHashJoin" in plan and "Union" not in plan


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1000000", True), ("1000", False)]
)
def test_group_summary_is_broadcast_only_within_size_limit(
    spark, skewed, table, limit, is_broadcast
):
    with settings(
        spark,
        {
            "spark.tabwright.broadcastBytes": limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = join_group_summary(skewed, table, ["key"])

        assert ("BroadcastHashJoin" in executed_plan(joined_df)) == is_broadcast
        assert_rows(
            joined_df,
            skewed.join(table, "key", "left").select("id", "key", "value").collect(),
        )

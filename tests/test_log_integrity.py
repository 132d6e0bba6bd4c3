"""Tests that the prediction log integrity check keeps partition sizes bounded."""

import re

import pytest

from tabwright.operators.prediction_log import check_log_integrity
from tests.support import assert_rows, executed_plan, settings


@pytest.mark.parametrize("n", [1000, 2000])
def test_partition_count_scales_with_log_size_and_hot_key_uses_broadcast_join(spark, n):
    log_df = spark.range(2 * n).selectExpr(
        "1L as run_id",
        f"if(id < {n}, id, 0) as row_id",
        "'a' as model_name",
        "'>50K' as predicted",
        "0.5d as score",
    )
    large_table_settings = {
        "spark.tabwright.taskRows": "30",
        "spark.tabwright.hotKeyRows": "500",
    }

    with settings(
        spark, large_table_settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result_df = check_log_integrity(log_df, spark.range(n).toDF("row_id"), ["a"])
        plan = executed_plan(result_df)

    n_partitions = max(n // 10, spark.sparkContext.defaultParallelism)
    assert (
        re.findall(r"hashpartitioning\(row_id#\w+, (\d+)\)", plan)
        == [str(n_partitions)] * 2
    )
    assert "BroadcastHashJoin" in plan
    assert_rows(result_df, [(1, "a", n, 2 * n, 0, n, 0, 0, 0, False)])

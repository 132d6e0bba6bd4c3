"""Tests that reading a keyed table does not collect the keys of a large upsert to the driver."""

from tabwright.sources.keyed_table import KeyedTable
from tests.support import assert_rows, executed_plan, settings


def test_changed_keys_above_size_limit_are_not_broadcast(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
    table.put(spark.range(3000).selectExpr("id", "1 as version"))
    table.put(spark.range(2000, 4000).selectExpr("id", "2 as version"))

    with settings(spark, {"spark.tabwright.broadcastBytes": "10000"}):
        assert "Broadcast" not in executed_plan(table.read())
        assert_rows(
            table.read(), [(key, 1 if key < 2000 else 2) for key in range(4000)]
        )
    assert "Broadcast" in executed_plan(table.read())

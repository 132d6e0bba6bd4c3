"""Check that values computed once, such as range bounds and split thresholds, survive executor loss."""

from pyspark.sql import functions as F

from tabwright.operators.running import add_row_numbers
from tabwright.operators.splitting import assign_split
from tests.support import assert_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_row_numbers_are_stable_after_executor_loss(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(5000).withColumn("noise", F.rand()), [], ["noise"], "place"
    )
    original_rows = numbered_df.collect()

    simulate_executor_loss(spark)

    assert_rows(numbered_df, original_rows)
    assert sorted(row.place for row in original_rows) == list(range(5000))


def test_split_is_stable_after_executor_loss(spark, as_if_large):
    split_df = assign_split(
        spark.range(2000).selectExpr("id as row_id", "string(id % 40) as label"),
        "label",
    )
    original_rows = split_df.collect()

    simulate_executor_loss(spark)

    assert_rows(split_df, original_rows)

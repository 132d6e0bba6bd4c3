import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabwright.operators.quantiles import quantiles, rank_values
from tabwright.operators.running import add_row_numbers, running_totals
from tests.support import assert_rows, settings


@pytest.mark.parametrize("n_slices", [1, 3, 16])
def test_running_totals_match_window_functions(spark, as_if_large, n_slices):
    rng = random.Random(n_slices)
    keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    positions = rng.sample(range(400), 400)
    rows = [
        (rng.choice(keys), position, rng.choice([None, -4, 0, 1, rng.randrange(999)]))
        for position in positions
    ]
    df = spark.createDataFrame(rows, "key string, position int, n bigint").withColumn(
        "peak", F.col("n")
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.select(
        "position",
        F.zeroifnull(F.sum("n").over(preceding_window)),
        F.sum("n").over(key_window),
        F.max("n").over(preceding_window),
    )

    with settings(spark, {"spark.sql.shuffle.partitions": str(n_slices)}):
        totals_df = running_totals(
            df, ["key"], ["position"], sums=["n"], maxima=["peak"]
        )

    assert_rows(
        totals_df.select("position", "n_before", "n_total", "peak_before"),
        expected_df.collect(),
    )


def test_single_group_is_distributed_across_partitions(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(40_000).withColumn("key", F.lit("only")), ["key"], ["id"], "place"
    )

    assert numbered_df.filter("place != id").isEmpty()
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 10_000
    )


@pytest.mark.parametrize(
    "values",
    [[5], [1, 2], [0] * 9 + [1], list(range(-50, 51, 3)), [10**18, -(10**18), 7, 7]],
)
def test_quantile_interpolation_matches_numpy(spark, as_if_large, values):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x bigint")
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "highest": 1.0,
    }

    result_df = quantiles(rank_values(df, ["x"]), probabilities)

    assert_rows(
        result_df,
        [
            (
                "x",
                len(values),
                *np.quantile(np.array(values, float), list(probabilities.values())),
            )
        ],
    )

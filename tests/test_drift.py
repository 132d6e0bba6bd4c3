"""Tests for drift metrics against hand-calculated values."""

import math

import pytest

from tabwright.operators.drift import (
    distance_from_baseline,
    ks_between_splits,
    population_stability_index,
)
from tabwright.specs import ColumnSpec, TableSpec
from tests.support import assert_rows


def make_splits_and_spec(spark, dtype, **values_by_split):
    rows = [
        (split, value)
        for split, split_values in values_by_split.items()
        for value in split_values
    ]
    return spark.createDataFrame(rows, f"split string, x {dtype}"), TableSpec(
        (ColumnSpec("x", dtype),)
    )


def test_identical_distributions_have_zero_drift(spark):
    df, table_spec = make_splits_and_spec(
        spark, "bigint", train=[*range(20), None] * 2, test=[*range(20), None]
    )

    assert_rows(population_stability_index(df, table_spec), [("x", 11, 0.0)])
    assert_rows(ks_between_splits(df, ["x"]), [("x", 40, 20, 0.0)])


def test_psi_is_finite_when_category_appears_in_only_one_split(spark):
    df, table_spec = make_splits_and_spec(spark, "string", train="aa", test="ab")

    assert_rows(
        population_stability_index(df, table_spec),
        [("x", 2, 0.5 * math.log(2) + 0.4999 * math.log(5000))],
    )


@pytest.mark.parametrize(
    ("dtype", "values", "expected"),
    [
        (
            "string",
            {"base": "aabc", "part": "aa", "apart": "z"},
            {"part": 0.5, "apart": 1.0},
        ),
        (
            "bigint",
            {"base": [1, 2, 3, 9], "part": [9, 9], "apart": [0]},
            {"part": 0.75, "apart": 1.0},
        ),
    ],
)
def test_distance_includes_baseline_values_missing_from_group(
    spark, dtype, values, expected
):
    df, table_spec = make_splits_and_spec(spark, dtype, **values, blank=[None])

    distances_df = distance_from_baseline(
        df, df.filter("split = 'base'"), table_spec, "split"
    )

    assert dict(distances_df.select("split", "distance").collect()) == {
        "base": 0.0,
        "blank": None,
        **expected,
    }

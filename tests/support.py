"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from tabwright import census

# Simulate large tables: disable auto-broadcast and partition coalescing, and lower the hot key and slice thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.tabwright.hotKeyRows": "12",
    "spark.tabwright.sliceRows": "12",
    "spark.tabwright.broadcastBytes": "64",
}

START = datetime(2025, 1, 1)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "BIGINT[]": "array<bigint>"}


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_record(**overrides):
    """Return the 14 feature values of a valid record, with the given overrides applied."""
    defaults = (
        dict.fromkeys(census.TABLE_SPEC.text, "a")
        | dict.fromkeys(census.TABLE_SPEC.numeric, 10)
        | {"age": 30}
    )
    return tuple((defaults | overrides)[name] for name in census.TABLE_SPEC.names)


def run_sql(data_dir, statement):
    """Run DuckDB SQL on a directory's Parquet tables and return the columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{files}'")
        result = connection.execute(statement)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _order(row):
    """Return a sort key with non-float columns first, so floating-point rounding cannot change the row order."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = sorted(map(tuple, df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{df.columns}: {row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, statement):
    columns, rows = run_sql(data_dir, statement)
    assert df.dtypes == columns
    assert_rows(df, rows)


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def finite_rows(data_dir):
    """Return the model input rows whose features are all finite, with a boolean ``actual`` label column."""
    pdf = pd.read_parquet(f"{data_dir}/model_inputs.parquet")
    return pdf.assign(actual=pdf.income == ">50K")[
        np.isfinite(pdf[list(census.MODEL_FEATURES)]).all(axis=1)
    ]


def area_under_roc(actual, scores):
    actual = np.asarray(actual, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = actual.sum()
    return (ranks[actual].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~actual).sum()
    )


def reference_macro_f1(actual, predicted):
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    labels = set(actual) | set(predicted)
    label_masks = [(actual == label, predicted == label) for label in labels]
    return np.mean(
        [
            2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum())
            for y_true, y_pred in label_masks
        ]
    )

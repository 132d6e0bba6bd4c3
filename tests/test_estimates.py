"""Tests that approximate statistics stay within their stated error bounds of brute-force results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabwright import census
from tabwright.operators import sketches
from tabwright.operators.classification import bootstrap_f1_intervals
from tabwright.operators.outliers import approx_summarize_outliers
from tabwright.operators.profiling import estimated_distinct_counts
from tabwright.operators.ranking import approx_auc
from tabwright.queries import evaluation, quality
from tests.support import area_under_roc, assert_rows, reference_macro_f1, run_sql


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_SHARD", 3)


def check_fences(summary_df, source_pdf):
    for row in summary_df.collect():
        values = source_pdf[row.column_name].dropna().to_numpy()
        assert row.n_values == len(values)
        for estimate, quantile in ((row.q1, 0.25), (row.q3, 0.75)):
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1
        fence_offset = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - fence_offset,
            row.q3 + fence_offset,
        )
        assert (
            row.n_outliers
            == ((values < row.lower_fence) | (values > row.upper_fence)).sum()
        )


def test_approx_iqr_fences_on_edge_case_data(spark, odd_data):
    check_fences(
        quality.approx_iqr_fences(spark, odd_data),
        pd.read_parquet(f"{odd_data}/census_features.parquet"),
    )


def test_approx_iqr_fences_beyond_sketch_capacity(spark):
    df = spark.range(0, 300_000, numPartitions=4).select(F.exp(F.randn(1)).alias("x"))

    check_fences(approx_summarize_outliers(df, ["x"]), df.toArrow().to_pandas())


def test_approx_distinct_counts_on_edge_case_data(spark, odd_data):
    pdf = pd.read_parquet(f"{odd_data}/census_features.parquet")[
        census.TABLE_SPEC.names
    ].replace({"?": None})
    expected = [(name, int(pdf[name].count()), pdf[name].nunique()) for name in pdf]

    assert_rows(
        quality.approx_distinct_counts(spark, odd_data),
        [*expected, ("record", len(pdf), len(pdf.drop_duplicates()))],
    )


def test_approx_distinct_counts_beyond_sketch_capacity(spark):
    df = spark.range(800_000).selectExpr(
        "if(id % 2 = 0, id div 2, null) as x", "if(id % 2 = 1, id div 2, null) as y"
    )

    estimates = {
        row.column_name: row.n_distinct
        for row in estimated_distinct_counts(df, ["x", "y"]).collect()
    }

    assert estimates == pytest.approx(
        {"x": 400_000, "y": 400_000, "record": 800_000}, rel=0.02
    )


def test_approx_auc_handles_ties_clustered_scores_and_class_imbalance(spark):
    rng = np.random.default_rng(0)
    actual = rng.random(120_000) < 0.25
    imbalanced_labels = rng.random(120_000) < 0.0005
    signal = actual + rng.normal(size=len(actual))
    cases = {
        "smooth": (actual, signal * 100),
        "tied": (actual, signal.round()),
        "crowded": (actual, 0.5 + signal * 1e-12),
        "constant": (actual, signal * 0),
        "unbalanced": (imbalanced_labels, imbalanced_labels + signal),
    }
    case_pdfs = [
        pd.DataFrame({"case": name, "actual": y, "score": x})
        for name, (y, x) in cases.items()
    ]
    scores_df = spark.createDataFrame(
        pa.Table.from_pandas(pd.concat(case_pdfs, ignore_index=True))
    ).repartition(4)

    for row in approx_auc(scores_df, ["case"]).collect():
        assert row.n_positive == cases[row.case][0].sum()
        assert row.roc_auc == pytest.approx(area_under_roc(*cases[row.case]), abs=0.002)


def test_approx_auc_on_edge_case_data(spark, odd_data):
    roc_pdf = pd.DataFrame(run_sql(odd_data, evaluation.ROC_CURVE_SQL)[1]).iloc[:, :4]
    estimates = {
        row.model_name: row
        for row in evaluation.approx_roc_auc(spark, odd_data).collect()
    }

    assert set(estimates) == set(roc_pdf[0])
    for name, curve in roc_pdf.groupby(0):
        positives = np.repeat(curve[1], curve[2])
        negatives = np.repeat(curve[1], curve[3])
        assert (estimates[name].n_positive, estimates[name].n_negative) == (
            len(positives),
            len(negatives),
        )
        if len(positives) and len(negatives):
            exact_auc = area_under_roc(
                [True] * len(positives) + [False] * len(negatives),
                [*positives, *negatives],
            )
            assert estimates[name].roc_auc == pytest.approx(exact_auc, abs=0.002)
        else:
            assert estimates[name].roc_auc is None


def test_bootstrap_f1_interval_matches_row_resampling(spark):
    rng = np.random.default_rng(1)
    actual = rng.random(300) < 0.25
    predicted = actual ^ (rng.random(300) < 0.2)
    df = spark.createDataFrame(
        zip(actual.tolist(), predicted.tolist(), strict=True),
        "actual boolean, called boolean",
    )
    resampled_f1 = [
        reference_macro_f1(actual[idx], predicted[idx])
        for idx in rng.integers(300, size=(5000, 300))
    ]

    row = bootstrap_f1_intervals(df, []).first()

    assert row.f1_macro == pytest.approx(reference_macro_f1(actual, predicted))
    assert (
        np.percentile(resampled_f1, 1) <= row.f1_low <= np.percentile(resampled_f1, 4.5)
    )
    assert (
        np.percentile(resampled_f1, 95.5)
        <= row.f1_high
        <= np.percentile(resampled_f1, 99)
    )


def test_bootstrap_f1_intervals_are_ordered_and_deterministic_on_edge_case_data(
    spark, odd_data
):
    intervals_df = evaluation.bootstrap_f1_interval(spark, odd_data)
    reference_sql = f"select run_id, model_name, n_pairs, f1_macro from ({evaluation.EVALUATE_LOGGED_RUNS_SQL})"

    assert_rows(
        intervals_df.drop("f1_low", "f1_high"), run_sql(odd_data, reference_sql)[1]
    )
    assert all(0 <= row.f1_low <= row.f1_high <= 1 for row in intervals_df.collect())
    assert set(intervals_df.collect()) == set(
        evaluation.bootstrap_f1_interval(spark, odd_data).collect()
    )


def test_estimates_on_empty_tables(spark, empty_data):
    expected_fences = [
        (name, 0, None, None, None, None, 0) for name in census.TABLE_SPEC.numeric
    ]
    expected_counts = [(name, 0, 0) for name in [*census.TABLE_SPEC.names, "record"]]

    assert_rows(quality.approx_iqr_fences(spark, empty_data), expected_fences)
    assert_rows(quality.approx_distinct_counts(spark, empty_data), expected_counts)
    assert_rows(evaluation.approx_roc_auc(spark, empty_data), [])
    assert_rows(evaluation.bootstrap_f1_interval(spark, empty_data), [])

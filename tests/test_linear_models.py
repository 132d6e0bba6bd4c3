"""Tests for linear models. The objectives are convex, so a zero gradient (recomputed row by row) proves optimality."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from tabwright.errors import InputError
from tabwright.models.linear import fit_logistic, fit_logistic_per_segment, fit_ridge
from tabwright.queries import training
from tests.support import finite_rows


def check_optimum(pdf, features, intercept, weights):
    """Assert that the gradient of the L2-regularized logistic loss is zero and return the objective value."""
    x = pdf[list(features)].to_numpy()
    y = np.where(pdf.actual, 1, -1)
    weights = np.array(weights)
    margin = y * (intercept + x @ weights)
    row_gradients = -y * np.exp(-np.logaddexp(0, margin))
    assert row_gradients.sum() == pytest.approx(0, abs=1e-6)
    assert (row_gradients @ x + weights) / np.maximum(
        np.abs(x).max(axis=0), 1
    ) == pytest.approx(0, abs=1e-6)
    return np.logaddexp(0, -margin).sum() + weights @ weights / 2


def check_segments(fits, pdf, segment_col, features):
    two_class_segments = {
        key: group
        for key, group in pdf.groupby(segment_col)
        if group.actual.nunique() == 2
    }
    fits = fits.collect()
    assert sorted(fit[segment_col] for fit in fits) == sorted(two_class_segments)
    for fit in fits:
        group = two_class_segments[fit[segment_col]]
        assert (fit.n_train, fit.n_positive) == (len(group), group.actual.sum())
        assert fit.min_objective == pytest.approx(
            check_optimum(group, features, fit.intercept, fit.weights)
        )


@pytest.fixture(scope="module")
def awkward():
    """Return edge-case segments: separable, constant, collinear, badly scaled, tiny and single-class."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    noisy_labels = x + rng.normal(size=200) > 1
    segments = {
        "separable": (x * 50, x**2, x > 0),
        "constant": (x * 0 + 3, x * 0, noisy_labels),
        "collinear": (x, x, noisy_labels),
        "extreme": (np.append(x[1:], 1e6), x * 1e-6, noisy_labels),
        "tiny": (x[:2], x[:2], [True, False]),
        "one class": (x, x, x > 99),
    }
    return pd.concat(
        pd.DataFrame({"case": name, "a": a, "b": b, "actual": y})
        for name, (a, b, y) in segments.items()
    )


@pytest.mark.parametrize(
    "small_segment_rows",
    [0, 100, 10_000],
    ids=["distributed", "both ways", "within tasks"],
)
def test_edge_case_segments_converge(spark, awkward, small_segment_rows):
    fits_df = fit_logistic_per_segment(
        spark.createDataFrame(awkward), "case", ["a", "b"], small_segment_rows
    )

    check_segments(fits_df, awkward, "case", ["a", "b"])


def test_fits_all_large_segments_over_multiple_rounds(spark, awkward):
    examples_df = spark.createDataFrame(awkward)

    fits_df = fit_logistic_per_segment(
        examples_df, "case", ["b"], small_segment_rows=0, segments_per_round=2
    )

    check_segments(fits_df, awkward, "case", ["b"])


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_census_models_converge_to_optimum(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pdf = finite_rows(data_dir).query("split == 'train'")

    n_train, intercept, *weights, log_loss = training.train_capital_logit(
        spark, data_dir
    ).first()

    objective = check_optimum(pdf, ["capital_gain", "capital_loss"], intercept, weights)
    assert (n_train, log_loss) == pytest.approx(
        (len(pdf), (objective - np.dot(weights, weights) / 2) / len(pdf))
    )
    check_segments(
        training.train_segment_models(spark, data_dir),
        pdf,
        "occupation",
        training.SEGMENT_FEATURES,
    )


def test_employment_model_scores_every_workclass_occupation_pair(spark, odd_data):
    pdf = finite_rows(odd_data)
    scores_pdf = training.train_work_binary(spark, odd_data).toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(scores_pdf)), scores_pdf.workclass, scores_pdf.occupation]
    )
    intercept, *weights = np.linalg.lstsq(
        design_matrix, np.log(scores_pdf.score / (1 - scores_pdf.score))
    )[0]

    assert len(scores_pdf) == len(pdf[["workclass", "occupation"]].drop_duplicates())
    assert scores_pdf.n_train.sum() == (pdf.split == "train").sum()
    check_optimum(
        pdf.query("split == 'train'"), ["workclass", "occupation"], intercept, weights
    )


def test_logistic_fit_matches_spark_ml(spark, awkward):
    examples_df = spark.createDataFrame(
        awkward[awkward["case"].isin(["collinear", "constant"])]
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(examples_df)
    classifier = LogisticRegression(regParam=1 / 400, standardization=False, tol=1e-12)
    expected = classifier.fit(
        assembled_df.selectExpr("features", "double(actual) as label")
    )

    fit = fit_logistic(examples_df, ["a", "b"])

    assert fit.intercept == pytest.approx(expected.intercept, abs=1e-4)
    assert list(fit.weights.values()) == pytest.approx(
        list(expected.coefficients), abs=1e-4
    )


def test_single_class_input_returns_ridge_fit_but_no_logistic_fit(spark):
    examples_df = spark.createDataFrame([(1.0, False)], "a double, actual boolean")

    assert fit_logistic(examples_df, ["a"]) is None
    assert fit_ridge(examples_df, ["a"]) == (1, -1.0, {"a": 0.0}, 0.0)


def test_null_segment_keys_form_one_segment(spark, awkward):
    examples_df = spark.createDataFrame(awkward).selectExpr(
        "string(null) as case", "b", "actual"
    )

    (fit,) = fit_logistic_per_segment(
        examples_df, "case", ["b"], small_segment_rows=0
    ).collect()

    check_optimum(awkward, ["b"], fit.intercept, fit.weights)


def test_overflowing_feature_values_raise_input_error(spark):
    with pytest.raises(InputError, match="too large"):
        fit_logistic(
            spark.createDataFrame(
                [(1e200, True), (0.0, False)], "a double, actual boolean"
            ),
            ["a"],
        )


def test_empty_input_returns_no_fit(spark, empty_data):
    assert training.train_capital_logit(spark, empty_data).isEmpty()
    assert training.train_segment_models(spark, empty_data).isEmpty()

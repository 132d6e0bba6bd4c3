"""Tests for Shapley values and isotonic calibration against brute-force reference implementations."""

import random
from fractions import Fraction
from itertools import groupby, permutations, product

import numpy as np
import pytest

from tabwright import census
from tabwright.models.explanation import explain
from tabwright.models.terms import Condition, Model, Term
from tabwright.operators import calibration
from tabwright.queries import evaluation, scoring
from tests.support import assert_rows, finite_rows, settings
from tests.test_saved_models import reference_margin

FEATURES = ("a", "b", "c", "unused")
MODEL = Model(
    "mixed",
    (
        Term(0.5),
        Term(2.0, "a"),
        Term(-1.0, "b", (Condition("b", 0.0), Condition("c", up_to=1.0))),
        Term(
            3.0,
            None,
            (
                Condition("a", -1.0),
                Condition("b", up_to=1.0),
                Condition("a", up_to=1.0),
                Condition("c", 0.0),
            ),
        ),
        Term(7.0, None, (Condition("c", 99.0),)),
    ),
)


def test_contributions_match_brute_force_shapley_values(spark):
    rng = random.Random(1)
    rows = [[float(rng.randint(-1, 2)) for _ in FEATURES] for _ in range(8)]
    background = list(zip(*rows[:4], strict=True))

    def mean_margin(row, coalition):
        choices = [
            [row[j]] if j in coalition else background[j] for j in range(len(FEATURES))
        ]
        return np.mean(
            [
                reference_margin(MODEL, dict(zip(FEATURES, values, strict=True)))
                for values in product(*choices)
            ]
        )

    def shapley_value(row, feature_index):
        coalitions = [
            order[: order.index(feature_index)]
            for order in permutations(range(len(FEATURES)))
        ]
        return float(
            np.mean(
                [
                    mean_margin(row, (*coalition, feature_index))
                    - mean_margin(row, coalition)
                    for coalition in coalitions
                ]
            )
        )

    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], ["row_id", *FEATURES]
    )
    expected = [
        (
            i,
            mean_margin(row, ()),
            mean_margin(row, range(4)),
            *(shapley_value(row, j) for j in range(4)),
        )
        for i, row in enumerate(rows)
    ]

    assert_rows(explain(df, df.where("row_id < 4"), MODEL, FEATURES), expected)
    assert explain(df, df.limit(0), MODEL, FEATURES).isEmpty()


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_contributions_sum_to_margin(spark, request, data):
    data_dir = request.getfixturevalue(data)

    explanations_pdf = scoring.explain_predictions(spark, data_dir).toPandas()

    assert len(explanations_pdf) == len(finite_rows(data_dir))
    assert np.allclose(
        explanations_pdf[["base_margin", *census.MODEL_FEATURES]].sum(axis=1),
        explanations_pdf.margin,
    )


def reference_isotonic_fit(pairs):
    """Yield isotonic regression steps using the minimax formula: max over starts of min over ends of the mean label."""
    scores = sorted({score for score, _ in pairs})
    cum_rows, cum_pos = (
        np.cumsum(
            [0, *(sum(w or y for s, y in pairs if s == score) for score in scores)]
        ).tolist()
        for w in (1, 0)
    )
    fitted_values = [
        max(
            min(
                Fraction(cum_pos[j] - cum_pos[i], cum_rows[j] - cum_rows[i])
                for j in range(k + 1, len(cum_rows))
            )
            for i in range(k + 1)
        )
        for k in range(len(scores))
    ]
    for value, indices in groupby(range(len(scores)), key=fitted_values.__getitem__):
        first, *_, last = list(indices) * 2
        yield scores[first], scores[last], cum_rows[last + 1] - cum_rows[
            first
        ], cum_pos[last + 1] - cum_pos[first], float(value)


@pytest.mark.parametrize("n_ranges", [1, 11])
def test_calibration_matches_exact_isotonic_regression(
    spark, as_if_large, monkeypatch, n_ranges
):
    rng = random.Random(n_ranges)
    trends = {
        "rising": lambda x: x,
        "falling": lambda x: 1 - x,
        "flat": lambda x: 0.5,
        "never": lambda x: 0,
    }
    scores = [rng.randrange(50) / 50 for _ in range(400)]
    pairs = {
        name: [(score, rng.random() < trend(score)) for score in scores]
        for name, trend in trends.items()
    }
    pairs["tied"] = [
        (float(score), actual) for score in range(9) for actual in (True, False, False)
    ]
    df = spark.createDataFrame(
        [(name, *pair) for name in pairs for pair in pairs[name]],
        ["model_name", "score", "actual"],
    )
    monkeypatch.setattr(calibration, "_RANGES_PER_MERGE", 3)

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": n_ranges,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 30,
        },
    ):
        expected = [
            (name, *step)
            for name in pairs
            for step in reference_isotonic_fit(pairs[name])
        ]
        assert_rows(calibration.fit_isotonic_calibration(df), expected)


def test_calibration_returns_no_rows_for_empty_log(spark, empty_data):
    assert_rows(evaluation.calibrate_scores(spark, empty_data), [])

"""Test model persistence, scoring, inspection and routing, using row-by-row term evaluation as the reference."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tabwright import census
from tabwright.models.routing import NO_ROUTE, select_validated_routes
from tabwright.models.terms import (
    Condition,
    Model,
    Term,
    read_models,
    split_usable_models,
)
from tabwright.plans.train import publish_models
from tabwright.queries import scoring
from tabwright.specs import ModelSpec, Route
from tests.odd_tables import write_folder
from tests.support import assert_rows, executed_plan, finite_rows


def reference_margin(model, row):
    def matches_condition(feature, above, up_to):
        return (above is None or row[feature] > above) and (
            up_to is None or row[feature] <= up_to
        )

    active_terms = [
        term
        for term in model.terms
        if all(matches_condition(*condition) for condition in term.conditions)
    ]
    return sum(
        term.weight * (row[term.feature] if term.feature else 1)
        for term in active_terms
    )


def test_models_survive_a_round_trip(spark, tmp_path):
    leaf = Term(
        0.1 + 0.2,
        conditions=(Condition("age", above=1 / 3), Condition("sex", up_to=0.5)),
        tree_no=1,
    )
    models = [
        Model("../odd: name", (Term(-1.0), leaf)),
        Model("line", (Term(2.0, "age"),)),
    ]
    specs = [ModelSpec(model.name, "logistic", ("age", "sex")) for model in models]

    publish_models(spark, str(tmp_path), specs, models)

    assert read_models(spark, str(tmp_path)) == models
    assert read_models(spark, str(tmp_path), ["line"]) == models[1:]
    model_cards = [
        json.loads(path.read_text()) for path in tmp_path.glob("*/model_*/model.json")
    ]
    assert {card["model_name"]: card["features"] for card in model_cards} == {
        model.name: ["age", "sex"] for model in models
    }


def test_invalid_models_are_rejected_and_logged(spark, odd_data, caplog):
    _, rejected = split_usable_models(
        read_models(spark, f"{odd_data}/model_terms.parquet"), census.MODEL_FEATURES
    )

    assert set(rejected) == {
        "unknown_feature",
        "null_condition",
        "nameless_condition",
        "nan_weight",
        "infinite_bound",
    }
    assert "'Age'" in rejected["unknown_feature"] and "nan_weight" in caplog.text


@pytest.mark.parametrize(
    "query", [scoring.predict_saved_models, scoring.route_to_specialists]
)
def test_all_models_are_scored_in_one_pass_without_a_shuffle(spark, small_data, query):
    plan = executed_plan(query(spark, small_data))

    assert (
        plan.count("ArrowEvalPython") == 1
        and plan.count("evaluate(") == 1
        and "Exchange" not in plan
    )


def test_permutation_importance_approximates_expected_accuracy_drop(spark, odd_data):
    (model,) = read_models(spark, f"{odd_data}/model_terms.parquet", ["global"])
    rows = finite_rows(odd_data).query("split == 'test'").to_dict("records")

    def compute_accuracy(**overrides):
        return np.mean(
            [
                (reference_margin(model, row | overrides) > 0) == row["actual"]
                for row in rows
            ]
        )

    results = scoring.permutation_importance(spark, odd_data).collect()

    assert sorted(result.feature for result in results) == sorted(census.MODEL_FEATURES)
    for feature, n_rows, base_accuracy, accuracy_drop in results:
        counts = Counter(row[feature] for row in rows)
        permuted_accuracy = sum(
            n * compute_accuracy(**{feature: value}) for value, n in counts.items()
        ) / len(rows)
        assert (n_rows, base_accuracy) == pytest.approx((len(rows), compute_accuracy()))
        assert accuracy_drop == pytest.approx(
            compute_accuracy() - permuted_accuracy, abs=0.5 / math.sqrt(n_rows)
        )
        assert feature in model.features or accuracy_drop == 0


def test_permutation_importance_handles_sorted_input(spark, tmp_path):
    n = 10_000
    inputs = [
        (
            i,
            "test",
            i - 0.25 * n + 0.5,
            *[0.0] * 11,
            ">50K" if i >= 0.25 * n else "<=50K",
        )
        for i in range(n)
    ]
    data_dir = write_folder(
        tmp_path,
        {"model_inputs": inputs, "model_terms": [(0, "global", 0, "age", 1.0, [])]},
    )

    result = (
        scoring.permutation_importance(spark, data_dir).where("feature = 'age'").first()
    )

    assert result.base_accuracy == 1 and result.accuracy_drop == pytest.approx(
        2 * 0.25 * 0.75, abs=1 / math.sqrt(n)
    )


def test_routes_each_record_to_expected_model(spark, tmp_path):
    cases = [
        ({}, "ordinary", "global"),
        ({"capital_loss": 7.0, "age": 4.0}, "capital_activity", "capital_logit"),
        ({"hours_per_week": -3.5}, "extreme_age_or_hours", "time_linear"),
        ({"race": -1.0}, "only_employment_familiar", "work_binary"),
        ({"capital_gain": math.nan}, "incomplete_record", "time_linear"),
        ({"age": None}, "incomplete_record", "capital_logit"),
        ({"age": None, "capital_loss": None}, "incomplete_record", "work_binary"),
        (dict.fromkeys(census.MODEL_FEATURES), NO_ROUTE, None),
    ]
    defaults = dict.fromkeys(census.MODEL_FEATURES, 0.0)
    # Each specialist is correct on the rows routed to it; only work_binary misclassifies the one high-income row.
    inputs = [
        (i, "train", *(defaults | case[0]).values(), ">50K" if i == 1 else "<=50K")
        for i, case in enumerate(cases)
    ]
    weights = [
        (spec.name, 0, feature, 1.0, [])
        for spec in census.MODELS
        for feature in spec.features
    ]
    terms = [(term_id, *term) for term_id, term in enumerate(weights)]

    routed_df = scoring.route_to_specialists(
        spark, write_folder(tmp_path, {"model_inputs": inputs, "model_terms": terms})
    )

    assert_rows(
        routed_df.select("row_id", "reason", "model_name"),
        [(i, *case[1:]) for i, case in enumerate(cases)],
    )


def test_routed_predictions_match_selected_model(spark, odd_data):
    models = {
        model.name: model
        for model in read_models(spark, f"{odd_data}/model_terms.parquet")
    }
    inputs = pd.read_parquet(f"{odd_data}/model_inputs.parquet").set_index("row_id")

    predictions = scoring.route_to_specialists(spark, odd_data).collect()

    assert sorted(prediction.row_id for prediction in predictions) == list(inputs.index)
    for prediction in (
        prediction for prediction in predictions if prediction.reason != NO_ROUTE
    ):
        margin = reference_margin(
            models[prediction.model_name], inputs.loc[prediction.row_id]
        )
        assert prediction.predicted == (">50K" if margin > 0 else "<=50K")
        expected_score = (
            margin
            if prediction.model_name == "time_linear"
            else 1 / (1 + math.exp(-margin))
        )
        assert prediction.score == pytest.approx(expected_score)
        assert prediction.score_kind == (
            "margin" if prediction.model_name == "time_linear" else "probability"
        )


def test_routing_preserves_accuracy_and_scores_incomplete_rows(spark, medium_data):
    labels = pd.read_parquet(f"{medium_data}/model_inputs.parquet").query(
        "split == 'test'"
    )[["row_id", "income"]]
    baseline = (
        scoring.predict_saved_models(spark, medium_data)
        .where("model_name = 'global'")
        .toPandas()
        .merge(labels)
    )

    routed = scoring.route_to_specialists(spark, medium_data).toPandas().merge(labels)

    assert len(baseline) < len(routed) == routed.predicted.count()
    assert (routed.predicted == routed.income).mean() >= (
        baseline.predicted == baseline.income
    ).mean() - 0.005


def test_specialist_keeps_only_validated_routes(spark):
    examples_df = spark.range(10).selectExpr("double(id) as x", "id < 3 as actual")
    models = [
        Model("no", (Term(-1.0),)),
        Model("yes", (Term(1.0),)),
        Model("low", (Term(3.5), Term(-1.0, "x"))),
    ]
    candidates = [
        Route("small", "yes", "x < 4"),
        Route("large", "yes", "x > 7"),
        Route("unseen", "yes", "x > 99"),
    ]

    routes = select_validated_routes(
        examples_df,
        models,
        [*candidates, *(Route("rest", name) for name in ("no", "yes", "low"))],
        "no",
    )

    assert [route.model_name for route in routes] == [
        "yes",
        "no",
        "no",
        "no",
        "low",
        "yes",
    ]


def test_returns_no_predictions_without_models(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, {"model_inputs": [(1, "test", *[0.0] * 12, ">50K")]}
    )

    assert_rows(scoring.predict_saved_models(spark, data_dir), [])
    assert_rows(scoring.permutation_importance(spark, data_dir), [])
    assert_rows(
        scoring.route_to_specialists(spark, data_dir),
        [(1, "test", NO_ROUTE, None, None, None, None)],
    )

"""Evaluate the full-size models on held-out data."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from tabwright import census
from tabwright.queries import cleaning, ingestion, training, workflows
from tabwright.session import run_concurrently
from tests.support import area_under_roc, finite_rows, reference_macro_f1, run_sql

QUERIES = (
    training.train_models,
    training.train_global_model,
    training.score_raw_records,
    training.cross_validate_global_model,
    training.tune_global_model,
    workflows.run_all_stages,
    workflows.rerun_changed_stages,
    workflows.retrain_after_corrections,
)


@pytest.fixture(scope="module")
def results(spark, medium_data):
    """Run the queries concurrently, since scheduling overhead dominates boosting at this data size."""

    def run_query(query):
        return query(spark, medium_data).toPandas()

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, *(partial(run_query, query) for query in QUERIES)),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def truth(medium_data):
    return finite_rows(medium_data)[["row_id", "split", "actual"]]


def test_global_model_meets_quality_thresholds(results, truth):
    scored = results[training.train_global_model].merge(truth, validate="1:1")
    train = scored.query("split == 'train'")
    test = scored.query("split == 'test'")

    assert (
        len(scored) == len(truth)
        and ((scored.score > 0.5) == (scored.predicted == ">50K")).all()
    )
    assert area_under_roc(test.actual, test.score) >= 0.88
    assert reference_macro_f1(test.actual, test.predicted == ">50K") >= 0.75
    assert train.score.mean() == pytest.approx(train.actual.mean(), abs=0.03)


def test_specialist_auc_is_above_chance_and_below_global_model(results, truth):
    scored = results[training.train_models].merge(truth)
    auc_by_model = {
        name: area_under_roc(group.actual, group.score)
        for name, group in scored.groupby("model_name")
    }
    thresholds = np.where(scored.model_name == "time_linear", 0, 0.5)

    assert len(scored) == 4 * (truth.split == "test").sum()
    assert ((scored.score > thresholds) == (scored.predicted == ">50K")).all()
    assert (
        auc_by_model.pop("global") >= 0.88 > max(auc_by_model.values())
        and min(auc_by_model.values()) > 0.5
    )


@pytest.mark.parametrize("spec", census.SPECIALIST_MODELS, ids=lambda spec: spec.name)
def test_specialist_auc_is_comparable_to_logistic_regression_baseline(
    results, medium_data, spec
):
    inputs = finite_rows(medium_data).assign(one=1.0)
    train = inputs.query("split == 'train'")
    test = inputs.query("split == 'test'")
    columns = ["one", *spec.features]
    x = train[columns].to_numpy()
    weights = np.zeros(len(columns))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(
            x.T * (p * (1 - p)) @ x, x.T @ (train.actual.to_numpy() - p)
        )

    scored = (
        results[training.train_models].query("model_name == @spec.name").merge(test)
    )

    assert (
        area_under_roc(scored.actual, scored.score)
        >= area_under_roc(test.actual, test[columns] @ weights) - 0.02
    )


def test_cross_validation_scores_train_rows_in_stratified_folds(results, truth):
    scored = results[training.cross_validate_global_model].merge(truth, validate="1:1")
    fold_sizes = pd.crosstab(scored.fold, scored.actual)

    assert len(scored) == (truth.split == "train").sum() and set(scored.split) == {
        "train"
    }
    assert (
        list(fold_sizes.index) == [0, 1, 2, 3, 4]
        and (fold_sizes.max() - fold_sizes.min() <= 1).all()
    )
    assert 0.88 <= area_under_roc(scored.actual, scored.score) <= 0.96


def test_raw_message_scoring_meets_auc_threshold(results, medium_data):
    _, messages = run_sql(medium_data, cleaning.UNWRAP_LABELS_SQL)
    labels = pd.DataFrame(messages, columns=["message_id", "row_id", "label", "y"])
    scored = results[training.score_raw_records].merge(labels, validate="1:1")
    labelled = scored.dropna(subset="y")

    assert len(scored) == len(labels) and scored.score.between(0, 1).all()
    assert area_under_roc(labelled.y, labelled.score) >= 0.87


def test_tuning_selects_lowest_holdout_log_loss(results):
    trials = results[training.tune_global_model]
    (best_trial,) = trials[trials.chosen].itertuples()

    assert best_trial.holdout_log_loss == trials.holdout_log_loss.min()
    assert sorted(zip(trials.max_depth, trials.step_size, strict=True)) == [
        (3, 0.1),
        (3, 0.3),
        (5, 0.1),
        (5, 0.3),
    ]
    assert (trials.at_tree_limit == (trials.n_trees == 100)).all()
    assert best_trial.test_accuracy > 0.85 and trials.test_accuracy.count() == 1


def test_end_to_end_workflow(results, medium_data):
    columns, lines = run_sql(
        medium_data,
        f"select * from ({ingestion.PARSE_SOURCE_LINES_SQL}) where status = 'ok'",
    )
    records = (
        pd.DataFrame(lines, columns=[name for name, _ in columns])
        .replace({"?": None})
        .sort_values("line_id")
    )
    labels = (
        records.drop_duplicates(list(records.columns[2:-1]))
        .income.str.replace(".", "")
        .str.strip()
    )
    n_valid = labels.isin(["<=50K", ">50K"]).sum()
    metrics = results[workflows.run_all_stages].set_index("model_name")

    assert len(metrics) == 4 and set(metrics.n_train) == {4 * n_valid // 5}
    assert (
        set(metrics.n_test)
        == set(metrics[["tn", "fp", "fn", "tp"]].sum(axis=1))
        == {n_valid - 4 * n_valid // 5}
    )
    assert metrics.roc_auc.idxmax() == "global" and metrics.roc_auc.max() >= 0.86
    assert (metrics.passed == (metrics.f1_macro >= 0.75)).all()


def test_threshold_change_reruns_only_gate_and_data_change_reruns_all_stages(results):
    runs = results[workflows.rerun_changed_stages]
    all_stages = "validate,clean,features,train,evaluate,gate"

    assert list(runs.groupby("run_no").stages_run.first()) == [
        all_stages,
        "gate",
        all_stages,
    ]
    assert (runs.passed == (runs.f1_macro >= runs.min_f1)).all()
    assert (
        runs.query("run_no < 3").groupby("model_name").f1_macro.nunique() == 1
    ).all()
    assert (
        runs.query("run_no == 3").n_train.min()
        > runs.query("run_no == 2").n_train.max()
    )


def test_retraining_uses_merged_records(results, medium_data):
    columns, rows = run_sql(medium_data, ingestion.UPSERT_FEED_RECORDS_SQL)
    merged = (
        pd.DataFrame(rows, columns=[name for name, _ in columns])
        .replace({"?": None})
        .sort_values("row_id")
    )
    deduped = merged.drop_duplicates(census.TABLE_SPEC.names).assign(
        label=merged.income.str.replace(".", "").str.strip()
    )
    expected = deduped[deduped.label.isin(["<=50K", ">50K"])][
        ["row_id", "message_id", "label"]
    ].reset_index(drop=True)

    scored = results[workflows.retrain_after_corrections].sort_values(
        "row_id", ignore_index=True
    )

    pd.testing.assert_frame_equal(scored[expected.columns], expected)
    test = scored.query("split == 'test'")
    assert (
        len(test) == -(-len(scored) // 5)
        and area_under_roc(test.label == ">50K", test.score) >= 0.88
    )

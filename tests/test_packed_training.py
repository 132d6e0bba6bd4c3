"""Check that every job that trains boosted trees on a large table uses packed rows."""

from dataclasses import replace

import pytest

from tabwright import census
from tabwright.models.selection import out_of_fold_predictions, search_boosting
from tabwright.plans.retrain import retrain_on_feed, train_on_table
from tabwright.plans.workflow import (
    Settings,
    read_gate_results,
    run_stages,
    stages_from_lines,
)
from tabwright.specs import BoostingSpec, ModelSpec

pytestmark = pytest.mark.usefixtures("packed")


def corner_labelled_grid(spark):
    grid_df = spark.range(900).selectExpr(
        "id as row_id", "double(id % 3) as a", "double(id div 3 % 3) as b"
    )
    return grid_df.selectExpr("*", "a = 0 and b = 0 as actual")


def test_hyperparameter_search(spark):
    best, worst = search_boosting(
        corner_labelled_grid(spark),
        ["a", "b"],
        [BoostingSpec(2, depth) for depth in (1, 2)],
    )

    assert (best.boosting, best.accuracy) == (
        BoostingSpec(2, 2),
        1.0,
    ) and worst.accuracy < 1


def test_cross_validation(spark):
    scored_df = out_of_fold_predictions(
        corner_labelled_grid(spark),
        ModelSpec("m", "boosted_trees", ("a", "b"), BoostingSpec(1, 2)),
    )

    assert scored_df.filter("actual = (score > 0.5)").count() == 900


def test_retraining(spark, small_data, tmp_path):
    input_paths = (
        f"{small_data}/census_{name}.parquet"
        for name in ("features", "targets", "feed")
    )

    assert (
        retrain_on_feed(spark, *input_paths, str(tmp_path), n_trees=2).first().roc_auc
        > 0.7
    )


def test_end_to_end_workflow(spark, small_data, tmp_path):
    fast_settings = Settings(
        models=(replace(census.GLOBAL_MODEL, boosting=BoostingSpec(2)),)
    )

    run_stages(
        spark,
        stages_from_lines(
            f"{small_data}/source_lines.parquet", str(tmp_path), fast_settings
        ),
    )

    assert read_gate_results(spark, str(tmp_path)).first().roc_auc > 0.7


def test_training_with_inferred_classes(spark, tmp_path):
    columns = (
        "row_id",
        "a",
        "b",
        "if(row_id < 720, 'train', 'test') as split",
        "if(actual, 'yes', 'no') as outcome",
    )
    corner_labelled_grid(spark).selectExpr(*columns).write.parquet(f"{tmp_path}/table")

    result = train_on_table(
        spark, f"{tmp_path}/table", "outcome", f"{tmp_path}/work", n_trees=1
    ).first()

    assert (result.tn, result.fp, result.fn, result.tp) == (160, 0, 0, 20)

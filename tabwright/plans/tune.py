"""Tune the hyperparameters of the boosted model and replace the saved model with the best one."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.models.inspection import loss_curve
from tabwright.models.selection import SEARCH_GRID, search_boosting
from tabwright.models.training import prepare_examples
from tabwright.plans.train import train
from tabwright.session import create_small_df
from tabwright.sources.class_names import read_classes
from tabwright.sources.tables import read_split_rows, require_columns
from tabwright.specs import BoostingSpec, ModelSpec

log = logging.getLogger(__name__)

_TRIALS_DDL = (
    "max_depth int, step_size double, n_trees int, holdout_log_loss double, holdout_accuracy double, "
    "at_tree_limit boolean, chosen boolean, test_log_loss double, test_accuracy double"
)


def tune(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    spec: ModelSpec = census.GLOBAL_MODEL,
    grid: Sequence[BoostingSpec] = SEARCH_GRID,
) -> DataFrame:
    """Grid-search depth, step size and tree count on a training holdout, then refit and save the best model.

    The refit uses the full training set. Other models in the directory are unchanged. Returns one row per depth and
    step size, at its best tree count. Only the ``chosen`` trial is evaluated on the test set, so test data cannot
    leak into model selection.
    """
    input_df = read_split_rows(spark, input_path)
    require_columns(input_df, spec.features, f"The table {input_path}")
    examples = prepare_examples(
        input_df, spec.features, read_classes(spark, input_path)
    )
    trials = search_boosting(examples.filter("split = 'train'"), spec.features, grid)
    best_params = trials[0].boosting
    if trials[0].at_tree_limit:
        log.warning(
            "The best setting uses all %d trees; allow more to see whether they help.",
            best_params.n_trees,
        )
    model, *_ = train(
        spark,
        input_path,
        model_dir,
        [replace(spec, boosting=best_params)],
        spec.features,
        only=[spec.name],
    )

    curve = loss_curve(examples.filter("split = 'test'"), model)
    test_metrics = (
        curve.filter(F.col("tree_no") == best_params.n_trees)
        .select("log_loss", "accuracy")
        .first()
    )
    results = [
        (
            boosting.max_depth,
            boosting.step_size,
            boosting.n_trees,
            log_loss,
            accuracy,
            at_limit,
            boosting == best_params,
        )
        + tuple(
            test_metrics if test_metrics and boosting == best_params else (None, None)
        )
        for boosting, log_loss, accuracy, at_limit in trials
    ]
    return create_small_df(spark, results, _TRIALS_DDL)

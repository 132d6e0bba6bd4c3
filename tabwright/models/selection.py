"""Cross-validation and hyperparameter tuning on the training set only, to avoid test set leakage."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.models.boosting import prepare_boosting_input, fit_boosted_trees
from tabwright.models.inspection import loss_curve
from tabwright.models.scoring import predict
from tabwright.models.terms import Model
from tabwright.models.training import fit_models, require_both_classes
from tabwright.operators.splitting import assign_folds, assign_split
from tabwright.session import run_concurrently
from tabwright.sources.tables import stage_table
from tabwright.specs import BoostingSpec, ModelSpec

SEARCH_DEPTHS = (3, 5)
SEARCH_STEP_SIZES = (0.1, 0.3)


def build_search_grid(
    depths: Sequence[int] = SEARCH_DEPTHS,
    step_sizes: Sequence[float] = SEARCH_STEP_SIZES,
    n_trees: int = 100,
) -> tuple[BoostingSpec, ...]:
    """Build the hyperparameter grid. Each candidate is trained to ``n_trees`` and evaluated at every tree count."""
    return tuple(
        BoostingSpec(n_trees, depth, step_size)
        for depth in depths
        for step_size in step_sizes
    )


SEARCH_GRID = build_search_grid()


class Trial(NamedTuple):
    """Validation metrics for one depth and step size at the best number of trees.

    ``at_tree_limit`` means the loss was still decreasing at the last tree, so more trees might improve it.
    """

    boosting: BoostingSpec
    log_loss: float
    accuracy: float
    at_tree_limit: bool


def out_of_fold_predictions(
    examples: DataFrame, spec: ModelSpec, n_folds: int = 5
) -> DataFrame:
    """Add ``fold``, and the ``score`` and ``predicted`` class from a model fitted on all other folds."""
    require_both_classes(examples, min_rows=n_folds)
    folds_df = stage_table(assign_folds(examples, "actual", n_folds), "folds")

    def score_fold(fold: int) -> DataFrame:
        (model,) = fit_models(
            folds_df.filter(F.col("fold") != fold), [spec], n_fits=n_folds
        )
        return predict(folds_df.filter(F.col("fold") == fold), model)

    scored_folds = run_concurrently(
        examples.sparkSession, *(partial(score_fold, fold) for fold in range(n_folds))
    )
    return reduce(DataFrame.unionByName, scored_folds)


def search_boosting(
    examples: DataFrame,
    features: Sequence[str],
    grid: Sequence[BoostingSpec] = SEARCH_GRID,
) -> list[Trial]:
    """Run a grid search with a stratified 20% validation split and return the trials by ascending log loss."""
    require_both_classes(examples, min_rows=5)
    split_df = stage_table(
        assign_split(examples.select("row_id", "actual", *features), "actual"),
        "holdout",
    )
    train_df = split_df.filter("split = 'train'")
    validation_df = split_df.filter("split = 'test'")
    boosting_input = prepare_boosting_input(train_df, features, train_df.count())

    def run_trial(spec: BoostingSpec) -> Trial:
        model = Model(
            "trial", fit_boosted_trees(boosting_input, features, spec, n_fits=len(grid))
        )
        best = loss_curve(validation_df, model).orderBy("log_loss", "tree_no").first()
        at_tree_limit = best.tree_no == spec.n_trees
        return Trial(
            replace(spec, n_trees=best.tree_no),
            best.log_loss,
            best.accuracy,
            at_tree_limit,
        )

    trials = run_concurrently(
        examples.sparkSession, *(partial(run_trial, spec) for spec in grid)
    )
    return sorted(trials, key=lambda trial: trial.log_loss)

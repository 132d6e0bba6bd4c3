"""Train models from their specs and the preprocessed training data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.labels import INCOME
from tabwright.functions.values import all_finite
from tabwright.models.boosting import prepare_boosting_input, fit_boosted_trees
from tabwright.models.linear import fit_logistic, fit_ridge
from tabwright.models.terms import Model
from tabwright.session import run_concurrently
from tabwright.specs import Classes, ModelSpec


def prepare_examples(
    df: DataFrame, features: Sequence[str], classes: Classes = INCOME
) -> DataFrame:
    """Keep rows whose features are all finite and add ``actual``, true when ``income`` is the positive class."""
    return df.filter(all_finite(*features)).withColumn(
        "actual", F.col("income").eqNullSafe(classes.positive)
    )


def require_both_classes(examples: DataFrame, min_rows: int = 1) -> int:
    """Return the number of examples, or raise if either class has fewer than ``min_rows``."""
    n_positive, n_negative = examples.selectExpr(
        "count_if(actual)", "count_if(not actual)"
    ).first()
    if min(n_positive, n_negative) < min_rows:
        raise InputError(
            f"Training needs both classes, with at least {min_rows} usable rows each, "
            f"but has {n_positive} positive and {n_negative} negative rows."
        )
    return n_positive + n_negative


def fit_models(
    examples: DataFrame, specs: Sequence[ModelSpec], n_fits: int = 1
) -> list[Model]:
    """Fit one model per spec concurrently on the output of :func:`prepare_examples`.

    ``n_fits`` is the number of concurrent calls sharing the cluster.
    """
    n_rows = require_both_classes(examples)

    def fit(spec: ModelSpec) -> Model:
        if spec.kind == "boosted_trees":
            prepared = prepare_boosting_input(examples, spec.features, n_rows)
            return Model(
                spec.name,
                fit_boosted_trees(prepared, spec.features, spec.boosting, n_fits),
            )
        fit_linear = {"logistic": fit_logistic, "ridge": fit_ridge}[spec.kind]
        return Model(spec.name, fit_linear(examples, spec.features).terms)

    return run_concurrently(
        examples.sparkSession, *(partial(fit, spec) for spec in specs)
    )

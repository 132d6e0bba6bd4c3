"""L2-regularised linear classifiers with an unpenalised intercept, fitted to their exact optimum.

Ridge regression is solved from a single covariance aggregation. Logistic regression uses Newton's method, with one
aggregation per step regardless of how many segments are fitted together; Spark ML would need a fit per segment.
The input has finite features and the boolean label ``actual``.
"""

from collections.abc import Callable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.values import sigmoid
from tabwright.models.terms import Term
from tabwright.operators.joins import broadcast_if_small, join_null_safe
from tabwright.operators.running import add_row_numbers
from tabwright.session import checkpoint, register_pickle_by_value, create_small_df

# A segment with at most this many distinct rows is fitted within one task.
SMALL_SEGMENT_ROWS = 20_000

# Larger segments use a distributed fit, this many at a time.
SEGMENTS_PER_ROUND = 100_000

_MAX_STEPS = 500
_FIT_DDL = "n_train bigint, n_positive bigint, intercept double, weights array<double>, min_objective double"

# Maps segment indices and candidate coefficients to each segment's log loss, gradient and Hessian.
Derivatives = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


class LinearFit(NamedTuple):
    """Fitted coefficients and the mean training loss, excluding the L2 penalty."""

    n_train: int
    intercept: float
    weights: dict[str, float]
    mean_loss: float

    @property
    def terms(self) -> tuple[Term, ...]:
        return (
            Term(self.intercept),
            *(Term(weight, feature) for feature, weight in self.weights.items()),
        )


def fit_ridge(examples: DataFrame, features: Sequence[str]) -> LinearFit | None:
    """Minimise the squared error on +1/-1 labels plus the squared weights. Return None for empty input."""
    variables = [*map(F.col, features), F.expr("if(actual, 1d, -1d)")]
    pairs = combinations_with_replacement(variables, 2)
    n_train, means, upper_triangle = examples.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)),
    ).first()
    if n_train == 0:
        return None
    covariance = _symmetric_from_upper(np.array(upper_triangle), len(variables))
    weights = np.linalg.solve(
        covariance[:-1, :-1] + np.eye(len(features)) / n_train, covariance[:-1, -1]
    )
    residual_weights = np.append(-weights, 1.0)
    mse = max(float(residual_weights @ covariance @ residual_weights), 0.0)
    return LinearFit(
        n_train,
        float(residual_weights @ means),
        dict(zip(features, weights.tolist(), strict=True)),
        mse,
    )


def fit_logistic(examples: DataFrame, features: Sequence[str]) -> LinearFit | None:
    """Minimise the total log loss plus half the squared weights. Return None unless both classes are present."""
    points_df = _aggregate_points(
        examples.withColumn("_segment", F.lit(0)), "_segment", features
    )
    n_train, n_positive = points_df.agg(F.sum("n"), F.sum("n_high")).first()
    if not n_train or n_positive in (0, n_train):
        return None
    derivatives_fn = _distributed_derivatives(
        points_df.withColumnRenamed("segment", "segment_no"), len(features)
    )
    (coefficients,), (objective,) = _minimise(
        derivatives_fn, np.array([n_positive / n_train]), len(features)
    )
    intercept, *weights = coefficients.tolist()
    log_loss = (objective - np.dot(weights, weights) / 2) / n_train
    return LinearFit(
        n_train, intercept, dict(zip(features, weights, strict=True)), float(log_loss)
    )


def fit_logistic_per_segment(
    examples: DataFrame,
    segment_col: str,
    features: Sequence[str],
    small_segment_rows: int = SMALL_SEGMENT_ROWS,
    segments_per_round: int = SEGMENTS_PER_ROUND,
) -> DataFrame:
    """Fit the model of :func:`fit_logistic` for each value of ``segment_col`` that has both classes.

    Returns the segment, ``n_train``, ``n_positive``, ``intercept``, ``weights`` and ``min_objective``. Each small
    segment is fitted within a single task, with no limit on their number. Large segments stay distributed
    and are fitted in batches that share each Newton step's aggregation.
    """
    register_pickle_by_value()
    n_features = len(features)
    points_df = _aggregate_points(examples, segment_col, features)
    sizes_df = points_df.groupBy("segment").agg(
        F.sum("n").alias("n_train"),
        F.sum("n_high").alias("n_positive"),
        F.count("*").alias("n_points"),
    )
    large_segments_df = checkpoint(
        sizes_df.filter(F.col("n_points") > small_segment_rows)
    )
    fits_df = (
        join_null_safe(
            points_df,
            broadcast_if_small(large_segments_df.select("segment")),
            ["segment"],
            "left_anti",
        )
        .groupBy("segment")
        .applyInArrow(
            lambda table: _fit_in_task(table, n_features),
            f"{_segment_ddl(points_df)}, {_FIT_DDL}",
        )
        .filter("intercept is not null")
    )
    two_class_df = large_segments_df.filter("n_positive > 0 and n_positive < n_train")
    numbered_df = add_row_numbers(two_class_df, [], ["segment"], "place")
    for start in range(0, two_class_df.count(), segments_per_round):
        segments = numbered_df.filter(
            F.col("place").between(start, start + segments_per_round - 1)
        ).collect()
        fits_df = fits_df.unionByName(
            checkpoint(_fit_distributed(points_df, segments, n_features))
        )
    return fits_df.withColumnRenamed("segment", segment_col)


def _segment_ddl(points_df: DataFrame) -> str:
    return f"segment {dict(points_df.dtypes)['segment']}"


def _fit_distributed(
    points_df: DataFrame, segments: Sequence[Row], n_features: int
) -> DataFrame:
    spark = points_df.sparkSession
    segment_ddl = _segment_ddl(points_df)
    index_df = create_small_df(
        spark,
        enumerate(row.segment for row in segments),
        f"segment_no int, {segment_ddl}",
    )
    derivatives_fn = _distributed_derivatives(
        join_null_safe(points_df, F.broadcast(index_df), ["segment"]), n_features
    )
    solutions = _minimise(
        derivatives_fn,
        np.array([row.n_positive / row.n_train for row in segments]),
        n_features,
    )
    fit_rows = [
        (
            row.segment,
            row.n_train,
            row.n_positive,
            coefficients[0],
            coefficients[1:],
            objective,
        )
        for row, coefficients, objective in zip(segments, *solutions, strict=True)
    ]
    return create_small_df(spark, fit_rows, f"{segment_ddl}, {_FIT_DDL}")


def _aggregate_points(
    examples: DataFrame, segment_col: str, features: Sequence[str]
) -> DataFrame:
    """Group by segment and features (``x1``, ``x2``, ...), counting rows as ``n`` and positives as ``n_high``."""
    keys = [
        F.col(segment_col).alias("segment"),
        *(F.col(name).alias(f"x{i}") for i, name in enumerate(features, 1)),
    ]
    return checkpoint(
        examples.groupBy(*keys).agg(
            F.count("*").alias("n"), F.count_if("actual").alias("n_high")
        )
    )


def _distributed_derivatives(points_df: DataFrame, n_features: int) -> Derivatives:
    """Build a function that computes the loss and derivatives of all unconverged segments in one aggregation."""
    inputs = ["1", *(f"x{i}" for i in range(1, n_features + 1))]
    margin = F.expr(
        " + ".join(f"coefficients[{i}] * {x}" for i, x in enumerate(inputs))
    )
    gradient_sql = ", ".join(f"sum((n * p - n_high) * {x})" for x in inputs)
    hessian_sql = ", ".join(
        f"sum(n * p * (1 - p) * {a} * {b})"
        for a, b in combinations_with_replacement(inputs, 2)
    )
    loss_sql = "sum(n * log1p(exp(-abs(margin))) + if(margin > 0, n - n_high, n_high) * abs(margin))"
    agg_exprs = [
        F.expr(loss_sql),
        F.expr(f"array({gradient_sql})"),
        F.expr(f"array({hessian_sql})"),
    ]

    def compute_derivatives(
        indices: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = zip(indices, coefficients, strict=True)
        candidates_df = create_small_df(
            points_df.sparkSession, rows, "segment_no int, coefficients array<double>"
        )
        scored_df = points_df.join(F.broadcast(candidates_df), "segment_no").withColumn(
            "margin", margin
        )
        totals_df = (
            scored_df.withColumn("p", sigmoid("margin"))
            .groupBy("segment_no")
            .agg(*agg_exprs)
        )
        _, losses, gradients, upper_triangles = map(
            np.array, zip(*sorted(totals_df.collect()), strict=True)
        )
        return losses, gradients, _symmetric_from_upper(upper_triangles, len(inputs))

    return compute_derivatives


def _fit_in_task(points: pa.Table, n_features: int) -> pa.Table:
    """Fit one small segment. The coefficients are null if it contains only one class."""
    n = points["n"].to_numpy()
    n_pos = points["n_high"].to_numpy()
    x = np.column_stack(
        [
            np.ones(len(n)),
            *(points[f"x{i}"].to_numpy() for i in range(1, n_features + 1)),
        ]
    )

    def derivatives_fn(
        _: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        margin = x @ coefficients[0]
        positive_loss = np.logaddexp(0, -margin)
        negative_loss = np.logaddexp(0, margin)
        p = np.exp(-positive_loss)
        loss = n_pos @ positive_loss + (n - n_pos) @ negative_loss
        return (
            np.array([loss]),
            np.array([(n * p - n_pos) @ x]),
            np.array([x.T * (n * p * (1 - p)) @ x]),
        )

    intercept = weights = objective = None
    if 0 < n_pos.sum() < n.sum():
        ((intercept, *weights),), (objective,) = _minimise(
            derivatives_fn, np.array([n_pos.sum() / n.sum()]), n_features
        )
    return pa.table(
        {
            "segment": points["segment"][:1],
            "n_train": [n.sum()],
            "n_positive": [n_pos.sum()],
            "intercept": pa.array([intercept], pa.float64()),
            "weights": pa.array([weights], pa.list_(pa.float64())),
            "min_objective": pa.array([objective], pa.float64()),
        }
    )


def _minimise(
    derivatives_fn: Derivatives, base_rates: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton's method on a batch of segments and return their coefficients (intercept first) and objectives.

    Uses backtracking: a step that does not lower the objective is halved and retried.
    """
    penalty_mask = np.array([0.0] + [1.0] * n_features)
    coefficients = np.outer(np.log(base_rates / (1 - base_rates)), 1 - penalty_mask)
    steps = np.zeros_like(coefficients)
    objectives = np.full(len(coefficients), np.inf)
    active = np.arange(len(coefficients))
    for _ in range(_MAX_STEPS):
        if active.size == 0:
            return coefficients, objectives
        candidates = coefficients[active] - steps[active]
        losses, loss_gradients, hessians = derivatives_fn(active, candidates)
        if not np.isfinite(hessians).all():
            raise InputError("Some feature values are too large to be squared.")
        candidate_objectives = losses + candidates**2 @ penalty_mask / 2
        improved = candidate_objectives <= objectives[active] * (1 + 1e-12)
        steps[active[~improved]] /= 2

        accepted = active[improved]
        gradients = (loss_gradients + candidates * penalty_mask)[improved]
        coefficients[accepted], objectives[accepted] = (
            candidates[improved],
            candidate_objectives[improved],
        )
        steps[accepted] = np.linalg.solve(
            hessians[improved] + np.diag(penalty_mask), gradients[..., None]
        )[..., 0]
        expected_gains = (gradients * steps[accepted]).sum(axis=1) / 2
        # Convergence is quadratic near the optimum, so the final step needs no check.
        converged = (expected_gains <= 1e-10 * objectives[accepted]) & (
            np.abs(steps[accepted]).max(axis=1) <= 1e-5
        )
        coefficients[accepted[converged]] -= steps[accepted[converged]]
        objectives[accepted[converged]] -= expected_gains[converged]
        active = np.setdiff1d(active, accepted[converged])
    raise ArithmeticError(
        f"Logistic regression did not converge in {_MAX_STEPS} steps."
    )


def _symmetric_from_upper(upper_triangles: np.ndarray, size: int) -> np.ndarray:
    """Build symmetric matrices from upper triangles stored in row-major order along the last axis."""
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*upper_triangles.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = upper_triangles
    return matrices

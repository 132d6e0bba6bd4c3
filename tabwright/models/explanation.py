"""Exact Shapley values: each feature's contribution to a row's margin.

The value of a feature coalition is the expected margin when its features are fixed at the row's values and every
other feature is sampled independently from the background data. A term is a product of one factor per feature, so
only each factor's background mean is needed and no subsets have to be enumerated. A feature's contribution to a term
is its factor's deviation from the mean, times the product of the other factors integrated along the straight path
from their means to their values (Owen, 1972).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.models.scoring import FeatureBatch
from tabwright.models.terms import Model, Term
from tabwright.session import register_pickle_by_value

# Leaves that test at most this many features get a precomputed lookup table of contributions for every outcome.
_MAX_TABULATED_FACTORS = 8


class _FactorizedTerm(NamedTuple):
    """A term split into ``factors``, each a unit-weight term on one feature, with their background ``means``."""

    weight: float
    factors: dict[str, Term]
    means: np.ndarray
    table: np.ndarray | None


def explain(
    df: DataFrame, background: DataFrame, model: Model, features: Sequence[str]
) -> DataFrame:
    """Return ``base_margin``, ``margin`` and each feature's contribution to their difference, per ``row_id``.

    Both DataFrames must have finite features. If ``background`` is empty, there is no baseline and the result is empty.
    """
    register_pickle_by_value()
    means = _background_means(background, model)
    factorized_terms = (
        [] if means is None else [_factorize_term(term, means) for term in model.terms]
    )
    base_margin = float(
        sum(
            factorized.weight * factorized.means.prod()
            for factorized in factorized_terms
        )
    )

    @F.arrow_udf("array<double>")
    def explain_batch(*columns: pa.Array) -> pa.Array:
        batch = FeatureBatch.from_arrow(
            pa.record_batch(list(columns), list(features)), features
        )
        contributions = {name: np.zeros(batch.n_rows) for name in features}
        for factorized in factorized_terms:
            for name, contribution in zip(
                factorized.factors,
                _compute_contributions(batch, factorized),
                strict=True,
            ):
                contributions[name] += contribution
        flat = np.column_stack(
            [batch.margin(model.terms), *contributions.values()]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat.size + 1, len(features) + 1, dtype=np.int32), flat
        )

    output_columns = (
        F.col("figures")[i].alias(name) for i, name in enumerate(["margin", *features])
    )
    df = df.limit(0) if means is None else df
    explained = df.select("row_id", explain_batch(*features).alias("figures"))
    return explained.select(
        "row_id", F.lit(base_margin).alias("base_margin"), *output_columns
    )


def _split_into_factors(term: Term) -> dict[str, Term]:
    return {
        name: Term(
            1.0,
            name if name == term.feature else None,
            tuple(c for c in term.conditions if c.feature == name),
        )
        for name in sorted(term.features)
    }


def _background_means(background: DataFrame, model: Model) -> dict[Term, float] | None:
    """Compute the mean of every model factor in a single scan, shuffling one partial sum per task and factor."""
    factors = [
        Term(1.0),
        *dict.fromkeys(
            term_factor
            for term in model.terms
            for term_factor in _split_into_factors(term).values()
        ),
    ]
    features = sorted(model.features)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(factors))
        for record_batch in batches:
            batch = FeatureBatch.from_arrow(record_batch, features)
            totals += [batch.margin([factor]).sum() for factor in factors]
        yield pa.record_batch({"factor_no": np.arange(len(factors)), "total": totals})

    partial_sums = background.select("row_id", *features).mapInArrow(
        compute_partial_sums, "factor_no bigint, total double"
    )
    totals = dict(partial_sums.groupBy("factor_no").agg(F.sum("total")).collect())
    return (
        {factor: totals[i] / totals[0] for i, factor in enumerate(factors)}
        if totals.get(0)
        else None
    )


def _factorize_term(term: Term, means: dict[Term, float]) -> _FactorizedTerm:
    factors = _split_into_factors(term)
    factor_means = np.array([means[factor] for factor in factors.values()])
    lookup_table = None
    if term.feature is None and len(factors) <= _MAX_TABULATED_FACTORS:
        outcomes = np.arange(2 ** len(factors)) >> np.arange(len(factors))[:, None] & 1
        lookup_table = term.weight * _shapley_values(outcomes, factor_means)
    return _FactorizedTerm(term.weight, factors, factor_means, lookup_table)


def _compute_contributions(batch: FeatureBatch, term: _FactorizedTerm) -> np.ndarray:
    """Return each factor's contribution to a term, as an array of shape ``(n_factors, n_rows)``."""
    if term.table is None:
        values = np.array([batch.margin([factor]) for factor in term.factors.values()])
        return term.weight * _shapley_values(values, term.means)
    outcome_idx = sum(
        batch.applies(factor) << i for i, factor in enumerate(term.factors.values())
    )
    return term.table.take(outcome_idx, axis=1)


def _shapley_values(values: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Compute a product's Shapley values by Gauss-Legendre quadrature, which is exact for its polynomial integrand."""
    deviations = values - means[:, None]
    integrals = np.zeros(values.shape)
    for node, weight in zip(
        *np.polynomial.legendre.leggauss(len(means) // 2 + 1), strict=True
    ):
        interpolated = means[:, None] + deviations * (node + 1) / 2
        for i in range(len(means)):
            integrals[i] += weight / 2 * np.delete(interpolated, i, axis=0).prod(axis=0)
    return deviations * integrals

"""Resample a corpus to target domain weights using soft domain assignments.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected ``r * t * p[d]`` tokens
to domain ``d``. Projected gradient descent finds the rates, between 0 and a maximum, that minimise the squared
residuals between those totals and the targets. Each residual is weighted by the inverse of the domain's available
tokens and each rate by its token count, which makes a step size of 1 safe. Each step is one aggregation over narrow
rows, and only the totals are collected to the driver.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.llm.domains import DomainClassifier
from tabwright.llm.frames import (
    join_results,
    document_key,
    materialize,
    temp_column_name,
)

_STEPS_PER_CHECKPOINT = 10
_HEADROOM = 0.98

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Target ``weights`` by domain, which need not sum to 1, and the total number of ``tokens`` to sample.

    ``max_rate`` caps the expected number of copies of a document. ``tokens`` defaults to the corpus size, capped just
    below what the scarcest domain allows. Fitting converges when every domain total is within ``tolerance * tokens``
    of its target. If that takes more than ``max_steps``, the best rates found are used and a warning is logged.
    """

    weights: Mapping[str, float]
    tokens: int | None = None
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 60
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or sum(self.weights.values()) <= 0
            or self.max_rate <= 0
        ):
            raise InputError(
                "Weights may not be negative or all 0, and the maximum rate must be above 0."
            )


def build_mixing_plan(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Add ``n_tokens``, ``memberships`` (posteriors by domain), the fitted ``rate`` and the sampled ``n_copies``.

    ``n_copies`` is the rate stochastically rounded using a document hash, so reruns are deterministic. Weights of
    domains unknown to the classifier are redistributed proportionally. If no known domain has a weight, or the corpus
    has no words, all rates are ``min(1, max_rate)``. A text without words gets its rate from the domain priors.
    """
    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    plan = _build_plan(docs, classifier, mixture).withColumn(
        "memberships", F.map_from_arrays(domains, "posteriors")
    )
    return join_results(
        docs, plan.drop("n_rows", "posteriors"), document_key(), sparse=False
    )


def resample_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    """Emit each row unchanged ``n_copies`` times, as sampled by :func:`build_mixing_plan`."""
    temp_col = temp_column_name()
    copy_counts = _build_plan(docs, classifier, mixture).select(
        "doc_id", "text_key", F.col("n_copies").alias(temp_col)
    )
    exploded = F.explode(F.array_repeat(F.lit(0), F.col(temp_col)))
    return (
        join_results(docs, copy_counts, document_key(), sparse=False)
        .withColumn(temp_col, exploded)
        .drop(temp_col)
    )


def _build_plan(
    docs: DataFrame, classifier: DomainClassifier, mixture: Mixture
) -> DataFrame:
    weights = [mixture.weights.get(domain, 0.0) for domain in classifier.domains]
    rates = fit_rates(
        materialize(classifier.posteriors(docs), "posteriors"), weights, mixture
    )
    uniform_hash = F.pmod(
        F.xxhash64("doc_id", "text_key", F.lit(mixture.seed)), F.lit(1 << 32)
    ) / (1 << 32)
    return rates.withColumn(
        "n_copies", F.floor(F.col("rate") + uniform_hash).cast("int")
    )


def fit_rates(df: DataFrame, weights: list[float], mixture: Mixture) -> DataFrame:
    """Add a fitted sampling ``rate`` to rows with ``n_rows``, ``n_tokens`` and ``posteriors`` (in ``weights`` order)."""
    domain_totals = (
        _expected_tokens(df.withColumn("rate", F.lit(1.0)), len(weights))
        if weights
        else []
    )
    weights = [
        weight if total else 0.0
        for weight, total in zip(weights, domain_totals, strict=True)
    ]
    if not any(weights):
        return df.withColumn("rate", F.lit(min(1.0, mixture.max_rate)))
    shares = [weight / sum(weights) for weight in weights]
    max_tokens = (
        _HEADROOM
        * mixture.max_rate
        * min(
            total / share
            for total, share in zip(domain_totals, shares, strict=True)
            if share
        )
    )
    token_budget = (
        min(sum(domain_totals), max_tokens)
        if mixture.tokens is None
        else mixture.tokens
    )

    df = df.withColumn(
        "rate", F.lit(float(min(token_budget / sum(domain_totals), mixture.max_rate)))
    )
    for step in range(1, mixture.max_steps + 1):
        residuals = [
            expected - token_budget * share
            for expected, share in zip(
                _expected_tokens(df, len(shares)), shares, strict=True
            )
        ]
        if max(map(abs, residuals)) <= mixture.tolerance * token_budget:
            return df
        # Round so that Spark's floating-point summation order cannot affect the rates.
        gradients = [
            round(residual / total, 9) if total else 0.0
            for residual, total in zip(residuals, domain_totals, strict=True)
        ]
        updated_rate = F.col("rate") - sum(
            _posterior(d) * gradient for d, gradient in enumerate(gradients)
        )
        df = df.withColumn(
            "rate",
            F.greatest(
                F.lit(0.0), F.least(F.lit(float(mixture.max_rate)), updated_rate)
            ),
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            df = materialize(df, "rates")
    _log.warning(
        "The targets of the mixture were not met in %d steps.", mixture.max_steps
    )
    return df


def _posterior(domain_idx: int) -> Column:
    return F.col("posteriors")[domain_idx]


def _expected_tokens(df: DataFrame, n_domains: int) -> list[float]:
    sampled_tokens = F.col("rate") * F.col("n_rows") * F.col("n_tokens")
    return [
        total or 0.0
        for total in df.select(
            *(F.sum(sampled_tokens * _posterior(d)) for d in range(n_domains))
        ).first()
    ]

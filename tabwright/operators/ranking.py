"""Rank-based metrics: ROC-AUC, the ROC curve and the best threshold.

The input has a boolean ``actual`` and a ``score``. Pairs are first counted per distinct score, which handles
ties exactly and cheaply, and then ranked using running totals, so no group has to be sorted in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions import confusion
from tabwright.operators.running import running_totals
from tabwright.operators.sketches import build_quantile_sketch

# Compare F1 values at this precision so that floating-point error cannot affect tie-breaking or quality gates.
F1_ROUND_DECIMALS = 12


def rank_scores(
    pairs: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute ``positives``, ``negatives``, their running totals and any extra measures per group and distinct score.

    Each row counts as ``weight`` pairs.
    """
    counts = pairs.groupBy(*keys, "score").agg(
        F.expr(f"sum(if(actual, {weight}, 0)) as positives"),
        F.expr(f"sum(if(not actual, {weight}, 0)) as negatives"),
        *measures,
    )
    return running_totals(counts, keys, ["score"], sums=["positives", "negatives"])


def area_under_curve() -> Column:
    """Build the AUC aggregate over :func:`rank_scores`: the probability a positive outscores a negative, ties counting half."""
    u_statistic = "sum(positives * (negatives_before + negatives / 2))"
    n_comparisons = "double(sum(positives)) * sum(negatives)"
    # The sums lose precision above 2^53, so cap the ratio at 1.
    return F.expr(f"try_divide(least({u_statistic}, {n_comparisons}), {n_comparisons})")


def exact_auc(pairs: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute class counts, the distinct score count and ROC-AUC per group. ROC-AUC is null if a class is absent."""
    return (
        rank_scores(pairs, keys, weight=weight)
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.count("*").alias("n_distinct_scores"),
            area_under_curve().alias("roc_auc"),
        )
    )


def curve_points(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the average rank, TPR and FPR per group and distinct score, predicting positive at or above that score."""
    return rank_scores(pairs, keys).select(
        *keys,
        "score",
        F.col("positives").alias("n_positive"),
        F.col("negatives").alias("n_negative"),
        F.expr(
            "positives_before + negatives_before + (positives + negatives + 1) / 2 as average_rank"
        ),
        F.expr(
            "try_divide(positives_total - positives_before, positives_total) as true_positive_rate"
        ),
        F.expr(
            "try_divide(negatives_total - negatives_before, negatives_total) as false_positive_rate"
        ),
    )


def find_best_threshold(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the score threshold that maximizes macro F1 for each group with both classes. Ties go to the highest threshold."""
    candidates = (
        rank_scores(pairs, keys)
        .filter("positives_total > 0 and negatives_total > 0")
        .selectExpr(
            "*",
            "score as threshold",
            "negatives_before as tn",
            "negatives_total - negatives_before as fp",
            "positives_before as fn",
            "positives_total - positives_before as tp",
        )
        .withColumn("f1_macro", confusion.f1_macro())
    )
    sort_key = F.struct(F.round("f1_macro", F1_ROUND_DECIMALS), "threshold")
    best = F.max_by(
        F.struct("threshold", "f1_macro", *confusion.CONFUSION_CELLS), sort_key
    )
    return candidates.groupBy(*keys).agg(best.alias("best")).select(*keys, "best.*")


def approx_auc(
    pairs: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute class counts and ROC-AUC to within ``max_error`` per group, in one scan that shuffles only sketches.

    Each class's scores are replaced by a quantile sketch whose CDF error is less than half of ``max_error``.
    The AUC error is bounded by the sum of the two CDF errors.
    """
    n_points = math.ceil(2 / max_error)
    weights = (
        build_quantile_sketch(pairs, ["score"], n_points, by=[*keys, "actual"])
        .groupBy(*keys, "value")
        .agg(
            F.expr("sum(if(actual, n, 0)) as positives"),
            F.expr("sum(if(actual, 0, n)) as negatives"),
        )
    )
    return (
        running_totals(weights, keys, ["value"], sums=["negatives"])
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(positives) div {n_points} as n_positive"),
            F.expr(f"sum(negatives) div {n_points} as n_negative"),
            area_under_curve().alias("roc_auc"),
        )
    )

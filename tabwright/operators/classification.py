"""Classification metrics derived from confusion matrix counts.

Binary operators take the booleans ``actual`` and ``called``; the others take the labels ``truth`` and ``predicted``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions import confusion
from tabwright.functions.values import all_finite, safe_divide
from tabwright.operators.joins import join_group_summary
from tabwright.operators.ranking import area_under_curve, rank_scores
from tabwright.operators.reshape import value_counts
from tabwright.session import checkpoint, register_pickle_by_value

CLASS_METRICS = ("class_precision", "class_recall", "class_f1")
MACRO_AVERAGE = "macro avg"
WEIGHTED_AVERAGE = "weighted avg"


def confusion_counts(
    pairs: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count ``n_pairs`` per group and observed (truth, predicted) combination, weighting each row by ``weight``."""
    return pairs.groupBy(*keys, "truth", "predicted").agg(
        F.expr(f"sum({weight}) as n_pairs")
    )


def normalize_confusion_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``truth_share``, each cell's share of its true label's total. Scales to any number of predicted labels."""
    counts = checkpoint(counts)
    group = [*keys, "truth"]
    totals = join_group_summary(
        counts,
        counts.groupBy(*group).agg(F.sum("n_pairs").alias("n_pairs_total")),
        group,
    )
    return totals.select(
        *counts.columns, F.expr("n_pairs / n_pairs_total as truth_share")
    )


def class_metrics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute support, true positives, precision, recall and F1 per group and ``label``.

    Covers every label that occurs as a true or predicted value. 0/0 is treated as 0.
    """
    tp = "if(truth = predicted, n_pairs, 0L)"
    unpivot = f"stack(2, truth, n_pairs, 0L, {tp}, predicted, 0L, n_pairs, 0L) as (label, support, n_called, n_correct)"
    totals = (
        counts.selectExpr("*", unpivot)
        .groupBy(*keys, "label")
        .agg(
            *(F.sum(name).alias(name) for name in ("support", "n_called", "n_correct"))
        )
    )
    return totals.select(
        *keys,
        "label",
        "support",
        "n_correct",
        safe_divide("n_correct", "n_called").alias("class_precision"),
        safe_divide("n_correct", "support").alias("class_recall"),
        safe_divide(F.expr("2 * n_correct"), F.expr("support + n_called")).alias(
            "class_f1"
        ),
    )


def build_classification_report(
    per_class_metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the :func:`class_metrics` rows plus their macro and support-weighted averages, keyed by ``entry_name``."""
    # Each class contributes a weighted row to three report entries: its own and the two averages.
    entries = (
        f"stack(3, label, false, 1L, '{MACRO_AVERAGE}', true, 1L, '{WEIGHTED_AVERAGE}', true, support)"
        " as (entry_name, is_average, weight)"
    )
    means = [
        F.expr(f"sum({name} * weight) / sum(weight) as {name}")
        for name in CLASS_METRICS
    ]
    return (
        per_class_metrics.selectExpr("*", entries)
        .groupBy(*keys, "entry_name", "is_average")
        .agg(*means, F.sum("support").alias("support"))
    )


def binary_metrics(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``accuracy``, ``f1_macro`` and ``roc_auc`` per group in a single pass.

    Any null or non-finite score makes the group's ROC-AUC null instead of being silently dropped.
    """
    finite_or_null = F.when(all_finite("score"), F.col("score"))
    ranked = rank_scores(
        pairs.withColumn("score", finite_or_null),
        keys,
        confusion.count_confusion_cells(),
    )
    roc_auc = F.when(F.every(F.isnotnull("score")), area_under_curve())
    totals = ranked.groupBy(*keys).agg(
        *confusion.sum_confusion_cells(), roc_auc.alias("roc_auc")
    )
    return totals.select(
        *keys,
        confusion.n_pairs(),
        confusion.accuracy(),
        confusion.f1_macro(),
        "roc_auc",
    )


def sliced_metrics(
    pairs: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute binary metrics and positive rates per group for every ``category`` of each slicing ``feature``."""
    return value_counts(
        pairs, features, by=keys, measures=confusion.count_confusion_cells()
    ).select(
        *keys,
        "feature",
        F.col("value").alias("category"),
        confusion.n_pairs(),
        confusion.accuracy(),
        confusion.f1_macro(),
        F.expr("(tp + fn) / (tn + fp + fn + tp) as true_high_rate"),
        F.expr("(tp + fp) / (tn + fp + fn + tp) as predicted_high_rate"),
    )


def bootstrap_f1_intervals(
    pairs: DataFrame,
    keys: Sequence[str],
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute macro F1 and a deterministic percentile bootstrap confidence interval per group.

    Resampling pairs with replacement is equivalent to drawing the four confusion counts from a multinomial
    distribution. Sampling the counts directly makes the cost independent of group size.
    """
    register_pickle_by_value()
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.arrow_udf("array<double>")
    def compute_interval(cells: pa.Array) -> pa.Array:
        bounds = [
            np.quantile(_bootstrap_f1(counts, n_resamples, seed), quantiles)
            for counts in cells.to_pylist()
        ]
        return pa.array(bounds, pa.list_(pa.float64()))

    counts = pairs.groupBy(*keys).agg(*confusion.count_confusion_cells())
    return counts.withColumn(
        "bounds", compute_interval(F.array(*confusion.CONFUSION_CELLS))
    ).select(
        *keys,
        confusion.n_pairs(),
        confusion.f1_macro(),
        F.expr("bounds[0] as f1_low"),
        F.expr("bounds[1] as f1_high"),
    )


def _bootstrap_f1(cells: list[int], n_resamples: int, seed: int) -> np.ndarray:
    n_pairs = sum(cells)
    rng = np.random.default_rng([seed, *cells])
    tn, fp, fn, tp = rng.multinomial(n_pairs, np.divide(cells, n_pairs), n_resamples).T
    with np.errstate(invalid="ignore"):
        return np.nanmean(
            [2 * tp / (2 * tp + fp + fn), 2 * tn / (2 * tn + fp + fn)], axis=0
        )

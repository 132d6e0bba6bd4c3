"""Binary confusion matrix counts and the metrics derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicate for each cell, over the boolean columns ``actual`` (label) and ``called`` (prediction).
CONFUSION_CELLS = {
    "tn": "not actual and not called",
    "fp": "not actual and called",
    "fn": "actual and not called",
    "tp": "actual and called",
}


def count_confusion_cells() -> list[Column]:
    """Return aggregate expressions that count the rows in each confusion matrix cell."""
    return [
        F.expr(f"count_if({condition}) as {cell}")
        for cell, condition in CONFUSION_CELLS.items()
    ]


def sum_confusion_cells() -> list[Column]:
    """Return aggregate expressions that sum precomputed confusion matrix counts."""
    return [F.expr(f"sum({cell}) as {cell}") for cell in CONFUSION_CELLS]


def n_pairs() -> Column:
    return F.expr("tn + fp + fn + tp").alias("n_pairs")


def accuracy() -> Column:
    return F.expr("try_divide(tn + tp, tn + fp + fn + tp)").alias("accuracy")


def f1_macro() -> Column:
    """Compute macro F1 over the classes present in the labels or predictions."""
    positive_f1 = F.expr("try_divide(2 * tp, 2 * tp + fp + fn)")
    negative_f1 = F.expr("try_divide(2 * tn, 2 * tn + fp + fn)")
    return F.coalesce((positive_f1 + negative_f1) / 2, positive_f1, negative_f1).alias(
        "f1_macro"
    )

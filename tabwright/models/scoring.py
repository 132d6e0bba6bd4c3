"""Shuffle-free model scoring for batch and streaming DataFrames.

Terms are evaluated with NumPy on Arrow batches. A single SQL expression for a hundred trees exceeds the
JVM's method size limit and runs slower.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.labels import INCOME, class_name
from tabwright.functions.values import name_at, sigmoid
from tabwright.models.terms import Condition, Model, Term
from tabwright.session import register_pickle_by_value
from tabwright.specs import Classes


class FeatureBatch:
    """Feature values for a batch of rows. Condition masks are cached because trees repeat their conditions."""

    def __init__(self, columns: Mapping[str, np.ndarray], n_rows: int):
        self.columns = columns
        self.n_rows = n_rows
        self._tested: dict[Condition, np.ndarray] = {}

    @classmethod
    def from_arrow(
        cls, batch: pa.RecordBatch | pa.Table, features: Iterable[str]
    ) -> "FeatureBatch":
        return cls(
            {name: batch[name].to_numpy(zero_copy_only=False) for name in features},
            batch.num_rows,
        )

    def margin(self, terms: Sequence[Term]) -> np.ndarray:
        """Return the sum of the terms for each row."""
        total = np.zeros(self.n_rows)
        constant_terms = [term for term in terms if term.feature is None]
        with np.errstate(invalid="ignore", over="ignore"):
            # Pack the masks of eight terms into one byte, so a single table lookup replaces eight additions.
            for start in range(0, len(constant_terms), 8):
                bitmask, sums = np.zeros(self.n_rows, np.uint8), np.zeros(1)
                for term in constant_terms[start : start + 8]:
                    bitmask += bitmask
                    bitmask += self.applies(term)
                    sums = np.add.outer(sums, (0.0, term.weight)).ravel()
                total += sums.take(bitmask)
            for term in terms:
                if term.feature is not None:
                    total += (
                        self.applies(term) * term.weight * self.columns[term.feature]
                    )
        return total

    def applies(self, term: Term) -> np.ndarray:
        """Return a 0/1 mask of the rows that satisfy all of the term's conditions."""
        return (
            reduce(np.bitwise_and, map(self._holds, term.conditions))
            if term.conditions
            else np.ones(1, np.uint8)
        )

    def _holds(self, condition: Condition) -> np.ndarray:
        if condition not in self._tested:
            feature, above, up_to = condition
            values = self.columns[feature]
            lower = -np.inf if above is None else above
            upper = np.inf if up_to is None else up_to
            self._tested[condition] = ((values > lower) & (values <= upper)).view(
                np.uint8
            )
        return self._tested[condition]


def margins(models: Sequence[Model]) -> Column:
    """Return an array column with each model's margin, reading only the features the models reference."""
    if not models:
        return F.array().cast("array<double>")
    register_pickle_by_value()
    features = sorted(set().union(*(model.features for model in models)))

    @F.arrow_udf("array<double>")
    def evaluate(placeholder: pa.Array, *columns: pa.Array) -> pa.Array:
        values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(features, columns, strict=True)
        }
        batch = FeatureBatch(values, len(placeholder))
        flat_margins = np.column_stack(
            [batch.margin(model.terms) for model in models]
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat_margins.size + 1, len(models), dtype=np.int32),
            flat_margins,
        )

    # The placeholder column provides the batch length even if no model references a feature.
    return evaluate(F.lit(True), *features)


def predict(df: DataFrame, model: Model, classes: Classes = INCOME) -> DataFrame:
    """Add one model's ``margin``, its probability ``score`` and the ``predicted`` class."""
    scored_df = df.withColumn("margin", margins([model])[0])
    return scored_df.withColumns(
        {
            "score": sigmoid("margin"),
            "predicted": class_name(F.col("margin") > 0, classes),
        }
    )


def predict_per_model(
    df: DataFrame,
    models: Sequence[Model],
    margin_models: Collection[str] = (),
    classes: Classes = INCOME,
) -> DataFrame:
    """Return one row per input row and model, with ``model_name``, ``margin``, ``score`` and ``predicted``.

    The score is a probability, except for ``margin_models``, which use the raw margin.
    """
    # Use an outer explode: for a plain explode, the optimizer infers a filter that would score every row twice.
    scored_df = df.select(
        "*", F.posexplode_outer(margins(models)).alias("_model_no", "margin")
    )
    named_df = scored_df.withColumn(
        "model_name", name_at([model.name for model in models], "_model_no")
    )
    return with_prediction(
        named_df if models else named_df.limit(0), margin_models, classes
    ).drop("_model_no")


def with_prediction(
    df: DataFrame, margin_models: Collection[str], classes: Classes = INCOME
) -> DataFrame:
    """Add ``score`` and ``predicted`` to a DataFrame with ``model_name`` and ``margin`` columns."""
    margin = F.col("margin")
    score = F.when(F.col("model_name").isin(list(margin_models)), margin).otherwise(
        sigmoid(margin)
    )
    return df.withColumns(
        {"score": score, "predicted": class_name(margin > 0, classes)}
    )

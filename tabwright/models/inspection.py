"""Diagnostics for fitted models: smoke tests, loss curves and permutation feature importance.

The input has ``row_id``, finite features and the boolean label ``actual``. Tasks compute partial sums, and
only those are aggregated.
"""

import math
from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import all_finite
from tabwright.models.scoring import FeatureBatch, predict_per_model
from tabwright.models.terms import Model, split_usable_models
from tabwright.operators.splitting import SEED, random_sort_key
from tabwright.session import (
    register_pickle_by_value,
    create_small_df,
    repartition_if_small,
)

_ROWS_PER_BLOCK = 8192


def smoke_test(
    examples: DataFrame,
    models: Sequence[Model],
    features: Sequence[str],
    margin_models: Collection[str] = (),
) -> DataFrame:
    """Check whether each model is usable, produces a finite score for every row and predicts both classes.

    A model is ``intact`` if it scores every row, and ``one_class_only`` if it always predicts the same class.
    """
    usable_models, defects = split_usable_models(models, features)
    models_df = create_small_df(
        examples.sparkSession,
        [(model.name, len(model.terms), defects.get(model.name)) for model in models],
        "model_name string, n_terms bigint, defect string",
    )
    scored_df = predict_per_model(examples, usable_models, margin_models).filter(
        all_finite("margin")
    )
    stats_df = scored_df.groupBy("model_name").agg(
        F.count("*").alias("n_scored"),
        F.expr("count_if(margin > 0) as n_high"),
        F.var_pop("score").alias("score_variance"),
    )
    # Safe to broadcast: the stats have one row per model.
    report_df = models_df.join(F.broadcast(stats_df), "model_name", "left").fillna(
        0, ["n_scored", "n_high"]
    )
    return report_df.withColumn(
        "n_rows", F.lit(examples.count()).cast("bigint")
    ).selectExpr(
        "*",
        "defect is null and n_scored = n_rows as intact",
        "n_high in (0, n_scored) as one_class_only",
    )


def loss_curve(examples: DataFrame, model: Model) -> DataFrame:
    """Compute log loss and accuracy per ``split`` and ``tree_no``, truncating the ensemble after that tree."""
    register_pickle_by_value()
    features = sorted(model.features)
    terms_by_tree = {
        tree_no: [] for tree_no in sorted({term.tree_no for term in model.terms})
    }
    for term in model.terms:
        terms_by_tree[term.tree_no].append(term)

    def aggregate_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in record_batches:
            splits = rows["split"].dictionary_encode(null_encoding="encode")
            split_indices = splits.indices.to_numpy().astype(np.intp)
            n_splits = len(splits.dictionary)
            batch = FeatureBatch.from_arrow(rows, features)
            actual = rows["actual"].to_numpy(zero_copy_only=False)
            margin = np.zeros(rows.num_rows)
            losses = []
            correct_counts = []
            for terms in terms_by_tree.values():
                margin += batch.margin(terms)
                is_correct = (margin > 0) == actual
                abs_margin = np.abs(margin)
                losses.append(
                    np.bincount(
                        split_indices,
                        np.log1p(np.exp(-abs_margin)) + abs_margin * ~is_correct,
                    )
                )
                correct_counts.append(np.bincount(split_indices, is_correct))
            yield pa.record_batch(
                {
                    "split": splits.dictionary.take(
                        np.tile(np.arange(n_splits), len(terms_by_tree))
                    ),
                    "tree_no": np.repeat(
                        np.array(list(terms_by_tree), np.int32), n_splits
                    ),
                    "n": np.tile(np.bincount(split_indices), len(terms_by_tree)),
                    "loss": np.ravel(losses),
                    "hits": np.ravel(correct_counts),
                }
            )

    return (
        repartition_if_small(examples, "row_id")
        .select("split", "actual", *features)
        .mapInArrow(
            aggregate_batches,
            "split string, tree_no int, n bigint, loss double, hits double",
        )
        .groupBy("split", "tree_no")
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(loss) / sum(n) as log_loss"),
            F.expr("sum(hits) / sum(n) as accuracy"),
        )
    )


def shuffle_importance(
    examples: DataFrame,
    model: Model,
    features: Sequence[str],
    n_shuffles: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation importance: the mean drop in accuracy when each feature is permuted across rows.

    Rows are randomly assigned to blocks and randomly ordered. Each row then takes the feature's value from each of
    the next ``n_shuffles`` rows in its block, which is equivalent to sampling them from the whole table. The
    standard error is at most ``0.5 / sqrt(n_rows * n_shuffles)``. Only terms that reference the feature are
    re-evaluated.
    """
    register_pickle_by_value()
    model_features = sorted(model.features)
    terms_by_feature = {
        name: [term for term in model.terms if name in term.features]
        for name in model_features
    }

    def aggregate_block(block: pa.Table) -> pa.Table:
        block, n = block.sort_by("draw"), block.num_rows
        batch = FeatureBatch.from_arrow(block, model_features)
        actual = block["actual"].to_numpy()
        margin = batch.margin(model.terms)
        n_correct = np.count_nonzero((margin > 0) == actual)
        shifts = np.arange(1, max(min(n_shuffles, n - 1), 1) + 1)
        source_indices = ((np.arange(n) + shifts[:, None]) % n).ravel()
        tiled_columns = {
            name: np.tile(values, len(shifts)) for name, values in batch.columns.items()
        }

        def compute_correct_count_drop(name: str) -> float:
            permuted = FeatureBatch(
                tiled_columns | {name: batch.columns[name][source_indices]},
                source_indices.size,
            )
            margin_delta = permuted.margin(terms_by_feature[name]).reshape(
                -1, n
            ) - batch.margin(terms_by_feature[name])
            return n_correct - np.count_nonzero(
                (margin + margin_delta > 0) == actual
            ) / len(shifts)

        drops = [
            compute_correct_count_drop(name) if name in terms_by_feature else 0.0
            for name in features
        ]
        return pa.table(
            {
                "feature": features,
                "n": [n] * len(drops),
                "hits": [n_correct] * len(drops),
                "lost": drops,
            }
        )

    n_blocks = max(math.ceil(examples.count() / _ROWS_PER_BLOCK), 1)
    return (
        examples.select("actual", *model_features, random_sort_key(seed).alias("draw"))
        .withColumn("block", F.pmod("draw", F.lit(n_blocks)))
        .groupBy("block")
        .applyInArrow(
            aggregate_block, "feature string, n bigint, hits bigint, lost double"
        )
        .groupBy("feature")
        .agg(
            F.expr("sum(n) as n_rows"),
            F.expr("sum(hits) / sum(n) as base_accuracy"),
            # A uniform permutation leaves a value in place with probability 1/n, causing no drop in accuracy.
            F.expr("sum(lost) / sum(n) * (1 - 1 / sum(n)) as accuracy_drop"),
        )
    )

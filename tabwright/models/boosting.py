"""Gradient-boosted trees, flattened into terms.

Small tables are trained with Spark ML. It caches several objects per row and scans them all for every level of every
tree, so on large tables the same trees are trained from packed blocks instead.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.models.binning import MAX_BINS, build_binned_blocks, fit_bins
from tabwright.models.histogram_boosting import boost
from tabwright.models.terms import Condition, Term, collect_model_parts
from tabwright.session import checkpoint
from tabwright.sources.locations import Location
from tabwright.specs import BoostingSpec

# Session config key and default: the minimum distinct row count for packed training, also the minimum rows per task.
PACKED_ROWS = ("spark.tabwright.packedRows", "200000")
_MAX_PACKED_ROWS_PER_TASK = 20_000_000

# Every level of every tree is a Spark job, so small tables are kept in few partitions.
_MIN_ROWS_PER_PARTITION = 25_000
_MAX_ROWS_PER_PARTITION = 2_000_000


def prepare_boosting_input(
    examples: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Build a reusable training set from rows with finite ``features`` and the boolean label ``actual``.

    Duplicate rows are collapsed into one weighted row. Thresholds come from a sample of each partition, so rows
    are repartitioned and sorted by value to make the model independent of the input file layout.
    """
    shuffle_partitions = int(
        examples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_partitions = math.ceil(n_rows / _MAX_ROWS_PER_PARTITION)
    max_partitions = math.ceil(n_rows / _MIN_ROWS_PER_PARTITION)
    n_partitions = max(min_partitions, min(shuffle_partitions, max_partitions))
    points = examples.groupBy(*features, "actual").agg(
        F.count("*").cast("double").alias("_weight")
    )
    # Single precision masks the floating-point error that summation order introduces into a fitted scale.
    partition_keys = [F.col(name).cast("float") for name in features]
    partitioned = points.repartition(
        n_partitions, *partition_keys
    ).sortWithinPartitions(*features, "actual")
    return checkpoint(partitioned)


def grow_ensemble(
    train_df: DataFrame, spec: BoostingSpec, seed: int = 42
) -> GBTClassificationModel:
    """Fit Spark ML's classifier to the output of :func:`prepare_boosting_input`."""
    classifier = GBTClassifier(
        maxIter=spec.n_trees,
        maxDepth=spec.max_depth,
        stepSize=spec.step_size,
        maxBins=MAX_BINS,
        weightCol="weight",
        seed=seed,
    )
    assembler = VectorAssembler(
        inputCols=train_df.drop("actual", "_weight").columns, outputCol="_vector"
    )
    assembled = assembler.transform(train_df)
    return classifier.fit(
        assembled.selectExpr(
            "_vector as features", "double(actual) as label", "_weight as weight"
        )
    )


def extract_ensemble_terms(
    spark: SparkSession, ensemble: GBTClassificationModel, features: Sequence[str]
) -> tuple[Term, ...]:
    """Return one term per leaf, read from the saved model because PySpark does not expose tree nodes."""
    model_path = f"{Location.temporary(spark, 'ensemble')}/model"
    ensemble.save(model_path)
    trees: dict[int, dict[int, Row]] = {}
    for tree_id, node in collect_model_parts(
        spark.read.parquet(f"{model_path}/data"), "tree nodes", per_term=2
    ):
        trees.setdefault(tree_id, {})[node.id] = node
    # Double the weights because Spark ML's ensembles sum to half the log-odds.
    return tuple(
        Term(2 * tree_weight * value, conditions=path, tree_no=tree_id + 1)
        for tree_id, tree_weight in enumerate(ensemble.treeWeights)
        for path, value in _iter_leaves(trees[tree_id], features)
    )


def _iter_leaves(
    nodes: Mapping[int, Row],
    features: Sequence[str],
    node_id: int = 0,
    path: tuple[Condition, ...] = (),
) -> Iterator[tuple[tuple[Condition, ...], float]]:
    node = nodes[node_id]
    if node.leftChild < 0:
        yield path, node.prediction
        return
    feature, (threshold,) = (
        features[node.split.featureIndex],
        node.split.leftCategoriesOrThreshold,
    )
    yield from _iter_leaves(
        nodes, features, node.leftChild, (*path, Condition(feature, up_to=threshold))
    )
    yield from _iter_leaves(
        nodes, features, node.rightChild, (*path, Condition(feature, above=threshold))
    )


def fit_boosted_trees(
    train_df: DataFrame, features: Sequence[str], spec: BoostingSpec, n_fits: int = 1
) -> tuple[Term, ...]:
    """Fit an ensemble to the output of :func:`prepare_boosting_input` and return its terms.

    ``n_fits`` is the number of concurrent fits. They share the available cores, so each uses fewer, longer tasks.
    """
    spark = train_df.sparkSession
    min_packed_rows = int(spark.conf.get(*PACKED_ROWS))
    n_points, total_weight = train_df.agg(F.count("*"), F.sum("_weight")).first()
    if n_points < min_packed_rows:
        return extract_ensemble_terms(spark, grow_ensemble(train_df, spec), features)
    if spec.n_trees < 1 or spec.max_depth < 0 or not 0 < spec.step_size <= 1:
        raise InputError(
            f"Boosting needs a tree, a depth from 0 and a step size above 0 and up to 1, not {spec}."
        )
    bins = fit_bins(train_df, features, n_points, total_weight)
    cores_per_fit = math.ceil(2 * spark.sparkContext.defaultParallelism / (n_fits + 1))
    n_tasks = max(
        min(cores_per_fit, n_points // max(min_packed_rows, 1)),
        math.ceil(n_points / _MAX_PACKED_ROWS_PER_TASK),
    )
    return boost(build_binned_blocks(train_df.coalesce(n_tasks), bins), bins, spec)

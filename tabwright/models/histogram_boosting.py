"""Histogram-based gradient boosting on cached, binned blocks, using the loss and split criterion of Spark ML's GBT.

Each tree level is one Spark aggregation over all points, summing weights and residuals per node, feature and bin.
Only these histograms are collected to the driver, and each point uses about twenty bytes of executor cache.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise
from operator import add, attrgetter

import numpy as np
from pyspark import RDD, StorageLevel

from tabwright.models.binning import Bins, Block
from tabwright.models.scoring import FeatureBatch
from tabwright.models.terms import Condition, Term
from tabwright.specs import BoostingSpec

# The split conditions from the root to a node. During training, their bounds are bin indices.
Path = tuple[Condition, ...]

# Rewriting the cached margins costs about as much as evaluating this many leaves in every pass.
_MAX_PENDING_TERMS = 40
_REWRITES_PER_CHECKPOINT = 20
_NODES_PER_PASS = 32
_MAX_LEAF_COMBINATIONS = 4096
_MAX_TASKS_SUMMED_BY_DRIVER = 64

# Gains below _MIN_GAIN are floating-point noise. _TIE is the relative tolerance for treating gains as equal.
_MIN_GAIN = 1e-18
_TIE = 1e-10


class TreeMarginLookup:
    """Margin lookup tables for complete trees. A point's leaf indices in a group of trees form a mixed-radix index."""

    def __init__(self, bins: Bins, terms: Sequence[Term]):
        self.bins = bins
        self.features = {
            condition.feature for term in terms for condition in term.conditions
        }
        self.tables: list[tuple[list[list[Path]], np.ndarray]] = []
        for _, tree in groupby(terms, attrgetter("tree_no")):
            paths, weights = zip(
                *((term.conditions, term.weight) for term in tree), strict=True
            )
            has_capacity = (
                self.tables
                and len(self.tables[-1][1]) * len(paths) <= _MAX_LEAF_COMBINATIONS
            )
            trees, sums = self.tables.pop() if has_capacity else ([], np.zeros(1))
            self.tables.append(
                ([*trees, list(paths)], np.add.outer(sums, weights).ravel())
            )

    def margins(self, block: Block) -> np.ndarray:
        """Return the block's margins plus the contributions of these trees."""
        bin_indices = self.bins.unpack(block.codes, self.features)
        margins = np.full(len(block.weights), block.margins)
        for trees, sums in self.tables:
            lookup_indices = np.zeros(len(margins), np.min_scalar_type(len(sums)))
            for paths in trees:
                lookup_indices *= len(paths)
                lookup_indices += _leaf_indices(paths, bin_indices)
            margins += sums.take(lookup_indices, mode="clip")
        return margins


def _leaf_indices(
    paths: Sequence[Path], bin_indices: Mapping[str, np.ndarray], depth: int = 0
) -> np.ndarray | int:
    """Return each point's leaf index within a subtree, numbering the leaves from left to right."""
    if len(paths) == 1:
        return 0
    left_condition = paths[0][depth]
    goes_right = (bin_indices[left_condition.feature] > left_condition.up_to).view(
        np.uint8
    )
    if len(paths) == 2:
        return goes_right
    n_left = sum(path[depth] == left_condition for path in paths)
    left, right = (
        _leaf_indices(subtree, bin_indices, depth + 1)
        for subtree in (paths[:n_left], paths[n_left:])
    )
    return left + goes_right * (
        np.add(right, n_left, dtype=np.min_scalar_type(len(paths))) - left
    )


def boost(blocks: RDD, bins: Bins, spec: BoostingSpec) -> tuple[Term, ...]:
    """Fit an ensemble to the output of :func:`build_binned_blocks` and return one term per leaf."""
    terms, pending_terms, n_rewrites = [], [], 0
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
    try:
        for tree_no in range(1, spec.n_trees + 1):
            if len(pending_terms) >= _MAX_PENDING_TERMS:
                cached_rdds.append(
                    _update_margins(cached_rdds[-1], bins, pending_terms).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                )
                pending_terms, n_rewrites = [], n_rewrites + 1
                if n_rewrites % _REWRITES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            # The first tree fits the labels -1 and 1 as half the log-odds. Later trees take gradient steps.
            scale = 1.0 if tree_no == 1 else 2 * spec.step_size
            leaves = _grow_tree(cached_rdds[-1], bins, pending_terms, spec.max_depth)
            tree = [
                Term(scale * value, conditions=path, tree_no=tree_no)
                for path, value in leaves
            ]
            terms, pending_terms = terms + tree, pending_terms + tree
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return tuple(
        term._replace(conditions=_bins_to_thresholds(term.conditions, bins))
        for term in terms
    )


def _update_margins(blocks: RDD, bins: Bins, terms: Sequence[Term]) -> RDD:
    """Return the blocks with the terms' contributions added to their margins."""
    margin_lookup = TreeMarginLookup(bins, terms)

    def update_block(fields: tuple) -> tuple:
        block = Block(*fields)
        return block.codes, block.weights, margin_lookup.margins(block)

    return blocks.map(update_block)


def _to_feature_batch(block: Block, bins: Bins, paths: Sequence[Path]) -> FeatureBatch:
    split_features = {condition.feature for path in paths for condition in path}
    return FeatureBatch(bins.unpack(block.codes, split_features), len(block.weights))


def _group_points_by_node(
    block: Block, bins: Bins, nodes: Sequence[Path]
) -> tuple[Block, list[slice]]:
    """Return a block of the given nodes' points, grouped by node, and the slice for each node."""
    if not any(nodes):
        return block, [slice(None)]
    batch = _to_feature_batch(block, bins, nodes)
    indices_by_node = [
        np.flatnonzero(batch.applies(Term(1.0, conditions=path)).view(bool))
        for path in nodes
    ]
    row_indices = np.concatenate(indices_by_node)
    offsets = accumulate(map(len, indices_by_node), initial=0)
    grouped_block = Block(
        *(
            field.take(row_indices, axis=-1) if np.ndim(field) else field
            for field in block
        )
    )
    return grouped_block, [slice(*bounds) for bounds in pairwise(offsets)]


def _grow_tree(
    blocks: RDD, bins: Bins, pending_terms: Sequence[Term], max_depth: int
) -> list[tuple[Path, float]]:
    """Grow the next tree and return each leaf's path and mean residual, from left to right."""
    features, leaves = list(bins.thresholds), {}
    level = {(): _compute_histograms(blocks, bins, pending_terms, [()])[0]}
    while level:
        splits = []
        for path, histogram in level.items():
            best_split = _find_best_split(histogram) if len(path) < max_depth else None
            if best_split is None:
                leaves[path] = histogram[:, 0].sum(axis=1)
                continue
            feature_idx, split_bin = best_split
            feature = features[feature_idx]
            sums = histogram[:, feature_idx]
            children = {
                (*path, Condition(feature, -1, split_bin)): sums[
                    :, : split_bin + 1
                ].sum(axis=1),
                (*path, Condition(feature, split_bin, sums.shape[1])): sums[
                    :, split_bin + 1 :
                ].sum(axis=1),
            }
            if len(path) + 1 == max_depth:
                leaves |= children
            else:
                splits.append(
                    (*sorted(children, key=lambda child: children[child][0]), histogram)
                )
        # Histogram subtraction: aggregate only the smaller child by weight and derive its sibling from the parent.
        level = {}
        for start in range(0, len(splits), _NODES_PER_PASS):
            split_batch = splits[start : start + _NODES_PER_PASS]
            histograms = _compute_histograms(
                blocks, bins, pending_terms, [smaller for smaller, _, _ in split_batch]
            )
            for (smaller, larger, parent_hist), child_hist in zip(
                split_batch, histograms, strict=True
            ):
                level |= {
                    smaller: child_hist,
                    larger: (parent_hist - child_hist)
                    * (parent_hist[0] > child_hist[0]),
                }
    sorted_paths = sorted(
        leaves, key=lambda path: [condition.above for condition in path]
    )
    return [(path, float(leaves[path][1] / leaves[path][0])) for path in sorted_paths]


def _compute_histograms(
    blocks: RDD, bins: Bins, pending_terms: Sequence[Term], nodes: Sequence[Path]
) -> np.ndarray:
    """Sum weights and weighted residuals by node, feature and bin, after adding ``pending_terms`` to the margins."""
    margin_lookup = TreeMarginLookup(bins, pending_terms)

    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        cells = bins.empty_cells(len(nodes))
        for block in map(Block._make, partition):
            grouped_block, node_slices = _group_points_by_node(block, bins, nodes)
            # Pack weight and residual into a complex number to accumulate both in one addition.
            packed_stats = np.empty(len(grouped_block.weights), complex)
            packed_stats.real = np.abs(grouped_block.weights)
            packed_stats.imag = _weighted_residuals(
                grouped_block.weights, margin_lookup.margins(grouped_block)
            )
            for sums, codes in zip(cells, grouped_block.codes, strict=True):
                cell_indices = codes.astype(np.intp)
                for node_idx, node_slice in enumerate(node_slices):
                    np.add.at(
                        sums[node_idx],
                        cell_indices[node_slice],
                        packed_stats[node_slice],
                    )
        histograms = bins.histograms(cells)
        yield np.stack([histograms.real, histograms.imag], axis=1)

    sums = blocks.mapPartitions(aggregate_partition)
    return (
        sums.reduce(add)
        if sums.getNumPartitions() <= _MAX_TASKS_SUMMED_BY_DRIVER
        else sums.treeReduce(add)
    )


def _weighted_residuals(signed_weights: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return each point's weighted negative gradient of twice the log loss with respect to half the log-odds."""
    odds = np.multiply(margins, np.sign(signed_weights), out=np.empty(len(margins)))
    with np.errstate(over="ignore"):
        np.exp(odds, out=odds)
    odds += 1
    return np.divide(4.0 * signed_weights, odds, out=odds)


def _find_best_split(histogram: np.ndarray) -> tuple[int, int] | None:
    """Return the feature index and last left bin that maximise variance reduction, taking the first on ties."""
    left_weight, left_residual = histogram.cumsum(axis=2)
    total_weight = left_weight[:, -1:]
    total_residual = left_residual[:, -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left_residual / left_weight - (total_residual - left_residual) / (
            total_weight - left_weight
        )
        gains = (
            left_weight * (total_weight - left_weight) * (mean_diff / total_weight) ** 2
        )
    gains[(left_weight == 0) | (left_weight == total_weight)] = 0
    if gains.max() <= _MIN_GAIN:
        return None
    return divmod(int(np.argmax(gains >= gains.max() * (1 - _TIE))), gains.shape[1])


def _bins_to_thresholds(path: Path, bins: Bins) -> Path:
    """Convert a path's bin indices to feature thresholds. A negative lower bound marks a left branch."""
    return tuple(
        (
            Condition(feature, up_to=float(bins.thresholds[feature][up_to]))
            if above < 0
            else Condition(feature, above=float(bins.thresholds[feature][above]))
        )
        for feature, above, up_to in path
    )

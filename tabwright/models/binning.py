"""Feature binning for tree training, which needs only bin indices rather than raw feature values."""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row

from tabwright.session import register_pickle_by_value

# Candidate thresholds per feature. Mostly-zero features need many for any to fall among their non-zero values.
MAX_BINS = 256

# Reproduce Spark ML's threshold sample for seed 42, so that both trainers have the same split candidates.
_SAMPLE_ROWS = MAX_BINS**2
_SAMPLE_SEED = 444206279

# Sized so that a histogram and a block's arrays fit in the CPU cache.
_MAX_CELLS = 16384
_ROWS_PER_BLOCK = 40_000


class Block(NamedTuple):
    """A batch of training points: one row of ``codes`` per pack, ``weights`` signed by class, and log-odds."""

    codes: np.ndarray
    weights: np.ndarray
    margins: np.ndarray | float = 0.0


class Bins:
    """Bin thresholds per feature. Bin ``k`` holds the values above threshold ``k - 1`` and up to threshold ``k``.

    Features with few bins are grouped into a pack, which encodes their bin indices as one mixed-radix code.
    Counting a pack's codes gives the histograms of all its features at once.
    """

    def __init__(self, thresholds: dict[str, np.ndarray]):
        self.thresholds = thresholds
        self.packs: list[dict[str, int]] = []
        for name in sorted(thresholds, key=lambda name: -len(thresholds[name])):
            n_bins = len(thresholds[name]) + 1
            available_packs = [
                pack
                for pack in self.packs
                if math.prod(pack.values()) * n_bins <= _MAX_CELLS
            ]
            if available_packs and n_bins > 1:
                available_packs[0][name] = n_bins
            else:
                self.packs.append({name: n_bins})

    def pack(self, table: pa.Table) -> np.ndarray:
        """Bin the feature values and encode them as one code per pack and row."""
        codes = np.empty((len(self.packs), table.num_rows), np.uint16)
        for i, pack in enumerate(self.packs):
            bin_indices = [
                self.thresholds[name].searchsorted(table[name].to_numpy().astype(float))
                for name in pack
            ]
            codes[i] = np.ravel_multi_index(bin_indices, tuple(pack.values()))
        return codes

    def unpack(
        self, codes: np.ndarray, features: Collection[str]
    ) -> dict[str, np.ndarray]:
        """Decode the bin indices of the given features."""
        bin_indices = {}
        for pack, pack_codes in zip(self.packs, codes.view(np.int16), strict=True):
            stride = 1
            for name, n_bins in reversed(pack.items()):
                if name in features:
                    quotient = pack_codes // stride if stride > 1 else pack_codes
                    bin_indices[name] = (
                        quotient
                        if name == next(iter(pack))
                        else quotient - quotient // n_bins * n_bins
                    )
                stride *= n_bins
        return bin_indices

    def empty_cells(self, *shape: int) -> list[np.ndarray]:
        """Allocate a zeroed complex array per pack, with the given shape plus a trailing axis for its codes."""
        return [
            np.zeros((*shape, math.prod(pack.values())), complex) for pack in self.packs
        ]

    def histograms(self, cells: Sequence[np.ndarray]) -> np.ndarray:
        """Convert sums per pack and code into one array whose last two axes are the feature and the bin."""
        shape = cells[0].shape[:-1]
        features = list(self.thresholds)
        sums = np.zeros((*shape, len(features), MAX_BINS), cells[0].dtype)
        for pack, pack_cells in zip(self.packs, cells, strict=True):
            joint_hist, axes = pack_cells.reshape(*shape, *pack.values()), range(
                len(shape), len(shape) + len(pack)
            )
            for axis, (name, n_bins) in zip(axes, pack.items(), strict=True):
                sums[..., features.index(name), :n_bins] = joint_hist.sum(
                    tuple(other for other in axes if other != axis)
                )
        return sums


def fit_bins(
    points: DataFrame, features: Sequence[str], n_points: int, total_weight: float
) -> Bins:
    """Fit bin thresholds on a bounded sample of ``points``, which has the ``features`` and ``_weight`` columns."""
    fraction = min(1.0, _SAMPLE_ROWS / n_points)
    if fraction < 1:
        # ``DataFrame.sample`` would select different rows than Spark ML does.
        spark = points.sparkSession
        sampled_rdd = points._jdf.javaRDD().sample(False, fraction, _SAMPLE_SEED)
        points = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, points._jdf.schema()),
            spark,
        )
    sample = points.toArrow()
    weights = sample["_weight"].to_numpy()
    expected_weight = fraction * total_weight
    return Bins(
        {
            name: _compute_thresholds(
                sample[name].to_numpy().astype(float), weights, expected_weight
            )
            for name in features
        }
    )


def build_binned_blocks(points: DataFrame, bins: Bins) -> RDD:
    """Encode ``points`` as an RDD of bounded-size blocks, stored as plain tuples. Requires the boolean ``actual``."""
    register_pickle_by_value()

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            table = pa.Table.from_batches(
                [first_batch, *islice(batches, _ROWS_PER_BLOCK // first_batch.num_rows)]
            )
            weights = table["_weight"].to_numpy().astype(np.int64) * np.where(
                table["actual"].to_numpy(), 1, -1
            )
            yield pa.record_batch(
                {"codes": [bins.pack(table).tobytes()], "weights": [weights.tobytes()]}
            )

    def decode_block(row: Row) -> tuple:
        weights = np.frombuffer(row.weights, np.int64)
        min_dtype = np.min_scalar_type(-np.abs(weights).max() - 1)
        return tuple(
            Block(
                np.frombuffer(row.codes, np.uint16).reshape(-1, len(weights)),
                weights.astype(min_dtype),
            )
        )

    return points.mapInArrow(encode_blocks, "codes binary, weights binary").rdd.map(
        decode_block
    )


def _compute_thresholds(
    values: np.ndarray, weights: np.ndarray, expected_weight: float
) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, reduced to weighted quantiles if there are too many.

    As in Spark ML, the weight of zero is the expected sample weight minus the weight of all non-zero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 1e-9:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, value_idx = np.unique(values, return_inverse=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    cum_weights = np.bincount(value_idx, weights).cumsum()
    selected = []
    target = stride = expected_weight / MAX_BINS
    for i in range(len(midpoints)):
        if (
            abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target)
            and len(selected) < MAX_BINS - 1
        ):
            selected.append(i)
            target += stride
    return midpoints[selected]

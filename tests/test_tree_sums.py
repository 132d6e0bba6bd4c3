"""Test that the split-by-split evaluation of earlier trees during boosting matches leaf-by-leaf scoring."""

import numpy as np
import pyarrow as pa
import pytest

from tabwright.models.binning import MAX_BINS, Bins, Block
from tabwright.models.histogram_boosting import TreeMarginLookup
from tabwright.models.scoring import FeatureBatch
from tabwright.models.terms import Condition, Term

N_BINS = {"a": MAX_BINS, "b": 40, "c": 7, "d": 30, "e": 2}


def random_paths(rng, n_leaves, path=()):
    if n_leaves == 1:
        return [path]
    feature = str(rng.choice(list(N_BINS)))
    n_left = int(rng.integers(1, n_leaves))
    split_bin = int(rng.integers(N_BINS[feature] - 1))
    left_paths = random_paths(rng, n_left, (*path, Condition(feature, -1, split_bin)))
    return left_paths + random_paths(
        rng, n_leaves - n_left, (*path, Condition(feature, split_bin, MAX_BINS))
    )


@pytest.mark.parametrize(
    "sizes", [(), (1,), (8,) * 6, (2, 1, 3, 5), (16, 16), (255, 256, 257, 2, 700)]
)
def test_margin_lookup_matches_sum_of_terms_for_any_tree_shape(sizes):
    rng = np.random.default_rng(0)
    values = {name: rng.integers(n_bins, size=5000) for name, n_bins in N_BINS.items()}
    bins = Bins({name: np.arange(n_bins - 1) + 0.5 for name, n_bins in N_BINS.items()})
    terms = [
        Term(rng.normal(), conditions=path, tree_no=tree_no)
        for tree_no, n_leaves in enumerate(sizes, 1)
        for path in random_paths(rng, n_leaves)
    ]
    block = Block(bins.pack(pa.table(values)), np.ones(5000), rng.normal(size=5000))

    margins = TreeMarginLookup(bins, terms).margins(block)

    np.testing.assert_allclose(
        margins, block.margins + FeatureBatch(values, 5000).margin(terms), atol=1e-12
    )

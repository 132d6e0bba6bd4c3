"""Tests that histogram boosting on packed blocks produces the same trees as Spark ML."""

import numpy as np
import pytest

from tabwright.models import histogram_boosting
from tabwright.models.boosting import (
    prepare_boosting_input,
    extract_ensemble_terms,
    fit_boosted_trees,
    grow_ensemble,
)
from tabwright.models.scoring import FeatureBatch
from tabwright.specs import BoostingSpec

FEATURES = ("fine", "sparse", "coarse", "constant")


def make_noisy_boosting_input(spark, n_rows):
    features_df = spark.range(n_rows).selectExpr(
        "pmod(xxhash64(id, 1), 100000) / 50000 - 1 as fine",
        "if(id % 7 = 0, pmod(xxhash64(id, 2), 900) / 300, 0d) as sparse",
        "double(id % 5) as coarse",
        "1d as constant",
        "pmod(xxhash64(id, 3), 1000) / 200 - 2 as noise",
    )
    labelled_df = features_df.selectExpr(
        "*", "fine * (coarse - 2) / 2 + sparse / 2 > noise as actual"
    )
    return prepare_boosting_input(labelled_df, FEATURES, n_rows)


@pytest.mark.parametrize(
    ("n_rows", "spec"), [(3000, BoostingSpec(4, 2)), (90_000, BoostingSpec(6, 4, 0.3))]
)
def test_histogram_boosting_matches_spark_ml(spark, packed, monkeypatch, n_rows, spec):
    monkeypatch.setattr(histogram_boosting, "_REWRITES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(histogram_boosting, "_NODES_PER_PASS", 3)
    train_df = make_noisy_boosting_input(spark, n_rows)
    batch = FeatureBatch.from_arrow(train_df.toArrow(), FEATURES)
    expected = extract_ensemble_terms(spark, grow_ensemble(train_df, spec), FEATURES)

    terms = fit_boosted_trees(train_df, FEATURES, spec)

    assert [term[1:] for term in terms] == [term[1:] for term in expected]
    np.testing.assert_allclose(batch.margin(terms), batch.margin(expected), atol=1e-10)


def test_fit_counts_duplicate_rows_and_unpersists_rdds(spark, packed):
    df = spark.range(1000).selectExpr(
        "double(id % 2) as x", "id % 2 = 0 or id < 200 as actual"
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    terms = fit_boosted_trees(
        prepare_boosting_input(df, ["x"], 1000), ["x"], BoostingSpec(1)
    )

    assert [term.weight for term in terms] == pytest.approx([2.0, -1.2])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

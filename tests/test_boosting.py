"""Tests for gradient-boosted tree training, using small ensembles."""

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabwright import census
from tabwright.errors import InputError
from tabwright.models.boosting import (
    prepare_boosting_input,
    extract_ensemble_terms,
    grow_ensemble,
)
from tabwright.models.scoring import predict
from tabwright.models.selection import out_of_fold_predictions, search_boosting
from tabwright.models.terms import Model, read_models, read_specs
from tabwright.models.training import fit_models, prepare_examples
from tabwright.plans.serving import score_records, train_scorer
from tabwright.plans.train import train
from tabwright.plans.tune import tune
from tabwright.sources.locations import current_version
from tabwright.specs import BoostingSpec
from tests.support import assert_rows

SMALL_MODEL_SPEC = replace(census.GLOBAL_MODEL, boosting=BoostingSpec(n_trees=3))


@pytest.fixture(scope="module")
def examples(spark, odd_data):
    return prepare_examples(
        spark.read.parquet(f"{odd_data}/model_inputs.parquet"),
        SMALL_MODEL_SPEC.features,
    )


def test_extracted_terms_match_spark_ml_probabilities(spark, examples):
    ensemble = grow_ensemble(
        prepare_boosting_input(examples, SMALL_MODEL_SPEC.features, examples.count()),
        SMALL_MODEL_SPEC.boosting,
    )
    assembled_df = VectorAssembler(
        inputCols=list(SMALL_MODEL_SPEC.features), outputCol="features"
    ).transform(examples)
    expected_df = ensemble.transform(assembled_df).select(
        "row_id", vector_to_array("probability")[1]
    )

    model = Model(
        "flat", extract_ensemble_terms(spark, ensemble, SMALL_MODEL_SPEC.features)
    )

    assert_rows(
        predict(examples, model).select("row_id", "score"), expected_df.collect()
    )


def test_model_is_independent_of_test_rows_and_partitioning(spark, odd_data, tmp_path):
    df = spark.read.parquet(f"{odd_data}/model_inputs.parquet")
    df.filter("split = 'train'").repartition(3).write.parquet(f"{tmp_path}/train_only")

    baseline_models = train(
        spark, f"{odd_data}/model_inputs.parquet", f"{tmp_path}/a", [SMALL_MODEL_SPEC]
    )

    assert (
        train(spark, f"{tmp_path}/train_only", f"{tmp_path}/b", [SMALL_MODEL_SPEC])
        == baseline_models
    )


def test_out_of_fold_scores_match_model_fitted_on_other_folds(examples):
    scored_df = out_of_fold_predictions(examples, SMALL_MODEL_SPEC)
    (model,) = fit_models(scored_df.filter("fold != 2"), [SMALL_MODEL_SPEC])
    expected_df = predict(scored_df.filter("fold = 2"), model).select("row_id", "score")

    assert (
        scored_df.count()
        == scored_df.select("row_id").distinct().count()
        == examples.count()
    )
    assert_rows(
        scored_df.filter("fold = 2").select("row_id", "score"), expected_df.collect()
    )


def test_grid_search_selects_depth_needed_for_feature_interaction(spark):
    features_df = spark.range(900).selectExpr(
        "id as row_id", "double(id % 3) as a", "double(id div 3 % 3) as b"
    )
    examples_df = features_df.withColumn("actual", F.expr("(a = 0) != (b = 0)"))

    best, worst = search_boosting(
        examples_df, ["a", "b"], [BoostingSpec(3, depth) for depth in (1, 2)]
    )

    assert (best.boosting, best.accuracy) == (
        BoostingSpec(3, 2),
        1.0,
    ) and worst.accuracy < 1


def test_tuning_and_retraining_preserve_other_saved_models_and_specs(
    spark, odd_data, tmp_path
):
    paths = f"{odd_data}/model_inputs.parquet", str(tmp_path)
    (linear_model,) = train(spark, *paths, only=["time_linear"])

    best = (
        tune(spark, *paths, grid=[BoostingSpec(2, 1, 0.5), BoostingSpec(2, 2, 0.5)])
        .filter("chosen")
        .first()
    )
    tuned_model, existing_model = read_models(spark, str(tmp_path))
    train(spark, *paths, only=["time_linear"])

    saved_specs = read_specs(current_version(spark, str(tmp_path)))
    assert existing_model == linear_model and read_models(
        spark, str(tmp_path), ["global"]
    ) == [tuned_model]
    assert saved_specs["global"] == replace(
        census.GLOBAL_MODEL, boosting=BoostingSpec(best.n_trees, best.max_depth, 0.5)
    )
    assert saved_specs["time_linear"] == census.TIME_LINEAR


def test_scores_every_raw_record(spark, odd_data, tmp_path):
    raw_df = spark.read.parquet(f"{odd_data}/census_features.parquet")
    train_scorer(
        spark, f"{odd_data}/split_records.parquet", str(tmp_path), SMALL_MODEL_SPEC
    )

    scores = score_records(raw_df, str(tmp_path), ["row_id"]).collect()

    assert len(scores) == raw_df.count() and all(0 <= row.score <= 1 for row in scores)
    assert_rows(score_records(raw_df.fillna("?"), str(tmp_path), ["row_id"]), scores)


def test_too_few_rows_per_class_raises_input_error(examples):
    negatives_df = examples.filter("not actual")

    with pytest.raises(InputError, match="both classes"):
        fit_models(negatives_df, census.MODELS)
    with pytest.raises(InputError, match="at least 5"):
        out_of_fold_predictions(
            negatives_df.union(examples.filter("actual").limit(4)), SMALL_MODEL_SPEC
        )

import math
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.operators.encoding import FeatureEncoder, fill_gaps
from tabwright.queries.features import out_of_fold_target_encoding
from tabwright.sources.locations import Location
from tabwright.specs import EncodingSpec
from tests.support import assert_rows, executed_plan, settings

ENCODING = EncodingSpec(
    scaled=("age",),
    logged=("capital-gain",),
    ordinal=("job",),
    target_encoded=("school",),
)
DDL = "row_id bigint, age bigint, `capital-gain` bigint, job string, school string, income string"
TRAIN_ROWS = [
    (1, 5, 0, "b", "pure", ">50K"),
    (2, 5, 3, "b", "mixed", ">50K"),
    (3, 5, None, "a", "mixed", "<=50K"),
    (4, None, 6, "a", None, "<=50K"),
]
NEW_ROWS = [
    (7, 7, -1, "unseen", "unseen", None),
    (8, None, None, None, None, None),
    (9, 5, 0, "b", "pure", None),
]

# After imputation, "mixed" has three rows, one of them positive. The overall positive rate is 0.5.
MIXED_TARGET_ENCODING = (0.25 * 3 * (1 / 3) + (2 / 9) * 0.5) / (0.25 * 3 + 2 / 9)
EXPECTED_ENCODED_ROWS = [
    (7, 2.0, None, -1.0, 0.5),
    (8, 0.0, math.log(4), 0.0, MIXED_TARGET_ENCODING),
    (9, 0.0, 0.0, 1.0, 1.0),
]


@pytest.fixture(scope="module")
def saved_encoder(spark, tmp_path_factory):
    encoder_dir = tmp_path_factory.mktemp("encoder")
    FeatureEncoder.fit(spark.createDataFrame(TRAIN_ROWS, DDL), ENCODING).save(
        Location(spark, encoder_dir)
    )
    return str(encoder_dir)


def test_loaded_encoder_returns_expected_values_without_shuffle(spark, saved_encoder):
    encoded_df = FeatureEncoder.load(spark, saved_encoder).transform(
        spark.createDataFrame(NEW_ROWS, DDL), ["row_id"]
    )

    assert encoded_df.columns == ["row_id", *ENCODING.features]
    assert_rows(encoded_df, EXPECTED_ENCODED_ROWS)
    assert "ShuffleQueryStage" not in executed_plan(encoded_df)


@pytest.mark.parametrize("role", ["scaled", "logged", "ordinal", "target_encoded"])
def test_each_encoding_works_in_isolation(spark, tmp_path, role):
    encoding = replace(EncodingSpec(), **{role: getattr(ENCODING, role)})
    column_index = 1 + ENCODING.features.index(encoding.features[0])
    FeatureEncoder.fit(spark.createDataFrame(TRAIN_ROWS, DDL), encoding).save(
        Location(spark, tmp_path)
    )

    encoded_df = FeatureEncoder.load(spark, str(tmp_path)).transform(
        spark.createDataFrame(NEW_ROWS, DDL), ["row_id"]
    )

    assert_rows(
        encoded_df, [(row[0], row[column_index]) for row in EXPECTED_ENCODED_ROWS]
    )


def test_encodes_all_categories_when_lookup_exceeds_broadcast_limit(spark):
    df = spark.range(3000).selectExpr(
        "id as row_id",
        "id as age",
        "id as `capital-gain`",
        "if(id % 3 = 0, 'common', format_string('rare-%04d', id)) as job",
        "if(id = 5, repeat('long', 2000), 'usual') as school",
        "if(id = 5, '>50K', '<=50K') as income",
    )
    expected = FeatureEncoder.fit(df, ENCODING).transform(df, ["row_id"]).collect()

    with settings(
        spark,
        {
            "spark.tabwright.broadcastBytes": "5000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        encoded_df = FeatureEncoder.fit(df, ENCODING).transform(df, ["row_id"])

        assert "ShuffleQueryStage" in executed_plan(encoded_df)
        assert_rows(encoded_df, expected)
    assert {row.job for row in expected} == set(range(2001))


def test_hot_categories_rare_or_unseen_in_training_do_not_skew_partitions(
    spark, saved_encoder, as_if_large
):
    df = spark.range(0, 48_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as row_id",
        "id as age",
        "id as `capital-gain`",
        "case when id % 3 = 0 then 'new' when id % 3 = 1 then 'b' when id = 2 then 'a' else string(id) end as job",
        "'pure' as school",
    )

    # Stateful streaming queries run without AQE, so the lookup cannot rely on its skew join handling.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        encoded_df = FeatureEncoder.load(spark, saved_encoder).transform(df, ["row_id"])
        counts_pdf = (
            encoded_df.groupBy("job", "school", F.spark_partition_id().alias("task"))
            .count()
            .toPandas()
        )

    totals = counts_pdf.groupby(["job", "school"])["count"].sum().to_dict()
    assert totals == {(-1.0, 1.0): 31_999, (0.0, 1.0): 1, (1.0, 1.0): 16_000}
    assert counts_pdf.groupby("task")["count"].sum().max() <= 48_000 / 8


def test_all_null_training_feature_fails_encoding_but_is_skipped_by_imputation(spark):
    train_df = spark.createDataFrame(
        [(1, None, 2, None, "a", ">50K"), (2, None, None, None, None, ">50K")], DDL
    )

    with pytest.raises(InputError, match="no value for age, job"):
        FeatureEncoder.fit(train_df, ENCODING)
    assert_rows(
        fill_gaps(train_df, train_df, ENCODING).where("row_id = 2"),
        [(2, None, 2.0, None, "a", ">50K", 2)],
    )


def test_out_of_fold_encoding_matches_refitting_without_each_fold(
    spark, odd_data, as_if_large
):
    train_pdf = pd.read_parquet(f"{odd_data}/split_records.parquet").query(
        "split == 'train'"
    )
    encoded_pdf = train_pdf.merge(
        out_of_fold_target_encoding(spark, odd_data).toPandas(), validate="1:1"
    )
    encoded_pdf["y"] = encoded_pdf.income == ">50K"

    assert len(encoded_pdf) == len(train_pdf)
    assert list(encoded_pdf.category) == list(
        encoded_pdf.education.fillna(encoded_pdf.education.mode()[0])
    )
    for row in encoded_pdf.itertuples():
        other_folds_pdf = encoded_pdf[encoded_pdf.fold != row.fold]
        category_y = other_folds_pdf.y[other_folds_pdf.category == row.category]
        prior = other_folds_pdf.y.mean()
        weight = (
            len(category_y)
            / (len(category_y) + category_y.var(ddof=0) / other_folds_pdf.y.var(ddof=0))
            if len(category_y)
            else 0
        )
        assert row.encoded_value == pytest.approx(
            prior + weight * (category_y.mean() - prior) if weight else prior, abs=1e-12
        )

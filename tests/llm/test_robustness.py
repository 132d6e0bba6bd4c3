"""Tests that operators process multi-megabyte texts in linear time and recover from losing all executor data."""

import os

import pytest
from pyspark.sql import functions as F

from tabwright.llm import frames
from tabwright.llm.near_duplicates import near_duplicate_groups
from tabwright.llm.repeated_passages import repeated_spans
from tabwright.llm.secret_scan import OwnershipSpec, redact_secrets
from tabwright.llm.spot_signatures import with_fingerprints
from tests.llm.corpora import TextGenerator, make_documents_df
from tests.test_recovery import simulate_executor_loss


def test_fingerprints_large_text_without_anchor_words(spark):
    docs = make_documents_df(spark, [" ".join(f"w{n}" for n in range(500_000))])

    assert with_fingerprints(docs).select(F.size("signatures")).first()[0] == 500_000


def test_redacts_large_text_with_many_secrets(spark):
    # The passwords are synthetic test data.
    docs = make_documents_df(
        spark, ["".join(f"für password={n:08d} " for n in range(100_000))]
    )

    assert (
        redact_secrets(docs, OwnershipSpec("doc_id", "source"), "#").first().text
        == "für password=# " * 100_000
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, repeated_spans])
def test_results_are_unchanged_by_executor_loss_after_each_write(
    spark, as_if_large, monkeypatch, operator
):
    docs = make_documents_df(spark, TextGenerator(1).families(5, 6, 200, 0.03))
    original_write = frames.write_table
    expected = sorted(operator(docs).collect())

    def write_then_simulate_executor_loss(df, target):
        result = original_write(df, target)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(frames, "write_table", write_then_simulate_executor_loss)

    assert sorted(operator(docs).collect()) == expected


def test_staged_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_files = []

    @frames.staged
    def double_ids(df):
        intermediate_files.extend(frames.materialize(df, "halfway").inputFiles())
        return spark.read.parquet(*intermediate_files).selectExpr("2 * id as id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert intermediate_files and not any(
        os.path.exists(path.removeprefix("file://")) for path in intermediate_files
    )

"""Check the physical plan properties that determine whether the queries scale."""

import re

import pytest

from tabwright import census
from tabwright.operators.drift import category_distance
from tabwright.operators.reshape import value_counts
from tabwright.operators.running import running_totals
from tabwright.queries import cleaning, evaluation, features, ingestion, quality
from tests.support import executed_plan, settings


@pytest.fixture
def plan_of(spark, small_data):
    def get_plan(query):
        large_table_conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with settings(spark, large_table_conf):
            return executed_plan(query(spark, small_data))

    return get_plan


def columns_read(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_parsing_uses_one_scan_without_shuffles_or_python_udfs(plan_of):
    plan = plan_of(ingestion.parse_source_lines)

    assert columns_read(plan) == [["line_id", "raw_line"]]
    assert plan.count("split(") == 1 and "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        quality.schema_check_summary,
        quality.missing_value_profile,
        quality.approx_distinct_counts,
    ],
)
def test_all_columns_are_profiled_in_one_scan(plan_of, query):
    assert len(columns_read(plan_of(query))) == 1


def test_fitting_prunes_columns_and_pushes_down_train_filter(plan_of):
    plan = plan_of(features.fit_numeric_state)

    assert columns_read(plan) == [
        ["split", "age", "capital_gain", "capital_loss", "hours_per_week"]
    ]
    assert "EqualTo(split,train)" in plan


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(cleaning.clean_records)

    assert "partial_min(row_id" in plan and "Window" not in plan


def test_final_predictions_reuse_label_join_partitioning(plan_of):
    assert plan_of(evaluation.pair_predictions).count("Exchange hashpartitioning") == 2
    assert (
        plan_of(evaluation.compare_with_global).count("Exchange hashpartitioning") == 3
    )


def shuffled_columns(plan):
    """Return the line describing the child operator of each shuffle in an executed plan."""
    lines = plan.splitlines()
    return [
        child
        for line, child in zip(lines, lines[1:])
        if re.search(r"\bExchange \w+partition", line, re.IGNORECASE)
    ]


def test_cleaning_shuffles_wide_records_once(plan_of):
    shuffle_inputs = shuffled_columns(plan_of(cleaning.clean_records))

    assert (
        len(shuffle_inputs) == 4
        and sum("native_country" in line for line in shuffle_inputs) == 1
    )


def test_running_totals_shuffle_large_inputs_once_and_skip_shuffle_for_small_inputs(
    spark,
):
    df = spark.range(1000).selectExpr(
        "id % 3 as key", "id", "1 as n", "'wide' as payload"
    )

    assert "Exchange" not in executed_plan(running_totals(df, ["key"], ["id"], ["n"]))
    with settings(spark, {"spark.tabwright.sliceRows": "10"}):
        shuffle_inputs = shuffled_columns(
            executed_plan(running_totals(df, ["key"], ["id"], ["n"]))
        )
    assert sum("payload" in line for line in shuffle_inputs) == 1


def test_group_totals_avoid_windows_and_sorts(spark, small_data, plan_of):
    df = spark.read.parquet(f"{small_data}/census_features.parquet")
    counts = value_counts(df, census.TABLE_SPEC.text, ["batch_id"]), value_counts(
        df, census.TABLE_SPEC.text
    )
    plans = [
        executed_plan(category_distance(*counts, "batch_id")),
        plan_of(evaluation.confusion_matrix),
    ]

    assert not any(
        "Window" in plan or "Sort" in plan
        for plan in [*plans, plan_of(cleaning.split_share)]
    )

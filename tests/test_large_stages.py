"""Tests that validation and cleaning avoid sort-merge joins and per-record JSON serialization on large tables."""

from tabwright.operators.duplicates import count_duplicates, find_first_occurrences
from tabwright.plans import clean
from tabwright.sources.tables import read_split_rows
from tests.odd_tables import write_folder
from tests.support import executed_plan, make_record, settings

MANY_TASKS_SETTINGS = {
    "spark.tabwright.taskRows": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_ADAPTIVE_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"
}


def test_counts_duplicates_without_sort_or_json_serialization(spark):
    features_df = spark.range(100).selectExpr(
        "id as row_id", "id % 10 as age", "'a' as race"
    )
    labels_df = spark.range(90).selectExpr("id as row_id", "'>50K' as income")

    with settings(spark, MANY_TASKS_SETTINGS | NO_ADAPTIVE_HASH_JOIN_SETTINGS):
        counts_df = count_duplicates(features_df, labels_df, ["age", "race"])
        plan = executed_plan(counts_df)

    assert "Sort" not in plan and "json" not in plan.lower()
    assert counts_df.collect() == [(80, 10)]


def test_cleaning_joins_wide_records_without_sort(spark, tmp_path, monkeypatch):
    tables = {
        "census_features": [(i, 1, *make_record(age=20 + i % 40)) for i in range(50)],
        "census_targets": [(i, ">50K") for i in range(50)],
    }
    data_dir = write_folder(tmp_path / "data", tables)
    plans = []
    original_write = clean._write_records

    def capture_plan_and_write(cleaned_df, *args):
        plans.append(executed_plan(cleaned_df))
        return original_write(cleaned_df, *args)

    monkeypatch.setattr(clean, "_write_records", capture_plan_and_write)
    with settings(spark, MANY_TASKS_SETTINGS | NO_ADAPTIVE_HASH_JOIN_SETTINGS):
        clean.clean(
            spark,
            *(f"{data_dir}/{name}.parquet" for name in tables),
            f"{tmp_path}/out",
            f"{tmp_path}/backup",
        )

    assert "Sort" not in plans[0]
    assert sorted(
        row.row_id for row in read_split_rows(spark, f"{tmp_path}/out").collect()
    ) == list(range(40))


def test_deduplication_distinguishes_records_that_collide_when_concatenated(spark):
    string_pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", None),
        (None, ""),
        (None, None),
        ("þ", "þ"),
        ("aÿ", ""),
        ("a", "ÿ"),
    ]
    string_pairs += [("�", "�"), ("a�", ""), ("a", "�")]
    distinct_rows = [
        (*pair, tags)
        for pair in string_pairs
        for tags in (None, [], ["a, b"], ["a", "b"])
    ]
    rows = [(i, *values) for i, values in enumerate(distinct_rows * 2)]
    df = spark.createDataFrame(
        rows, "row_id bigint, x string, y string, tags array<string>"
    )

    assert sorted(find_first_occurrences(df, ["x", "y", "tags"]).collect()) == [
        (i, 2) for i in range(len(distinct_rows))
    ]

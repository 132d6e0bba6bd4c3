"""Hand-computed cases for parsing, validation rules, outliers, labels and duplicates. All dirty data is synthetic."""

import pytest

from tabwright.functions.labels import clean_label
from tabwright.operators.duplicates import count_duplicates, find_dropped_duplicates
from tabwright.operators.outliers import first_outlier_ids, find_outlier_cells
from tabwright.operators.profiling import count_missing_values
from tabwright.operators.rules import (
    get_rule_violations,
    rule_summary,
    schema_mismatches,
)
from tabwright.plans.clean import clean_and_deduplicate
from tabwright.plans.validate import ValidationReport, inspect_tables
from tabwright.sources.lines import parse_lines
from tabwright.specs import ColumnSpec, TableSpec
from tests.support import assert_rows

NAN = float("nan")
TABLE = TableSpec(
    (
        ColumnSpec("hours-per-week", "bigint", at_least=1, at_most=99),
        ColumnSpec("job", "string", True),
    )
)


def records(spark, rows):
    return spark.createDataFrame(rows, f"row_id bigint, {TABLE.ddl}")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, income string")


def test_parses_valid_lines_and_flags_malformed_lines(spark):
    cases = {
        "40,cook,>50K\r": ("ok", 40, "cook", ">50K"),
        " -007 , ?,\r": ("ok", -7, " ?", None),
        "  ,,  ": ("ok", None, None, "  "),
        "9" * 18 + ",a,b\r\r": ("ok", 10**18 - 1, "a", "b\r"),
        **dict.fromkeys(
            ["9" * 19 + ",a,b", "4.0,a,b", "+4,a,b", "-,a,b", "4\n,a,b"],
            ("bad_number", None, None, None),
        ),
        **dict.fromkeys(
            [None, "", "4,a", '4,"a,b",c'], ("field_count", None, None, None)
        ),
    }
    parsed_df = parse_lines(
        spark.createDataFrame(list(enumerate(cases)), "line_id int, raw_line string"),
        TABLE,
    )

    expected = [(line_id, *case) for line_id, case in enumerate(cases.values())]
    assert_rows(parsed_df.select("line_id", "status", *TABLE.names, "income"), expected)


def test_clean_label_removes_dots_before_trimming_whitespace(spark):
    cases = {
        " >50K. ": ">50K",
        ". \t>5.0K\xa0.": ">50K",
        "> 50k": "> 50k",
        "...": "",
        None: None,
    }
    raw_df = spark.createDataFrame([(text,) for text in cases], "income string")

    assert dict(raw_df.select("income", clean_label("income")).collect()) == cases


def test_range_bounds_are_inclusive_and_null_violates_only_not_null(spark):
    df = records(
        spark, [(1, 1, None), (2, 99, "?"), (3, 0, ""), (4, None, "a"), (5, 100, "a")]
    )
    hours_col = "hours-per-week"

    assert_rows(
        rule_summary(df, TABLE),
        [(hours_col, "range", 2, 3, False), (hours_col, "not_null", 1, 4, False)],
    )
    expected_violations = [
        (3, hours_col, "range", 0),
        (4, hours_col, "not_null", None),
        (5, hours_col, "range", 100),
    ]
    assert_rows(get_rule_violations(df, TABLE), expected_violations)


def test_reports_missing_and_mistyped_columns_and_allows_extra_columns(spark):
    df = spark.createDataFrame(
        [(1, "40", 0), (2, "40", 1)],
        "row_id bigint, `hours-per-week` string, extra int",
    )

    report = inspect_tables(df, make_labels_df(spark, [(1, "a"), (2, "a")]), TABLE)

    assert report.mismatches == schema_mismatches(df, TABLE)
    assert set(report.mismatches) == {"hours-per-week", "job"}
    assert (report.schema_valid, report.n_rows, report.duplicates) == (False, 2, 1)


def test_valid_table_passes_schema_validation(spark):
    assert inspect_tables(
        records(spark, [(1, 40, None)]), make_labels_df(spark, [(1, "a")]), TABLE
    ).schema_valid


@pytest.mark.parametrize(("n_null", "expected"), [(1, 0.7812), (3, 2.3438)])
def test_null_percentages_round_half_to_even(n_null, expected):
    assert (
        ValidationReport(n_rows=128, null_counts={"x": n_null}).null_pct("x")
        == expected
    )


def test_nan_counts_as_missing_and_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        list(enumerate([0.0] * 9 + [1.0, NAN, None])), "row_id bigint, x double"
    )

    assert count_missing_values(df, ["x"]).first().n_null == 2
    assert_rows(find_outlier_cells(df, ["x"]), [(9, "x", 1.0, "high")])
    summary_df = rule_summary(df, TableSpec((ColumnSpec("x", "double", at_most=1),)))
    assert_rows(
        summary_df.select("rule_name", "n_failed"), [("not_null", 2), ("range", 0)]
    )


def test_value_at_iqr_bound_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        list(enumerate([-4, -3, 0, 1, 1, 1, 2, 5, 6])), "row_id bigint, x bigint"
    )

    assert_rows(
        find_outlier_cells(df, ["x"]), [(0, "x", -4, "low"), (8, "x", 6, "high")]
    )


def test_only_the_lowest_outlier_ids_are_reported(spark):
    df = (
        spark.range(600)
        .selectExpr("id as row_id", "int(id % 10 = 0) as x")
        .repartition(4)
    )

    assert_rows(
        first_outlier_ids(find_outlier_cells(df, ["x"]), 50),
        [("x", list(range(0, 500, 10)))],
    )


def test_validation_and_cleaning_use_different_duplicate_criteria(spark):
    features_df = records(
        spark, [(3, 40, None), (1, 40, "?"), (2, 40, None), (4, 40, " ?")]
    )
    labels_df = make_labels_df(
        spark, [(1, "low."), (2, "high"), (3, "low"), (4, "low")]
    )

    assert count_duplicates(features_df, labels_df, TABLE.names).first().duplicates == 0
    assert_rows(
        clean_and_deduplicate(features_df, labels_df, TABLE),
        [(1, 40, None, "low"), (4, 40, " ?", "low")],
    )


def test_row_hashes_do_not_collide_on_nulls_or_delimiters(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a,", "b"),
        ("a", ",b"),
        ('a","1":"b', None),
        ("a", "b"),
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate([*pairs, pairs[1]])]
    df = spark.createDataFrame(rows, "row_id bigint, x string, y string")

    assert_rows(
        find_dropped_duplicates(df, make_labels_df(spark, []), ["x", "y"]),
        [(8, 1, None, None, False)],
    )

"""Check metrics and quality gate results against known values, using synthetic metrics files."""

from pyspark.sql import functions as F

from tabwright.functions import confusion
from tabwright.operators.classification import (
    class_metrics,
    build_classification_report,
)
from tabwright.operators.gating import (
    evaluate_report_gates_detailed,
    evaluate_model_gates,
    evaluate_report_gates,
)
from tabwright.operators.prediction_log import predictions_before_labels
from tabwright.operators.ranking import exact_auc
from tests.support import assert_rows, executed_plan

# Confusion counts (tn, fp, fn, tp) with the accuracy and macro F1 that scikit-learn reports for them.
KNOWN_METRIC_CASES = [
    (7062, 360, 936, 1399, 0.8671722865634929, 0.7996962433398787),
    (6984, 438, 1602, 733, 0.7909193399610536, 0.645352024501155),
    (7253, 169, 2208, 127, 0.7563800348467766, 0.4778743629468293),
    (7422, 0, 2335, 0, 0.760684636671108, 0.43203911752721347),
]


def make_reports_df(spark, bodies):
    return spark.createDataFrame(
        list(enumerate(bodies)), "report_id bigint, body string"
    )


def test_accuracy_and_macro_f1(spark):
    confusion_df = spark.createDataFrame(
        [row[:4] for row in KNOWN_METRIC_CASES], list(confusion.CONFUSION_CELLS)
    )

    assert_rows(
        confusion_df.select("*", confusion.accuracy(), confusion.f1_macro()),
        KNOWN_METRIC_CASES,
    )


def test_classification_report(spark):
    counts = [
        ("low", "low", 7062),
        ("low", "high", 360),
        ("high", "low", 936),
        ("high", "high", 1399),
    ]
    counts_df = spark.createDataFrame(
        counts, "truth string, predicted string, n_pairs bigint"
    )

    assert_rows(
        build_classification_report(class_metrics(counts_df, []), []),
        [
            (
                "low",
                False,
                0.8829707426856714,
                0.9514955537590946,
                0.9159533073929961,
                7422,
            ),
            (
                "high",
                False,
                0.7953382603752132,
                0.5991434689507494,
                0.6834391792867611,
                2335,
            ),
            (
                "macro avg",
                True,
                0.8391545015304422,
                0.775319511354922,
                0.7996962433398787,
                9757,
            ),
            (
                "weighted avg",
                True,
                0.8619989433421315,
                0.8671722865634929,
                0.8603091043461518,
                9757,
            ),
        ],
    )


def test_auc_handles_tied_scores_and_single_class(spark):
    rows = [
        ("tied", True, 0.0),
        ("tied", False, -0.0),
        ("one class", True, 0.1),
        ("one class", True, 0.2),
    ]
    rows += [
        ("mixed", True, 0.9),
        ("mixed", True, 0.4),
        ("mixed", False, 0.4),
        ("mixed", False, -2.0),
    ]
    scored_df = spark.createDataFrame(rows, "case string, actual boolean, score double")

    expected = [
        ("tied", 1, 1, 1, 0.5),
        ("one class", 2, 0, 2, None),
        ("mixed", 2, 2, 3, 0.875),
    ]
    assert_rows(exact_auc(scored_df, ["case"]), expected)


def test_model_gate_parses_and_validates_macro_f1(spark):
    invalid_values = [
        '"abc"',
        "null",
        '"NaN"',
        "[0.9]",
        "true",
        '"0.8f"',
        '"1_0"',
        '"Infinity"',
        "1e999",
        "9" * 5000,
    ]
    cases = {
        "0.75": (0.75, True, False),
        '" 0.8 "': (0.8, True, False),
        "0.7499": (0.7499, False, False),
        "NaN": (None, False, False),
        **dict.fromkeys(invalid_values, (None, False, True)),
    }
    gate_df = evaluate_model_gates(
        make_reports_df(
            spark,
            ['{"m": {"f1_macro": 0.99, "f1_macro": ' + text + "}}" for text in cases],
        )
    )

    assert_rows(
        gate_df,
        [
            (report_id, "m", *expected)
            for report_id, expected in enumerate(cases.values())
        ],
    )
    assert executed_plan(gate_df).count("ArrowEvalPython") == 1


def test_report_gate_flags_malformed_reports_as_unreadable(spark):
    malformed = [
        None,
        "",
        "[]",
        "{} {}",
        "{'m': {}}",
        '{"m": {},}',
        '{"m": null}',
        '{"m": "{}"}',
        "[" * 100_000,
    ]
    malformed += [
        '{"m": {"f1_macro": Infinity}}',
        '{"m": {"f1_macro": 1, "roc_auc": -Infinity}}',
    ]
    cases = {
        " {} ": (True, 0, True),
        '{"m": 1, "m": {"f1_macro": 1}}': (True, 1, True),
        r'{"\ud800": {}}': (True, 1, False),
        **dict.fromkeys(malformed, (False, 0, False)),
    }
    gate_df = evaluate_report_gates(make_reports_df(spark, cases)).select(
        "report_id", "readable", "total_models", "passed"
    )

    assert_rows(
        gate_df,
        [(report_id, *expected) for report_id, expected in enumerate(cases.values())],
    )


def test_model_names_with_lone_surrogates_remain_distinct(spark):
    body = r'{"\ud800": {"f1_macro": 0.9}, "\ud801": {"f1_macro": 0.1}}'

    (result,) = evaluate_report_gates_detailed(make_reports_df(spark, [body])).collect()

    assert {name: detail.passed for name, detail in result.details.items()} == {
        r"\ud800": True,
        r"\ud801": False,
    }


def test_prediction_matching_avoids_join_explosion_on_hot_key(spark):
    timestamp_expr = "timestamp_ntz'2025-01-01' + id * interval 1 second as moment"
    events_df = spark.range(100_000).selectExpr("id", "1L as row_id", timestamp_expr)
    predictions_df = events_df.withColumns(
        {"model_name": F.lit("m"), "called": F.expr("id % 2 = 0")}
    )
    messages_df = events_df.withColumns(
        {"message_id": F.col("id"), "actual": F.lit(True)}
    )

    matches_df = predictions_before_labels(
        predictions_df, messages_df, max_delay_days=7
    )

    assert (
        matches_df.filter(
            "n_predictions = message_id + 1 and n_correct = message_id div 2 + 1"
        ).count()
        == 100_000
    )

"""Test ties, nulls and duplicates on a small synthetic dataset with hand-computed expected results."""

import math
from datetime import timedelta

import pytest

from tabwright.queries import (
    cleaning,
    evaluation,
    features,
    monitoring,
    quality,
    reports,
)
from tests.odd_tables import write_folder
from tests.support import START, assert_rows, make_record

LOW = "<=50K"
HIGH = ">50K"
LATER = START + timedelta(hours=1)

TABLES = {
    # Records 1 and 2 are duplicates with the same label, and 3 differs from them only in its label. 4 and 5 are also
    # duplicates: 4 has a null label and 5 has no label row. 6 differs from them only by '?' in place of null.
    "census_features": [
        (1, 1, *make_record()),
        (2, 2, *make_record()),
        (3, 1, *make_record()),
        (4, 1, *make_record(workclass=None, race="A")),
        (5, 1, *make_record(workclass=None, race="A")),
        (6, 2, *make_record(workclass="?", race="A")),
        (7, 1, *make_record(age=91, sex="b")),
    ],
    "census_targets": [
        (1, ">50K."),
        (2, ">50K."),
        (3, LOW),
        (4, None),
        (6, None),
        (7, "\t<=50K"),
        (9, ""),
    ],
    "split_records": [
        (1, "train", *make_record(), LOW),
        (2, "train", *make_record(race=None), LOW),
        (3, "train", *make_record(), HIGH),
        (4, "test", *make_record(sex="b"), HIGH),
    ],
    "prediction_log": [
        (1, "global", 1, LOW, 0.5, START),
        (1, "global", 1, HIGH, 1.0, START),
        (1, "global", 3, HIGH, 0.5, START),
        (1, "global", 3, LOW, 0.0, LATER),
        (1, "work_binary", 1, LOW, 0.2, START),
        (1, "work_binary", 1, LOW, 0.2, START),
        (1, "work_binary", 3, LOW, math.nan, START),
        (1, "work_binary", 3, None, None, LATER),
        (2, "global", 8, "1", 0.3, START),
    ],
    "metric_reports": [
        (1, 1, LATER, '{"m": {"f1_macro": 0.7}}'),
        (2, 1, START, '{"m": {"f1_macro": 0.9}}'),
        (3, 2, START, '{"m": {"f1_macro": 0.1}, "m": {"f1_macro": "0.75"}}'),
        (
            4,
            2,
            START,
            '{"m": {"accuracy": "1", "classification_report": {"accuracy": 1, "a": {"recall": 1}}}}',
        ),
        (5, 2, START, None),
    ],
}

SLICES = [(feature, "a") for feature in ("workclass", "occupation", "race", "sex")]
MODELS_WITHOUT_PREDICTIONS = [
    (run, model, 3 - run)
    for run in (1, 2)
    for model in ("capital_logit", "time_linear")
]
MODELS_WITHOUT_PREDICTIONS.append((2, "work_binary", 1))

EXPECTED = {
    evaluation.pair_predictions: [
        (1, "global", 1, HIGH, HIGH, "tp", 2),
        (1, "global", 3, LOW, LOW, "tn", 2),
        (1, "work_binary", 1, LOW, HIGH, "fn", 2),
        (1, "work_binary", 3, None, LOW, "no_prediction", 2),
        (2, "global", 8, "1", None, "no_truth", 1),
    ],
    evaluation.confusion_matrix: [
        *(
            (1, "global", actual, predicted, 1, 0.5)
            for actual in (LOW, HIGH)
            for predicted in (LOW, HIGH)
        ),
        (1, "work_binary", HIGH, LOW, 2, 1.0),
        (1, "work_binary", LOW, LOW, 1, 1.0),
    ],
    evaluation.roc_curve: [
        ("global", 0.0, 0, 1, 1.0, 1.0, 1.0),
        ("global", 0.5, 1, 1, 2.5, 1.0, 0.5),
        ("global", 1.0, 1, 0, 4.0, 0.5, 0.0),
        ("work_binary", 0.2, 2, 0, 1.5, 1.0, None),
    ],
    # Thresholds 0.5 and 1 both give a macro F1 of (4/5 + 2/3) / 2; ties go to the higher threshold.
    evaluation.best_threshold: [(1, "global", 1.0, 11 / 15, 2, 0, 1, 1)],
    evaluation.compare_with_global: [(1, "work_binary", 1, 0, 0, 1, 0, 0.0)],
    evaluation.slice_metrics: [
        *(("global", *slice_key, 4, 0.5, 0.5, 0.5, 0.5) for slice_key in SLICES),
        *(
            ("work_binary", *slice_key, 3, 1 / 3, 0.25, 2 / 3, 0.0)
            for slice_key in SLICES
        ),
    ],
    monitoring.prediction_stability: [
        (1, "global", 4, 0.5, 0.125, 0.0625, True),
        (2, "global", 1, 0.3, 0.0, 0.0625, False),
        (1, "work_binary", 2, 0.2, 0.0, 0.0, True),
    ],
    monitoring.prediction_integrity: [
        (1, "global", 2, 4, 0, 2, 0, 0, 0, False),
        (1, "work_binary", 2, 4, 0, 2, 1, 2, 0, False),
        (2, "global", 1, 1, 0, 0, 1, 0, 1, False),
        *(
            (run, model, n, 0, n, 0, 0, 0, 0, False)
            for run, model, n in MODELS_WITHOUT_PREDICTIONS
        ),
    ],
    reports.metric_history: [
        (2, "m", 0.9, None, None, False),
        (3, "m", 0.75, 0.9, 0.9, False),
        (1, "m", 0.7, 0.75, 0.9, True),
    ],
    reports.flatten_metric_reports: [
        (4, "m", "a", 2, None, 1.0, None, None, None, None)
    ],
    quality.validate_batches: [
        (1, 5, 1, False, 2, 2, 1, 1),
        (2, 2, 0, True, 0, 1, 0, 0),
    ],
    quality.label_alignment: [
        (4, "null_label", 1, None),
        (5, "no_label_row", 1, None),
        (6, "null_label", 2, None),
        (9, "no_feature_row", None, ""),
    ],
    quality.duplicate_groups: [(1, 2, 2, 2, ">50K."), (4, 5, 2, 1, None)],
    cleaning.class_distribution: [
        (LOW, 2, 0.4, 2, 1),
        (HIGH, 2, 0.4, 1, 2),
        ("", 1, 0.2, 1, 3),
    ],
    cleaning.split_share: [
        ("train", LOW, 2, 2 / 3, 0.75),
        ("train", HIGH, 1, 1 / 3, 0.75),
        ("test", HIGH, 1, 1.0, 0.25),
    ],
    features.unseen_categories: [("race", "A", 3, 2, 4), ("sex", "b", 1, 1, 7)],
}


@pytest.fixture(scope="module")
def worked_data(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_result(spark, worked_data, query):
    assert_rows(query(spark, worked_data), EXPECTED[query])

"""Tests that a model fails the quality gate if it cannot be evaluated. All models and metrics files are synthetic."""

import json
import math

import pytest

from tabwright import census
from tabwright.cli import EXIT_GATE_FAILED, main
from tabwright.queries import reports, scoring, streams
from tabwright.queries.catalog import get_reference_sql
from tests.odd_tables import write_folder
from tests.support import START, assert_matches_sql, assert_rows

# The classes are separable by age alone.
TEST_ROWS = [
    (i, "test", i - 1.5, *[0.0] * 11, ">50K" if i > 1 else "<=50K") for i in range(4)
]


def paths(data_dir, *tables):
    return [f"{data_dir}/{table}.parquet" for table in tables]


@pytest.mark.parametrize(
    ("rows", "feature", "weight", "reason"),
    [
        (TEST_ROWS, "age", math.nan, "NaN"),
        (TEST_ROWS, "height", 1.0, "'height'"),
        ([], "age", 1.0, "no test rows"),
    ],
    ids=["NaN weight", "missing feature", "no test rows"],
)
def test_gate_fails_when_required_model_cannot_be_scored(
    spark, tmp_path, rows, feature, weight, reason
):
    terms = [(0, "sound", 0, "age", 1.0, []), (1, "other", 0, feature, weight, [])]
    input_paths = paths(
        write_folder(tmp_path / "data", {"model_inputs": rows, "model_terms": terms}),
        "model_inputs",
        "model_terms",
    )

    assert (
        main(
            [
                "evaluate",
                *input_paths,
                f"{tmp_path}/metrics",
                "--names",
                "sound",
                "other",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "gate",
                f"{tmp_path}/metrics",
                f"{tmp_path}/gate",
                "--json-files",
                "--strict",
            ]
        )
        == EXIT_GATE_FAILED
    )

    (result,) = spark.read.json(f"{tmp_path}/gate/v000001/results").collect()
    assert (result.passed, result.total_models, result.models_passed) == (
        False,
        2,
        int(bool(rows)),
    )
    assert (
        result.details.other.metrics.f1_macro is None
        and reason in result.details.other.metrics.reason
    )


def test_metrics_file_supports_high_cardinality_labels(spark, tmp_path):
    data_dir = write_folder(
        tmp_path / "data", {"model_terms": [(0, 'a "quoted"/name', 0, None, 1.0, [])]}
    )
    columns = [
        "id as row_id",
        "'test' as split",
        *(f"0d as {name}" for name in census.MODEL_FEATURES),
    ]
    spark.range(200_001).selectExpr(
        *columns, r"concat('é\n', id) as income"
    ).write.parquet(f"{tmp_path}/rows")

    assert (
        main(
            [
                "evaluate",
                f"{tmp_path}/rows",
                *paths(data_dir, "model_terms"),
                str(tmp_path),
            ]
        )
        == 0
    )

    report = json.loads((tmp_path / "v000001" / "metrics.json").read_text())[
        'a "quoted"/name'
    ]["classification_report"]
    assert len(report) == 200_001 + 4 and report["é\n7"] == {
        "precision": 0,
        "recall": 0,
        "f1-score": 0,
        "support": 1,
    }


def test_release_passes_gate_only_if_all_its_models_pass(spark, tmp_path):
    # Release ID, declared features, feature and weight of the model's only term, and expected macro F1.
    models = [
        (1, ["age", "age", "sex"], "age", 1.0, 1.0),
        (2, ["age"], "age", 1.0, 1.0),
        (2, None, None, 0.0, 1 / 3),
        (3, ["age"], None, None, None),
        (4, ["age", None], "age", 1.0, None),
        (5, ["sex"], "age", 1.0, None),
        (6, ["age"], "age", math.inf, None),
        (7, ["age"], "age", 1.7e308, None),
    ]
    release_models = [
        (i, release, "global", features)
        for i, (release, features, *_) in enumerate(models)
    ]
    terms = [
        (i, i, 0, feature, weight, None)
        for i, (_, _, feature, weight, _) in enumerate(models)
        if weight is not None
    ]
    rows = [*TEST_ROWS[1:], (*TEST_ROWS[0][:-1], "refused")]
    data_dir = write_folder(
        tmp_path / "data",
        {
            "model_inputs": rows,
            "release_models": release_models,
            "release_terms": terms,
        },
    )
    command = [
        "gate-releases",
        *paths(data_dir, "model_inputs", "release_models", "release_terms"),
        str(tmp_path),
        "--strict",
    ]

    expected = [
        (i, release, "global", f1 is not None, f1, f1 == 1, release == 1)
        for i, (release, *_, f1) in enumerate(models)
    ]
    assert_rows(scoring.gate_required_models(spark, data_dir), expected)
    assert main(command) == EXIT_GATE_FAILED

    def read_release_json(release, name):
        return json.loads(
            (tmp_path / "v000001" / f"release_{release}" / f"{name}.json").read_text()
        )

    assert (
        read_release_json(1, "metrics")["global"]["classification_report"][">50K"][
            "support"
        ]
        == 2
    )
    assert read_release_json(3, "metrics") == {
        "global": {
            "model_name": "global",
            "f1_macro": None,
            "reason": "The model has no terms.",
        }
    }
    assert [
        read_release_json(2, "gate")[key]
        for key in ("total_models", "models_passed", "passed")
    ] == [2, 1, False]


def test_release_gate_fails_without_test_rows_and_is_empty_without_releases(
    spark, tmp_path, empty_data
):
    data_dir = write_folder(
        tmp_path,
        {
            "release_models": [(1, 1, "m", [])],
            "release_terms": [(1, 1, 0, None, 1.0, [])],
        },
    )

    assert_rows(
        scoring.gate_required_models(spark, data_dir),
        [(1, 1, "m", False, None, False, False)],
    )
    assert_rows(scoring.gate_required_models(spark, empty_data), [])


@pytest.fixture(scope="module")
def extreme_figures(tmp_path_factory):
    report_template = '{"m": {"f1_macro": %s, "accuracy": 0.5, "classification_report": {"a": {"recall": %s}}}}'
    f1_recall_pairs = [
        ("Infinity", "1"),
        ("-Infinity", "1"),
        ("NaN", "NaN"),
        ("1e999", "1e999"),
        ("0.9", "Infinity"),
        ("0.8", "1"),
    ]
    rows = [
        (i, i, START, report_template % pair) for i, pair in enumerate(f1_recall_pairs)
    ]
    return write_folder(tmp_path_factory.mktemp("extreme"), {"metric_reports": rows})


EXTREME_RESULTS = {
    reports.gate_models: [
        (i, i, True, 0.75, 1, int(i not in (1, 2)), i not in (1, 2)) for i in range(6)
    ],
    reports.gate_details: [
        (2, "m", 2, None, False, False),
        (3, "m", 3, None, False, True),
        (5, "m", 5, 0.8, True, False),
    ],
    reports.flatten_metric_reports: [
        (i, "m", "a", i, None, recall, None, None, 0.5, None)
        for i, recall in [(2, None), (3, None), (5, 1.0)]
    ],
    reports.metric_history: [(5, "m", 0.8, None, None, False)],
    reports.upsert_latest_metrics: [
        (i, "m", i, 0.5, f1, None) for i, f1 in [(2, None), (3, None), (5, 0.8)]
    ],
    streams.stream_gate_reports: [
        (i, 1, int(i in (0, 1, 4)), int(i in (3, 5)), i, i in (3, 5)) for i in range(6)
    ],
}


@pytest.mark.parametrize("query", EXTREME_RESULTS)
def test_report_queries_handle_infinity_nan_and_double_overflow(
    spark, extreme_figures, query
):
    result_df = query(spark, extreme_figures)

    assert_rows(result_df, EXTREME_RESULTS[query])
    assert_matches_sql(result_df, extreme_figures, get_reference_sql(query))

"""Test retraining on corrected records and training with arbitrary binary class labels."""

import json

import pandas as pd
import pytest

from tabwright.cli import EXIT_BAD_INPUT, EXIT_GATE_FAILED, main
from tabwright.plans.retrain import read_scored_rows
from tabwright.sources.locations import current_version
from tabwright.sources.tables import read_split_rows, read_table
from tests.odd_tables import write_folder, write_rows
from tests.support import START, make_record


@pytest.fixture
def landed(tmp_path):
    tables = {
        "census_features": [(i, 7, *make_record(age=20 + i)) for i in range(40)],
        "census_targets": [(i, ">50K" if i > 25 else "<=50K") for i in range(40)],
        "census_feed": [
            (1, 3, START, *make_record(age=95), [">50K."]),
            (2, 100, START, *make_record(age=18), ["<=50K"]),
        ],
    }
    data_dir = write_folder(tmp_path / "data", tables)
    return [f"{data_dir}/{table}.parquet" for table in tables]


def test_validation_and_cleaning_read_merged_store(spark, landed, tmp_path):
    store_paths = [f"{tmp_path}/store/features", f"{tmp_path}/store/labels"]

    assert main(["merge-feed", *landed, f"{tmp_path}/store"]) == 0
    assert main(["validate", *store_paths, f"{tmp_path}/report.json"]) == 0
    assert main(["clean", *store_paths, f"{tmp_path}/split", f"{tmp_path}/backup"]) == 0

    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["n_rows"], report["n_rule_failures"]) == (41, 1)
    corrected_df = read_split_rows(spark, f"{tmp_path}/split").where("row_id = 3")
    assert corrected_df.select("age", "income").first() == (95, ">50K")
    assert read_table(spark, store_paths[0]).where("row_id = 3").first().batch_id == 7


def test_retrains_only_when_feed_changes_records(spark, landed, tmp_path):
    new_feed_path = write_rows(
        tmp_path / "later.parquet",
        "census_feed",
        [(3, 4, START, *make_record(age=77), [">50K"])],
    )
    versions = []

    for feed_path in (landed[2], landed[2], new_feed_path):
        assert (
            main(
                [
                    "retrain",
                    *landed[:2],
                    feed_path,
                    f"{tmp_path}/work",
                    "--n-trees",
                    "2",
                ]
            )
            == 0
        )
        versions.append(current_version(spark, f"{tmp_path}/work/train").name)

    assert versions == ["v000001", "v000001", "v000002"]
    assert (
        read_scored_rows(spark, f"{tmp_path}/work").where("row_id = 4").first().income
        == ">50K"
    )


def write_churn_table(path, wrap, labels=("stays", "leaves.")):
    rows = [
        (
            i,
            "test" if i % 5 == 0 else "train",
            i / 2,
            "ab"[i % 2],
            wrap(labels[i * len(labels) // 60]),
        )
        for i in range(60)
    ]
    rows.append((60, "test", 1.0, "a", wrap(None)))
    pd.DataFrame(
        rows, columns=["row_id", "split", "months", "plan", "fate"]
    ).to_parquet(path)
    return str(path)


@pytest.mark.parametrize(
    "wrap",
    [lambda label: [label], lambda label: {"answer": label, "by": "x"}],
    ids=["list", "struct"],
)
def test_class_labels_are_inferred_and_reported_in_metrics(spark, tmp_path, wrap):
    table_path = write_churn_table(tmp_path / "rows.parquet", wrap)

    assert (
        main(
            [
                "train-table",
                table_path,
                "fate",
                str(tmp_path),
                "--n-trees",
                "2",
                "--strict",
            ]
        )
        == 0
    )

    report = json.loads((tmp_path / "evaluate/v000001/metrics.json").read_text())[
        "global"
    ]["classification_report"]
    assert (report["stays"]["support"], report["leaves"]["support"]) == (6, 6)
    classes = json.loads((tmp_path / "train/v000001/classes.json").read_text())
    assert classes == {"negative": "leaves", "positive": "stays"}


@pytest.mark.parametrize("labels", [("a",), ("a", "b", "c")])
def test_rejects_non_binary_labels(spark, tmp_path, labels, caplog):
    table_path = write_churn_table(
        tmp_path / "rows.parquet", lambda label: label, labels
    )

    assert main(["train-table", table_path, "fate", str(tmp_path)]) == EXIT_BAD_INPUT
    assert "exactly two labels" in caplog.text


def test_workflow_without_test_rows_fails_quality_gate(spark, tmp_path):
    table_path = write_churn_table(tmp_path / "rows.parquet", lambda label: label)
    pd.read_parquet(table_path).query("split == 'train'").to_parquet(
        table_path, index=False
    )

    assert (
        main(
            [
                "train-table",
                table_path,
                "fate",
                str(tmp_path),
                "--n-trees",
                "1",
                "--strict",
            ]
        )
        == EXIT_GATE_FAILED
    )

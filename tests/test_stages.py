"""Test the output files and exit code of each job when it is run from the CLI."""

import inspect
import json

import pandas as pd
import pytest

from tabwright import census
from tabwright.cli import EXIT_BAD_INPUT, EXIT_GATE_FAILED, build_parser, main
from tabwright.models.terms import read_models
from tabwright.queries import monitoring, quality, reports, scoring
from tabwright.sources.locations import Location, new_version
from tabwright.sources.tables import read_split_rows, read_table
from tests.odd_tables import generate_edge_case_tables, write_folder
from tests.support import assert_rows, run_sql

SPLIT_TABLES = ["train_features", "train_labels", "test_features", "test_labels"]


@pytest.fixture
def run(spark, odd_data):
    """Return a CLI runner that expands ``@name`` to the path of that edge-case table."""

    def run_command(*args):
        argv = map(str, args)
        return main(
            [
                f"{odd_data}/{arg[1:]}.parquet" if arg.startswith("@") else arg
                for arg in argv
            ]
        )

    return run_command


def table(output_dir, name, version=1):
    pdf = pd.read_parquet(output_dir / f"v{version:06d}" / name)
    return pdf.sort_values(pdf.columns[0], ignore_index=True)


def read_json_lines(directory):
    return [
        json.loads(line)
        for part in directory.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_cli_arguments_match_job_signatures():
    (commands,) = (
        action.choices for action in build_parser()._actions if action.choices
    )

    for command in commands.values():
        arg_names = {action.dest for action in command._actions} - {"help", "strict"}
        inspect.signature(command.get_default("job")).bind(
            None, **dict.fromkeys(arg_names)
        )


def test_ingest_loads_or_quarantines_every_line(run, tmp_path):
    lines = {
        line_id: text
        for line_id, _, text in generate_edge_case_tables()["source_lines"]
    }

    assert run("ingest", "@source_lines", tmp_path) == 0

    features, labels, quarantine = (
        table(tmp_path, name) for name in ("features", "labels", "quarantine")
    )
    assert list(features.columns) == [
        "row_id",
        "line_id",
        "batch_id",
        *census.TABLE_SPEC.names,
    ]
    assert (
        list(features.row_id)
        == list(features.line_id)
        == list(labels.row_id)
        == list(labels.line_id)
    )
    assert sorted([*features.row_id, *quarantine.line_id]) == list(lines)
    assert list(quarantine.rejected_line) == [
        lines[line_id] for line_id in quarantine.line_id
    ]


@pytest.mark.parametrize(
    "index", [None, [i * 7 % 50 for i in range(50)]], ids=["plain", "shuffled"]
)
def test_unkeyed_tables_are_joined_by_position(run, tmp_path, index):
    pd.DataFrame({"hours-per-week": range(50)}, index).to_parquet(
        tmp_path / "x.parquet", row_group_size=7
    )
    pd.DataFrame({"class": list(map(str, range(50)))}, index).to_parquet(
        tmp_path / "y.parquet", row_group_size=20
    )

    assert (
        run("ingest-unkeyed", tmp_path / "x.parquet", tmp_path / "y.parquet", tmp_path)
        == 0
    )

    ingested = table(tmp_path, "features").merge(table(tmp_path, "labels"))
    assert (
        list(ingested.row_id)
        == list(ingested.hours_per_week)
        == list(ingested.income.astype(int))
        == list(range(50))
    )


def test_part_files_are_read_in_numeric_order(run, tmp_path):
    (tmp_path / "x").mkdir()
    for part in range(12):
        pd.DataFrame({"age": range(10 * part, 10 * part + 10)}).to_parquet(
            tmp_path / "x" / f"part.{part}.parquet"
        )
    pd.DataFrame({"class": list(map(str, range(120)))}).to_parquet(
        tmp_path / "y.parquet"
    )

    assert run("ingest-unkeyed", tmp_path / "x", tmp_path / "y.parquet", tmp_path) == 0

    ingested = table(tmp_path, "features").merge(table(tmp_path, "labels"))
    assert list(ingested.age) == list(ingested.income.astype(int)) == list(range(120))


def test_unkeyed_tables_with_mismatched_row_counts_are_rejected(run, tmp_path, caplog):
    pd.DataFrame({"age": range(120)}).to_parquet(tmp_path / "x.parquet")
    pd.DataFrame({"class": ["a"] * 119}).to_parquet(tmp_path / "y.parquet")

    assert (
        run(
            "ingest-unkeyed",
            tmp_path / "x.parquet",
            tmp_path / "y.parquet",
            tmp_path / "out",
        )
        == EXIT_BAD_INPUT
    )

    assert (
        "120 records but 119 labels" in caplog.text and not (tmp_path / "out").exists()
    )


def test_validation_report(run, odd_data, tmp_path, caplog):
    column_stats = run_sql(odd_data, quality.VALIDATE_RECORDS_SQL)[1]
    n_failures = len(run_sql(odd_data, quality.SCHEMA_FAILURE_CELLS_SQL)[1])

    assert (
        run("validate", "@census_features", "@census_targets", tmp_path / "report.json")
        == 0
    )

    report = json.loads((tmp_path / "report.json").read_text())
    assert report["nulls_pct"] == {
        name: null_pct for name, null_pct, *_ in column_stats if null_pct
    }
    assert report["outliers"] == {name: ids for name, _, ids, *_ in column_stats if ids}
    assert (
        "misaligned" in report["error"]
        and not report["schema_valid"]
        and report["timestamp"]
    )
    logged_count, examples = next(
        record.args for record in caplog.records if "declared rule" in record.msg
    )
    assert logged_count == report["n_rule_failures"] == n_failures
    assert [tuple(example.values()) for example in examples] == run_sql(
        odd_data, quality.FAILURE_SAMPLE_SQL
    )[1]


def test_validation_reports_unreadable_table(run, tmp_path):
    assert (
        run("validate", "@census_features", "@nothing", tmp_path / "report.json")
        == EXIT_BAD_INPUT
    )

    report = json.loads((tmp_path / "report.json").read_text())
    assert "nothing.parquet" in report["error"] and not report["schema_valid"]


def test_every_record_is_either_valid_or_quarantined(run, odd_data, tmp_path):
    invalid_ids = {
        row[0] for row in run_sql(odd_data, quality.SCHEMA_FAILURE_CELLS_SQL)[1]
    }

    assert run("quarantine", "@census_features", tmp_path) == 0

    assert list(table(tmp_path, "quarantine").row_id) == sorted(invalid_ids)
    all_ids = {row[0] for row in generate_edge_case_tables()["census_features"]}
    assert list(table(tmp_path, "valid").row_id) == sorted(all_ids - invalid_ids)


def test_cleaning_writes_deterministic_split_and_backup(run, tmp_path, caplog):
    output = tmp_path / "split"
    backup = tmp_path / "backup"

    for _ in range(2):
        assert run("clean", "@census_features", "@census_targets", output, backup) == 0

    ids = {
        name: list(table(output, name).row_id) for name in [*SPLIT_TABLES, "quarantine"]
    }
    retained_ids = ids["train_labels"] + ids["test_labels"] + ids["quarantine"]
    assert (
        ids["train_features"] == ids["train_labels"]
        and ids["test_features"] == ids["test_labels"]
    )
    assert (
        len(retained_ids) == len(set(retained_ids))
        and f"Kept {len(retained_ids)} of 240 rows" in caplog.text
    )
    assert list(table(output, "train_features").columns) == [
        "row_id",
        *census.TABLE_SPEC.names,
    ]
    for name in SPLIT_TABLES:
        assert table(output, name).equals(table(backup, name))
        assert table(output, name).equals(table(output, name, version=2))


def test_labelled_table_matches_joined_split_tables(spark, run, tmp_path):
    inputs = "@census_features", "@census_targets"
    assert run("clean", *inputs, tmp_path / "apart", tmp_path / "backup") == 0
    assert (
        run(
            "clean",
            *inputs,
            tmp_path / "together",
            tmp_path / "backup",
            "--write-labelled",
        )
        == 0
    )

    joined_df, labelled_df = (
        read_split_rows(spark, f"{tmp_path}/{name}") for name in ("apart", "together")
    )

    assert_rows(labelled_df.select(*joined_df.columns), joined_df.collect())


def test_feature_stage_saves_encoder_state_and_tables(run, tmp_path):
    assert run("features", "@split_records", tmp_path) == 0

    artifacts = {path.name for path in tmp_path.glob("v000001/encoder/[a-z]*")}
    assert artifacts == {
        "scaler.json",
        "encoder.json",
        "category_codes",
        "target_encoding",
    }
    assert list(table(tmp_path, "test_features").columns) == [
        "row_id",
        *census.MODEL_FEATURES,
    ]
    assert list(table(tmp_path, "train_features").row_id) == list(
        table(tmp_path, "train_labels").row_id
    )


def test_refitting_one_model_preserves_other_models(spark, run, tmp_path):
    assert run("train", "@model_inputs", tmp_path, "--only", "time_linear") == 0
    initial_models = read_models(spark, str(tmp_path))

    assert run("train", "@model_inputs", tmp_path, "--only", "work_binary") == 0
    assert (
        run("train", "@model_inputs", tmp_path, "--only", "no_such_model")
        == EXIT_BAD_INPUT
    )

    existing_model, new_model = read_models(spark, str(tmp_path))
    assert [existing_model] == initial_models and new_model.name == "work_binary"


def test_gate_reads_evaluation_metrics_files(run, tmp_path):
    assert run("evaluate", "@model_inputs", "@model_terms", tmp_path / "metrics") == 0
    assert (
        run(
            "gate",
            tmp_path / "metrics",
            tmp_path / "gate",
            "--json-files",
            "--min-f1",
            0,
            "--strict",
        )
        == 0
    )

    metrics_dir = tmp_path / "metrics" / "v000001"
    combined = json.loads((metrics_dir / "metrics.json").read_text())
    per_model = [
        json.loads(path.read_text()) for path in metrics_dir.glob("metrics_*.json")
    ]
    (result,) = read_json_lines(tmp_path / "gate" / "v000001" / "results")
    assert (
        combined == {metrics["model_name"]: metrics for metrics in per_model}
        and len(combined) == 4
    )
    report_keys = set(combined["global"]["classification_report"])
    assert report_keys == {"<=50K", ">50K", "accuracy", "macro avg", "weighted avg"}
    assert "unknown_feature" in json.loads((metrics_dir / "left_out.json").read_text())
    assert {
        name: detail["metrics"] for name, detail in result["details"].items()
    } == combined


def test_gate_ignores_superseded_and_uncommitted_evaluations(spark, run, tmp_path):
    for f1_macro in (0.1, 0.9):
        with new_version(spark, f"{tmp_path}/metrics") as version:
            (version / "metrics.json").write_json({"global": {"f1_macro": f1_macro}})
    Location(spark, f"{tmp_path}/metrics/v000003/metrics.json").write_json(
        {"global": {}}
    )

    assert run("gate", tmp_path / "metrics", tmp_path, "--json-files", "--strict") == 0

    assert [
        result["details"]["global"]["f1_macro"]
        for result in read_json_lines(tmp_path / "v000001" / "results")
    ] == [0.9]


def test_drift_check_fails_features_above_threshold(run, odd_data, tmp_path):
    distances = {
        feature: ks
        for feature, _, _, ks in run_sql(odd_data, monitoring.TRAIN_TEST_KS_SQL)[1]
    }
    threshold = max(distances.values()) - 1e-9

    assert (
        run(
            "check-drift",
            "@model_inputs",
            tmp_path,
            "--max-distance",
            threshold,
            "--strict",
        )
        == EXIT_GATE_FAILED
    )

    drift = table(tmp_path, "drift").set_index("feature")
    assert drift.ks.to_dict() == pytest.approx(distances)
    assert drift.passed.to_dict() == {
        feature: ks <= threshold for feature, ks in distances.items()
    }


def test_model_check_fails_broken_constant_and_unstable_models(run, tmp_path):
    inputs = [(i, "test", float(i - 2), *[0.0] * 11, "<=50K") for i in range(5)]
    weights = [
        ("sound", "age", 1.0),
        ("constant", None, 1.0),
        ("time_linear", "age", 9.0),
        ("broken", "height", 1.0),
    ]
    terms = [
        (i, name, 0, feature, weight, [])
        for i, (name, feature, weight) in enumerate(weights)
    ]
    data = write_folder(
        tmp_path / "data", {"model_inputs": inputs, "model_terms": terms}
    )

    exit_code = run(
        "check-models",
        f"{data}/model_inputs.parquet",
        f"{data}/model_terms.parquet",
        tmp_path,
        "--strict",
    )

    assert exit_code == EXIT_GATE_FAILED
    assert table(tmp_path, "models")[
        ["model_name", "intact", "stable", "passed"]
    ].to_numpy().tolist() == [
        ["broken", False, False, False],
        ["constant", True, False, False],
        ["sound", True, True, True],
        ["time_linear", True, False, False],
    ]


def test_routing_accepts_unlabelled_rows_and_treats_nan_as_null(
    spark, run, odd_data, tmp_path
):
    inputs_pdf = pd.read_parquet(f"{odd_data}/model_inputs.parquet")
    # pandas writes NaN as null.
    inputs_pdf.drop(columns=["split", "income"]).to_parquet(tmp_path / "rows.parquet")

    assert (
        run(
            "route",
            tmp_path / "rows.parquet",
            "@model_inputs",
            "@model_terms",
            tmp_path,
        )
        == 0
    )

    expected = scoring.route_to_specialists(spark, odd_data).drop("split").collect()
    assert_rows(read_table(spark, f"{tmp_path}/answers"), expected)


def test_evaluation_reports_features_missing_from_test_table(run, odd_data, tmp_path):
    pd.read_parquet(f"{odd_data}/model_inputs.parquet").drop(columns="age").to_parquet(
        tmp_path / "test.parquet"
    )

    assert run("evaluate", tmp_path / "test.parquet", "@model_terms", tmp_path) == 0

    assert (
        "'age'"
        in json.loads((tmp_path / "v000001" / "left_out.json").read_text())[
            "time_linear"
        ]
    )
    assert "capital_logit" in set(table(tmp_path, "class_metrics").model_name)


def test_evaluation_fails_when_requested_model_is_missing(run, tmp_path, caplog):
    assert (
        run(
            "evaluate",
            "@model_inputs",
            "@model_terms",
            tmp_path,
            "--names",
            "global",
            "lost",
        )
        == EXIT_BAD_INPUT
    )
    assert "no model named lost" in caplog.text and not list(tmp_path.iterdir())


def test_failed_gate_exits_nonzero_only_in_strict_mode(run, odd_data, tmp_path):
    expected = {
        (row[0], row[1]): row[3:]
        for row in run_sql(odd_data, reports.GATE_DETAILS_SQL)[1]
    }

    assert run("gate", "@metric_reports", tmp_path) == 0
    assert run("gate", "@metric_reports", tmp_path, "--strict") == EXIT_GATE_FAILED

    assert expected == {
        (result["report_id"], name): (
            detail["f1_macro"],
            detail["passed"],
            detail["warning"] is not None,
        )
        for result in read_json_lines(tmp_path / "v000001" / "results")
        for name, detail in (result["details"] or {}).items()
    }


def test_contributions_and_calibration_are_written(run, tmp_path):
    assert (
        run(
            "explain",
            "@model_inputs",
            "@model_terms",
            tmp_path,
            "--model-name",
            "time_linear",
        )
        == 0
    )
    assert (
        run(
            "explain",
            "@model_inputs",
            "@model_terms",
            tmp_path,
            "--model-name",
            "nan_weight",
        )
        == EXIT_BAD_INPUT
    )
    assert run("calibrate", "@prediction_log", "@census_targets", tmp_path) == 0

    contributions = table(tmp_path, "contributions")
    calibration = table(tmp_path, "calibration", version=2)
    assert list(contributions.base_margin + contributions.age) == pytest.approx(
        list(contributions.margin)
    )
    assert (
        calibration.sort_values("lowest_score")
        .groupby("model_name")
        .probability.diff()
        .min()
        > 0
    )


def test_evaluate_log_writes_one_record_per_run(run, tmp_path):
    assert run("evaluate-log", "@prediction_log", "@census_targets", tmp_path) == 0

    records = {
        record["run_id"]: record
        for record in read_json_lines(tmp_path / "v000001" / "runs")
    }
    expected_metrics = {
        "n_pairs": 1,
        "accuracy": 1.0,
        "f1_macro": 1.0,
        "roc_auc": None,
        "passed": True,
    }
    assert records[50] == {
        "run_id": 50,
        "run_passed": True,
        "models": {"work_binary": expected_metrics},
    }


@pytest.mark.parametrize(
    "command", ["ingest", "features", "train", "gate", "merge-metrics", "stream-dedupe"]
)
def test_missing_input_exits_with_clear_error(run, tmp_path, caplog, command):
    assert run(command, "@nothing", tmp_path) == EXIT_BAD_INPUT
    assert "Input not found" in caplog.text and not list(tmp_path.iterdir())


def test_stream_command_processes_available_data_and_prints_results(
    run, tmp_path, capsys
):
    assert run("stream-gate", "@metric_reports", tmp_path, "--min-f1", 0.5) == 0
    assert "latest_report_id" in capsys.readouterr().out


def test_query_command_writes_output_table(run, odd_data, tmp_path):
    assert (
        run(
            "query", "missing_value_profile", odd_data, "--output", tmp_path / "profile"
        )
        == 0
    )
    assert run("query", "no_such_query", odd_data) == EXIT_BAD_INPUT
    assert len(pd.read_parquet(tmp_path / "profile")) == 14

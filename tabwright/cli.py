"""The command line: one command per stage, one for the whole workflow, and commands for merges, streams and queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.errors import InputError
from tabwright.functions.labels import INCOME
from tabwright.models.selection import (
    SEARCH_DEPTHS,
    SEARCH_STEP_SIZES,
    build_search_grid,
)
from tabwright.operators.gating import MIN_F1
from tabwright.operators.splitting import SEED, TEST_FRACTION
from tabwright.plans.clean import clean
from tabwright.plans.diagnose import (
    MAX_DISTANCE,
    MAX_VARIANCE,
    MIN_VARIANCE,
    check_drift,
    check_models,
)
from tabwright.plans.evaluate import evaluate, evaluate_log
from tabwright.plans.features import encode
from tabwright.plans.gate import gate
from tabwright.plans.ingest import ingest, ingest_unkeyed_tables
from tabwright.plans.interpret import calibrate, explain_table
from tabwright.plans.releases import gate_releases
from tabwright.plans.retrain import retrain_on_feed, train_on_table
from tabwright.plans.serving import route_table, score_table, train_scorer
from tabwright.plans.train import train
from tabwright.plans.tune import tune
from tabwright.plans.upserts import merge_feed, merge_metrics
from tabwright.plans.validate import ValidationReport, quarantine_invalid_rows, validate
from tabwright.plans.workflow import (
    STAGE_NAMES,
    Settings,
    read_gate_results,
    run_stages,
    stages_from_lines,
)
from tabwright.queries.catalog import all_queries
from tabwright.session import build_session
from tabwright.specs import BoostingSpec
from tabwright.streaming import feed, lines, predictions, reports
from tabwright.streaming.runner import TriggerConfig

log = logging.getLogger("tabwright")

EXIT_BAD_INPUT = 1
EXIT_GATE_FAILED = 3

_OPTIONS: dict[str, dict[str, Any]] = {
    "--test-share": {
        "type": float,
        "default": TEST_FRACTION,
        "help": "share of the rows to hold out (%(default)s)",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of the split (%(default)s)"},
    "--n-trees": {
        "type": int,
        "default": BoostingSpec.n_trees,
        "help": "trees of the global model (%(default)s)",
    },
    "--max-depth": {
        "type": int,
        "default": BoostingSpec.max_depth,
        "help": "depth of each tree (%(default)s)",
    },
    "--step-size": {
        "type": float,
        "default": BoostingSpec.step_size,
        "help": "weight of each tree (%(default)s)",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": SEARCH_DEPTHS,
        "help": "tree depths to try (%(default)s)",
    },
    "--step-sizes": {
        "type": float,
        "nargs": "+",
        "default": SEARCH_STEP_SIZES,
        "help": "steps to try (%(default)s)",
    },
    "--min-f1": {
        "type": float,
        "default": MIN_F1,
        "help": "lowest macro F1 that passes (%(default)s)",
    },
    "--max-distance": {
        "type": float,
        "default": MAX_DISTANCE,
        "help": "largest drift that passes (%(default)s)",
    },
    "--min-variance": {
        "type": float,
        "default": MIN_VARIANCE,
        "help": "lowest score variance (%(default)s)",
    },
    "--max-variance": {
        "type": float,
        "default": MAX_VARIANCE,
        "help": "highest score variance (%(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": f"exit with {EXIT_GATE_FAILED} unless everything passes",
    },
    "--text-files": {
        "action": "store_true",
        "help": "the lines are text files, not a table",
    },
    "--json-files": {
        "action": "store_true",
        "help": "the reports are metrics.json files, not a table",
    },
    "--zero-undefined-logs": {
        "action": "store_true",
        "help": "encode amounts without a logarithm as 0, not null",
    },
    "--classes": {
        "nargs": "+",
        "help": "labels to accept; by default every label is a class",
    },
    "--class-names": {
        "dest": "classes",
        "nargs": 2,
        "default": INCOME,
        "help": "the negative and the positive class",
    },
    "--learn-classes": {
        "dest": "classes",
        "action": "store_const",
        "const": None,
        "default": INCOME,
        "help": "take the two classes from the data; the greater is the positive one",
    },
    "--write-labelled": {
        "action": "store_true",
        "help": "also write features and labels as one table",
    },
    "--only": {"nargs": "+", "help": "models to refit; the others stay as they are"},
    "--names": {
        "nargs": "+",
        "help": "models that must be there and are evaluated; by default all saved ones",
    },
    "--model-name": {
        "default": census.GLOBAL_MODEL.name,
        "help": "model to explain (%(default)s)",
    },
    "--until": {
        "choices": STAGE_NAMES,
        "default": STAGE_NAMES[-1],
        "help": "last stage to run",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "help": "most files in one batch"},
    "--output": {"help": "write the whole result to this new Parquet table"},
}

# Streaming command name -> (start function, input arguments, result reader).
_STREAMS = {
    "stream-ingest": (lines.start_landing, "lines_path", lines.read_delivery_tally),
    "stream-validate": (feed.start_validation, "feed_path", feed.read_daily_quality),
    "stream-dedupe": (feed.start_deduplication, "feed_path", feed.read_survivors),
    "stream-encode": (feed.start_encoding, "feed_path encoder_path", feed.read_encoded),
    "stream-categories": (
        feed.start_category_counts,
        "feed_path",
        feed.read_category_counts,
    ),
    "stream-score": (
        predictions.start_scoring,
        "inputs_path models_path",
        predictions.read_scores,
    ),
    "stream-confusion": (
        predictions.start_daily_confusion,
        "log_path labels_path",
        predictions.read_rolling_metrics,
    ),
    "stream-match-labels": (
        predictions.start_label_matching,
        "log_path feed_path",
        predictions.read_label_matches,
    ),
    "stream-gate": (
        reports.start_gating,
        "reports_path --min-f1",
        reports.read_run_verdicts,
    ),
}


def _run_workflow(
    spark: SparkSession,
    lines_path: str,
    work_dir: str,
    until: str,
    n_trees: int,
    max_depth: int,
    step_size: float,
    **settings: Any,
) -> DataFrame | None:
    """Run all stages that are not up to date, from the raw lines to the gate."""
    global_model = replace(
        census.GLOBAL_MODEL, boosting=BoostingSpec(n_trees, max_depth, step_size)
    )
    stages = stages_from_lines(
        lines_path,
        work_dir,
        Settings(models=(global_model, *census.SPECIALIST_MODELS), **settings),
    )
    run_stages(spark, stages[: STAGE_NAMES.index(until) + 1])
    return read_gate_results(spark, work_dir) if until == STAGE_NAMES[-1] else None


def _run_tuning(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    depths: list[int],
    step_sizes: list[float],
    n_trees: int,
) -> DataFrame:
    return tune(
        spark,
        input_path,
        model_dir,
        grid=build_search_grid(depths, step_sizes, n_trees),
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame | None:
    """Run a ready-made query on a folder of tables."""
    queries = all_queries()
    if name not in queries:
        raise InputError(
            f"There is no query {name!r}. Choose from: {', '.join(queries)}."
        )
    result = queries[name](spark, data_dir)
    return result.write.parquet(output) if output else result


def _run_stream(
    start: Callable[..., StreamingQuery],
    read: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    output_dir: str,
    interval: str | None,
    files_per_batch: int | None,
    **inputs: Any,
) -> DataFrame:
    start(
        spark,
        output_dir=output_dir,
        pace=TriggerConfig(interval, files_per_batch),
        **inputs,
    ).awaitTermination()
    return read(spark, output_dir)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        job: Callable[..., Any],
        arguments: str,
        doc_source: Callable[..., Any] | None = None,
    ) -> None:
        """Register a subcommand. Argument names must match the job's parameter names."""
        description = inspect.getdoc(doc_source or job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))

    split_options = "--test-share --seed"
    boosting_options = "--n-trees --max-depth --step-size"
    class_options = "--class-names --learn-classes"
    workflow_options = f"--text-files {class_options} {split_options} {boosting_options} --min-f1 --until --strict"
    add_command("run", _run_workflow, f"lines_path work_dir {workflow_options}")
    add_command("ingest", ingest, "lines_path output_dir --text-files")
    add_command(
        "ingest-unkeyed", ingest_unkeyed_tables, "features_path labels_path output_dir"
    )
    add_command("validate", validate, "features_path labels_path report_path")
    add_command("quarantine", quarantine_invalid_rows, "features_path output_dir")
    add_command(
        "clean",
        clean,
        f"features_path labels_path output_dir backup_dir {split_options} --classes --write-labelled",
    )
    add_command(
        "features",
        encode,
        f"input_path output_dir {class_options} --zero-undefined-logs --write-labelled",
    )
    add_command("train", train, "input_path model_dir --only")
    add_command("evaluate", evaluate, "test_path models_path output_dir --names")
    add_command("gate", gate, "reports_path output_dir --min-f1 --json-files --strict")
    add_command(
        "gate-releases",
        gate_releases,
        "test_path releases_path terms_path output_dir --min-f1 --strict",
    )
    add_command(
        "retrain",
        retrain_on_feed,
        "features_path labels_path feed_path work_dir --n-trees --min-f1 --strict",
    )
    add_command(
        "train-table",
        train_on_table,
        "table_path label_column work_dir --n-trees --min-f1 --strict",
    )
    add_command(
        "explain", explain_table, "input_path models_path output_dir --model-name"
    )
    add_command("calibrate", calibrate, "log_path labels_path output_dir")
    add_command(
        "tune",
        _run_tuning,
        "input_path model_dir --depths --step-sizes --n-trees",
        tune,
    )
    add_command(
        "check-drift", check_drift, "input_path output_dir --max-distance --strict"
    )
    add_command(
        "check-models",
        check_models,
        "test_path models_path output_dir --min-variance --max-variance --strict",
    )
    add_command("route", route_table, "rows_path evidence_path models_path output_dir")
    add_command("train-scorer", train_scorer, f"input_path scorer_dir {class_options}")
    add_command("score", score_table, "records_path scorer_dir output_dir")
    add_command(
        "evaluate-log",
        evaluate_log,
        "log_path labels_path output_dir --min-f1 --strict",
    )
    add_command(
        "merge-feed", merge_feed, "features_path labels_path feed_path store_dir"
    )
    add_command("merge-metrics", merge_metrics, "reports_path store_dir")
    for name, (start, inputs, read) in _STREAMS.items():
        add_command(
            name,
            partial(_run_stream, start, read),
            f"{inputs} output_dir --interval --files-per-batch",
            start,
        )
    add_command("query", _run_query, "name data_dir --output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result, and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    strict = arguments.pop("strict", False)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = job(build_session(), **arguments)
    except InputError as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    if isinstance(result, ValidationReport):
        print(json.dumps(result.as_json()))
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
        if strict and not result.filter("not passed").isEmpty():
            return EXIT_GATE_FAILED
    return 0

"""Streaming quality gates for incoming metric reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabwright import census
from tabwright.operators.gating import MIN_F1, evaluate_report_gates
from tabwright.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    upsert_aggregates,
    read_current,
    read_stream,
)


def start_gating(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    min_f1: float = MIN_F1,
) -> StreamingQuery:
    """Maintain each run's report counts and latest gate result. Out-of-order reports only update the counts."""
    gate_results_df = evaluate_report_gates(
        read_stream(spark, reports_path, census.METRIC_REPORTS_DDL, pace), min_f1
    )
    runs_df = gate_results_df.groupBy("run_id").agg(
        F.count("*").alias("n_reports"),
        F.expr("count_if(not readable) as n_unreadable"),
        F.count_if("passed").alias("n_passed"),
        F.max(F.struct("written_at", "report_id", "passed")).alias("latest"),
    )
    current_df = runs_df.selectExpr(
        "* except (latest)", "latest.report_id as latest_report_id", "latest.passed"
    )
    return upsert_aggregates(current_df, output_dir, ["run_id"], pace)


def read_run_verdicts(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_current(spark, output_dir, ["run_id"])

"""Stage 7: apply the model quality gate to the metrics reports."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.gating import MIN_F1, evaluate_report_gates_detailed
from tabwright.sources.locations import new_version
from tabwright.sources.metric_reports import read_report_files
from tabwright.sources.tables import read_table


def gate(
    spark: SparkSession,
    reports_path: str,
    output_dir: str,
    min_f1: float = MIN_F1,
    json_files: bool = False,
) -> DataFrame:
    """Write ``results``, one JSON record per report with each model's metrics and status; return the gate results.

    The input is a table of reports or, with ``json_files``, a metrics file or a directory of them. Failed gates
    and unreadable reports are recorded in the results rather than raised; the caller decides how to handle them.
    """
    columns = ["report_id", "run_id", "body"]
    reports = (
        read_report_files(spark, reports_path)
        if json_files
        else read_table(spark, reports_path, columns)
    )
    results = evaluate_report_gates_detailed(reports.select(*columns), min_f1)
    with new_version(spark, output_dir) as version:
        results.write.json(f"{version}/results", ignoreNullFields=False)
    return spark.read.json(f"{version}/results", schema=results.drop("details").schema)

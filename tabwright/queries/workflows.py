"""End-to-end workflows, from raw data to model quality gate results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.joins import prepare_hash_join
from tabwright.plans.retrain import read_scored_rows, retrain_on_feed
from tabwright.plans.upserts import merge_feed
from tabwright.plans.workflow import (
    Settings,
    read_gate_results,
    run_stages,
    stages_from_lines,
    stages_from_tables,
)
from tabwright.queries._tables import get_table_path
from tabwright.session import new_scratch_path
from tabwright.sources.tables import read_table

RELAXED_MIN_F1 = 0.6


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven stages on the raw lines and return each model's test metrics and quality gate result."""
    work_dir = new_scratch_path(spark, "workflow")
    run_stages(
        spark,
        stages_from_lines(
            get_table_path(data_dir, "source_lines"), work_dir, Settings()
        ),
    )
    return read_gate_results(spark, work_dir)


def rerun_changed_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the landing tables, again with a lower F1 threshold, and again after merging the feed.

    Returns one row per run and model with its metrics, gate result, and the stages that were executed or reused.
    """
    work_dir = new_scratch_path(spark, "workflow")
    landing_paths = get_table_path(data_dir, "census_features"), get_table_path(
        data_dir, "census_targets"
    )

    def run_workflow(
        run_no: int, table_paths: tuple[str, str], settings: Settings
    ) -> DataFrame:
        stages = stages_from_tables(*table_paths, work_dir, settings)
        executed_stages = run_stages(spark, stages)
        return read_gate_results(spark, work_dir).select(
            F.lit(run_no).alias("run_no"),
            F.lit(settings.min_f1).alias("min_f1"),
            F.lit(",".join(executed_stages)).alias("stages_run"),
            F.lit(
                ",".join(
                    stage.name for stage in stages if stage.name not in executed_stages
                )
            ).alias("stages_reused"),
            "*",
        )

    relaxed_settings = replace(Settings(), min_f1=RELAXED_MIN_F1)
    store_dir = f"{work_dir}/store"
    pre_merge_df = run_workflow(1, landing_paths, Settings()).unionByName(
        run_workflow(2, landing_paths, relaxed_settings)
    )
    merge_feed(
        spark, *landing_paths, get_table_path(data_dir, "census_feed"), store_dir
    )
    return pre_merge_df.unionByName(
        run_workflow(
            3, (f"{store_dir}/features", f"{store_dir}/labels"), relaxed_settings
        )
    )


def retrain_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and retrain; return each usable record's latest message ID, label, split and new score."""
    work_dir = new_scratch_path(spark, "workflow")
    input_paths = (
        get_table_path(data_dir, table)
        for table in ("census_features", "census_targets", "census_feed")
    )
    retrain_on_feed(spark, *input_paths, work_dir)
    messages_df = read_table(spark, f"{work_dir}/store/features").select(
        "row_id", "message_id"
    )
    scored_df, messages_df = prepare_hash_join(
        read_scored_rows(spark, work_dir), messages_df, "row_id", messages_df.count()
    )
    return scored_df.join(messages_df, "row_id").selectExpr(
        "row_id", "message_id", "income as label", "split", "score"
    )

"""Spark session setup and utilities shared by all jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tabwright
from tabwright.errors import InputError

# Config key and default for the target number of rows a task sorts, joins or aggregates in memory.
TASK_ROWS = ("spark.tabwright.taskRows", "500000")

_MAX_CONCURRENT_ACTIONS = 16


def build_session(
    app_name: str = "tabwright", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Master and resource config come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Prefer a shuffled hash join when every build-side partition is small, to avoid sorting the wide side.
        # The threshold is in compressed bytes, which can expand eightfold in a hash table.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
        # Recording the Python call site of every column operation makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    Uses ``spark.checkpoint.dir`` or the context's checkpoint directory. Only local sessions fall back to a
    temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tabwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tabwright/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that downstream steps survive executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # coalesce(1) moves no data here. It tells the planner there is a single partition, which avoids later shuffles.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() <= 1
        else checkpointed_df
    )


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores to parallelize expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores, partition_key)


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core and bounds the number of rows per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / int(spark.conf.get(*TASK_ROWS))),
    )


def register_pickle_by_value() -> None:
    """Pickle this package's code by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(tabwright)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``InputError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InputError(
            f"Expected at most {max_rows:,} {description}, but there are more."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers or a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

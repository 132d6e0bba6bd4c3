"""Parquet table I/O: validated reads, idempotent appends and the train/test table layout."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import InputError, MissingInputError
from tabwright.functions.labels import clean_label, label_to_string
from tabwright.functions.values import quoted
from tabwright.session import run_concurrently
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.layers import LayerStore
from tabwright.sources.locations import Location, current_version, resolve_input_path

SPLITS = ("train", "test")
LABELLED = "labelled"


def require_columns(rows: DataFrame, columns: Iterable[str], description: str) -> None:
    present = set(rows.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"{description} lacks the columns {', '.join(missing)}.")


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read a plain Parquet, keyed or append-only table. Raise if the table or a required column is missing."""
    try:
        df = _scan(resolve_input_path(spark, path))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise MissingInputError(
            f"Input not found: {path} holds no Parquet files."
        ) from error
    require_columns(df, required, f"The table {path}")
    return df


def _scan(table: Location) -> DataFrame:
    if not table.is_file():
        if keyed_table := KeyedTable.at(table.spark, table.path):
            return keyed_table.read()
        if (layer_store := LayerStore(table)).n_added:
            return layer_store.read()
    return table.spark.read.parquet(table.path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read ``row_id`` and the raw ``income`` label, extracting the label if it is nested in an array or struct."""
    labels_df = read_table(spark, path, ["row_id", "income"])
    return labels_df.select("row_id", _raw_label(labels_df, "income").alias("income"))


def _raw_label(rows: DataFrame, column: str) -> Column:
    return label_to_string(F.col(quoted(column)), rows.schema[column].dataType)


def read_raw_split_rows(spark: SparkSession, path: str, label_column: str) -> DataFrame:
    """Read a table with a ``split`` column and normalise ``label_column``, of any type, into ``income``.

    Unlabelled rows get a null ``split``, since they cannot be used for training or evaluation.
    """
    df = read_table(spark, path, ["row_id", "split", label_column])
    labelled_df = df.withColumn("income", clean_label(_raw_label(df, label_column)))
    return labelled_df.withColumn(
        "split", F.when(F.isnotnull("income"), F.col("split"))
    )


def write_table(rows: DataFrame, target: Location) -> DataFrame:
    """Write a new table and read it back, so that downstream steps do not recompute the rows."""
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: Location
) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory with its name, and read them back."""
    write_tasks = [
        partial(write_table, df, output_dir / name) for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(output_dir.spark, *write_tasks), strict=True)
    )


def write_tables_by_column(
    rows: DataFrame, column: str, names: Sequence[str], output_dir: Location
) -> dict[str, DataFrame]:
    """Partition rows by ``column`` into one table per value in ``names``, in a single pass, and read them back."""
    data_df = rows.drop(column)
    with output_dir.workspace() as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows", partitionBy=column)
        for name in names:
            partition_dir = staging_dir / f"rows/{column}={name}"
            if partition_dir.exists():
                partition_dir.move_to(output_dir / name)
            else:
                write_table(data_df.limit(0), output_dir / name)
    return {
        name: output_dir.spark.read.schema(data_df.schema).parquet(
            f"{output_dir}/{name}"
        )
        for name in names
    }


def stage_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Truncate a wide table's lineage by staging it as Parquet, which unlike a checkpoint allows column pruning."""
    return write_table(rows, Location.temporary(rows.sparkSession, purpose) / "rows")


def append_once(rows: DataFrame, table: Location, batch_no: int) -> None:
    """Atomically append a batch to a table, unless the table already contains that batch or a later one.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    layer_store = LayerStore(table)
    if layer_store.last_batch < batch_no:
        layer_store.add(rows, batch_no)
        layer_store.join_small()


def write_splits(
    rows: DataFrame, suffix: str, output_dir: Location, rest: str | None = None
) -> dict[str, DataFrame]:
    """Write rows by ``split`` to ``train_<suffix>`` and ``test_<suffix>``, and all other rows to ``rest`` if given."""
    table_names = [f"{split}_{suffix}" for split in SPLITS]
    in_split = F.col("split").isin(*SPLITS)
    table_name = F.when(in_split, F.concat("split", F.lit(f"_{suffix}"))).otherwise(
        rest
    )
    routed_df = (rows if rest else rows.filter(in_split)).withColumn(
        "split", table_name
    )
    return write_tables_by_column(
        routed_df, "split", [*table_names, rest] if rest else table_names, output_dir
    )


def read_split_rows(
    spark: SparkSession, path: str, only: str | None = None
) -> DataFrame:
    """Read labelled rows with a ``split`` column from a single table or a job's output directory.

    For an output directory, use the ``labelled`` table if it exists. Otherwise join each split's features and labels.
    """
    version = current_version(spark, path)
    if version is None or (version / LABELLED).exists():
        df = read_table(
            spark,
            path if version is None else f"{version}/{LABELLED}",
            ["row_id", "split", "income"],
        )
        return df if only is None else df.filter(F.col("split") == only)
    split_dfs = [
        read_table(spark, f"{version}/{split}_features")
        .join(read_table(spark, f"{version}/{split}_labels"), "row_id")
        .withColumn("split", F.lit(split))
        for split in (SPLITS if only is None else [only])
    ]
    # Every caller makes several passes, so materialise the result to avoid recomputing the join.
    return stage_table(reduce(DataFrame.unionByName, split_dfs), "split-rows")


def compute_files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a table or job output to detect added, removed or rewritten files. Reads only file metadata."""
    location = current_version(spark, path) or resolve_input_path(spark, path)
    files_df = spark.read.format("binaryFile").load(
        location.path, recursiveFileLookup=True
    )
    n_files, combined_hash = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{n_files}:{combined_hash}"

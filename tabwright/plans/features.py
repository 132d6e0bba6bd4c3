"""Stage 4: fit the encoder on the train rows and apply it to all rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.functions.labels import INCOME
from tabwright.operators.encoding import FeatureEncoder, fill_undefined_logs
from tabwright.operators.labelling import infer_classes
from tabwright.session import run_concurrently
from tabwright.sources.class_names import save_classes
from tabwright.sources.locations import new_version
from tabwright.sources.tables import (
    LABELLED,
    SPLITS,
    read_raw_split_rows,
    read_split_rows,
    require_columns,
    write_splits,
    write_table,
)
from tabwright.specs import Classes, EncodingSpec


def encode(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    zero_undefined_logs: bool = False,
    write_labelled: bool = False,
    encoding: EncodingSpec = census.ENCODING_SPEC,
    classes: Sequence[str] | None = INCOME,
    label_column: str | None = None,
) -> DataFrame:
    """Write the fitted ``encoder`` and the four processed split tables; return all rows with their ``split``.

    Rows outside the train and test splits go to ``other_features``. With ``zero_undefined_logs``, values outside
    the log transform's domain become 0 instead of null, so that training and evaluation do not skip those rows.
    ``write_labelled`` adds a table combining features, label and split, which avoids a shuffle in those stages.

    ``classes`` names the negative and positive classes; if None, they are inferred from the train rows. They are
    saved for downstream stages. If ``label_column`` is set, the input is one table with raw labels in that column.
    """
    if label_column is None:
        records = read_split_rows(spark, input_path)
    else:
        records = read_raw_split_rows(spark, input_path, label_column)
    require_columns(records, encoding.features, f"The table {input_path}")
    train_df = records.filter("split = 'train'")
    classes = infer_classes(train_df) if classes is None else Classes(*classes)
    with new_version(spark, output_dir) as version:
        encoder, has_unassigned = run_concurrently(
            spark,
            lambda: FeatureEncoder.fit(train_df, encoding, classes).save(
                version / "encoder"
            ),
            lambda: not records.filter(_is_unassigned_split()).isEmpty(),
        )
        save_classes(version, classes)
        encoded_df = encoder.transform(records, ["row_id", "split", "income"])
        if zero_undefined_logs:
            encoded_df = fill_undefined_logs(encoded_df, encoding)
        if write_labelled:
            encoded_df = write_table(encoded_df, version / LABELLED)
        unassigned_df = encoded_df.filter(
            _is_unassigned_split() & F.lit(has_unassigned)
        ).drop("income")
        feature_tables, _, other_features = run_concurrently(
            spark,
            lambda: write_splits(encoded_df.drop("income"), "features", version),
            lambda: write_splits(
                records.select("row_id", "split", "income"), "labels", version
            ),
            lambda: write_table(unassigned_df, version / "other_features"),
        )
    split_dfs = (
        feature_tables[f"{split}_features"].withColumn("split", F.lit(split))
        for split in SPLITS
    )
    return reduce(DataFrame.unionByName, split_dfs, other_features)


def _is_unassigned_split() -> Column:
    """Return a predicate matching rows in neither the train nor the test split.

    Written so that predicate pushdown can skip Parquet row groups containing only train and test rows.
    """
    return F.isnull("split") | (
        (F.col("split") != "train") & (F.col("split") != "test")
    )

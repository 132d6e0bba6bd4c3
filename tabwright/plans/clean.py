"""Stage 3: clean and deduplicate the ingested tables, then create a stratified train/test split."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.functions.values import markers_to_null
from tabwright.operators.duplicates import find_first_occurrences
from tabwright.operators.joins import prepare_hash_join
from tabwright.operators.labelling import join_labels, clean_labels
from tabwright.operators.splitting import SEED, TEST_FRACTION, assign_split
from tabwright.session import run_concurrently
from tabwright.sources.locations import Location, new_version
from tabwright.sources.tables import (
    LABELLED,
    read_labels,
    read_table,
    stage_table,
    write_tables_by_column,
    write_splits,
    write_tables,
)
from tabwright.specs import TableSpec

log = logging.getLogger(__name__)

_QUARANTINE = "quarantine"


def clean_and_deduplicate(
    features: DataFrame, labels: DataFrame, table: TableSpec = census.TABLE_SPEC
) -> DataFrame:
    """Replace missing-value markers with null, keep each record's first occurrence, and join its cleaned ``income``.

    The label is excluded from the deduplication key so that a record with conflicting labels cannot leak into
    both train and test.
    """
    records = _nullify_missing_markers(features, table)
    return records.join(
        _deduplicate_records(records, labels, table).drop("n_copies"), "row_id"
    )


def _nullify_missing_markers(features: DataFrame, table: TableSpec) -> DataFrame:
    return features.select("row_id", *table.names).withColumns(
        markers_to_null(table.text)
    )


def _deduplicate_records(
    records: DataFrame, labels: DataFrame, table: TableSpec
) -> DataFrame:
    """Return ``row_id``, ``n_copies`` and cleaned ``income`` for the first occurrence of each record."""
    return join_labels(
        find_first_occurrences(records, table.names), clean_labels(labels)
    )


def _write_records(
    kept: DataFrame, folder: Location, write_labelled: bool
) -> dict[str, DataFrame]:
    """Write and return the feature table of each split. Records without a split are quarantined."""
    if write_labelled:
        routed_df = kept.withColumn(
            "_table", F.when(F.isnull("split"), _QUARANTINE).otherwise(LABELLED)
        )
        labelled_df = write_tables_by_column(
            routed_df, "_table", [LABELLED, _QUARANTINE], folder
        )[LABELLED]
        return write_splits(labelled_df.drop("income"), "features", folder)
    written_tables = write_splits(
        kept.drop("income"), "features", folder, rest=_QUARANTINE
    )
    return {name: df for name, df in written_tables.items() if name != _QUARANTINE}


def clean(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    output_dir: str,
    backup_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    classes: Sequence[str] | None = None,
    write_labelled: bool = False,
    table: TableSpec = census.TABLE_SPEC,
) -> DataFrame:
    """Write the four split tables, a backup of them, and a ``quarantine`` table of records without a valid label.

    Any non-null label is valid unless ``classes`` lists the accepted values. ``write_labelled`` adds a table
    combining features, label and split, which avoids a shuffle in the next stage. Returns the train and test
    row counts per class, with the total raw, cleaned and quarantined row counts.
    """
    records = _nullify_missing_markers(
        read_table(spark, features_path, ["row_id", *table.names]), table
    )
    # Deduplicate, label and split on a narrow projection so that the wide rows are joined only once.
    deduped_df = stage_table(
        _deduplicate_records(records, read_labels(spark, labels_path), table),
        "survivors",
    )
    has_valid_label = (
        F.isnotnull("income")
        if classes is None
        else F.col("income").isin(list(classes)).eqNullSafe(True)
    )
    split_df, (n_raw, n_clean, n_labelled) = run_concurrently(
        spark,
        lambda: assign_split(
            deduped_df.filter(has_valid_label).drop("n_copies"),
            "income",
            test_share,
            seed,
        ),
        deduped_df.select(
            F.zeroifnull(F.sum("n_copies")), F.count("*"), F.count_if(has_valid_label)
        ).first,
    )
    assignments = split_df.unionByName(
        deduped_df.filter(~has_valid_label).drop("n_copies"), allowMissingColumns=True
    )
    records, assignments = prepare_hash_join(records, assignments, "row_id", n_clean)
    with new_version(spark, output_dir) as version:
        features, labels = run_concurrently(
            spark,
            lambda: _write_records(
                records.join(assignments, "row_id"), version, write_labelled
            ),
            lambda: write_splits(
                split_df.select("row_id", "split", "income"), "labels", version
            ),
        )
        with new_version(spark, backup_dir) as backup:
            write_tables(features | labels, backup)

    train_df = labels["train_labels"]
    test_df = labels["test_labels"]
    n_test = test_df.count()
    n_train = n_labelled - n_test
    log.info(
        "Kept %d of %d rows: %d train (%.1f%%), %d test (%.1f%%), %d set aside.",
        n_clean,
        n_raw,
        n_train,
        100 * n_train / max(n_labelled, 1),
        n_test,
        100 * n_test / max(n_labelled, 1),
        n_clean - n_labelled,
    )
    totals = {
        "n_rows_raw": n_raw,
        "n_rows_clean": n_clean,
        "n_unlabelled": n_clean - n_labelled,
    }
    return (
        train_df.withColumn("is_train", F.lit(True))
        .unionByName(test_df.withColumn("is_train", F.lit(False)))
        .groupBy(F.col("income").alias("label"))
        .agg(
            F.expr("count_if(is_train) as n_train"),
            F.expr("count_if(not is_train) as n_test"),
            *(F.lit(n).cast("bigint").alias(name) for name, n in totals.items()),
        )
    )

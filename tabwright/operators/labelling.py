"""Operators for joining labels to records and counting them. Labels are stored in a separate table keyed by ``row_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.errors import InputError
from tabwright.functions.labels import clean_label, is_positive
from tabwright.operators.running import add_row_numbers
from tabwright.specs import Classes


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join the ``income`` label to each record. Both tables are unique by ``row_id``, so there is no key skew."""
    return features.join(labels.select("row_id", "income"), "row_id", "left")


def clean_labels(labels: DataFrame, output_col: str = "income") -> DataFrame:
    """Select ``row_id`` and the cleaned label as ``output_col``."""
    return labels.select("row_id", clean_label("income").alias(output_col))


def select_binary_labels(labels: DataFrame) -> DataFrame:
    """Select ``row_id`` and the boolean ``actual`` for records whose label is one of the two classes."""
    return (
        clean_labels(labels)
        .select("row_id", is_positive("income").alias("actual"))
        .filter("actual is not null")
    )


def infer_classes(train_df: DataFrame) -> Classes:
    """Infer the two classes from the non-null training labels. The greater by code point is the positive class."""
    labels = [
        label
        for (label,) in train_df.select("income")
        .dropna()
        .distinct()
        .orderBy("income")
        .limit(3)
        .collect()
    ]
    if len(labels) != 2:
        raise InputError(
            f"The train rows must have exactly two labels, but their first ones are {labels}."
        )
    return Classes(*labels)


def find_unmatched_rows(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the IDs that have a feature row but no label row, a label row but no feature row, or a null label."""
    feature_rows = features.withColumn("_record", F.lit(True))
    label_rows = labels.withColumn("_label", F.lit(True))
    joined = feature_rows.join(label_rows, "row_id", "full")
    problem = (
        F.when(F.isnull("_label"), "no_label_row")
        .when(F.isnull("_record"), "no_feature_row")
        .when(F.isnull("income"), "null_label")
    )
    return (
        joined.withColumn("problem", problem)
        .filter("problem is not null")
        .drop("_record", "_label")
    )


def rank_classes(labels: DataFrame) -> DataFrame:
    """Count the cleaned labels and rank them by descending frequency. Each distinct raw label is cleaned only once."""
    raw_counts = labels.filter("income is not null").groupBy("income").count()
    class_counts = raw_counts.groupBy(clean_label("income").alias("label")).agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings")
    )
    ranked = add_row_numbers(
        class_counts.withColumn("rarity", -F.col("n_rows")),
        [],
        ["rarity", "label"],
        "place",
        ["n_rows"],
    )
    return ranked.selectExpr(
        "label",
        "n_rows",
        "n_rows / n_rows_total as class_share",
        "n_spellings",
        "place + 1 as class_rank",
    )

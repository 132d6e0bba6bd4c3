"""Data profiling for raw tables: missing values, distinct counts and data quality metrics per batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import UNKNOWN_MARKER, count_true, is_missing, quoted
from tabwright.operators.duplicates import count_duplicates
from tabwright.operators.outliers import flag_outlier_rows
from tabwright.operators.reshape import fill_missing_features
from tabwright.operators.rules import is_invalid
from tabwright.operators.sketches import approx_distinct_counts
from tabwright.specs import TableSpec


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null or NaN values and the unknown markers in each column."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        is_unknown = (
            f"{quoted(name)} = '{UNKNOWN_MARKER}'"
            if dtypes[name] == "string"
            else "false"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) as n_rows"),
            F.expr(f"count_if({is_missing(name, dtypes[name])}) as n_null"),
            F.expr(f"count_if({is_unknown}) as n_marked"),
        )

    profile = df.agg(F.array(*map(profile_column, columns)).alias("counts")).select(
        F.inline("counts")
    )
    return profile.selectExpr(
        "*",
        "try_divide(100 * n_null, n_rows) as null_pct",
        "try_divide(100 * (n_null + n_marked), n_rows) as missing_pct",
    )


def estimated_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct count of each column and, under the name ``record``, of all columns combined."""
    hashes = {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    # xxhash64 skips nulls, so hash a null indicator before each value.
    hashes["record"] = F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), name))
    )
    estimates = fill_missing_features(
        approx_distinct_counts(df, hashes),
        list(hashes),
        counts=["n_values", "n_distinct"],
    )
    return estimates.withColumnRenamed("feature", "column_name")


def quality_by_group(
    features: DataFrame, labels: DataFrame, spec: TableSpec, by: Sequence[str]
) -> DataFrame:
    """Compute the validation report metrics independently for each group."""
    metrics = (
        flag_outlier_rows(features, spec.numeric, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_invalid(spec)).alias("n_invalid"),
            F.sum(
                count_true(
                    is_missing(column.name, column.dtype) for column in spec.columns
                )
            ).alias("n_null_cells"),
            F.count_if("is_outlier").alias("n_outlier_rows"),
        )
    )
    duplicate_counts = count_duplicates(features, labels, spec.names, by)
    return metrics.join(duplicate_counts, list(by)).select(
        *by,
        "n_rows",
        "n_invalid",
        (F.col("n_invalid") == 0).alias("schema_valid"),
        "n_null_cells",
        "n_unlabelled",
        "duplicates",
        "n_outlier_rows",
    )

"""Helpers for missing and invalid values, row hashing and numerically safe arithmetic."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

# Sentinel for unknown values in the source data.
UNKNOWN_MARKER = "?"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name for SQL text, so that names such as ``hours-per-week`` work."""
    return "`" + name.replace("`", "``") + "`"


def markers_to_null(columns: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that replaces exact matches of ``UNKNOWN_MARKER`` with null."""
    return {
        name: F.expr(f"nullif({quoted(name)}, '{UNKNOWN_MARKER}')") for name in columns
    }


def is_missing(name: str, dtype: str) -> str:
    """Return a SQL predicate that matches nulls, and also NaN in floating-point columns."""
    return f"{quoted(name)} is null" + (
        f" or isnan({quoted(name)})" if dtype in ("float", "double") else ""
    )


def known_number(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), null)"


def all_finite(*columns: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    conditions = [
        f"{name} is not null and abs({name}) < double('inf')"
        for name in map(quoted, columns)
    ]
    return F.expr(" and ".join(conditions) or "true")


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL conditions that are true for each row, treating null as false."""
    return F.expr(
        " + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0"
    )


def name_at(names: Sequence[str], index: Column | str) -> Column:
    """Look up a name by zero-based index. Used to restore names after grouping by index."""
    return F.get(F.lit(list(names)).cast("array<string>"), as_column(index))


def record_digest(columns: Sequence[str]) -> Column:
    """Compute a null-safe, 32-byte SHA-256 row hash over numeric and string columns."""
    return F.unhex(
        F.sha2(
            F.to_json(
                F.struct(*(F.col(name).alias(str(i)) for i, name in enumerate(columns)))
            ),
            256,
        )
    )


def concat_digest(fields: Iterable[StructField]) -> Column:
    """Compute a SHA-256 row hash more cheaply than :func:`record_digest`, which persisted streaming state depends on.

    The separator (0xFF) and null marker (0xFE) never occur in valid UTF-8, so no escaping is needed.
    """

    def serialize_field(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        if not isinstance(field.dataType, NumericType | StringType):
            return F.to_json(F.struct(value.alias("value")))
        return F.coalesce(value.cast("string"), F.expr("string(x'FE')"))

    return F.unhex(
        F.sha2(
            F.call_function(
                "concat_ws", F.expr("string(x'FF')"), *map(serialize_field, fields)
            ),
            256,
        )
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column | str) -> Column:
    """Convert a log-odds margin to a probability."""
    return 1 / (1 + F.exp(-as_column(margin)))

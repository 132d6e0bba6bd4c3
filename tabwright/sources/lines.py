"""Parse raw source lines: unquoted, comma-separated values for the declared features and a label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import quoted
from tabwright.specs import ColumnSpec, TableSpec

OK = "ok"

# Validation regex for each data type. Eighteen digits always fit in a bigint.
_FIELD_PATTERNS = {
    "bigint": r" *+(?:-?[0-9]{1,18})?+ *+",
    "double": r" *+(?:-?[0-9]{1,18}(?:\.[0-9]++)?)?+ *+",
    "string": r"[^,]*+",
}


def parse_lines(lines_df: DataFrame, table_spec: TableSpec) -> DataFrame:
    """Parse ``raw_line`` into ``status``, the typed feature columns and the raw label ``income``.

    The status is ``ok``, ``field_count`` or ``bad_number``. Malformed lines have null fields and keep their
    text in ``rejected_line``. Empty fields become null and one trailing carriage return is stripped.
    All other text is left unchanged, since value checks belong to the validation stage.
    """
    n_fields = len(table_spec.columns) + 1
    patterns = [_FIELD_PATTERNS[column.dtype] for column in table_spec.columns] + [
        _FIELD_PATTERNS["string"]
    ]
    line = F.col("raw_line")
    status = (
        F.when(line.rlike(r"\A" + ",".join(patterns) + r"\z"), OK)
        .when(F.regexp_count(line, F.lit(",")) == n_fields - 1, "bad_number")
        .otherwise("field_count")
    )
    label = F.nullif(
        F.regexp_replace(F.substring_index(line, ",", -1), r"\r\z", ""), F.lit("")
    )
    return (
        lines_df.withColumn("status", status)
        .withColumn("_fields", F.when(F.col("status") == OK, F.split(line, ",")))
        .selectExpr(
            "*",
            *(
                _typed_field(column, position)
                for position, column in enumerate(table_spec.columns)
            ),
        )
        .withColumn("income", F.when(F.col("status") == OK, label))
        .withColumn("raw_line", F.when(F.col("status") != OK, line))
        .withColumnRenamed("raw_line", "rejected_line")
        .drop("_fields")
    )


def _typed_field(column: ColumnSpec, position: int) -> str:
    field_expr = (
        f"_fields[{position}]"
        if column.dtype == "string"
        else f"trim(_fields[{position}])"
    )
    return f"cast(nullif({field_expr}, '') as {column.dtype}) as {quoted(column.name)}"


def select_valid_features(parsed_df: DataFrame, table_spec: TableSpec) -> DataFrame:
    """Select the features of well-formed lines, using ``line_id`` as the ``row_id`` for downstream stages."""
    return _select_valid_rows(parsed_df, "batch_id", *table_spec.names)


def labels_and_quarantine(parsed_df: DataFrame) -> dict[str, DataFrame]:
    """Return the raw ``labels`` of well-formed lines and a ``quarantine`` table of malformed lines."""
    rejected_df = parsed_df.filter(F.col("status") != OK).select(
        "line_id", "batch_id", "status", "rejected_line"
    )
    return {
        "labels": _select_valid_rows(parsed_df, "income"),
        "quarantine": rejected_df,
    }


def _select_valid_rows(parsed_df: DataFrame, *columns: str) -> DataFrame:
    return parsed_df.filter(F.col("status") == OK).select(
        F.col("line_id").alias("row_id"), "line_id", *columns
    )

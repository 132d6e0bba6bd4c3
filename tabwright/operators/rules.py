"""Validation rules as column expressions. All rules are evaluated in one scan, without stopping at the first failure."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import count_true, is_missing, quoted
from tabwright.specs import TableSpec

NOT_NULL = "not_null"
RANGE = "range"


class Rule(NamedTuple):
    """A validation rule for one column. ``broken`` is a SQL predicate that is true on violation and never null."""

    column_name: str
    rule_name: str
    broken: str


def build_rules(spec: TableSpec) -> list[Rule]:
    """Build the validation rules for a table. A missing value violates only ``not_null``, never ``range``."""
    rules = []
    for column in spec.columns:
        name, missing_sql = quoted(column.name), is_missing(column.name, column.dtype)
        if not column.nullable:
            rules.append(Rule(column.name, NOT_NULL, missing_sql))
        limits = {"<": column.at_least, "<=": column.above, ">": column.at_most}
        out_of_range = [
            f"{name} {operator} {limit!r}"
            for operator, limit in limits.items()
            if limit is not None
        ]
        if out_of_range:
            rules.append(
                Rule(
                    column.name,
                    RANGE,
                    f"not ({missing_sql}) and ({' or '.join(out_of_range)})",
                )
            )
    return rules


def schema_mismatches(df: DataFrame, spec: TableSpec) -> dict[str, str]:
    """Return an error message for each declared column that is missing or has the wrong type. Extra columns are allowed."""
    actual_dtypes = dict(df.dtypes)
    return {
        column.name: f"expected {column.dtype}, found {actual_dtypes.get(column.name, 'no such column')}"
        for column in spec.columns
        if actual_dtypes.get(column.name) != column.dtype
    }


def failure_count(spec: TableSpec, rule_name: str | None = None) -> Column:
    """Count the rules each row violates, optionally restricted to ``rule_name``."""
    return count_true(
        rule.broken for rule in build_rules(spec) if rule_name in (None, rule.rule_name)
    )


def is_invalid(spec: TableSpec) -> Column:
    return failure_count(spec) > 0


def rule_summary(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per rule with its failure count, the lowest failing row ID and whether it passed."""
    results = [
        F.struct(
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.rule_name).alias("rule_name"),
            F.expr(f"count_if({rule.broken}) as n_failed"),
            F.expr(f"min(if({rule.broken}, row_id, null)) as first_row_id"),
        )
        for rule in build_rules(spec)
    ]
    summary = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return summary.withColumn("passed", F.col("n_failed") == 0)


def get_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per input row and violated rule, with the undeclared columns, the rule and any out-of-range value."""
    violations = [
        F.when(
            F.expr(rule.broken),
            F.struct(
                F.lit(rule.column_name).alias("column_name"),
                F.lit(rule.rule_name).alias("rule_name"),
                (
                    F.col(rule.column_name) if rule.rule_name == RANGE else F.lit(None)
                ).alias("failure_value"),
            ),
        )
        for rule in build_rules(spec)
    ]
    return (
        df.filter(is_invalid(spec))
        .select("*", F.inline(F.array_compact(F.array(*violations))))
        .drop(*spec.names)
    )


def first_failures(df: DataFrame, spec: TableSpec, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` violations by row ID and column name, as examples for manual review."""
    violations = get_rule_violations(df, spec).select(
        "row_id", "column_name", "rule_name", "failure_value"
    )
    return violations.orderBy("row_id", "column_name").limit(limit)

"""Stage 2: run data quality checks on the raw tables before training."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright import census
from tabwright.functions.values import is_missing
from tabwright.operators.duplicates import count_duplicates
from tabwright.operators.outliers import first_outlier_ids, find_outlier_cells
from tabwright.operators.rules import (
    build_rules,
    get_rule_violations,
    first_failures,
    is_invalid,
    schema_mismatches,
)
from tabwright.session import run_concurrently, create_small_df
from tabwright.sources.locations import Location, new_version
from tabwright.sources.tables import read_labels, read_table, write_tables
from tabwright.specs import TableSpec

log = logging.getLogger(__name__)

# Maximum outliers reported per column; use ``find_outlier_cells`` for the full list.
MAX_REPORTED_OUTLIERS = 50
MAX_LOGGED_FAILURES = 5


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for a features table and its labels. Report size scales with columns, not rows."""

    n_rows: int = 0
    n_labels: int = 0
    n_features: int = 0
    duplicates: int = 0
    n_failures: int = 0
    first_failures: list[dict] = field(default_factory=list)
    mismatches: dict[str, str] = field(default_factory=dict)
    null_counts: dict[str, int] = field(default_factory=dict)
    outliers: dict[str, list[int]] = field(default_factory=dict)
    read_error: str | None = None

    @property
    def aligned(self) -> bool:
        return self.n_rows == self.n_labels

    @property
    def error(self) -> str | None:
        if not self.aligned:
            return f"The tables are misaligned: {self.n_rows} feature rows but {self.n_labels} label rows."
        return self.read_error

    @property
    def schema_valid(self) -> bool:
        return not (self.error or self.mismatches or self.n_failures)

    def null_pct(self, column: str) -> float:
        """Return the null percentage to four decimals, using an exact fraction so that ties round half to even."""
        return float(round(Fraction(100 * self.null_counts[column], self.n_rows), 4))

    def as_json(self) -> dict:
        document = {
            "timestamp": datetime.now(UTC).isoformat(),
            "n_rows": self.n_rows,
            "n_features": self.n_features,
            "schema_valid": self.schema_valid,
            "column_mismatches": self.mismatches,
            "n_rule_failures": self.n_failures,
            "nulls_pct": {
                column: self.null_pct(column)
                for column, n in self.null_counts.items()
                if n
            },
            "outliers": self.outliers,
            "duplicates": self.duplicates,
        }
        return document | ({"error": self.error} if self.error else {})

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, each including the table-level statistics. An empty table yields no rows."""
        table_stats = (
            self.n_rows,
            self.n_features,
            self.duplicates,
            self.aligned,
            self.schema_valid,
        )
        columns = self.null_counts if self.n_rows else ()
        return create_small_df(
            spark,
            [
                (
                    column,
                    self.null_pct(column),
                    self.outliers.get(column, []),
                    *table_stats,
                )
                for column in columns
            ],
            "column_name string, null_pct double, outlier_ids array<bigint>, n_rows bigint, n_features int, "
            "duplicates bigint, aligned boolean, schema_valid boolean",
        )


def inspect_tables(
    features: DataFrame, labels: DataFrame, table: TableSpec
) -> ValidationReport:
    """Run all checks. Missing columns and type mismatches are reported, and the other columns are still checked."""
    mismatches = schema_mismatches(features, table)
    present_columns = [name for name in table.names if name in features.columns]
    matching_spec = TableSpec(
        tuple(column for column in table.columns if column.name not in mismatches)
    )

    def collect_outlier_ids() -> dict[str, list[int]]:
        if not matching_spec.numeric:
            return {}
        return dict(
            sorted(
                first_outlier_ids(
                    find_outlier_cells(features, matching_spec.numeric),
                    MAX_REPORTED_OUTLIERS,
                ).collect()
            )
        )

    def collect_totals_and_failures() -> tuple[dict[int, Row], list[Row]]:
        totals = _aggregate_checks(
            features.select("row_id", *present_columns), labels, checks
        )
        # Each violated rule has a first failing row_id; the Nth smallest is an upper bound for the first N failures.
        first_failure_ids = sorted(
            row.row_id
            for check_no, row in totals.items()
            if check_no > len(present_columns)
        )
        if not first_failure_ids:
            return totals, []
        has_upper_bound = len(first_failure_ids) >= MAX_LOGGED_FAILURES
        candidates = (
            features.filter(
                F.col("row_id") <= first_failure_ids[MAX_LOGGED_FAILURES - 1]
            )
            if has_upper_bound
            else features
        )
        return (
            totals,
            first_failures(candidates, matching_spec, MAX_LOGGED_FAILURES).collect(),
        )

    def get_total(check_no: int, name: str = "n_rows") -> int:
        return totals[check_no][name] if check_no in totals else 0

    spark = features.sparkSession
    dtypes = dict(features.dtypes)
    null_checks = [is_missing(name, dtypes[name]) for name in present_columns]
    checks = [
        "true",
        *null_checks,
        *(rule.broken for rule in build_rules(matching_spec)),
    ]
    (totals, failures), outlier_ids, n_labels = run_concurrently(
        spark, collect_totals_and_failures, collect_outlier_ids, labels.count
    )
    return ValidationReport(
        n_rows=get_total(0),
        n_labels=n_labels,
        n_features=len(present_columns),
        duplicates=get_total(0, "duplicates"),
        n_failures=sum(map(get_total, range(len(present_columns) + 1, len(checks)))),
        first_failures=[failure.asDict() for failure in failures],
        mismatches=mismatches,
        null_counts={
            name: get_total(check_no)
            for check_no, name in enumerate(present_columns, 1)
        }
        | {"income": get_total(0, "n_unlabelled")},
        outliers=outlier_ids,
    )


def _aggregate_checks(
    features: DataFrame, labels: DataFrame, checks: Sequence[str]
) -> dict[int, Row]:
    """Compute the counts and minimum ``row_id`` of the rows matching each SQL check, in a single scan.

    Results are keyed by check index, omitting checks with no matches. Duplicate records match the same checks, so
    the results are carried alongside the row hashes as one flag per check.
    """
    flags = F.expr(
        "rtrim(concat(" + ", ".join(f"if({check}, 'x', ' ')" for check in checks) + "))"
    )
    aggregations = [F.sum("count").alias("n_rows"), F.min("row_id").alias("row_id")]
    columns = features.drop("row_id").columns
    counts_by_flags = count_duplicates(
        features.withColumn("_marks", flags), labels, columns, ["_marks"], aggregations
    )
    matched_checks = counts_by_flags.selectExpr(
        "*", "posexplode(split(_marks, '')) as (check_no, mark)"
    ).filter("mark = 'x'")
    sums = (
        F.sum(name).alias(name) for name in ("n_rows", "duplicates", "n_unlabelled")
    )
    return {
        row.check_no: row
        for row in matched_checks.groupBy("check_no")
        .agg(*sums, aggregations[1])
        .collect()
    }


def validate(
    spark: SparkSession,
    features_path: str,
    labels_path: str,
    report_path: str,
    table: TableSpec = census.TABLE_SPEC,
) -> ValidationReport:
    """Validate the tables and write the JSON report.

    Rule violations and row count mismatches are reported without raising. If the tables cannot be read, the error
    is written to the report and re-raised.
    """
    report_location = Location(spark, report_path)
    try:
        features = read_table(spark, features_path, ["row_id"])
        report = inspect_tables(features, read_labels(spark, labels_path), table)
    except Exception as error:
        report_location.write_json(
            ValidationReport(
                read_error=f"The tables could not be read: {error}"
            ).as_json()
        )
        raise
    report_location.write_json(report.as_json())
    if report.error:
        log.warning(report.error)
    for column, mismatch in report.mismatches.items():
        log.warning("Column %s: %s.", column, mismatch)
    if report.n_failures:
        log.warning(
            "%d cells break a declared rule; the first are %s",
            report.n_failures,
            report.first_failures,
        )
    return report


def quarantine_invalid_rows(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    table: TableSpec = census.TABLE_SPEC,
) -> DataFrame:
    """Write rows that violate a rule to ``quarantine`` and the rest to ``valid``, and return the failing cells."""
    features = read_table(spark, features_path, ["row_id", *table.names])
    invalid = is_invalid(table)
    with new_version(spark, output_dir) as version:
        output_tables = write_tables(
            {
                "quarantine": features.filter(invalid),
                "valid": features.filter(~invalid),
            },
            version,
        )
    return get_rule_violations(output_tables["quarantine"], table)

"""Quality gate: a model passes if its macro F1 meets the threshold, and a report passes if all its models do."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.running import running_totals
from tabwright.session import checkpoint
from tabwright.sources.metric_reports import decode_reports, explode_report_models

MIN_F1 = 0.75


def _meets_min_f1(f1_macro: Column, min_f1: float) -> Column:
    return F.coalesce((f1_macro >= min_f1) & ~F.isnan(f1_macro), F.lit(False))


def evaluate_model_gates(reports: DataFrame, min_f1: float = MIN_F1) -> DataFrame:
    """Return the finite ``f1_macro`` and the ``passed`` and ``warning`` flags per model in each readable report.

    NaN is a computed result that fails without a warning. Any other missing or non-finite value is flagged as
    malformed input.
    """
    flags = {
        "passed": _meets_min_f1(F.col("f1_macro"), min_f1),
        "warning": F.isnull("f1_macro") & ~F.isnan("f1_as_given"),
    }
    return (
        explode_report_models(reports, "f1_macro", "f1_as_given")
        .withColumns(flags)
        .drop("f1_as_given")
    )


def evaluate_report_gates(reports: DataFrame, min_f1: float = MIN_F1) -> DataFrame:
    """Return each report's ``readable`` flag, model counts and gate result. Supports streaming DataFrames.

    Any number at or above the threshold passes, even one that overflows a double.
    """
    return _apply_gate(decode_reports(reports, "f1_as_given"), min_f1).drop("models")


def evaluate_report_gates_detailed(
    reports: DataFrame, min_f1: float = MIN_F1
) -> DataFrame:
    """Extend :func:`evaluate_report_gates` with ``details``, a map from model name to metrics, result and warning.

    Also parses the unquoted ``Infinity`` literals that Python's ``json`` writes and evaluates them as numbers.
    """

    def build_model_details(model: Column) -> Column:
        return F.struct(
            F.try_parse_json(model.metrics_json).alias("metrics"),
            model.f1_macro.alias("f1_macro"),
            _meets_min_f1(model.f1_as_given, min_f1).alias("passed"),
            F.when(
                model.f1_as_given.isNull(), "f1_macro is missing or not a number"
            ).alias("warning"),
        )

    result = _apply_gate(
        decode_reports(
            reports, "f1_macro", "f1_as_given", "metrics_json", bare_infinities=True
        ),
        min_f1,
    )
    details = F.map_from_arrays(
        "models.model_name", F.transform("models", build_model_details)
    )
    return result.withColumn("details", details).drop("models")


def _apply_gate(decoded: DataFrame, min_f1: float) -> DataFrame:
    passing_models = F.filter(
        "models", lambda model: _meets_min_f1(model.f1_as_given, min_f1)
    )
    with_counts = decoded.withColumns(
        {
            "readable": F.isnotnull("models"),
            "threshold": F.lit(float(min_f1)),
            "total_models": F.zeroifnull(F.array_size("models")).cast("bigint"),
            "models_passed": F.zeroifnull(F.array_size(passing_models)).cast("bigint"),
        }
    )
    return with_counts.withColumn(
        "passed", F.expr("readable and models_passed = total_models")
    )


def f1_history(reports: DataFrame, min_f1: float = MIN_F1) -> DataFrame:
    """Return each valid macro F1 with the model's previous and best earlier scores, flagging new gate failures."""
    order_by = ["written_at", "report_id"]
    scores = checkpoint(
        explode_report_models(reports.select(*order_by, "body"), "f1_macro").filter(
            "f1_macro is not null"
        )
    )
    # The max of (written_at, report_id, f1_macro) over preceding rows is the previous row, equivalent to lag().
    history = running_totals(
        scores.withColumn("entry", F.struct(*order_by, "f1_macro")),
        ["model_name"],
        order_by,
        maxima=["entry", "f1_macro"],
    )
    previous_f1 = F.col("entry_before.f1_macro")
    return history.select(
        "report_id",
        "model_name",
        "f1_macro",
        previous_f1.alias("previous_f1"),
        F.col("f1_macro_before").alias("best_before"),
        (
            _meets_min_f1(previous_f1, min_f1)
            & ~_meets_min_f1(F.col("f1_macro"), min_f1)
        ).alias("newly_failing"),
    )

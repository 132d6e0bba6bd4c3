"""Operators for joining deployed models' prediction logs to ground truth and checking completeness and stability."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.functions import confusion
from tabwright.functions.labels import is_positive
from tabwright.functions.values import all_finite
from tabwright.operators.joins import join_group_summary, lookup_join, lookup_join_parts
from tabwright.operators.labelling import clean_labels, select_binary_labels
from tabwright.operators.quantiles import quantiles, rank_values
from tabwright.operators.running import running_totals
from tabwright.session import checkpoint

RUN_MODEL_KEYS = ("run_id", "model_name")


def with_ground_truth(
    log_df: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each record's cleaned label as ``truth``, whether or not it is a valid class."""
    return lookup_join(log_df, clean_labels(labels, "truth"), ["row_id"], how)


def build_prediction_label_pairs(log_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return log rows whose label and prediction are both valid classes, adding the booleans ``actual`` and ``called``."""
    return filter_valid_predictions(
        lookup_join(log_df, select_binary_labels(labels), ["row_id"])
    )


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Keep log rows that predict one of the two classes, adding the prediction as the boolean ``called``."""
    return log_df.withColumn("called", is_positive("predicted")).filter(
        "called is not null"
    )


def build_score_label_pairs(log_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return log rows with a finite score and a valid label, adding the label as the boolean ``actual``."""
    return lookup_join(log_df, select_binary_labels(labels), ["row_id"]).filter(
        all_finite("score")
    )


def get_latest_outcomes(log_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest prediction, ground truth, outcome and attempt count for each run, model and record.

    Timestamp ties are broken by taking the greatest prediction.
    """
    latest_prediction = F.max(F.struct("scored_at", "predicted"))["predicted"]
    latest_df = (
        with_ground_truth(log_df, labels, "left")
        .groupBy("row_id", *RUN_MODEL_KEYS, "truth")
        .agg(latest_prediction.alias("predicted"), F.count("*").alias("n_attempts"))
        .withColumns(
            {"actual": is_positive("truth"), "called": is_positive("predicted")}
        )
    )
    outcome = F.when(F.isnull("actual"), "no_truth").when(
        F.isnull("called"), "no_prediction"
    )
    for cell, condition in confusion.CONFUSION_CELLS.items():
        outcome = outcome.when(F.expr(condition), cell)
    return latest_df.withColumn("outcome", outcome)


def compare_to_baseline(outcomes: DataFrame, baseline_model: str) -> DataFrame:
    """Compare each model's correctness to the baseline's on records both scored in a run, given :func:`get_latest_outcomes`."""
    is_baseline = F.col("model_name") == baseline_model
    # A record has at most one latest prediction per model in a run, so the window partitions are tiny.
    baseline_correct = F.max(F.when(is_baseline, F.col("is_right"))).over(
        Window.partitionBy("row_id", "run_id")
    )
    paired_outcomes = (
        outcomes.withColumn("is_right", F.expr("actual = called"))
        .filter("is_right is not null")
        .withColumn("baseline_right", baseline_correct)
        .filter(~is_baseline & F.isnotnull("baseline_right"))
    )
    return paired_outcomes.groupBy(*RUN_MODEL_KEYS).agg(
        F.count("*").alias("n_common"),
        F.expr("count_if(is_right and baseline_right) as n_both_right"),
        F.expr("count_if(is_right and not baseline_right) as n_only_model_right"),
        F.expr("count_if(not is_right and baseline_right) as n_only_baseline_right"),
        F.expr("count_if(not is_right and not baseline_right) as n_both_wrong"),
        F.expr("count_if(is_right = baseline_right) / count(*) as agreement"),
    )


def score_stability(log_df: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Check, per run and model, that score variance is within a factor of ``tolerance`` of the model's median variance."""
    run_stats = checkpoint(
        log_df.filter(all_finite("score"))
        .groupBy(*RUN_MODEL_KEYS)
        .agg(
            F.count("*").alias("n_scores"),
            F.avg("score").alias("mean_score"),
            F.expr("if(min(score) = max(score), 0, var_pop(score)) as score_variance"),
        )
    )
    medians = quantiles(
        rank_values(run_stats, ["score_variance"], ["model_name"]),
        {"usual_variance": 0.5},
        ["model_name"],
    )
    median = F.col("usual_variance")
    joined = join_group_summary(
        run_stats, medians.select("model_name", median), ["model_name"]
    ).select(*run_stats.columns, median)
    return joined.withColumn(
        "stable",
        F.col("score_variance").between(median / tolerance, median * tolerance),
    )


def check_log_integrity(
    log_df: DataFrame, records: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Count missing, duplicate and invalid predictions per run and expected model, expecting one per record in the run."""
    flagged = log_df.select(
        "run_id",
        "row_id",
        F.array_position(F.lit(list(model_names)), F.col("model_name")).alias(
            "model_no"
        ),
        is_positive("predicted").isNull().alias("n_bad_label"),
        (~all_finite("score")).alias("n_bad_score"),
    )
    parts = lookup_join_parts(
        flagged,
        records.select("row_id", F.lit(True).alias("is_known")),
        ["row_id"],
        "left",
    )
    models = dict(enumerate(model_names, start=1))
    error_cols = ("n_bad_label", "n_bad_score", "n_unknown")
    count_exprs = [
        *(F.expr(f"count_if(model_no = {i}) as n_logged_{i}") for i in models),
        *(
            F.expr(f"count_if(model_no = {i} and {column}) as {column}_{i}")
            for i in models
            for column in error_cols
        ),
    ]
    grouped = (
        part.withColumn("n_unknown", F.isnull("is_known")).groupBy("run_id", "row_id")
        for part in parts
    )
    per_record = reduce(
        DataFrame.unionByName, (part.agg(*count_exprs) for part in grouped)
    )
    per_model = [
        F.struct(
            F.lit(name).alias("model_name"),
            F.expr("count(*) as n_expected"),
            F.expr(f"sum(n_logged_{i}) as n_logged"),
            F.expr(f"count_if(n_logged_{i} = 0) as n_missing"),
            F.expr(f"sum(greatest(n_logged_{i} - 1, 0)) as n_repeated"),
            *(F.expr(f"sum({column}_{i}) as {column}") for column in error_cols),
        )
        for i, name in models.items()
    ]
    summary = (
        per_record.groupBy("run_id")
        .agg(F.array(*per_model).alias("models"))
        .select("run_id", F.inline("models"))
    )
    return summary.withColumn(
        "intact", F.greatest("n_missing", "n_repeated", *error_cols) == 0
    )


def predictions_before_labels(
    predictions: DataFrame, messages: DataFrame, max_delay_days: int
) -> DataFrame:
    """Count, per label message and model, total and correct predictions for its record in the prior ``max_delay_days``.

    Both inputs have ``row_id`` and ``moment``. Predictions also have ``model_name`` and ``called``, and messages have
    ``message_id`` and ``actual``. A range join would produce too many pairs for frequently scored records, so this
    uses a sweep line: each prediction emits a start and an end event on its record's timeline, and each message
    reads the running total of predictions active at its timestamp.
    """
    prediction_counts = checkpoint(
        lookup_join(predictions, messages.select("row_id").distinct(), ["row_id"])
        .groupBy("row_id", "model_name", "moment")
        .agg(F.count("*").alias("n_calls"), F.count_if("called").alias("n_high"))
    )
    # Events with equal timestamps sort as start (step 0), message (1), end (2), so both bounds are inclusive.
    start = "moment, 0, n_calls, n_high"
    end = f"moment + interval {max_delay_days} days, 2, -n_calls, -n_high"
    deltas = prediction_counts.selectExpr(
        "row_id", "model_name", f"stack(2, {start}, {end}) as (moment, step, n, n_high)"
    )
    # Each set holds at most one entry per deployed model, however often the record was scored.
    models_by_record = prediction_counts.groupBy("row_id").agg(
        F.collect_set("model_name").alias("model_names")
    )
    label_events = lookup_join(messages, models_by_record, ["row_id"]).selectExpr(
        "row_id",
        "explode(model_names) as model_name",
        "moment",
        "1 as step",
        "message_id",
        "actual",
    )
    timeline = deltas.unionByName(label_events, allowMissingColumns=True)
    totals = running_totals(
        timeline,
        ["row_id", "model_name"],
        ["moment", "step", "message_id"],
        ["n", "n_high"],
    )
    return totals.filter("step = 1 and n_before > 0").selectExpr(
        "message_id",
        "model_name",
        "row_id",
        "actual",
        "n_before as n_predictions",
        "if(actual, n_high_before, n_before - n_high_before) as n_correct",
    )

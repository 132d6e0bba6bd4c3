"""Rule-based routing of rows to the models that score them."""

from collections.abc import Collection, Sequence
from dataclasses import astuple, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.labels import INCOME
from tabwright.functions.values import all_finite, known_number
from tabwright.models.scoring import margins, with_prediction
from tabwright.models.terms import Model
from tabwright.specs import Classes, Route

NO_ROUTE = "no_usable_model"


def select_validated_routes(
    examples: DataFrame, models: Sequence[Model], routes: Sequence[Route], default: str
) -> list[Route]:
    """Validate routes against labelled rows with finite features and the boolean label ``actual``.

    A route keeps its model only if it matches some examples and that model is at least as accurate on them
    as the ``default`` model; otherwise it is reassigned to the default. Routes after the first default route are
    fallbacks for rows the default cannot score, and are sorted by descending accuracy.
    """
    model_index = {model.name: i for i, model in enumerate(models)}
    routes = [route for route in routes if route.model_name in model_index]
    default_idx = next(
        (i for i, route in enumerate(routes) if route.model_name == default), None
    )
    if default_idx is None:
        return routes

    def compute_accuracies(route: Route) -> Column:
        correct_flags = (
            (F.col("_margins")[model_index[name]] > 0) == F.col("actual")
            for name in (route.model_name, default)
        )
        return F.array(
            *(
                F.avg(F.when(F.expr(route.condition), flag.cast("int")))
                for flag in correct_flags
            )
        )

    accuracies = (
        examples.withColumn("_margins", margins(models))
        .select(*map(compute_accuracies, routes))
        .first()
    )
    evaluated = list(zip(routes, accuracies, strict=True))
    primary = [
        (
            route
            if accuracy is not None and accuracy >= default_accuracy
            else replace(route, model_name=default)
        )
        for route, (accuracy, default_accuracy) in evaluated[: default_idx + 1]
    ]
    return primary + [
        route
        for route, _ in sorted(
            evaluated[default_idx + 1 :], key=lambda pair: -(pair[1][0] or 0)
        )
    ]


def route_predictions(
    df: DataFrame,
    models: Sequence[Model],
    routes: Sequence[Route],
    margin_models: Collection[str] = (),
    classes: Classes = INCOME,
) -> DataFrame:
    """Add ``reason``, ``model_name``, ``margin``, ``score`` and ``predicted`` from the first matching route.

    A route matches if its condition is true, its model is in ``models`` and that model's features are
    finite in the row. Conditions treat NaN as null. Unmatched rows are kept with a null prediction.
    ``score_kind`` indicates whether a row's score is a ``probability`` or a ``margin``.
    """
    model_index = {model.name: i for i, model in enumerate(models)}
    route_expr = F.expr(
        f"named_struct('reason', '{NO_ROUTE}', 'model_name', string(null), 'margin', double(null))"
    )
    for reason, name, condition in map(astuple, reversed(routes)):
        if name in model_index:
            is_match = F.expr(condition) & all_finite(
                *sorted(models[model_index[name]].features)
            )
            margin = F.col("_margins")[model_index[name]]
            result = F.struct(
                F.lit(reason).alias("reason"),
                F.lit(name).alias("model_name"),
                margin.alias("margin"),
            )
            route_expr = F.when(is_match, result).otherwise(route_expr)
    # Replace NaN with null: Spark orders NaN above every number, so it would satisfy conditions like ``amount > 0``.
    nan_to_null = {
        name: F.expr(known_number(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    prepared_df = df.withColumns(
        {"_row": F.struct(*df.columns), "_margins": margins(models)}
    ).withColumns(nan_to_null)
    routed_df = prepared_df.withColumn("_choice", route_expr).select(
        "_row.*", "_choice.*"
    )
    model_col = F.col("model_name")
    score_kind = F.when(model_col.isin(list(margin_models)), "margin").when(
        model_col.isNotNull(), "probability"
    )
    return with_prediction(routed_df, margin_models, classes).withColumn(
        "score_kind", score_kind
    )

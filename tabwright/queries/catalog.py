"""Look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabwright.queries import (
    cleaning,
    evaluation,
    features,
    ingestion,
    monitoring,
    quality,
    reports,
    scoring,
    streams,
    training,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    quality,
    cleaning,
    features,
    training,
    scoring,
    evaluation,
    monitoring,
    reports,
    streams,
    workflows,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB statement, or None if the query cannot be expressed in SQL."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)

"""The common representation for storing and scoring all models: a sum of conditional terms.

A linear model has an intercept and one term per feature. A tree ensemble has one term per leaf, with the path to
that leaf as its conditions. Terms are stored as a plain Parquet table that any engine can read.
"""

import logging
import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict
from functools import partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabwright.session import collect_bounded, run_concurrently, create_small_df
from tabwright.sources.locations import Location, current_version, resolve_input_path
from tabwright.specs import BoostingSpec, ModelSpec

log = logging.getLogger(__name__)

TERMS_DDL = (
    "term_id bigint, model_name string, tree_no int, feature string, weight double, "
    "conditions array<struct<feature: string, above: double, up_to: double>>"
)

# Spark config key and its default. Models are serialized to every task, so their size is checked on load.
MAX_MODEL_TERMS = ("spark.tabwright.maxModelTerms", "500000")


class Condition(NamedTuple):
    """The range predicate ``above < value <= up_to``. A bound of None means unbounded."""

    feature: str | None
    above: float | None = None
    up_to: float | None = None


class Term(NamedTuple):
    """Adds ``weight``, multiplied by ``feature`` if set, to the margin of rows that satisfy all conditions."""

    weight: float
    feature: str | None = None
    conditions: tuple[Condition, ...] = ()
    tree_no: int = 0

    @property
    def features(self) -> set[str | None]:
        condition_features = {condition.feature for condition in self.conditions}
        return (
            condition_features
            if self.feature is None
            else condition_features | {self.feature}
        )


class Model(NamedTuple):
    """A named classifier that predicts the positive class when the sum of its terms is greater than 0."""

    name: str
    terms: tuple[Term, ...]

    @property
    def features(self) -> set[str | None]:
        return set().union(*(term.features for term in self.terms))

    def defect(self, available_features: Collection[str]) -> str | None:
        """Return the reason this model cannot score a table with ``available_features``, or None if it can."""
        missing_features = sorted(map(repr, self.features - set(available_features)))
        if missing_features:
            return f"needs features that the table lacks: {', '.join(missing_features)}"
        values = [term.weight for term in self.terms]
        values += [
            bound
            for term in self.terms
            for _, *bounds in term.conditions
            for bound in bounds
        ]
        if not all(value is None or math.isfinite(value) for value in values):
            return "holds NaN or infinity"
        return None


def collect_model_parts(
    df: DataFrame, description: str, per_term: int = 1
) -> list[Row]:
    """Collect model terms or tree nodes to the driver, enforcing the configured size limit."""
    limit = int(df.sparkSession.conf.get(*MAX_MODEL_TERMS))
    return collect_bounded(
        df, per_term * limit, f"{description} (see the setting {MAX_MODEL_TERMS[0]})"
    )


def models_from_terms(terms_df: DataFrame) -> list[Model]:
    """Build models from a terms table, sorted by name."""
    rows = sorted(
        collect_model_parts(terms_df, "model terms"),
        key=lambda r: (r.model_name, r.term_id),
    )
    return [
        Model(name, tuple(map(_term_from_row, group)))
        for name, group in groupby(rows, key=lambda r: r.model_name)
    ]


def _term_from_row(row: Row) -> Term:
    conditions = tuple(
        (
            Condition(None)
            if condition is None
            else Condition(condition.feature, condition.above, condition.up_to)
        )
        for condition in row.conditions or ()
    )
    return Term(row.weight, row.feature, conditions, row.tree_no)


def read_models(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> list[Model]:
    """Read models from a terms table or a training job's output directory, optionally filtered by name."""
    input_dir = current_version(spark, path) or resolve_input_path(spark, path)
    terms_df = spark.read.parquet(
        *(table.path for table in input_dir.glob("model_*/terms") or [input_dir])
    )
    return models_from_terms(
        terms_df
        if names is None
        else terms_df.filter(F.col("model_name").isin(list(names)))
    )


def split_usable_models(
    models: Iterable[Model], features: Collection[str]
) -> tuple[list[Model], dict[str, str]]:
    """Return the models usable with ``features`` and the defects of the rest by name, logging each defect."""
    usable_models, defects = [], {}
    for model in models:
        if defect := model.defect(features):
            log.warning("Model %r is left out: it %s.", model.name, defect)
            defects[model.name] = defect
        else:
            usable_models.append(model)
    return usable_models, defects


def load_models(
    spark: SparkSession,
    path: str,
    features: Collection[str],
    names: Sequence[str] | None = None,
) -> list[Model]:
    """Read the models usable with ``features``, logging and skipping the rest."""
    return split_usable_models(read_models(spark, path, names), features)[0]


def sanitize_model_name(model_name: str) -> str:
    """Percent-encode a model name for safe use in a file name."""
    return quote(model_name, safe="")


def save_models(
    output_dir: Location, specs: Sequence[ModelSpec], models: Sequence[Model]
) -> None:
    """Write a ``model_<name>`` directory per model with its ``terms`` table and ``model.json`` metadata."""

    def save_model(spec: ModelSpec, model: Model) -> None:
        model_dir = output_dir / f"model_{sanitize_model_name(model.name)}"
        rows = [
            (
                i,
                model.name,
                term.tree_no,
                term.feature,
                term.weight,
                list(map(Condition._asdict, term.conditions)),
            )
            for i, term in enumerate(model.terms)
        ]
        create_small_df(output_dir.spark, rows, TERMS_DDL).coalesce(1).write.parquet(
            f"{model_dir}/terms"
        )
        metadata = {
            "model_name": model.name,
            "kind": spec.kind,
            "features": spec.features,
        }
        (model_dir / "model.json").write_json(
            metadata | (asdict(spec.boosting) if spec.kind == "boosted_trees" else {})
        )

    run_concurrently(
        output_dir.spark,
        *(partial(save_model, *pair) for pair in zip(specs, models, strict=True)),
    )


def read_specs(input_dir: Location) -> dict[str, ModelSpec]:
    """Read the model specs written by :func:`save_models`, keyed by model name."""
    specs = {}
    for metadata in map(Location.read_json, input_dir.glob("model_*/model.json")):
        name = metadata.pop("model_name")
        kind = metadata.pop("kind")
        features = tuple(metadata.pop("features"))
        specs[name] = ModelSpec(name, kind, features, BoostingSpec(**metadata))
    return specs

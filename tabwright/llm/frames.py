"""DataFrame steps that the corpus operators share."""

import uuid
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.joins import fits_broadcast
from tabwright.sources.locations import Location
from tabwright.sources.tables import write_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Counts over a bounded sample are ranked in this many tasks, since each sends its best rows to a single one.
SAMPLE_TASKS = 16

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Where the innermost :func:`staged` step that is running keeps its tables.
_WORKSPACE: ContextVar[Location | None] = ContextVar("workspace", default=None)


def sanitize_text(column: str = "text") -> Column:
    """A text column as valid UTF-8, with null read as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def eval_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def document_key() -> dict[str, Column]:
    """What tells documents apart. The hash of the text matters only where an id is null or used twice."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_key": F.hash(F.col("text").cast("string")),
    }


def select_keyed_texts(docs: DataFrame, *others: Column) -> DataFrame:
    """Narrow documents down to their key, their text and the given columns."""
    key = (column.alias(name) for name, column in document_key().items())
    return docs.select(*key, sanitize_text().alias("text"), *others)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return a scan of them.

    Later steps restart from the table if executors are lost, so the shuffle files behind it are freed at once.
    """
    folder = _WORKSPACE.get() or Location.temporary(rows.sparkSession, purpose)
    settings = rows.sparkSession.conf
    before = settings.get(_SHUFFLE_CLEANUP)
    settings.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_table(rows, folder / f"{purpose}{temp_column_name()}")
    finally:
        settings.set(_SHUFFLE_CLEANUP, before)


def staged(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame :func:`stage` its result, and then remove the tables that it staged on the way."""

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        purpose = step.__name__.strip("_")
        with (
            _WORKSPACE.get() or Location.temporary(rows.sparkSession, purpose)
        ).workspace() as own:
            outer = _WORKSPACE.set(own)
            try:
                result = step(rows, *arguments, **options)
            finally:
                _WORKSPACE.reset(outer)
            return materialize(result, purpose)

    return run


def temp_column_name() -> str:
    """A column name that no input has."""
    return f"_{uuid.uuid4().hex}"


def flatten_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    packed = temp_column_name()
    rows = rows.withColumn(packed, struct)
    return rows.withColumns(
        {name: F.col(packed)[name] for name in rows.schema[packed].dataType.names}
    ).drop(packed)


def join_results(
    rows: DataFrame, results: DataFrame, key: Mapping[str, Column], sparse: bool = True
) -> DataFrame:
    """Add the columns of ``results``, which has at most one row per key, to ``rows``; null where it has none.

    ``key`` maps the key columns of ``results`` to their values in ``rows``. Null matches null. ``sparse``
    results concern only some of the rows and should be staged: if they measure small, ``rows`` are not shuffled.
    """
    own = temp_column_name()
    packed = temp_column_name()
    # With the key worked out ahead of the join, a text that is needed only for its hash is not shuffled.
    keyed = rows.withColumn(
        own, F.struct(*(value.alias(name) for name, value in key.items()))
    )
    matches = [F.col(own)[name].eqNullSafe(F.col(packed)[name]) for name in key]
    table = results.select(F.struct("*").alias(packed))
    joined = keyed.join(
        F.broadcast(table) if sparse and fits_broadcast(results) else table,
        matches,
        "left",
    )
    added = {name: F.col(packed)[name] for name in results.columns if name not in key}
    return joined.withColumns(added).drop(own, packed)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` documents (``text``, ``label``), drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. Nulls in either are ignored, and of several labels or texts under one
    id the greatest counts. Only the drawn ids are broadcast, so no other text is shuffled.
    """
    known = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    present = materialize(
        known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled-ids"
    )
    # Hashes far too high to be among the lowest are dropped first, so that few rows meet in the final ranking.
    chance = F.xxhash64("doc_id") / 2.0**64 + 0.5
    drawn = (
        present.filter(chance * present.count() <= 2 * max_rows + 100)
        .orderBy(chance, "doc_id")
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    return materialize(examples, "labelled-sample")

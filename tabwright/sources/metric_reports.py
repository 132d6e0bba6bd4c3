"""Read metrics files: one JSON object per evaluation run, mapping model names to their metrics.

Files are parsed with Python's ``json`` module in Arrow batches. Spark's built-in JSON functions are unsuitable:
they convert an unquoted ``NaN`` to the string ``"NaN"``, accept text after the closing brace and keep both
values of a duplicate key, any of which would change a quality gate result.
"""

import json
import math
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabwright.session import register_pickle_by_value, repartition_if_small
from tabwright.sources.locations import current_version, resolve_input_path

_DECIMAL = re.compile(r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *")

# Maps each metric column name to its JSON key in a classification report.
CLASS_METRIC_KEYS = {
    "class_precision": "precision",
    "class_recall": "recall",
    "class_f1": "f1-score",
    "support": "support",
}


class _NonFiniteLiteral(str):
    """An unquoted ``NaN`` or infinity literal, stored as a string so that it serializes to valid JSON."""


def _finite_float_or_none(value: Any) -> float | None:
    return value if isinstance(value, float) and math.isfinite(value) else None


def _parse_metric(value: Any) -> float | None:
    """Parse a number of any magnitude, a non-finite literal or a decimal string. Return ``None`` for anything else."""
    is_numeric_text = isinstance(value, str) and (
        isinstance(value, _NonFiniteLiteral) or _DECIMAL.fullmatch(value)
    )
    return float(value) if is_numeric_text or isinstance(value, float) else None


def _parse_finite_metric(value: Any) -> float | None:
    return _finite_float_or_none(_parse_metric(value))


def _to_valid_json(model: dict) -> str:
    """Serialize to valid JSON. Numbers that overflow a double become ``"Infinity"``, as the unquoted literal does."""
    text = json.dumps(model)
    return (
        json.dumps(json.loads(text, parse_constant=str)) if "Infinity" in text else text
    )


def _parse_nan_only(constant: str) -> _NonFiniteLiteral:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON.")
    return _NonFiniteLiteral(constant)


def _class_entries(model: dict) -> list[tuple]:
    report = model.get("classification_report")
    overall_metrics = (
        _finite_float_or_none(model.get("accuracy")),
        _finite_float_or_none(model.get("roc_auc")),
    )
    return [
        (
            _escape_surrogates(name),
            *(
                _finite_float_or_none(entry.get(key))
                for key in CLASS_METRIC_KEYS.values()
            ),
            *overall_metrics,
        )
        for name, entry in (report.items() if isinstance(report, dict) else ())
        if isinstance(entry, dict)
    ]


def _escape_surrogates(key: str) -> str:
    """Escape unpaired surrogates, which JSON allows but a UTF-8 column cannot store."""
    return key.encode(errors="backslashreplace").decode()


_ENTRY_FIELDS = ", ".join(
    f"{name}: double" for name in (*CLASS_METRIC_KEYS, "accuracy", "roc_auc")
)

# Fields that can be extracted from a model's JSON object: field name -> (Spark type, extractor).
_FIELDS = {
    "accuracy": ("double", lambda model: _parse_finite_metric(model.get("accuracy"))),
    "f1_macro": ("double", lambda model: _parse_finite_metric(model.get("f1_macro"))),
    "roc_auc": ("double", lambda model: _parse_finite_metric(model.get("roc_auc"))),
    "f1_as_given": ("double", lambda model: _parse_metric(model.get("f1_macro"))),
    "entries": (f"array<struct<entry_name: string, {_ENTRY_FIELDS}>>", _class_entries),
    "metrics_json": ("string", _to_valid_json),
}


def _decode(
    body: str | None, fields: tuple[str, ...], bare_infinities: bool
) -> list[tuple] | None:
    try:
        report = json.loads(
            body or "",
            parse_int=float,
            parse_constant=_NonFiniteLiteral if bare_infinities else _parse_nan_only,
        )
    except (ValueError, RecursionError):
        return None
    if not isinstance(report, dict) or not all(
        isinstance(model, dict) for model in report.values()
    ):
        return None
    models = {_escape_surrogates(name): model for name, model in report.items()}
    return [
        (name, *(_FIELDS[field][1](model) for field in fields))
        for name, model in models.items()
    ]


def decode_reports(
    reports_df: DataFrame, *fields: str, bare_infinities: bool = False
) -> DataFrame:
    """Replace ``body`` with ``models``, an array of structs holding ``model_name`` and the requested fields.

    ``models`` is null unless the body is a single JSON object whose values are all objects. An unquoted
    ``NaN`` is always accepted; an unquoted ``Infinity`` or ``-Infinity`` requires ``bare_infinities``.
    """
    register_pickle_by_value()
    fields_ddl = ", ".join(
        ["model_name: string", *(f"{field}: {_FIELDS[field][0]}" for field in fields)]
    )
    spark_type = DataType.fromDDL(f"array<struct<{fields_ddl}>>")
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def decode(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(body.as_py(), fields, bare_infinities) for body in bodies],
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and decode each body repeatedly.
    return (
        repartition_if_small(reports_df, "report_id")
        .withColumn("models", decode.asNondeterministic()("body"))
        .drop("body")
    )


def explode_report_models(reports_df: DataFrame, *fields: str) -> DataFrame:
    """Explode each valid report into one row per model, with the report's other columns and the requested fields."""
    return (
        decode_reports(reports_df, *fields)
        .select("*", F.inline("models"))
        .drop("models")
    )


def read_report_files(
    spark: SparkSession, path: str, file_name: str = "metrics.json"
) -> DataFrame:
    """Read a single metrics file, or all files named ``file_name`` under a directory, as one row per report.

    For a versioned evaluation output, only the current version is read; superseded and incomplete runs are skipped.
    ``report_id`` is a hash of the file path and ``run_id`` is a hash of its parent directory.
    """
    location = current_version(spark, path) or resolve_input_path(spark, path)
    reader = (
        spark.read
        if location.is_file()
        else spark.read.options(pathGlobFilter=file_name)
    )
    return reader.text(
        location.path, wholetext=True, recursiveFileLookup=True
    ).selectExpr(
        "xxhash64(_metadata.file_path) as report_id",
        "xxhash64(regexp_replace(_metadata.file_path, '[^/]*$', '')) as run_id",
        "convert_timezone('UTC', cast(_metadata.file_modification_time as timestamp_ntz)) as written_at",
        "value as body",
    )

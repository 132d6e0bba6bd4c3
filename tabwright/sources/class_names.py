"""Persist the two class names with each stage's output so that downstream stages do not need them configured."""

from pyspark.sql import SparkSession

from tabwright.functions.labels import INCOME
from tabwright.sources.locations import Location, current_version, resolve_input_path
from tabwright.specs import Classes

_FILE = "classes.json"


def save_classes(output_dir: Location, classes: Classes) -> None:
    (output_dir / _FILE).write_json(classes._asdict())


def read_classes(spark: SparkSession, path: str) -> Classes:
    """Read the class names saved with an output. Plain tables have none and default to the census income classes."""
    class_files = (
        current_version(spark, path) or resolve_input_path(spark, path)
    ).glob(_FILE)
    return Classes(**class_files[0].read_json()) if class_files else INCOME

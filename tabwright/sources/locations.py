"""Hadoop file system paths and versioned output directories.

Jobs never overwrite their output in place. Each run writes a new directory (``<output>/v000001``,
``<output>/v000002`` and so on) and marks it as published once all writes have completed.
Readers use the latest published version. A rerun therefore replaces all of a job's tables atomically,
a failed run leaves the current version unchanged, and readers never see partial writes.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from tabwright.errors import MissingInputError
from tabwright.session import new_scratch_path

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = re.compile(r"v(\d{6,})")


class Location:
    """A file or directory accessed through the Spark session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: Any):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._path.toString()

    @classmethod
    def temporary(cls, spark: SparkSession, prefix: str) -> "Location":
        """Create a unique temporary directory under the shared directory, deleted when the application exits."""
        temp_dir = cls(spark, new_scratch_path(spark, prefix))
        temp_dir._files.mkdirs(temp_dir._path)
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def workspace(self) -> Iterator["Location"]:
        """Yield a staging subdirectory that readers ignore, then delete it along with any remaining contents."""
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        staging_dir._files.mkdirs(staging_dir._path)
        try:
            yield staging_dir
        finally:
            staging_dir._files.delete(staging_dir._path, True)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list["Location"]:
        """Return the paths under this directory that match ``pattern``, or an empty list if it is not a directory."""
        entries = (
            self._files.globStatus((self / pattern)._path)
            if self._files.isDirectory(self._path)
            else []
        )
        return [
            Location(self.spark, entry.getPath().toString()) for entry in entries or []
        ]

    def move_to(self, target: "Location") -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}.")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write ``value`` as a small, indented JSON document."""
        stream = self._files.create(self._path)
        try:
            stream.write(
                json.dumps(value, indent=2, ensure_ascii=False).encode() + b"\n"
            )
        finally:
            stream.close()


def _version_numbers(output: Location) -> list[int]:
    matches = (
        _VERSION_PATTERN.fullmatch(version_dir.name)
        for version_dir in output.glob("v[0-9]*")
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def current_version(spark: SparkSession, output_dir: str) -> Location | None:
    """Return the latest published version of an output directory, or ``None`` if there is none."""
    output = Location(spark, output_dir)
    versions = (output / f"v{number:06d}" for number in _version_numbers(output))
    return next(
        (version for version in versions if (version / _PUBLISHED_MARKER).exists()),
        None,
    )


@contextmanager
def new_version(spark: SparkSession, output_dir: str) -> Iterator[Location]:
    """Yield the next version directory and publish it if the block exits without an error."""
    output = Location(spark, output_dir)
    version = output / f"v{max(_version_numbers(output), default=0) + 1:06d}"
    yield version
    (version / _PUBLISHED_MARKER).write_json(
        {"application": spark.sparkContext.applicationId}
    )


def resolve_input_path(spark: SparkSession, path: str) -> Location:
    """Return ``path`` if it exists, otherwise resolve ``<output>/<name>`` against the output's current version."""
    location = Location(spark, path)
    if location.exists():
        return location
    version = current_version(spark, location.parent.path)
    if version is not None and (version / location.name).exists():
        return version / location.name
    raise MissingInputError(f"Input not found: {path}")

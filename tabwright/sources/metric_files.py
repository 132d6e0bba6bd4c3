"""Write metrics files without collecting per-class metrics to the driver, since label cardinality is unbounded."""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import create_small_df
from tabwright.sources.locations import Location
from tabwright.sources.metric_reports import CLASS_METRIC_KEYS


@dataclass(frozen=True)
class ClassReportPlaceholder:
    """Placeholder for a model's classification report in a JSON document."""

    model_name: str
    accuracy: float


def write_metric_files(
    output_dir: Location, documents: Mapping[str, dict], report_df: DataFrame
) -> None:
    """Write each document under its file name, filling every :class:`ClassReportPlaceholder` from ``report_df``.

    ``report_df`` is the output of ``build_classification_report``.
    """
    template_rows = [
        (file_no, *fragment)
        for file_no, document in enumerate(documents.values())
        for fragment in _split_at_placeholders(document)
    ]
    template_df = create_small_df(
        output_dir.spark,
        template_rows,
        "file_no int, place int, model_name string, line string",
    )
    metrics = F.struct(
        *(F.col(column).alias(key) for column, key in CLASS_METRIC_KEYS.items())
    )
    entry_json = F.regexp_replace(
        F.to_json(F.create_map("entry_name", metrics)), r"\A\{|\}\z", ""
    )
    entries_df = report_df.join(
        F.broadcast(template_df.drop("line")), "model_name"
    ).select(
        "file_no",
        "place",
        "is_average",
        "entry_name",
        F.concat(F.lit("      , "), entry_json).alias("line"),
    )
    lines_df = (
        template_df.drop("model_name")
        .unionByName(entries_df, allowMissingColumns=True)
        .repartition("file_no")
    )
    sorted_df = lines_df.sortWithinPartitions(
        "file_no", "place", "is_average", "entry_name"
    ).select("file_no", "line")
    with output_dir.workspace() as staging_dir:
        writer = sorted_df.write.partitionBy("file_no").option("maxRecordsPerFile", 0)
        writer.text(f"{staging_dir}/files", compression="none")
        for file_no, file_name in enumerate(documents):
            (part_file,) = staging_dir.glob(f"files/file_no={file_no}/part-*")
            part_file.move_to(output_dir / file_name)


def _split_at_placeholders(document: dict) -> Iterator[tuple[int, str | None, str]]:
    """Serialize a document and split it where each model's report entries are to be inserted.

    Yields ``(position, model_name, fragment)``. The model name is ``None`` for the final fragment.
    """
    marker, model_names = uuid.uuid4().hex, []

    def encode_placeholder(placeholder: ClassReportPlaceholder) -> dict:
        model_names.append(placeholder.model_name)
        return {"accuracy": placeholder.accuracy, marker: None}

    fragments = re.split(
        rf',\s*"{marker}": null\n',
        json.dumps(document, indent=2, ensure_ascii=False, default=encode_placeholder),
    )
    for position, (model_name, fragment) in enumerate(
        zip_longest(model_names, fragments)
    ):
        yield position, model_name, fragment

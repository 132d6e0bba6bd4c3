"""Check that Parquet rows get positional row IDs without being staged."""

import pandas as pd
import pytest

from tabwright.plans.ingest import ingest_unkeyed_tables
from tabwright.sources import positional
from tabwright.sources.tables import read_table
from tests.support import settings


def test_assigns_row_ids_across_file_splits_without_staging(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "x").mkdir()
    for part, ages in {2: range(700), 10: range(700, 1000)}.items():
        pd.DataFrame({"age": ages}).to_parquet(
            tmp_path / "x" / f"part.{part}.parquet", row_group_size=90
        )
    pd.DataFrame({"class": list(map(str, range(1000)))}).to_parquet(
        tmp_path / "y.parquet", row_group_size=130
    )
    monkeypatch.setattr(
        positional,
        "stage_table",
        lambda *_: pytest.fail("The rows were written twice."),
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        ingest_unkeyed_tables(
            spark, f"{tmp_path}/x", f"{tmp_path}/y.parquet", f"{tmp_path}/out"
        )

    ingested_df = read_table(spark, f"{tmp_path}/out/features").join(
        read_table(spark, f"{tmp_path}/out/labels"), "row_id"
    )
    assert sorted(ingested_df.select("row_id", "age", "income").collect()) == [
        (i, i, str(i)) for i in range(1000)
    ]

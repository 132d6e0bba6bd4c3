from dataclasses import replace

import pandas as pd
import pytest

from tabwright import census
from tabwright.functions.labels import INCOME
from tabwright.plans.workflow import (
    STAGE_NAMES,
    Settings,
    read_gate_results,
    run_stages,
    stages_from_lines,
)
from tabwright.sources.locations import new_version
from tabwright.sources.tables import read_table
from tabwright.specs import BoostingSpec, ColumnSpec, EncodingSpec, ModelSpec, TableSpec

FAST_SETTINGS = Settings(
    models=(
        replace(census.GLOBAL_MODEL, boosting=BoostingSpec(n_trees=2)),
        census.TIME_LINEAR,
    )
)


def test_only_incomplete_or_stale_stages_run(spark, small_data, tmp_path):
    lines_dir = tmp_path / "lines"
    work_dir = str(tmp_path / "work")
    source_pdf = pd.read_parquet(f"{small_data}/source_lines.parquet")
    lines_dir.mkdir()
    source_pdf[:400].to_parquet(lines_dir / "first.parquet")

    def build_stages(**overrides):
        return stages_from_lines(
            str(lines_dir), work_dir, replace(FAST_SETTINGS, **overrides)
        )

    def fail_mid_write(spark, _, output_dir, **settings):
        with new_version(spark, output_dir) as version:
            spark.range(1).write.parquet(f"{version}/train_features")
            raise RuntimeError("stopped")

    failing_stages = [
        replace(stage, job=fail_mid_write) if stage.name == "features" else stage
        for stage in build_stages()
    ]
    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(spark, failing_stages)
    assert run_stages(spark, build_stages()) == [
        "features",
        "train",
        "evaluate",
        "gate",
    ]
    gate_results = read_gate_results(spark, work_dir).collect()

    assert run_stages(spark, build_stages()) == []
    assert sorted(read_gate_results(spark, work_dir).collect()) == sorted(gate_results)

    assert run_stages(spark, build_stages(min_f1=0.1)) == ["gate"]
    assert not all(row.passed for row in gate_results)
    assert all(row.passed for row in read_gate_results(spark, work_dir).collect())

    assert run_stages(spark, build_stages(models=(census.TIME_LINEAR,))) == [
        "train",
        "evaluate",
        "gate",
    ]

    n_ingested = read_table(spark, f"{work_dir}/ingest/features").count()
    source_pdf[400:].to_parquet(lines_dir / "second.parquet")
    assert run_stages(spark, build_stages(models=(census.TIME_LINEAR,))) == list(
        STAGE_NAMES
    )
    assert read_table(spark, f"{work_dir}/ingest/features").count() > n_ingested


@pytest.mark.parametrize(
    ("low", "high", "classes"),
    [
        ("<=50K", ">50K", INCOME),
        ("no", "yes", None),
        ("stays", "leaves", ("stays", "leaves")),
    ],
)
def test_custom_dataset_requires_only_its_own_specs(
    spark, tmp_path, low, high, classes
):
    table = TableSpec(
        (
            ColumnSpec("hourly-pay", "double", above=0),
            ColumnSpec("region", "string", nullable=True),
        )
    )
    encoding = EncodingSpec(scaled=("hourly-pay",), ordinal=("region",))
    model = ModelSpec("pay", "logistic", tuple(encoding.features))
    lines = [
        f"{i / 4},{'north' if i % 3 else '?'},{high + '.' if i > 140 else low}"
        for i in range(200)
    ]
    (tmp_path / "download.csv").write_text(
        "\n".join(["pay,region,class", *lines, *lines[:20]])
    )
    settings = Settings(
        text_files=True,
        table=table,
        classes=classes,
        encoding=encoding,
        models=(model,),
    )

    run_stages(
        spark,
        stages_from_lines(f"{tmp_path}/download.csv", f"{tmp_path}/work", settings),
    )

    (result,) = read_gate_results(spark, f"{tmp_path}/work").collect()
    assert (result.model_name, result.n_train, result.n_test, result.passed) == (
        "pay",
        160,
        40,
        True,
    )
    assert result.tp + result.fn == 12

import pytest

from tabwright.errors import InputError, MissingInputError
from tabwright.session import collect_bounded, new_scratch_path, get_shared_dir
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.locations import Location, current_version, new_version
from tabwright.sources.positional import read_text_lines
from tabwright.sources.tables import (
    append_once,
    compute_files_fingerprint,
    read_labels,
    read_table,
    write_table,
)
from tests.support import assert_rows, executed_plan, settings


def test_only_successful_runs_replace_output(spark, tmp_path):
    def write_version(n_rows, fail=False):
        with new_version(spark, str(tmp_path)) as version:
            write_table(spark.range(n_rows), version / "rows")
            if fail:
                raise RuntimeError("stopped")

    write_version(3)
    with pytest.raises(RuntimeError):
        write_version(5, fail=True)
    assert read_table(spark, f"{tmp_path}/rows").count() == 3
    write_version(2)
    assert read_table(spark, f"{tmp_path}/rows").count() == 2


def test_errors_identify_missing_tables_and_columns(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/ids")

    with pytest.raises(MissingInputError, match="nowhere"):
        read_table(spark, f"{tmp_path}/nowhere")
    with pytest.raises(MissingInputError, match="holds no Parquet files"):
        read_table(spark, str(tmp_path))
    with pytest.raises(InputError, match="lacks the columns row_id, income"):
        read_labels(spark, f"{tmp_path}/ids")


def test_read_labels_extracts_first_array_element(spark, tmp_path):
    labels_df = spark.createDataFrame(
        [(1, ["a", "remark"]), (2, []), (3, None)], "row_id long, income array<string>"
    )
    labels_df.write.parquet(f"{tmp_path}/labels")

    assert_rows(
        read_labels(spark, f"{tmp_path}/labels"), [(1, "a"), (2, None), (3, None)]
    )


def test_read_labels_extracts_first_struct_field(spark, tmp_path):
    rows = [(1, ("a", "remark")), (2, (None, "remark")), (3, None)]
    spark.createDataFrame(
        rows, "row_id long, income struct<z: string, a: string>"
    ).write.parquet(f"{tmp_path}/labels")

    assert_rows(
        read_labels(spark, f"{tmp_path}/labels"), [(1, "a"), (2, None), (3, None)]
    )


def test_append_once_is_idempotent_and_compacts_small_batches(spark, tmp_path):
    for batch_id in sorted([*range(10), 1, 3, 9]):
        append_once(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Location(spark, tmp_path),
            batch_id,
        )

    appended_df = read_table(spark, str(tmp_path))

    assert_rows(appended_df, [(batch_id,) for batch_id in range(10)])
    assert len(appended_df.inputFiles()) < 4


def test_keyed_table_keeps_latest_row_across_merges_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    batches = [
        [("a", 2, "first"), ("b", None, "seed")],
        [("a", 1, "late")],
        [("b", 1, None)],
        [("b", 1, "again")],
    ]

    for rows in [
        *batches,
        [("c", 1, "new")],
        [("c", 3, "newer")],
        [("c", 4, "newest")],
    ]:
        table.merge(
            spark.createDataFrame(rows, "key string, version int, value string")
        )

    assert current_version(spark, str(tmp_path)).name == "v000002"
    assert_rows(table.read(), [("a", 2, "first"), ("b", 1, None), ("c", 4, "newest")])


def test_small_deltas_are_compacted_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.put(spark.range(20_000).selectExpr("id as key", "0 as version"))

    for version in range(1, 31):
        table.put(
            spark.range(version % 7, version % 7 + 1, numPartitions=1).selectExpr(
                "id key", f"{version} version"
            )
        )

    assert current_version(spark, str(tmp_path)).name == "v000001"
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 5
    assert_rows(
        read_table(spark, str(tmp_path)).filter("version > 0"),
        [(v % 7, v) for v in range(24, 31)],
    )


@pytest.mark.parametrize(
    ("n_keys", "pushed"), [(3, "In(key"), (500, "LessThanOrEqual(key,499)")]
)
def test_small_update_pushes_key_filter_down_to_scan(spark, tmp_path, n_keys, pushed):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.put(spark.range(1000).selectExpr("id as key", "1 as version"))

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        assert pushed in executed_plan(
            table.newer(spark.range(n_keys).selectExpr("id as key", "2 as version"))
        )


@pytest.mark.parametrize(("limit", "is_small"), [("1000", True), ("10", False)])
def test_small_update_filters_each_scan_with_broadcast_semi_join(
    spark, tmp_path, limit, is_small
):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    table.put(
        spark.range(1000).selectExpr("id as key", "1 as version", "'base' as value")
    )
    table.put(
        spark.range(0, 1000, 2).selectExpr(
            "id as key", "3 as version", "'changed' as value"
        )
    )
    updates_df = spark.range(998, 1001).selectExpr("id as key", "2 as version")

    with settings(
        spark,
        {
            "spark.tabwright.broadcastBytes": limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        newer_df = table.newer(updates_df, ["value"])
        plan = executed_plan(newer_df)

        assert plan.count("LeftSemi, BuildRight") == (
            plan.count("FileScan") if is_small else 0
        )
        assert_rows(newer_df, [(999, 2, "base"), (1000, 2, None)])


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/rows")
    original_fingerprint = compute_files_fingerprint(spark, f"{tmp_path}/rows")

    assert compute_files_fingerprint(spark, f"{tmp_path}/rows") == original_fingerprint
    spark.range(3).write.parquet(f"{tmp_path}/rows", mode="append")
    assert compute_files_fingerprint(spark, f"{tmp_path}/rows") != original_fingerprint


@pytest.mark.parametrize("block_size", ["200", "128m"])
def test_lines_are_numbered_in_file_order_regardless_of_partition_size(
    spark, tmp_path, as_if_large, block_size
):
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    (tmp_path / "b.data").write_text("\n".join(lines[120:]) + "\n")
    (tmp_path / "a.data").write_text("\n".join(lines[:120]) + "\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        lines_df = read_text_lines(spark, str(tmp_path))

    assert_rows(lines_df.drop("batch_id"), enumerate(lines))
    assert_rows(lines_df.groupBy("batch_id").count().drop("batch_id"), [(120,), (180,)])


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert get_shared_dir(spark) == shared_dir and new_scratch_path(
        spark, "x"
    ).startswith(shared_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(InputError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")

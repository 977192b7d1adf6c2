"""Table storage tests: atomic writes, idempotent batches and persistence across sessions."""

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, raise_error, reverse, when

from tests.support import assert_same_rows, create_df, local_path, reopen_warehouse
from tillhouse import Warehouse
from tillhouse.sources import keyed_table
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, shared_folder
from tillhouse.sources.tables import AppendTable, PartitionedTable, VersionedTable

pytestmark = pytest.mark.overlapped

SCHEMA = "n bigint, part string"


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    n = when(col("id") < 99, col("id")).otherwise(raise_error("disk full"))
    return spark.range(100, numPartitions=4).select(
        n.alias("n"), lit("a").alias("part")
    )


def assert_table_rows(warehouse, table, expected_rows):
    reopened = reopen_warehouse(warehouse)
    reopened.open_tables()
    for df in (
        table.read(),
        warehouse.spark.table(table.name),
        reopened.read("silver", "t"),
    ):
        assert_same_rows(df, expected_rows)


def test_append_is_idempotent_and_atomic(spark, warehouse):
    table = warehouse.table(AppendTable, "silver", "t", SCHEMA)
    assert_table_rows(warehouse, table, [])
    for batch_id in ("first", "second", "first"):
        table.append(
            batch_id,
            create_df(spark, [(1, "a")], SCHEMA).withColumn("_origin", lit(batch_id)),
        )
    with pytest.raises(Exception, match="disk full"):
        table.append("third", create_failing_df(spark))
    assert table.batches() == ["first", "second"]
    assert_table_rows(warehouse, table, [(1, "a"), (1, "a")])
    assert_same_rows(
        table.read(_origin="string"), [(1, "a", "first"), (1, "a", "second")]
    )


@pytest.mark.parametrize("kind", [VersionedTable, PartitionedTable])
def test_failed_replace_keeps_previous_rows(spark, warehouse, kind):
    table = warehouse.table(kind, "silver", "t", SCHEMA)
    assert_table_rows(warehouse, table, [])
    table.replace(create_df(spark, [(1, "a")], SCHEMA), merging=["first"])
    with pytest.raises(Exception, match="disk full"):
        table.replace(create_failing_df(spark), merging=["second"])
    assert table.batches() == ["first"]
    assert_table_rows(warehouse, table, [(1, "a")])


@pytest.mark.parametrize("kind", [VersionedTable, PartitionedTable])
def test_replace_removes_stale_rows_and_preserves_reader_snapshots(
    spark, warehouse, kind
):
    table = warehouse.table_starting_as(
        kind, "silver", "t", create_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("part = 'a'"))
    assert_table_rows(warehouse, table, [(1, "a")])
    assert snapshot_df.count() == 2


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    initial_df = create_df(spark, [(1, "kept"), (2, "changed"), (3, "emptied")], SCHEMA)
    table = warehouse.table_starting_as(PartitionedTable, "silver", "t", initial_df)
    original_files = table.read(["kept"]).inputFiles()
    table.replace_partitions(
        ["changed", "emptied"], create_df(spark, [(4, "changed"), (5, "new")], SCHEMA)
    )
    with pytest.raises(ValueError, match="kept"):
        table.replace_partitions(["new"], create_df(spark, [(6, "kept")], SCHEMA))
    assert_table_rows(warehouse, table, [(1, "kept"), (4, "changed"), (5, "new")])
    assert table.read(["kept"]).inputFiles() == original_files


def test_partitioned_table_replace_is_atomic_for_concurrent_readers(spark, warehouse):
    def create_version_df(n):
        return create_df(spark, [(n, "a"), (-n, f"b{n}")], SCHEMA)

    table = warehouse.table_starting_as(
        PartitionedTable, "silver", "t", create_version_df(0)
    )
    with ThreadPoolExecutor(1) as pool:
        for n in range(1, 6):
            write_future = pool.submit(table.replace, create_version_df(n))
            assert spark.table(table.name).agg(count("*"), F.sum("n")).first() == (2, 0)
            while not write_future.done():
                assert spark.catalog.tableExists(table.name)
            write_future.result()


def test_upsert_replaces_all_rows_per_key_including_null_keys(spark, warehouse):
    schema = "n bigint, value string"
    initial_df = create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], schema)
    table = warehouse.table_starting_as(
        KeyedTable, "silver", "t", initial_df, keys=["n"]
    )
    for changes in ([(1, "x"), (3, "y"), (None, "z")], [], [(3, "v"), (3, "v")]):
        table.upsert(create_df(spark, changes, schema))
    expected = [(1, "x"), (2, "c"), (3, "v"), (3, "v"), (None, "z")]
    assert_table_rows(warehouse, table, expected)
    assert_same_rows(
        table.rows_of(create_df(spark, [(3,), (None,), (9,)], "n long")), expected[2:]
    )
    table.fold()
    assert_table_rows(warehouse, table, expected)


def test_key_lookup_reads_one_bucket_and_large_upserts_trigger_compaction(
    spark, warehouse
):
    df = spark.range(20_000).selectExpr("id AS n", "md5(string(id)) AS value")
    table = warehouse.table_starting_as(
        KeyedTable, "silver", "t", df, keys=["n"], bucket_bytes=70_000
    )
    matches_df = table.rows_of(df.filter("n = 77"))
    assert matches_df.collect() == df.filter("n = 77").collect()
    assert len(matches_df.inputFiles()) == 1 and len(table.read().inputFiles()) >= 8
    for predicate in ("n < 10000", "n = 15000"):
        table.upsert(df.filter(predicate).withColumn("value", reverse("value")))
    assert (
        sum(
            label.startswith(keyed_table.CHANGE) for label in table.version().partitions
        )
        == 1
    )
    assert table.read().agg(
        count("*"), expr("count_if(value != md5(string(n)))")
    ).first() == (20_000, 10_001)


def test_small_change_sets_are_merged_without_rewriting_buckets(spark, warehouse):
    table = warehouse.table_starting_as(
        KeyedTable,
        "silver",
        "t",
        create_df(spark, [(9, 9)], "n long, m long"),
        keys=["n"],
    )
    for step in range(keyed_table.MAX_CHANGE_SETS + 1):
        table.upsert(spark.sql(f"SELECT {step % 2}L AS n, {step}L AS m"))
    assert (
        len(table.version().partitions) == 3
        and 1 in table.version().partitions.values()
    )
    assert_same_rows(table.read(), [(9, 9), (step % 2, step), (1 - step % 2, step - 1)])


def test_warehouse_root_allows_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the shop's data"), prefix="quoted_")
    table = warehouse.table_starting_as(
        PartitionedTable, "silver", "t", create_df(spark, [(1, "a")], SCHEMA)
    )
    assert_table_rows(warehouse, table, [(1, "a")])


def test_two_warehouses_cannot_share_schema_names(spark, warehouse, tmp_path):
    warehouse.create_layers()
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).create_layers()


def test_rejects_invalid_schema_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), prefix="my shop.")


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert local_path(file).is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_application_deletes_only_its_own_scratch_files_on_exit(tmp_path):
    (tmp_path / "of another job").touch()
    script = f"""
from tillhouse import build_session
from tillhouse.sources.scratch import materialize
spark = build_session({{"spark.master": "local[1]", "spark.checkpoint.dir": {str(tmp_path)!r}}})
assert materialize(spark.range(3)).count() == 3
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        capture_output=True,
    )
    assert (tmp_path / "of another job").exists() and not list(
        tmp_path.glob("tillhouse-*")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert shared_folder(make_stub_session("local[8]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))

"""Streaming jobs must match the batch result regardless of arrival order or restarts."""

from itertools import permutations
from random import Random

import pytest

from tests import awkward_data
from tests.support import (
    add_to_data_dir,
    assert_matches_sql,
    crash_on_commit,
    local_path,
    reopen_warehouse,
    count_rows_written,
)
from tillhouse import Warehouse
from tillhouse.catalog import JOBS
from tillhouse.feeds import CUSTOMERS, LOCATIONS
from tillhouse.sources.inputs import LANDING_FILES
from tillhouse.streaming.sales import find_stored_hash_matches

pytestmark = pytest.mark.overlapped

FINAL_TABLE_BY_JOB = {
    "stream_bronze_ingest": "rejected_lines",
    "stream_fact_sales": "streamed_fact_sales",
    "stream_daily_sales": "daily_sales",
    "stream_sales_dedup": "distinct_sales",
    "stream_latest_customers": "current_customers",
    "stream_customer_enrichment": "enriched_customers",
}


def split_into_batches(job_name: str, seed: int) -> list[dict]:
    """Randomly split the edge-case tables into three batches. Static tables go entirely in the first."""
    static_tables = {LANDING_FILES}
    if job_name == "stream_fact_sales":
        static_tables = set(awkward_data.TABLES) - {"crm_sales_details"}
    batches = [{}, {}, {}]
    for table, rows in awkward_data.TABLES.items():
        shuffled = Random(seed).sample(rows, len(rows))
        for batch_id, batch in enumerate(batches):
            batch[table] = (
                (rows if batch_id == 0 else [])
                if table in static_tables
                else shuffled[batch_id::3]
            )
    return batches


def delete_checkpoint_commit(warehouse: Warehouse, batch_id: int) -> None:
    """Delete the commit file to simulate a crash just after the sink write, so Spark replays the batch."""
    (commit_file,) = local_path(warehouse.root.uri).glob(
        f"checkpoints/*/commits/{batch_id}"
    )
    commit_file.unlink()
    commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_stream_recovers_from_restarts_and_sink_failure(
    spark, warehouse, tmp_path, name
):
    for batch_id, batch in enumerate(split_into_batches(name, seed=1)):
        data_dir = add_to_data_dir(tmp_path, batch)
        if batch_id == 1:
            with crash_on_commit(
                warehouse, FINAL_TABLE_BY_JOB[name]
            ) as failing_warehouse:
                JOBS[name](spark, data_dir, failing_warehouse)
        assert_matches_sql(
            JOBS[name](spark, data_dir, reopen_warehouse(warehouse)), name, data_dir
        )
    assert_matches_sql(
        JOBS[name](spark, data_dir, reopen_warehouse(warehouse)), name, data_dir
    )


@pytest.mark.parametrize("name", FINAL_TABLE_BY_JOB)
def test_micro_batch_replay_is_idempotent(spark, warehouse, tmp_path, name):
    for batch_id, batch in enumerate(split_into_batches(name, seed=2)):
        data_dir = add_to_data_dir(tmp_path, batch)
        JOBS[name](spark, data_dir, warehouse)
        delete_checkpoint_commit(warehouse, batch_id)
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), name, data_dir)


@pytest.mark.parametrize(
    "name, layer, arrival",
    [
        (
            "stream_latest_customers",
            "silver",
            {CUSTOMERS.table: [(1, "K1", "Ann", "New", "S", "F", None)]},
        ),
        ("stream_customer_enrichment", "gold", {"erp_cust_az12": [("K9", None, "F")]}),
    ],
)
def test_single_input_row_writes_single_customer_row(
    spark, warehouse, tmp_path, name, layer, arrival
):
    JOBS[name](spark, add_to_data_dir(tmp_path, awkward_data.TABLES), warehouse)
    count_before = count_rows_written(warehouse, layer, FINAL_TABLE_BY_JOB[name])
    data_dir = add_to_data_dir(tmp_path, arrival)
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), name, data_dir)
    assert (
        count_rows_written(warehouse, layer, FINAL_TABLE_BY_JOB[name])
        == count_before + 1
    )


def test_dedup_reads_full_rows_only_from_files_with_hash_matches(
    spark, warehouse, awkward
):
    JOBS["stream_sales_dedup"](spark, awkward, warehouse)
    (table,) = warehouse.open_tables()
    stored_df = table.read(_hash="long", month="string")
    duplicates_df = spark.createDataFrame(
        stored_df.filter("sls_ord_num = 'H'").toArrow()
    )
    matches_df = find_stored_hash_matches(table, duplicates_df)
    for file in stored_df.inputFiles():
        if "month=2024-10" not in file:
            local_path(file).write_text("reading this would fail")
    assert matches_df.collect() == duplicates_df.collect()


@pytest.mark.parametrize(
    "first, second", list(permutations(["stream_bronze_ingest", "bronze_locations"]))
)
def test_mixing_streaming_and_batch_loads_fails_without_duplicating_rows(
    spark, warehouse, awkward, first, second
):
    JOBS[first](spark, awkward, warehouse)
    with pytest.raises(ValueError, match="takes its uploads"):
        JOBS[second](spark, awkward, warehouse)
    assert (
        warehouse.bronze(LOCATIONS)
        .read(batch="string")
        .filter("batch != 'start'")
        .count()
        == 2
    )

"""Test that incremental merges produce the same table regardless of upload batching, replays or crashes."""

import pytest

from tests import awkward_data
from tests.support import (
    add_to_data_dir,
    assert_matches_sql,
    assert_same_rows,
    crash_on_commit,
    build_landing_tables,
    reopen_warehouse,
    count_rows_written,
)
from tillhouse.catalog import JOBS
from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES

pytestmark = pytest.mark.overlapped

TABLE_BY_JOB = {
    "silver_customers_upsert": ("silver", "merged_customers"),
    "silver_products_version_merge": ("silver", "product_history"),
    "silver_sales_upsert": ("silver", "merged_sales"),
    "monthly_sales_refresh": ("gold", "monthly_product_sales"),
    "customer_stable_keys": ("gold", "customer_keys"),
    "fact_late_key_repair": ("gold", "keyed_sales"),
}
EARLY_UPLOADS = [upload for upload in awkward_data.UPLOADS if upload[2] < "2025-02-02"]
LATE_UPLOADS = [
    upload for upload in awkward_data.UPLOADS if upload not in EARLY_UPLOADS
]


@pytest.mark.parametrize("name", TABLE_BY_JOB)
def test_incremental_merge_recovers_from_crash_and_is_idempotent(
    spark, warehouse, tmp_path, name
):
    layer, table = TABLE_BY_JOB[name]
    data_dir = add_to_data_dir(
        tmp_path, awkward_data.TABLES | build_landing_tables(EARLY_UPLOADS)
    )
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), name, data_dir)
    rows_before_crash = warehouse.read(layer, table).collect()

    add_to_data_dir(tmp_path, build_landing_tables(LATE_UPLOADS))
    with crash_on_commit(warehouse, table) as failing_warehouse:
        JOBS[name](spark, data_dir, failing_warehouse)
    reopened_warehouse = reopen_warehouse(warehouse)
    reopened_warehouse.open_tables()
    assert_same_rows(reopened_warehouse.read(layer, table), rows_before_crash)

    for _ in range(2):
        assert_matches_sql(
            JOBS[name](spark, data_dir, reopen_warehouse(warehouse)), name, data_dir
        )


def test_crash_between_uploads_leaves_no_surrogate_key_gaps(spark, warehouse, awkward):
    name = "customer_stable_keys"
    with crash_on_commit(warehouse, "customer_keys", survives=2) as failing_warehouse:
        JOBS[name](spark, awkward, failing_warehouse)
    assert_matches_sql(JOBS[name](spark, awkward, warehouse), name, awkward)


@pytest.mark.parametrize(
    "name, feed, line, written",
    [
        ("silver_sales_upsert", SALES, "A,X1,1,20240101,,,10,1,10", 1),
        ("silver_customers_upsert", CUSTOMERS, "1,K1,Ann,New,S,F,2025-01-01", 1),
        (
            "silver_products_version_merge",
            PRODUCTS,
            "10,AA-BB-X2,Later,1,M,2021-01-01,",
            3,
        ),
    ],
)
def test_single_record_upsert_writes_only_rows_for_affected_key(
    spark, warehouse, tmp_path, name, feed, line, written
):
    data_dir = add_to_data_dir(tmp_path, awkward_data.TABLES | build_landing_tables([]))
    JOBS[name](spark, data_dir, warehouse)
    initial_count = count_rows_written(warehouse, *TABLE_BY_JOB[name])
    add_to_data_dir(
        tmp_path, build_landing_tables([(1, feed.path, "2025-02-01", ["header", line])])
    )
    assert_matches_sql(JOBS[name](spark, data_dir, warehouse), name, data_dir)
    assert count_rows_written(warehouse, *TABLE_BY_JOB[name]) == initial_count + written

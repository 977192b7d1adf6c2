"""Jobs that seed tables from the raw feeds and update them incrementally from uploads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES, Feed
from tillhouse.incremental import customers, products, restatements, sales
from tillhouse.incremental.deliveries import UploadBatches, get_accepted_batches
from tillhouse.plans.warehouse import Table, Warehouse, silver_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_feed, read_uploads


def _merge_new_uploads(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    open_table: Callable[[Warehouse, DataFrame], Table],
    merge: Callable[[Table, UploadBatches], None],
) -> DataFrame:
    """Open a table seeded from a raw feed, merge the feed's new uploads into it, and return its rows."""
    spark = warehouse.spark
    table, batches = run_concurrently(
        spark,
        lambda: open_table(warehouse, read_feed(spark, data_dir, feed)),
        lambda: get_accepted_batches(read_uploads(spark, data_dir), feed, warehouse),
    )
    merge(table, batches)
    return table.read()


def silver_customers_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert customer uploads into the customer table, recording each row's source file.

    Returns one row per id. An incoming record replaces the existing one unless it is older. ``action``
    indicates whether the id was ``inserted``, ``updated`` or ``kept`` since the table was seeded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return _merge_new_uploads(
        warehouse,
        data_dir,
        CUSTOMERS,
        customers.open_merged_customers,
        customers.merge_customers,
    )


def silver_products_version_merge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge new and back-dated product versions into the history, updating adjacent versions' end dates.

    The result equals a full rebuild of the silver products, but end dates are only recomputed for
    products that appear in an upload.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    history_df = _merge_new_uploads(
        warehouse,
        data_dir,
        PRODUCTS,
        products.open_product_history,
        products.merge_product_versions,
    )
    return history_df.select(*silver_schema(PRODUCTS).names)


def silver_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert sales uploads so that restated order lines replace earlier ones.

    For each order and product, keeps the lines from the latest upload containing that key, identified by
    ``source_file_id``. A merge writes only the incoming lines.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return _merge_new_uploads(
        warehouse, data_dir, SALES, sales.open_merged_sales, sales.merge_sales
    ).drop(sales.UNKEYED_IN_COLUMN)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each sales upload changed monthly revenue, including closed months.

    Returns one row per upload and affected order month, using the merge rules of ``silver_sales_upsert``:
    the new and restated lines, the lines they supersede, and the month's revenue before and after.
    """
    batches = get_accepted_batches(read_uploads(spark, data_dir), SALES)
    return restatements.compute_revenue_changes(
        read_feed(spark, data_dir, SALES), batches
    )


def monthly_sales_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally refresh the monthly product totals from sales uploads, including late-arriving lines.

    Returns one row per order month and product, equal to a full recompute from all lines. ``refreshed``
    flags the rows changed by uploads. No upload is counted twice.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    summary_df = _merge_new_uploads(
        warehouse,
        data_dir,
        SALES,
        sales.open_monthly_summary,
        sales.refresh_monthly_summary,
    )
    return summary_df.drop(sales.MONTH_COLUMN)


def customer_stable_keys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a customer surrogate key map, assigning the next available keys to new customers.

    The gold views renumber their rows whenever silver changes. Keys in this map never change, so downstream
    systems can store them. ``first_file_id`` is the upload in which the id first appeared.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return _merge_new_uploads(
        warehouse, data_dir, CUSTOMERS, customers.open_key_map, customers.extend_key_map
    )


def fact_late_key_repair(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill the keys of late-arriving customers in the sales fact table and return the affected lines.

    Returns one row per line that was stored without a customer key. Its ``status`` is ``repaired``,
    ``waiting`` if the customer is still unknown, or ``no_id`` if the customer id is null.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    key_map = customers.open_key_map(warehouse, read_feed(spark, data_dir, CUSTOMERS))
    seed_keys_df = key_map.read().filter("first_file_id IS NULL")
    fact_table, all_keys_df = run_concurrently(
        spark,
        lambda: sales.open_keyed_sales(
            warehouse, read_feed(spark, data_dir, SALES), seed_keys_df
        ),
        lambda: customer_stable_keys(spark, data_dir, warehouse),
    )
    sales.backfill_late_arriving_keys(fact_table, all_keys_df)
    return fact_table.read(["no_id", "waiting", "repaired"]).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        "sls_sales",
        "customer_key",
        "status",
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes that customer uploads make to the cleaned customers.

    Returns one row per id and changed column, with old and new values as strings, for downstream replicas.
    An incoming record that is dropped in favour of an existing one produces no change.
    """
    batches = get_accepted_batches(read_uploads(spark, data_dir), CUSTOMERS)
    return customers.get_customer_changes(
        read_feed(spark, data_dir, CUSTOMERS), batches.rows
    )

"""Structured Streaming jobs over the tables in a data directory.

Each job processes all available files and then stops. Rerunning it with the same warehouse processes
only the files added since the previous run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import CUSTOMERS, SALES
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.on_demand import read_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import DEFAULT_AS_OF, stream_feed, stream_uploads
from tillhouse.streaming import customers, ingest, sales


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new CSV lines from all feeds to bronze and return ingestion counts per upload.

    Unlike the daily load, this quarantines malformed lines in ``audit.rejected_lines``, loads the rest
    of the file, and does not deduplicate uploads. A warehouse therefore cannot use both ingest modes.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ingest.ingest_lines(warehouse, stream_uploads(spark, data_dir))
    return ingest.count_ingested_per_file(warehouse)


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Clean order lines as they arrive and append them to a fact table with their dimension keys.

    Returns ``gold.streamed_fact_sales``, which matches the fact view regardless of micro-batch
    boundaries. Dimensions are snapshotted on the first run to keep surrogate keys stable, so
    late-arriving customers and products get a null key. Use ``fact_late_key_repair`` to handle those.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    silver = read_silver(
        spark, data_dir, [*DIM_CUSTOMERS.feeds, *DIM_PRODUCTS.feeds], as_of
    )
    return sales.append_to_fact(
        warehouse, stream_feed(spark, data_dir, SALES), silver
    ).read()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain daily sales totals and repair counts, including late-arriving order lines.

    Returns one row per order date, plus one for null dates. ``repaired_lines`` counts the lines whose
    sales amount was changed during cleaning.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return sales.update_daily_totals(
        warehouse, stream_feed(spark, data_dir, SALES)
    ).read()


def stream_sales_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate order lines, regardless of how often or how late duplicates arrive.

    Returns the distinct raw lines. The deduplication key is all nine columns, so a restated
    line is kept alongside the original.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return sales.append_distinct_lines(
        warehouse, stream_feed(spark, data_dir, SALES)
    ).read()


def stream_latest_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the latest cleaned record per customer from raw records that arrive out of order.

    The result matches the silver customers table, with ``records_seen`` added. A late-arriving older
    record never overwrites a newer one.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return customers.update_latest_customers(
        warehouse, stream_feed(spark, data_dir, CUSTOMERS)
    ).read()


def stream_customer_enrichment(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Maintain enriched customer records from independently arriving CRM and ERP rows.

    The result matches the customer dimension without its surrogate key. A row is retracted as soon as a
    newer CRM record or a matching ERP row makes it obsolete.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    streams = {feed: stream_feed(spark, data_dir, feed) for feed in DIM_CUSTOMERS.feeds}
    return customers.update_enriched_customers(warehouse, streams, as_of).read()

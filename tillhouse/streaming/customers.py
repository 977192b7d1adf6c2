"""Streaming deduplication and enrichment of customer records that may arrive out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, min_by, struct
from pyspark.sql.types import StructType

from tillhouse.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Layer
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.repeating import repeat_rows
from tillhouse.plans import silver
from tillhouse.plans.gold import DIM_CUSTOMERS
from tillhouse.plans.gold_columns import DIMENSION_SCHEMAS
from tillhouse.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.streaming.catch_up import run_available_now

ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS)
# Cleaned ERP rows and associated CRM IDs, keyed by customer number and micro-batch.
CUSTOMER_NUMBER_SCHEMA = "cid string, micro_batch string, feed string, cst_id bigint, bdate date, gen string, cntry string"


def update_latest_customers(warehouse: Warehouse, stream_df: DataFrame) -> KeyedTable:
    """Upsert each customer ID's latest cleaned record and record count into ``current_customers``.

    The streaming state holds the top-ranked raw record per ID. Each micro-batch emits the full
    aggregates for only the IDs it contains, so replaying a batch is idempotent.
    """
    sort_key = struct(*(expr(sort_expr) for sort_expr in silver.LATEST_RECORD_ORDER))
    latest_df = (
        stream_df.dropna(subset="cst_id")
        .groupBy("cst_id")
        .agg(
            min_by(struct(*CUSTOMERS.columns), sort_key).alias("record"),
            count("*").alias("records_seen"),
        )
        .select("record.*", "records_seen")
    )
    table = warehouse.table(
        KeyedTable, SILVER, "current_customers", latest_df.schema, keys=["cst_id"]
    )
    run_available_now(
        warehouse,
        "latest",
        latest_df,
        lambda df, _: table.upsert(silver.standardise_customers(df)),
        mode="update",
    )
    return table


def _key_by_customer_number(
    batch_dfs: Layer, batch: str, as_of: date | None
) -> DataFrame:
    """Convert a micro-batch to rows matching ``CUSTOMER_NUMBER_SCHEMA``."""
    feed_dfs = silver.clean_feeds({feed: batch_dfs[feed] for feed in ERP_FEEDS}, as_of)
    feed_dfs[CUSTOMERS] = batch_dfs[CUSTOMERS].select(
        col("cst_key").alias("cid"), "cst_id"
    )
    combined_df = union_by_name(
        df.withColumn("feed", lit(feed.table)) for feed, df in feed_dfs.items()
    )
    return combined_df.dropna(subset="cid").withColumn("micro_batch", lit(batch))


def _enrich_customers(latest_df: DataFrame, lookup_table: KeyedTable) -> DataFrame:
    """Build customer dimension rows, without surrogate keys, from the given latest raw records."""
    matched_df = lookup_table.rows_of(latest_df.select(col("cst_key").alias("cid")))
    erp_dfs = {
        feed: matched_df.filter(col("feed") == feed.table).select(*feed.columns)
        for feed in ERP_FEEDS
    }
    counted_df = DIM_CUSTOMERS.counted_rows(
        {CUSTOMERS: silver.standardise_customers(latest_df), **erp_dfs}
    )
    return repeat_rows(counted_df, "copies", ["customer_id"], "copy")


def update_enriched_customers(
    warehouse: Warehouse, streams: Layer, as_of: date | None = None
) -> KeyedTable:
    """Incrementally update ``enriched_customers`` from the CRM, demographics and location streams.

    A stream-stream join cannot retract a row when a late match or a newer record arrives. Instead, each
    micro-batch is upserted into two stored tables, one keyed by ID and one by customer number. The
    affected customers are then looked up in those tables and their enriched rows are recomputed.
    """
    spark = warehouse.spark
    latest_table = warehouse.table(
        KeyedTable, BRONZE, "streamed_latest_records", CUSTOMERS.schema, keys=["cst_id"]
    )
    lookup_table = warehouse.table(
        KeyedTable,
        SILVER,
        "streamed_by_number",
        CUSTOMER_NUMBER_SCHEMA,
        keys=["cid", "micro_batch"],
    )
    enriched_schema = StructType.fromDDL(DIMENSION_SCHEMAS[DIM_CUSTOMERS.name])[1:]
    enriched_table = warehouse.table(
        KeyedTable, GOLD, "enriched_customers", enriched_schema, keys=["customer_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        feed_dfs = {
            feed: batch_df.dropna(subset=feed.table).select(f"{feed.table}.*")
            for feed in streams
        }
        run_concurrently(
            spark,
            lambda: latest_table.upsert(
                silver.deduplicate_customers(
                    latest_table.rows_of(feed_dfs[CUSTOMERS]).unionByName(
                        feed_dfs[CUSTOMERS]
                    )
                )
            ),
            lambda: lookup_table.upsert(
                _key_by_customer_number(feed_dfs, batch, as_of)
            ),
        )
        new_erp_df = _key_by_customer_number(feed_dfs, batch, as_of).filter(
            col("feed") != CUSTOMERS.table
        )
        affected_ids_df = (
            lookup_table.rows_of(new_erp_df)
            .select("cst_id")
            .union(feed_dfs[CUSTOMERS].select("cst_id"))
            .dropna()
        )
        with temporary_folder(spark) as folder:
            enriched_table.upsert(
                _enrich_customers(
                    materialize(latest_table.rows_of(affected_ids_df), folder),
                    lookup_table,
                )
            )

    stream_df = union_by_name(
        df.select(struct("*").alias(feed.table)) for feed, df in streams.items()
    )
    run_available_now(warehouse, "enrichment", stream_df, upsert_batch)
    return enriched_table

"""Incremental merges into the large sales tables, rewriting only the affected data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, lit, trunc, when

from tillhouse.feeds import SALES
from tillhouse.functions.dates import month_label
from tillhouse.functions.measures import total
from tillhouse.incremental.deliveries import UploadBatches
from tillhouse.operators.joins import join_lookup, union_by_name, find_unmatched_keys
from tillhouse.operators.sizing import materialise_lookup_table
from tillhouse.plans.silver import clean_sales
from tillhouse.plans.warehouse import GOLD, SILVER, Warehouse
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import PartitionedTable

MERGE_KEY = ["sls_ord_num", "sls_prd_key"]
# Holds the source file id for lines with a null in the merge key, so other uploads cannot overwrite them.
UNKEYED_IN_COLUMN = "unkeyed_in"
MONTH_COLUMN = "month"


def _collect_month_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct month partitions in ``df``. The result is bounded by the number of calendar months."""
    return {row[MONTH_COLUMN] for row in df.select(MONTH_COLUMN).distinct().collect()}


def _prepare_merge_lines(lines: DataFrame, file_id: Column) -> DataFrame:
    has_null_key = expr(" OR ".join(f"{name} IS NULL" for name in MERGE_KEY))
    lineage_cols = file_id.alias("source_file_id"), when(has_null_key, file_id).alias(
        UNKEYED_IN_COLUMN
    )
    return clean_sales(lines).select(*SALES.columns, *lineage_cols)


def open_merged_sales(warehouse: Warehouse, lines: DataFrame) -> KeyedTable:
    """Open the ``merged_sales`` table, seeding it with the cleaned ``lines`` on first use."""
    seed_df = _prepare_merge_lines(lines, lit(None).cast("bigint"))
    return warehouse.table_starting_as(
        KeyedTable,
        SILVER,
        "merged_sales",
        seed_df,
        keys=[*MERGE_KEY, UNKEYED_IN_COLUMN],
    )


def merge_sales(table: KeyedTable, deliveries: UploadBatches) -> None:
    """Upsert the latest upload's lines per order and product, replacing all earlier lines without reading them.

    A line with a null order number or product is always inserted and replaces nothing.
    """
    pending = deliveries.without(table.batches())
    if not pending:
        return
    last_arrival_df = pending.rows.groupBy(*MERGE_KEY).agg(
        F.max("arrival").alias("last")
    )
    latest_df = join_lookup(pending.rows, last_arrival_df, MERGE_KEY).filter(
        "last IS NULL OR arrival = last"
    )
    table.upsert(
        _prepare_merge_lines(latest_df, col("file_id")), pending.batches.values()
    )


def _aggregate_monthly_totals(lines: DataFrame, *, refreshed: bool) -> DataFrame:
    return (
        clean_sales(lines)
        .dropna(subset="sls_order_dt")
        .groupBy(trunc("sls_order_dt", "month").alias("order_month"), "sls_prd_key")
        .agg(
            count("*").alias("line_count"),
            total("sls_quantity").alias("units"),
            total("sls_sales").alias("revenue"),
        )
        .withColumns(
            {"refreshed": lit(refreshed), MONTH_COLUMN: month_label(col("order_month"))}
        )
    )


def open_monthly_summary(warehouse: Warehouse, lines: DataFrame) -> PartitionedTable:
    """Open the ``monthly_product_sales`` table, seeding it with the totals of the raw ``lines`` on first use."""
    seed_df = _aggregate_monthly_totals(lines, refreshed=False).hint(
        "rebalance", MONTH_COLUMN
    )
    return warehouse.table_starting_as(
        PartitionedTable, GOLD, "monthly_product_sales", seed_df
    )


def refresh_monthly_summary(
    summary: PartitionedTable, deliveries: UploadBatches
) -> None:
    """Add incoming lines, including late-arriving ones, to their monthly totals without rereading old lines."""
    pending = deliveries.without(summary.batches())
    if not pending:
        return
    incoming_totals_df = _aggregate_monthly_totals(pending.rows, refreshed=True)
    affected_months = _collect_month_partitions(incoming_totals_df)
    updated_df = (
        union_by_name([summary.read(affected_months), incoming_totals_df])
        .groupBy("order_month", "sls_prd_key", MONTH_COLUMN)
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "units", "revenue")),
            bool_or("refreshed").alias("refreshed"),
        )
    )
    summary.replace_partitions(
        affected_months,
        updated_df.hint("rebalance", MONTH_COLUMN),
        pending.batches.values(),
    )


def _with_customer_keys(
    lines: DataFrame, key_map_df: DataFrame, matched_status: str
) -> DataFrame:
    status = (
        when(isnull("sls_cust_id"), "no_id")
        .when(isnull("customer_key"), "waiting")
        .otherwise(matched_status)
    )
    joined_df = lines.select(*SALES.columns).join(
        key_map_df, col("sls_cust_id") == col("customer_id"), "left"
    )
    return joined_df.select(*SALES.columns, "customer_key", status.alias("status"))


def open_keyed_sales(
    warehouse: Warehouse, lines: DataFrame, key_map_df: DataFrame
) -> PartitionedTable:
    """Open the ``keyed_sales`` table: cleaned lines with stable customer keys, partitioned by key ``status``.

    Each partition is written separately to avoid a sort. Only the ``keyed`` partition joins the full key map.
    """
    lines = clean_sales(lines).select(*SALES.columns)
    fact_table = warehouse.table(
        PartitionedTable,
        GOLD,
        "keyed_sales",
        _with_customer_keys(lines, key_map_df, "keyed").schema,
    )
    if not fact_table.version().number:
        key_lookup_df = materialise_lookup_table(
            key_map_df.selectExpr("customer_id AS sls_cust_id", "customer_key")
        )
        unmatched_ids_df = materialise_lookup_table(
            find_unmatched_keys(lines, "sls_cust_id", key_map_df.select("customer_id"))
        )
        null_key_df = lines.withColumn("customer_key", lit(None).cast("bigint"))
        fact_table.replace_by_parts(
            {
                "keyed": lines.join(key_lookup_df, "sls_cust_id"),
                "waiting": null_key_df.join(unmatched_ids_df, "sls_cust_id"),
                "no_id": null_key_df.filter("sls_cust_id IS NULL"),
            }
        )
    return fact_table


def backfill_late_arriving_keys(
    fact_table: PartitionedTable, key_map_df: DataFrame
) -> None:
    """Retry the customer key lookup for ``waiting`` lines without reading the large ``keyed`` partition."""
    retried_df = _with_customer_keys(
        fact_table.read(["waiting"]), key_map_df, "repaired"
    )
    fact_table.replace_partitions(
        ["waiting", "repaired"],
        union_by_name([fact_table.read(["repaired"]), retried_df]),
    )

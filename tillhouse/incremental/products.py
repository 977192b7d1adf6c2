"""Merge new and back-dated product versions into the product history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.feeds import PRODUCTS
from tillhouse.incremental.deliveries import UploadBatches
from tillhouse.plans.silver import derive_version_end_dates, standardise_products
from tillhouse.plans.warehouse import SILVER, Warehouse, silver_schema
from tillhouse.sources.keyed_table import KeyedTable

# Cleaning overwrites these raw values, but they are needed to order later versions within the history.
RAW_COLUMN_ALIASES = {
    "prd_key": "raw_key",
    "prd_cost": "raw_cost",
    "prd_line": "raw_line",
}


def _build_product_history(versions: DataFrame) -> DataFrame:
    with_raw_df = derive_version_end_dates(versions).withColumns(
        {alias: col(name) for name, alias in RAW_COLUMN_ALIASES.items()}
    )
    return standardise_products(with_raw_df).select(
        *silver_schema(PRODUCTS).names, *RAW_COLUMN_ALIASES.values()
    )


def open_product_history(warehouse: Warehouse, versions: DataFrame) -> KeyedTable:
    """Open the ``product_history`` table, seeding it with the cleaned ``versions`` on first use."""
    return warehouse.table_starting_as(
        KeyedTable,
        SILVER,
        "product_history",
        _build_product_history(versions),
        keys=["raw_key"],
    )


def merge_product_versions(history: KeyedTable, deliveries: UploadBatches) -> None:
    """Add incoming versions and recompute end dates for the affected products only."""
    pending = deliveries.without(history.batches())
    if not pending:
        return
    incoming_df = pending.rows.select(*PRODUCTS.columns)
    affected_keys_df = incoming_df.select(col("prd_key").alias("raw_key"))
    existing_df = history.rows_of(affected_keys_df).select(
        *(
            col(RAW_COLUMN_ALIASES.get(name, name)).alias(name)
            for name in PRODUCTS.columns
        )
    )
    history.upsert(
        _build_product_history(existing_df.unionByName(incoming_df)),
        pending.batches.values(),
    )

"""Incremental customer loads: upserts, a change log and stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillhouse.feeds import CUSTOMERS
from tillhouse.incremental.deliveries import UploadBatches
from tillhouse.operators.history import diff_fields
from tillhouse.operators.joins import union_by_name, null_safe_semi_join
from tillhouse.operators.ordering import explode_with_row_numbers, with_running_totals
from tillhouse.plans.bronze import SEED_BATCH
from tillhouse.plans.silver import (
    clean_customers,
    deduplicate_customers,
    standardise_customers,
)
from tillhouse.plans.warehouse import GOLD, SILVER, Warehouse
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.tables import AppendTable

KEY_MAP_SCHEMA = "customer_id bigint, customer_key bigint, first_file_id bigint"


def open_merged_customers(warehouse: Warehouse, records: DataFrame) -> KeyedTable:
    """Open the ``merged_customers`` table, seeding it with the cleaned ``records`` on first use."""
    lineage_cols = {"source_file_id": lit(None).cast("bigint"), "action": lit("kept")}
    seed_df = clean_customers(records).withColumns(lineage_cols)
    return warehouse.table_starting_as(
        KeyedTable, SILVER, "merged_customers", seed_df, keys=["cst_id"]
    )


def merge_customers(table: KeyedTable, deliveries: UploadBatches) -> None:
    """Upsert customers by id, keeping the existing row if the incoming record is older.

    A record with a null create date counts as the newest. Ties on the date go to the latest arrival.
    """
    pending = deliveries.without(table.batches())
    if not pending:
        return
    incoming_df = standardise_customers(
        pending.rows.dropna(subset="cst_id")
    ).withColumnRenamed("file_id", "source_file_id")
    record = struct(*CUSTOMERS.columns, "source_file_id")
    # Existing rows have a null arrival, so they lose ties on the date. Incoming rows have a null action.
    precedence = struct(
        isnull("cst_create_date"), "cst_create_date", "arrival", "line_no"
    )
    action = (
        when(coalesce("action_so_far", lit("inserted")) == "inserted", "inserted")
        .when(isnull("winner.source_file_id"), "kept")
        .otherwise("updated")
    )
    latest_df = (
        union_by_name([table.rows_of(incoming_df), incoming_df])
        .groupBy("cst_id")
        .agg(
            max_by(record, precedence).alias("winner"),
            F.max("action").alias("action_so_far"),
        )
        .select("winner.*", action.alias("action"))
    )
    table.upsert(latest_df, pending.batches.values())


def get_customer_changes(records: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the field-level changes that the raw ``incoming_df`` makes to the cleaned ``records``."""
    incoming_df = incoming_df.select(*CUSTOMERS.columns).dropna(subset="cst_id")
    existing_df = deduplicate_customers(
        null_safe_semi_join(records, incoming_df, ["cst_id"])
    )
    return diff_fields(
        standardise_customers(existing_df),
        clean_customers(existing_df.unionByName(incoming_df)),
        "cst_id",
    )


def open_key_map(warehouse: Warehouse, records: DataFrame) -> AppendTable:
    """Open the ``customer_keys`` table, seeding it with sequential keys for the sorted ids in ``records``."""
    key_map = warehouse.table(AppendTable, GOLD, "customer_keys", KEY_MAP_SCHEMA)
    if not key_map.holds(SEED_BATCH):
        ids_df = records.select(col("cst_id").alias("customer_id")).dropna().distinct()
        seed_df = explode_with_row_numbers(
            ids_df.withColumn("copies", lit(1)), "customer_key", ["customer_id"]
        )
        key_map.append(
            SEED_BATCH, seed_df.withColumn("first_file_id", lit(None).cast("bigint"))
        )
    return key_map


def extend_key_map(key_map: AppendTable, deliveries: UploadBatches) -> None:
    """Assign the next available surrogate keys to new customer ids, in upload order.

    Uploads are committed in arrival order, so a failure between commits leaves no gap in the keys.
    """
    pending = deliveries.without(key_map.batches())
    if not pending:
        return
    existing_keys_df = key_map.read()
    new_customers_df = (
        pending.rows.groupBy(col("cst_id").alias("customer_id"))
        .agg(
            F.min("arrival").alias("arrival"),
            min_by("file_id", "arrival").alias("file_id"),
        )
        .dropna(subset="customer_id")
        .join(existing_keys_df, "customer_id", "left_anti")
    )
    max_key = existing_keys_df.select(zeroifnull(F.max("customer_key"))).scalar()
    new_keys_df = with_running_totals(
        new_customers_df, {"place": "1"}, ["arrival", "customer_id"]
    ).withColumns(
        {"customer_key": max_key + col("place"), "first_file_id": col("file_id")}
    )
    staging_dir = key_map.stage(new_keys_df, "file_id")
    for file_id, batch in pending.batches.items():
        key_map.commit(batch, staging_dir / f"file_id={file_id}")

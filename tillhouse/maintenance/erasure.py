"""Erase the personal data of long-inactive customers while retaining their sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit, struct, when

from tillhouse.feeds import CUSTOMERS, SALES, Feed
from tillhouse.functions.dates import date_to_int, int_to_date
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import gold
from tillhouse.plans.bronze import LINEAGE_COLUMNS
from tillhouse.plans.full_run import rebuild_from_bronze
from tillhouse.plans.silver import clean_feed, refresh_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize

CRM_PII_COLUMNS = ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
# A table with any of these columns may contain PII.
PII_INDICATOR_COLUMNS = {*CRM_PII_COLUMNS, "first_name", "bdate", "cntry", "line_text"}
ERASED_TABLES = {
    *(feed.table for feed in gold.DIM_CUSTOMERS.feeds),
    gold.DIM_CUSTOMERS.keyed_name,
    f"{gold.DIM_CUSTOMERS.name}_stored",
}


def find_inactive_customer_ids(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return the ``cst_id`` of every customer with no CRM record or order dated on or after ``cutoff``."""
    customers = (
        warehouse.bronze(CUSTOMERS)
        .read()
        .select("cst_id", col("cst_create_date").alias("day"))
    )
    recent_sales = (
        warehouse.bronze(SALES)
        .read()
        .filter(col("sls_order_dt") >= date_to_int(cutoff))
    )
    orders = recent_sales.select(
        col("sls_cust_id").alias("cst_id"), int_to_date("sls_order_dt").alias("day")
    ).dropna()
    last_activity = (
        union_by_name([customers, orders])
        .dropna(subset="cst_id")
        .groupBy("cst_id")
        .agg(F.max("day").alias("day"))
    )
    return materialize(
        last_activity.filter(isnull("day") | (col("day") < cutoff)).select("cst_id")
    )


def erase_customers(
    warehouse: Warehouse,
    customer_ids: DataFrame,
    as_of: date | None = None,
    *,
    rebuild_all: bool = False,
) -> list[Folder]:
    """Erase the PII of ``customer_ids``, which must be distinct, and rebuild the downstream tables.

    PII columns are set to null in CRM records, and ERP rows are deleted for customer numbers used only by
    these ids. Only the customer tables are rebuilt by default; ``rebuild_all`` rebuilds all of silver and gold.
    Use it when bronze has new rows, since rebuilding before the erasure would build the customer tables twice.

    Old versions written by this ``warehouse`` instance are deleted. The library never deletes data from other
    runs, so it returns the folders that may still contain PII: older versions, raw upload text, and merge
    and streaming tables. Erasure is complete only once the operator has purged those.
    """
    bronze = {
        feed: warehouse.bronze(feed).read(**LINEAGE_COLUMNS)
        for feed in gold.DIM_CUSTOMERS.feeds
    }
    flagged_customers = bronze[CUSTOMERS].join(
        customer_ids.withColumn("erased", lit(True)), "cst_id", "left"
    )
    key_usage = flagged_customers.groupBy("cst_key").agg(
        bool_and(isnotnull("erased")).alias("only_erased")
    )
    keys_to_erase = materialize(
        key_usage.filter("only_erased").select(col("cst_key").alias("cid"))
    )

    def redact_feed(feed: Feed) -> DataFrame:
        if feed == CUSTOMERS:
            return flagged_customers.withColumns(
                {name: when(isnull("erased"), col(name)) for name in CRM_PII_COLUMNS}
            )
        cleaned = clean_feed(feed, bronze[feed].withColumn("raw", struct("*")), as_of)
        return cleaned.join(keys_to_erase, "cid", "left_anti").select("raw.*")

    map_concurrently(
        warehouse.spark,
        lambda feed: warehouse.bronze(feed).rewrite(redact_feed(feed)),
        bronze,
    )
    if rebuild_all:
        rebuild_from_bronze(warehouse, as_of)
    else:
        refresh_silver(
            warehouse, {feed: warehouse.bronze(feed).read() for feed in bronze}, as_of
        )
    gold.refresh_stored_star(warehouse)
    return _release_old_versions(warehouse)


def _release_old_versions(warehouse: Warehouse) -> list[Folder]:
    folders_to_purge = [
        warehouse.root / "archive",
        warehouse.root / "extracts",
        warehouse.root / "checkpoints",
    ]
    for table in warehouse.open_tables():
        if table.name.partition(".")[2] in ERASED_TABLES:
            table.release()
            folders_to_purge += table.obsolete_folders()
        elif PII_INDICATOR_COLUMNS.intersection(table.schema.names):
            folders_to_purge.append(table.folder)
    return [folder for folder in folders_to_purge if folder.exists()]

"""Trace selected customers and products through the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES, Layer
from tillhouse.functions.codes import product_number
from tillhouse.operators.joins import with_labels, union_by_name
from tillhouse.plans import silver
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, DIMENSIONS
from tillhouse.session import map_concurrently


def trace_keys(
    bronze: Layer,
    customer_ids: Sequence[int],
    product_numbers: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Return the rows in each layer that match the given keys, formatted as text.

    Cleaning handles each key independently, so the raw rows are filtered before they are cleaned.
    Surrogate keys depend on all rows, so they are assigned over the full dimensions.
    """
    target_keys = {"customer": list(customer_ids), "product": list(product_numbers)}

    def filter_by_keys(df: DataFrame, **keys: Column) -> DataFrame:
        """Filter to rows with a target key, adding one ``hits`` entry per matching entity."""
        conditions = {
            entity: key.isin(target_keys[entity]) for entity, key in keys.items()
        }
        matches = (
            when(
                conditions[entity],
                struct(
                    lit(entity).alias("entity"), key.cast("string").alias("key_value")
                ),
            )
            for entity, key in keys.items()
        )
        has_match = conditions.get("customer", lit(False)) | conditions.get(
            "product", lit(False)
        )
        return df.filter(has_match).withColumn("hits", array_compact(array(*matches)))

    def format_trace(layer: str, table: str, df: DataFrame) -> DataFrame:
        values = (
            coalesce(col(name).cast("string"), lit("<null>"))
            for name in df.drop("hits").columns
        )
        return with_labels(df, layer=layer, table_name=table).select(
            inline("hits"),
            "layer",
            "table_name",
            concat_ws("|", *values).alias("row_text"),
        )

    silver_keys = {
        CUSTOMERS: {"customer": col("cst_id")},
        PRODUCTS: {"product": col("prd_key")},
        SALES: {"customer": col("sls_cust_id"), "product": col("sls_prd_key")},
    }
    bronze_keys = silver_keys | {PRODUCTS: {"product": product_number(col("prd_key"))}}
    traces = []
    for feed, keys in silver_keys.items():
        raw_df = filter_by_keys(bronze[feed], **bronze_keys[feed])
        cleaned_df = filter_by_keys(
            silver.clean_feed(feed, raw_df.drop("hits")), **keys
        )
        traces += [
            format_trace("bronze", feed.table, raw_df),
            format_trace("silver", feed.table, cleaned_df),
        ]
    silver_tables = silver.clean_feeds(bronze, as_of)
    customers_df, products_df = map_concurrently(
        traces[0].sparkSession, lambda dim: dim.keyed_rows(silver_tables), DIMENSIONS
    )
    traces.append(
        format_trace(
            "gold",
            DIM_CUSTOMERS.name,
            filter_by_keys(customers_df, customer=col("customer_id")),
        )
    )
    traces.append(
        format_trace(
            "gold",
            DIM_PRODUCTS.name,
            filter_by_keys(products_df, product=col("product_number")),
        )
    )
    return union_by_name(traces)

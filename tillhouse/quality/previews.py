"""Dry runs of the cleaning rules that compare raw and cleaned values without writing any output."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tillhouse.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Feed, Layer
from tillhouse.functions import codes
from tillhouse.operators.history import with_end_dates
from tillhouse.operators.joins import (
    with_labels,
    join_lookup,
    union_by_name,
    null_safe_semi_join,
)
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.plans import silver


def filter_by_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Filter ``column`` to ``values`` with a predicate that can be pushed down. Return all rows if ``values`` is empty."""
    return df.filter(col(column).isin(list(values))) if values else df


def find_null_or_duplicate_id_records(customers_df: DataFrame) -> DataFrame:
    """Return all raw records with a null or duplicate ID. ``flag_last`` is 1 on the record cleaning would keep."""
    invalid_ids_df = (
        customers_df.groupBy("cst_id").count().filter("count > 1 OR cst_id IS NULL")
    )
    invalid_records_df = null_safe_semi_join(customers_df, invalid_ids_df, ["cst_id"])
    return with_row_numbers(
        invalid_records_df, "flag_last", silver.LATEST_RECORD_ORDER, ["cst_id"]
    )


def audit_code_mappings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mapped label and row count for each raw code in ``columns``."""
    return union_by_name(
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .select(
            lit(column).alias("column_name"),
            col(column).alias("raw_value"),
            silver.map_code_to_label(column).alias("mapped_value"),
            "row_count",
        )
        for column in columns
    )


def preview_product_rules(versions_df: DataFrame) -> DataFrame:
    """Return each product version with its parsed key and its original and recomputed end dates."""
    tiebreakers = (*silver.VERSION_TIEBREAKERS, "prd_end_dt")
    return with_end_dates(
        versions_df, "prd_key", "prd_start_dt", tiebreakers, "new_end_dt"
    ).select(
        "prd_id",
        col("prd_key").alias("raw_key"),
        codes.category_id(col("prd_key")).alias("cat_id"),
        codes.product_number(col("prd_key")).alias("product_number"),
        "prd_nm",
        "prd_start_dt",
        col("prd_end_dt").alias("old_end_dt"),
        "new_end_dt",
        expr("prd_end_dt IS DISTINCT FROM new_end_dt").alias("end_changed"),
    )


def preview_value_changes(
    df: DataFrame, rule: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the old and new values, as strings, and the row count for each change made by a row-level ``rule``."""
    value_pairs = [
        struct(
            lit(column).alias("column_name"),
            col(f"raw.{column}").cast("string").alias("old_value"),
            col(column).cast("string").alias("new_value"),
        )
        for column in df.columns
    ]
    return (
        rule(df.withColumn("raw", struct("*")))
        .select(inline(array(*value_pairs)))
        .filter("old_value IS DISTINCT FROM new_value")
        .groupBy("column_name", "old_value", "new_value")
        .agg(count("*").alias("row_count"))
    )


def preview_erp_rows(bronze: Layer, as_of: date) -> DataFrame:
    """Return each ERP row's raw and cleaned values, joined to CRM customers on the cleaned customer number."""

    def compare_raw_and_cleaned(feed: Feed) -> DataFrame:
        raw_df = bronze[feed].withColumns(
            {f"raw_{name}": col(name) for name in feed.columns}
        )
        is_changed = expr(
            " OR ".join(f"raw_{name} IS DISTINCT FROM {name}" for name in feed.columns)
        )
        return with_labels(
            silver.clean_feed(feed, raw_df, as_of).withColumn("changed", is_changed),
            table_name=feed.table,
        )

    customer_lookup_df = (
        silver.deduplicate_customers(bronze[CUSTOMERS])
        .groupBy(col("cst_key").alias("cid"))
        .agg(count("*").alias("customer_count"), F.min("cst_id").alias("customer_id"))
    )
    value_columns = (
        column
        for name in ("cid", "bdate", "gen", "cntry")
        for column in (f"raw_{name}", name)
    )
    joined_df = join_lookup(
        union_by_name(map(compare_raw_and_cleaned, (DEMOGRAPHICS, LOCATIONS))),
        customer_lookup_df,
        "cid",
    ).fillna(0, "customer_count")
    return joined_df.select(
        "table_name", *value_columns, "changed", "customer_count", "customer_id"
    )

"""Data quality scorecard with failure counts per rule before and after cleaning."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, isnull, lit, trim

from tillhouse.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)
from tillhouse.functions.dates import int_to_date
from tillhouse.functions.measures import measures_conflict
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.silver import sales_measures

# Expected unique key of each table. Every occurrence of an ID after the first fails ``repeated_id``.
ID_COLUMNS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "prd_id",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
}


def _row_rules(as_of: date, layer: str) -> dict[Feed, dict[str, Column]]:
    """Return the row-level failure conditions for each feed, with the same semantics in bronze and silver."""

    def is_untrimmed(column: str) -> Column:
        return col(column) != trim(column)

    return {
        CUSTOMERS: {
            "missing_id": isnull("cst_id"),
            "padded_name": is_untrimmed("cst_firstname") | is_untrimmed("cst_lastname"),
            "padded_number": is_untrimmed("cst_key"),
        },
        PRODUCTS: {
            "padded_name": is_untrimmed("prd_nm"),
            "missing_or_negative_cost": expr("prd_cost IS NULL OR prd_cost < 0"),
            "ends_before_start": expr("prd_end_dt < prd_start_dt"),
        },
        SALES: {
            "missing_order_date": isnull(
                int_to_date("sls_order_dt") if layer == "bronze" else "sls_order_dt"
            ),
            "conflicting_measures": measures_conflict(*sales_measures()),
        },
        DEMOGRAPHICS: {
            "born_in_future": col("bdate") > as_of,
            "padded_id": is_untrimmed("cid"),
        },
        LOCATIONS: {
            "padded_country": is_untrimmed("cntry"),
            "padded_id": is_untrimmed("cid"),
        },
    }


def _count_failures(
    df: DataFrame, rules: Mapping[str, Column], id_column: str | None, layer: str
) -> DataFrame:
    counts = {name: count_if(condition) for name, condition in rules.items()}
    if id_column:
        counts["repeated_id"] = F.count(id_column) - count_distinct(id_column)
    counts_df = df.agg(
        F.count("*").alias(f"{layer}_rows"),
        *(count.alias(name) for name, count in counts.items()),
    )
    return counts_df.unpivot(f"{layer}_rows", list(counts), "rule", f"{layer}_failures")


def build_cleaning_scorecard(bronze: Layer, silver: Layer, as_of: date) -> DataFrame:
    """Count rows and failures per table and rule in both layers. Failures in silver propagate to reports."""
    counts_df = union_by_name(
        _count_failures(tables[feed], rules, ID_COLUMNS.get(feed), layer).withColumn(
            "table_name", lit(feed.table)
        )
        for layer, tables in (("bronze", bronze), ("silver", silver))
        for feed, rules in _row_rules(as_of, layer).items()
    )
    metrics = ("bronze_rows", "bronze_failures", "silver_rows", "silver_failures")
    return counts_df.groupBy("table_name", "rule").agg(
        *(F.max(name).alias(name) for name in metrics)
    )

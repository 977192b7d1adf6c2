"""Checks across tables and layers: referential integrity, join fan-out, source precedence and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)
from tillhouse.functions.codes import UNKNOWN
from tillhouse.functions.dates import month_label
from tillhouse.functions.measures import measures_conflict, total
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS, Dimension
from tillhouse.plans.silver import clean_feeds, clean_sales, sales_measures
from tillhouse.plans.star import StarSchema
from tillhouse.quality.checks import find_near_matches, find_orphan_keys

# Each entry pairs a silver foreign key column with the column it references.
FOREIGN_KEYS = {
    "sales_product": ((SALES, "sls_prd_key"), (PRODUCTS, "prd_key")),
    "sales_customer": ((SALES, "sls_cust_id"), (CUSTOMERS, "cst_id")),
    "product_category": ((PRODUCTS, "cat_id"), (CATEGORIES, "id")),
    "customer_demographics": ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid")),
    "customer_location": ((CUSTOMERS, "cst_key"), (LOCATIONS, "cid")),
    "demographics_customer": ((DEMOGRAPHICS, "cid"), (CUSTOMERS, "cst_key")),
    "location_customer": ((LOCATIONS, "cid"), (CUSTOMERS, "cst_key")),
}
# Foreign keys that hold manually entered or exported strings and reference master data.
STRING_FOREIGN_KEYS = (
    "sales_product",
    "product_category",
    "demographics_customer",
    "location_customer",
)


def _key_columns(silver: Layer, relationship: str) -> tuple[DataFrame, DataFrame]:
    (child_feed, child_key), (parent_feed, parent_key) = FOREIGN_KEYS[relationship]
    return silver[child_feed].select(child_key), silver[parent_feed].select(parent_key)


def find_foreign_key_violations(silver: Layer) -> DataFrame:
    """Return the orphan keys for every foreign key relationship between the silver tables."""
    return find_orphan_keys({name: _key_columns(silver, name) for name in FOREIGN_KEYS})


def suggest_foreign_key_repairs(silver: Layer) -> DataFrame:
    """Return the orphan keys caused only by formatting differences, each with a suggested correction."""
    return find_near_matches(
        {name: _key_columns(silver, name) for name in STRING_FOREIGN_KEYS}
    )


def _dimension_fanout(
    name: str, dimension: Dimension, silver: Layer, foreign_key: str
) -> DataFrame:
    join_key = dimension.natural_key
    key_counts_df = (
        dimension.counted_rows(silver)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("dimension_rows"))
        .dropna()
    )
    sales_totals_df = (
        silver[SALES]
        .groupBy(col(foreign_key).alias(join_key))
        .agg(count("*").alias("lines"), F.sum("sls_sales").alias("revenue"))
    )
    duplicate_count = col("dimension_rows") - 1
    return (
        key_counts_df.filter(duplicate_count > 0)
        .join(sales_totals_df, join_key, "left")
        .select(
            lit(name).alias("dimension"),
            col(join_key).cast("string").alias("natural_key"),
            "dimension_rows",
            zeroifnull("lines").alias("sales_lines"),
            (zeroifnull("lines") * duplicate_count).alias("extra_rows"),
            (zeroifnull("revenue") * duplicate_count).alias("extra_revenue"),
        )
    )


def find_join_fanout(silver: Layer) -> DataFrame:
    """Return each dimension's duplicate natural keys, with the rows and revenue they add to the fact table."""
    customer_fanout_df = _dimension_fanout(
        "customer", DIM_CUSTOMERS, silver, "sls_cust_id"
    )
    return customer_fanout_df.unionByName(
        _dimension_fanout("product", DIM_PRODUCTS, silver, "sls_prd_key")
    )


def compare_gender_sources(
    customers_df: DataFrame, demographics_df: DataFrame
) -> DataFrame:
    """Count each pair of CRM and ERP gender values in silver, and report which source takes precedence."""
    erp_counts_df = demographics_df.groupBy("cid", "gen").agg(
        count("*").alias("listings")
    )
    pair_counts_df = (
        join_lookup(customers_df, erp_counts_df, expr("cst_key = cid"))
        .groupBy(
            col("cst_gndr").alias("crm_gender"),
            coalesce("gen", lit("missing")).alias("erp_gender"),
        )
        .agg(F.sum(coalesce("listings", lit(1))).alias("pair_count"))
    )
    crm_gender = col("crm_gender")
    erp_gender = col("erp_gender")
    has_crm_gender = crm_gender != UNKNOWN
    has_erp_gender = ~erp_gender.isin(UNKNOWN, "missing")
    return pair_counts_df.select(
        crm_gender,
        erp_gender,
        when(has_crm_gender, "crm")
        .when(has_erp_gender, "erp")
        .otherwise("none")
        .alias("chosen_source"),
        when(has_crm_gender, crm_gender)
        .when(has_erp_gender, erp_gender)
        .otherwise(UNKNOWN)
        .alias("gender"),
        (has_crm_gender & has_erp_gender & (crm_gender != erp_gender)).alias(
            "conflict"
        ),
        "pair_count",
    )


def reconcile_layers(bronze: Layer) -> DataFrame:
    """Reconcile line counts and revenue by order month across bronze, silver and gold, with repair counts."""
    sales_df = clean_sales(
        bronze[SALES].withColumns(
            {"raw_sales": col("sls_sales"), "raw_price": col("sls_price")}
        )
    )
    bronze_silver_totals_df = sales_df.groupBy(
        trunc("sls_order_dt", "month").alias("month")
    ).agg(
        count("*").alias("line_count"),
        total("raw_sales").alias("bronze_amount"),
        total("sls_sales").alias("silver_amount"),
        count_if(expr("raw_sales IS DISTINCT FROM sls_sales")).alias("amounts_changed"),
        count_if(expr("raw_price IS DISTINCT FROM sls_price")).alias("prices_changed"),
        count_if(measures_conflict(*sales_measures())).alias("still_inconsistent"),
    )
    gold_totals_df = (
        StarSchema(clean_feeds(bronze))
        .sales_with()
        .groupBy(trunc("order_date", "month").alias("gold_month"))
        .agg(F.sum("lines").alias("gold_rows"), total("revenue").alias("gold_amount"))
    )
    return (
        bronze_silver_totals_df.join(
            gold_totals_df, expr("month <=> gold_month"), "full"
        )
        .select(month_label(coalesce("month", "gold_month")).alias("order_month"), "*")
        .drop("month", "gold_month")
        .fillna(0)
    )

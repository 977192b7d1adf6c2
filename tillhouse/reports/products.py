"""Product sales reports: rankings, margins, rolling totals and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    unix_date,
    when,
    year,
    zeroifnull,
)

from tillhouse.functions.codes import coalesce_unknown
from tillhouse.functions.measures import margin, total
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.history import first_per_key, join_as_of
from tillhouse.operators.ordering import count_below, with_running_totals
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize


def performance(star: StarSchema) -> DataFrame:
    """Compute revenue, units and margin at current cost for each product, ranked within its category."""
    has_measures = isnotnull("revenue") & isnotnull("units")
    product_sales_df = (
        star.sales_with(through=[DIM_CUSTOMERS])
        .groupBy("product_number")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum(when(has_measures, col("revenue"))).alias("measured_revenue"),
            F.sum(when(has_measures, col("units"))).alias("measured_units"),
        )
    )
    dim_products_df = DIM_PRODUCTS.keyed_rows(star.silver)
    products_df = materialize(
        dim_products_df.join(product_sales_df, "product_number", "left").select(
            "product_key",
            "product_number",
            "product_name",
            "category",
            zeroifnull("revenue").alias("revenue"),
            zeroifnull("units").alias("units"),
            zeroifnull(expr("measured_revenue - measured_units * cost")).alias(
                "margin"
            ),
        )
    )
    # Wrap the category in a struct to make the join null-safe.
    rank_input_df = products_df.withColumns(
        {"group": struct("category"), "shortfall": -col("revenue")}
    )
    rank_offsets_df = count_below(rank_input_df, "shortfall", ["group"])
    return rank_input_df.join(rank_offsets_df, ["group", "shortfall"]).select(
        *products_df.columns, (col("below") + 1).alias("category_rank")
    )


def top_by_country(star: StarSchema, top: int = 10) -> DataFrame:
    """Return the ``top`` products by revenue per country and year, breaking ties by lowest product key."""
    product_sales_df = (
        star.sales_with("country", through=[DIM_CUSTOMERS])
        .dropna(subset="order_date")
        .groupBy(
            coalesce_unknown("country").alias("country"),
            year("order_date").alias("order_year"),
            "product_number",
        )
        .agg(total("revenue").alias("revenue"), total("units").alias("units"))
    )
    # Spark applies the top-N limit per task before the shuffle, so partitions stay small even for large countries.
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("revenue"), "product_key"
    )
    return (
        product_sales_df.join(DIM_PRODUCTS.keyed_rows(star.silver), "product_number")
        .select(
            "country",
            "order_year",
            row_number().over(rank_window).alias("sales_rank"),
            "product_key",
            "product_number",
            "product_name",
            "revenue",
            "units",
        )
        .filter(col("sales_rank") <= top)
    )


def daily_rolling_revenue(lines_df: DataFrame) -> DataFrame:
    """Compute daily revenue per product, with rolling totals over 7 and 28 calendar days and the year to date."""
    product_window = Window.partitionBy("sls_prd_key").orderBy("day")
    ytd_window = Window.partitionBy("sls_prd_key", year("order_date")).orderBy("day")
    return (
        lines_df.dropna(subset=["sls_prd_key", "sls_order_dt"])
        .groupBy("sls_prd_key", col("sls_order_dt").alias("order_date"))
        .agg(total("sls_sales").alias("revenue"))
        .withColumn("day", unix_date("order_date"))
        .select(
            "sls_prd_key",
            "order_date",
            "revenue",
            F.sum("revenue")
            .over(product_window.rangeBetween(-6, 0))
            .alias("revenue_7d"),
            F.sum("revenue")
            .over(product_window.rangeBetween(-27, 0))
            .alias("revenue_28d"),
            F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
        )
    )


def revenue_pareto(lines_df: DataFrame) -> DataFrame:
    """Rank products by descending revenue and assign ABC classes: A covers the first 80%, B the next 15%."""
    revenue_df = materialize(
        lines_df.dropna(subset="sls_prd_key")
        .groupBy("sls_prd_key")
        .agg(F.sum("sls_sales").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked_df = with_running_totals(
        revenue_df,
        {"sales_rank": "1", "through": "revenue"},
        ["-revenue", "sls_prd_key"],
    )

    def is_preceding_share_below(percent: int) -> Column:
        return expr(f"(through - revenue) * 100BD < overall * {percent}BD")

    return ranked_df.withColumn(
        "overall", revenue_df.select(F.sum("revenue")).scalar()
    ).select(
        "sls_prd_key",
        "revenue",
        "sales_rank",
        (col("through") / col("overall")).alias("cumulative_share"),
        when(is_preceding_share_below(80), "A")
        .when(is_preceding_share_below(95), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def margin_at_historical_cost(lines_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return each silver order line with cost and margin from the product version effective on its order date."""
    costs_df = versions_df.select(
        col("prd_key").alias("sls_prd_key"),
        "prd_id",
        col("prd_start_dt").alias("version_start"),
        col("prd_cost").alias("unit_cost"),
    ).dropna(subset=["sls_prd_key", "version_start"])
    deduped_costs_df = first_per_key(
        costs_df, ["sls_prd_key", "version_start"], [desc("prd_id"), desc("unit_cost")]
    )
    joined_df = join_as_of(
        lines_df,
        deduped_costs_df,
        key="sls_prd_key",
        day="sls_order_dt",
        start="version_start",
    )
    return joined_df.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_order_dt",
        "sls_sales",
        "sls_quantity",
        "prd_id",
        "version_start",
        "unit_cost",
        margin(col("sls_sales"), col("sls_quantity"), col("unit_cost")).alias("margin"),
    )


def frequent_product_pairs(lines_df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    baskets = Baskets(lines_df, "sls_ord_num", "sls_prd_key")
    pairs_df = baskets.pairs(min_orders).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "together AS pair_orders"
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            baskets.supports.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_orders = col("pair_orders").cast("double")
    orders_a = col("orders_a").cast("double")
    return pairs_df.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (pair_orders / orders_a).alias("confidence"),
        (pair_orders * baskets.count / (orders_a * col("orders_b"))).alias("lift"),
    )


def frequent_itemsets(
    lines_df: DataFrame, min_support: float = 0.001, min_orders: int = 10
) -> DataFrame:
    """Return product itemsets of any size that meet both ``min_support`` (a share of all orders) and ``min_orders``."""
    baskets = Baskets(lines_df, "sls_ord_num", "sls_prd_key")
    return baskets.frequent_sets(min_support, min_orders).select(
        array_join("items", ",").alias("products"),
        size("items").alias("set_size"),
        col("together").alias("order_count"),
        try_divide("together", lit(baskets.count)).alias("support"),
    )

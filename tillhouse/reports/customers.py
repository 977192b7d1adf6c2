"""Reports on customer purchasing behavior.

Order lines are pre-aggregated per customer and day or month, so window partition sizes are bounded by
the date range, even for a skewed account with a third of all lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    lit,
    months_between,
    trunc,
    unix_date,
    when,
)

from tillhouse.functions.dates import age_on
from tillhouse.functions.measures import total
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import with_quantile_scores
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.silver import get_latest_records, standardise_customers
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize


def behavior(star: StarSchema) -> DataFrame:
    """Return order and product counts, revenue, units, and first and last order dates for each customer.

    A product number with multiple dimension rows is counted once per row, matching the fact table.
    """
    sales_df = star.sales_with(through=[])
    key_counts_df = (
        DIM_PRODUCTS.counted_rows(star.silver)
        .groupBy("product_number")
        .agg(F.sum("copies").alias("keys"))
    )
    customer_products_df = sales_df.groupBy("customer_id", "product_number").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    purchases_df = (
        join_lookup(customer_products_df, key_counts_df, "product_number")
        .groupBy("customer_id")
        .agg(
            F.sum("keys").alias("product_count"),
            expr("sum(revenue * coalesce(keys, 1))").alias("revenue"),
            expr("sum(units * coalesce(keys, 1))").alias("units"),
            F.min("first_date").alias("first_order_date"),
            F.max("last_date").alias("last_order_date"),
        )
    )
    order_counts_df = sales_df.groupBy("customer_id").agg(
        count_distinct("order_number").alias("order_count")
    )
    customers_df = DIM_CUSTOMERS.keyed_rows(star.silver).select(
        "customer_key", "customer_id", "country"
    )
    return (
        join_lookup(
            customers_df,
            order_counts_df.join(purchases_df, "customer_id"),
            "customer_id",
        )
        .select(
            *customers_df.columns,
            "order_count",
            *purchases_df.drop("customer_id").columns,
        )
        .fillna(0)
    )


def by_demographics(star: StarSchema) -> DataFrame:
    """Aggregate sales to known customers by gender, marital status and age decade at order time (-1 if unknown)."""
    age = age_on(col("birthdate"), col("order_date"))
    return (
        star.sales_by_order("gender", "marital_status", "birthdate")
        .dropna(subset="gender")
        .groupBy(
            "gender",
            "marital_status",
            coalesce((age / 10).cast("int") * 10, lit(-1)).alias("age_decade"),
        )
        .agg(
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("order_number").alias("order_count"),
            total("revenue").alias("revenue"),
        )
    )


def build_customer_history(raw_df: DataFrame) -> DataFrame:
    """Build a cleaned SCD Type 2 history from raw CRM records, with one version per customer ID and change date.

    A version is valid until the day before the next one starts. An undated record is flagged ``is_undated``
    and treated as the latest, as in silver. It is assumed to start the day after the last dated record.
    """
    customer_window = Window.partitionBy("cst_id").orderBy(
        asc_nulls_last("cst_create_date")
    )
    previous_date = lag("cst_create_date").over(customer_window)
    fallback_start_date = date_add(
        previous_date, (previous_date < date.max).cast("int")
    )
    return (
        standardise_customers(
            get_latest_records(
                raw_df.filter("cst_id IS NOT NULL"), "cst_id", "cst_create_date"
            )
        )
        .withColumn("valid_from", coalesce("cst_create_date", fallback_start_date))
        .withColumn("valid_to", date_sub(lead("valid_from").over(customer_window), 1))
        .withColumns(
            {"is_current": isnull("valid_to"), "is_undated": isnull("cst_create_date")}
        )
        .drop("cst_create_date")
    )


def filter_attributable_lines(lines_df: DataFrame) -> DataFrame:
    """Return the silver order lines that have both a customer ID and an order date."""
    return lines_df.dropna(subset=["sls_cust_id", "sls_order_dt"])


def rfm_metrics(lines_df: DataFrame) -> DataFrame:
    """Compute each customer's recency (in days, as of the latest order overall), distinct order count and spend."""
    metrics_df = materialize(
        filter_attributable_lines(lines_df)
        .groupBy("sls_cust_id")
        .agg(
            F.max("sls_order_dt").alias("last_order"),
            count_distinct("sls_ord_num").alias("frequency"),
            total("sls_sales").alias("monetary"),
        )
    )
    latest_order_day = lit(
        metrics_df.agg(F.max(unix_date("last_order"))).first()[0]
    ).cast("int")
    recency = (latest_order_day - unix_date("last_order")).alias("recency_days")
    return metrics_df.select("sls_cust_id", recency, "frequency", "monetary")


def rfm_scores(lines_df: DataFrame) -> DataFrame:
    """Assign each customer a quintile score from 1 to 5 on each RFM metric."""
    score_inputs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    return with_quantile_scores(rfm_metrics(lines_df), score_inputs, bands=5)


def cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        filter_attributable_lines(lines_df)
        .groupBy("sls_cust_id", trunc("sls_order_dt", "month").alias("month"))
        .agg(F.sum("sls_sales").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            months_since,
            "active_customers",
            "cohort_size",
            (col("active_customers") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def sessionise_orders(lines_df: DataFrame, gap_days: int = 90) -> DataFrame:
    """Group each customer's orders into sessions, starting a new one after a gap of more than ``gap_days``."""
    customer_window = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    days_since_previous = datediff(
        "sls_order_dt", lag("sls_order_dt").over(customer_window)
    )
    return (
        filter_attributable_lines(lines_df)
        .groupBy("sls_cust_id", "sls_order_dt")
        .agg(F.sum("sls_sales").alias("revenue"))
        .withColumn(
            "days_away", when(days_since_previous > gap_days, days_since_previous)
        )
        .withColumn(
            "spell_no", (count("days_away").over(customer_window) + 1).cast("int")
        )
        .groupBy("sls_cust_id", "spell_no")
        .agg(
            F.min("sls_order_dt").alias("first_date"),
            F.max("sls_order_dt").alias("last_date"),
            count("*").alias("order_days"),
            total("revenue").alias("revenue"),
            F.max("days_away").alias("days_away"),
        )
    )

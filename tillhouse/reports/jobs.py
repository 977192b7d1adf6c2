"""Jobs that compute reports directly from the raw feeds, without writing silver or gold tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES
from tillhouse.functions.dates import date_to_int
from tillhouse.plans import silver
from tillhouse.plans.on_demand import read_order_lines, read_star
from tillhouse.plans.star import StarSchema
from tillhouse.reports import customers, products, sales
from tillhouse.sources.inputs import DEFAULT_AS_OF, read_feed, read_feeds


def sales_shipped_since(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2024, 1, 1),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the fact rows shipped on or after ``since``, with surrogate keys from the full dimensions.

    This is a typical reporting query. The date filter is pushed down to the order line scan.
    """
    bronze = read_feeds(spark, data_dir)
    # Apply the same filter to the raw integer date so the scan can skip older files and row groups.
    recent_sales_df = bronze[SALES].filter(col("sls_ship_dt") >= date_to_int(since))
    star = StarSchema(silver.clean_feeds({**bronze, SALES: recent_sales_df}, as_of))
    return star.fact_sales().filter(col("shipping_date") >= since)


def sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, orders and units, with the month-over-month revenue change.

    Returns one row per order month that has fact rows, with a running total of revenue.
    """
    return sales.monthly_trends(read_star(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, country and category with all subtotals, for use in dashboards.

    Returns one row per group in each of the eight grouping sets, with line count, revenue, units and exact
    distinct order count. ``rolled_up`` identifies the dimensions that are rolled up.
    """
    return sales.cube(read_star(spark, data_dir))


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with year-over-year growth and share of the monthly total.

    Returns one row per category and order month. Sales without a category are grouped under ``n/a``.
    """
    return sales.category_year_over_year(read_star(spark, data_dir))


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each category's yearly revenue change to price, volume, new and dropped products, and returns.

    Returns one row per category and year with sales in that year or the prior one. ``revenue`` matches the
    fact table, including returns and unknown products, and the five effects sum exactly to its change.
    """
    return sales.revenue_bridge(read_star(spark, data_dir))


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and value of lines that were ordered but not yet shipped.

    Returns one row per day, plus one for lines without an order date. Lines without a valid ship date stay open.
    """
    return sales.order_backlog(read_feed(spark, data_dir, SALES))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days from order to shipment and the number of late shipments by country and month.

    Returns one row per country and order month, with the mean, exact median and exact 90th percentile.
    Lines with a ship date before the order date are excluded.
    """
    return sales.lead_times(read_star(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per month, per year and overall.

    Returns one row per period. Line counts are exact, and distinct counts have a relative error of about 1%.
    """
    return sales.active_customers(read_order_lines(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of order values per year.

    Returns one row per year and percentile (25, 50, 75, 90 and 99). Each estimate is an actual order value
    with a rank error of at most 0.05%.
    """
    return sales.order_value_quantiles(read_order_lines(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units and margin for each current product, ranked within its category.

    Returns one row per product dimension row, including unsold products. Margin uses the current cost,
    and products with equal revenue share a rank.
    """
    return products.performance(read_star(spark, data_dir))


def top_products_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Find the products with the highest revenue in each country and year.

    Returns up to ``top`` rows per country and order year, ranked from 1. Customers without a country are
    grouped under ``n/a``.
    """
    return products.top_by_country(read_star(spark, data_dir), top)


def daily_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per product, with rolling 7-day, 28-day and year-to-date totals.

    Returns one row per product number and day with sales. Windows span calendar days, including days without sales.
    """
    return products.daily_rolling_revenue(read_order_lines(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share.

    Returns one row per product number with positive revenue. Class A covers the first 80% of revenue, and
    class B the next 15%.
    """
    return products.revenue_pareto(read_order_lines(spark, data_dir))


def margin_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's margin using the product version effective on its order date.

    Returns one row per cleaned line. The fact table references only current costs, which misstate
    historical margins. Lines that predate every version have a null margin.
    """
    versions_df = silver.standardise_products(read_feed(spark, data_dir, PRODUCTS))
    return products.margin_at_historical_cost(
        read_order_lines(spark, data_dir), versions_df
    )


def product_basket_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products that are bought together, with confidence and lift.

    Returns one row per pair that appears in at least ``min_orders`` orders. A lift above 1 means the
    products co-occur more often than expected by chance.
    """
    return products.frequent_product_pairs(
        read_feed(spark, data_dir, SALES), min_orders
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_orders: int = 10
) -> DataFrame:
    """Find all frequent itemsets, of any size, among products ordered together.

    Returns one row per set of two or more products that has a support of at least ``min_share`` and
    appears in at least ``min_orders`` orders. The counts are exact.
    """
    return products.frequent_itemsets(
        read_feed(spark, data_dir, SALES), min_share, min_orders
    )


def customer_behavior(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute order count, revenue, units, and first and last order dates for each customer.

    Returns one row per customer dimension row, with zeros for customers without orders.
    """
    return customers.behavior(read_star(spark, data_dir, as_of))


def sales_by_demographics(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate sales by customer gender, marital status and age at order time.

    Returns one row per gender, marital status and age decade (-1 if unknown). Lines from unknown
    customers are excluded.
    """
    return customers.by_demographics(read_star(spark, data_dir, as_of))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Returns one row per customer with a dated order line. Scores are exact quintiles across these
    customers, with 5 the best. Tied values get the same score.
    """
    return customers.rfm_scores(read_order_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first order month.

    Returns one row per cohort and number of months since the first order, with the share of the cohort
    that ordered in that month.
    """
    return customers.cohort_retention(read_order_lines(spark, data_dir))


def customer_activity_spells(
    spark: SparkSession, data_dir: str, gap_days: int = 90
) -> DataFrame:
    """Sessionise each customer's order history to show churn and reactivation.

    Returns one row per customer and session. A gap of more than ``gap_days`` starts a new session, and
    ``days_away`` is the length of that gap.
    """
    return customers.sessionise_orders(read_order_lines(spark, data_dir), gap_days)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's CRM record, with validity dates.

    Returns one row per ID and record creation date, cleaned as in silver, which keeps only the ``is_current``
    row. That is the only open-ended row per ID, so point-in-time lookups are unambiguous.
    """
    return customers.build_customer_history(read_feed(spark, data_dir, CUSTOMERS))

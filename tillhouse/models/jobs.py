"""Jobs that match customers or train models on the raw feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.feeds import CUSTOMERS, SALES
from tillhouse.models import (
    anomalies,
    duplicates,
    elasticity,
    forecast,
    identity,
    product_lines,
    recommendations,
    repeat_purchase,
    seasonality,
    segments,
)
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.on_demand import read_order_lines, read_silver, read_star
from tillhouse.plans.silver import clean_feeds
from tillhouse.plans.star import StarSchema
from tillhouse.reports.customers import rfm_metrics
from tillhouse.sources.inputs import (
    DEFAULT_AS_OF,
    read_feed,
    read_feeds,
    read_nightly_sales,
)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids linked by shared customer numbers under one master id.

    Returns one row per id. Customers who re-register leave chains of ids and numbers in their old records.
    The master id is the lowest id in the chain, regardless of its length.
    """
    return identity.build_identity_clusters(read_feed(spark, data_dir, CUSTOMERS))


def customer_golden_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge each customer's accounts and conflicting records into one golden record, counting each sale once.

    Returns one row per master id of the identity clusters. Each field takes the latest known value.
    """
    customers = DIM_CUSTOMERS.counted_rows(
        read_silver(spark, data_dir, DIM_CUSTOMERS.feeds, as_of)
    )
    return identity.build_golden_records(
        read_feed(spark, data_dir, CUSTOMERS),
        customers,
        read_order_lines(spark, data_dir),
    )


def customer_fuzzy_matching(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find duplicate customers with no shared key by matching on name, birth date and country.

    Returns one row per suspected duplicate id for manual review, with the earlier id it matches, both names,
    the match rule and a ``score`` from 0 to 1. Below 0.5, another customer with that name matches equally well.
    """
    customers = DIM_CUSTOMERS.counted_rows(
        read_silver(spark, data_dir, DIM_CUSTOMERS.feeds, as_of)
    )
    return duplicates.find_likely_duplicates(customers)


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM).

    Returns one row per buyer, with a k-means ``segment`` numbered from 0 in ascending order of spend.
    The result is deterministic on any Spark cluster.
    """
    return segments.assign_segments(
        rfm_metrics(read_order_lines(spark, data_dir)), count
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Predict which buyers order again after a cutoff, and include the actual outcome.

    Returns one row per buyer before ``cutoff``. The ``probability`` of an order through ``until`` uses only
    data from before the cutoff, so it can be evaluated against ``bought_again`` without leakage.
    """
    return repeat_purchase.predict_repeat_purchases(
        read_order_lines(spark, data_dir), cutoff, until
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1), top: int = 10
) -> DataFrame:
    """Recommend products that each buyer has not yet purchased, based on orders before a cutoff.

    Returns ``top`` rows per buyer, ranked by score. Later orders are held out for evaluation.
    """
    return recommendations.recommend_products(
        read_order_lines(spark, data_dir).filter(col("sls_order_dt") < cutoff), top
    )


def product_line_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product lines from the names and categories of labelled products.

    Returns one row per product dimension row. Rows marked ``test`` have a known product line but are
    held out from training, so they can be used to measure accuracy.
    """
    products = DIM_PRODUCTS.keyed_rows(read_silver(spark, data_dir, DIM_PRODUCTS.feeds))
    return product_lines.predict_product_lines(products)


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 10, 1),
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Forecast daily units per category starting at a cutoff, and include actual units and a baseline.

    Returns one row per category and day through ``until``. Trend, day-of-week effects and seasonality
    are fitted only on data from before ``cutoff``.
    """
    return forecast.forecast_units(
        read_star(spark, data_dir), seasonality.Period(cutoff, until)
    )


def sales_anomaly_alerts(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Flag days with anomalous sales for a category or country, such as those caused by a feed failure.

    Returns one row per series, day and measure at least ``threshold`` standard deviations from its expected value.
    A missing file appears as a drop, and a file loaded twice as a spike.
    """
    return anomalies.detect_sales_anomalies(read_star(spark, data_dir), threshold)


def nightly_load_alerts(
    spark: SparkSession, data_dir: str, year: int = 2024, threshold: float = 5.0
) -> DataFrame:
    """Flag the days in ``year`` on which the nightly loads appear to have dropped or duplicated order lines.

    Returns the output of ``sales_anomaly_alerts`` for that year as originally ingested by the nightly loads.
    Earlier years provide the seasonal baseline; the later full reload of the year is ignored.
    """
    raw_feeds = read_feeds(spark, data_dir)
    ingested_sales = (
        raw_feeds[SALES]
        .filter(col("sls_order_dt") < year * 10_000)
        .union(read_nightly_sales(spark, data_dir))
    )
    alerts = anomalies.detect_sales_anomalies(
        StarSchema(clean_feeds({**raw_feeds, SALES: ingested_sales}, DEFAULT_AS_OF)),
        threshold,
    )
    return alerts.filter(F.year("order_date") == year)


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per order line for each category.

    Returns one row per category, with the standard error. Product-year fixed effects control for inflation and
    price differences between products. An elasticity of -1 means a 1% price increase reduces units by 1%.
    """
    return elasticity.estimate_price_elasticity(read_star(spark, data_dir))

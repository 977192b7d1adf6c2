"""Jobs that rebuild stored silver tables from the raw feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tillhouse.functions.measures import total
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.profiles import cell_counts
from tillhouse.plans.silver import InvalidDatesError, has_invalid_date, refresh_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import DEFAULT_AS_OF, read_feed, read_feeds


def _refresh_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    feed: Feed,
    as_of: date | None = None,
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    refresh_silver(warehouse, read_feeds(spark, data_dir, [feed]), as_of)
    return warehouse.silver(feed).read()


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate customers to their latest record, trim names and map codes to labels.

    Returns one row per non-null id. A record with no date ranks as the latest, and ties are broken by
    the raw values, so the result is independent of input order. Unknown codes become ``n/a``.
    """
    return _refresh_feed(spark, data_dir, warehouse, CUSTOMERS)


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split product keys, fill missing costs, map product line codes and recompute version end dates.

    Returns one row per raw version. Source end dates are unreliable, so each version ends the day before
    the next one with the same raw key starts. The latest version has a null end date.
    """
    return _refresh_feed(spark, data_dir, warehouse, PRODUCTS)


def silver_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Parse the order lines' integer dates, and repair amounts and unit prices.

    Returns one row per raw line. Invalid dates become null. The amount is recomputed as quantity times
    price, and a non-positive price is derived from the source amount.
    """
    return _refresh_feed(spark, data_dir, warehouse, SALES)


def silver_demographics(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Strip the ERP id prefix, set future birth dates to null and standardise gender.

    Returns one row per raw row, with ids that match CRM customer numbers. ``as_of`` is used as the
    current date.
    """
    return _refresh_feed(spark, data_dir, warehouse, DEMOGRAPHICS, as_of)


def silver_locations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Normalise location ids to match CRM customer numbers, and standardise country names.

    Returns one row per raw row. Known abbreviations are expanded, blanks become ``n/a``, and any other
    country is only trimmed.
    """
    return _refresh_feed(spark, data_dir, warehouse, LOCATIONS)


def silver_categories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the category lookup table, which needs no cleaning.

    Like every silver refresh, this overwrites the whole table and leaves it unchanged on failure.
    """
    return _refresh_feed(spark, data_dir, warehouse, CATEGORIES)


def silver_load_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all six silver tables, and count the rows, nulls and unknown labels in each.

    Returns one row per table, computed from the stored data. The tables are committed only after all six
    are written, so an error propagates to the caller with silver unchanged.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    bronze = read_feeds(spark, data_dir)
    refresh_silver(warehouse, bronze, as_of)
    return union_by_name(
        cell_counts(df).select(
            lit(feed.table).alias("table_name"),
            bronze[feed].select(count("*")).scalar().alias("bronze_rows"),
            col("row_count").alias("silver_rows"),
            "null_values",
            "unknown_values",
        )
        for feed, df in warehouse.read_silver().items()
    )


def silver_sales_strict_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order lines that have no invalid dates, then attempt a strict refresh from all lines.

    Returns a single row with the status of the strict refresh and the published totals after the attempt.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    sales_df = read_feed(spark, data_dir, SALES)
    refresh_silver(warehouse, {SALES: sales_df.filter(~has_invalid_date())})
    try:
        refresh_silver(warehouse, {SALES: sales_df}, strict=True)
        status, invalid_line_count, min_invalid_value = "replaced", 0, None
    except InvalidDatesError as error:
        status, invalid_line_count, min_invalid_value = (
            "refused",
            error.lines,
            error.lowest_value,
        )
    published_df = warehouse.silver(SALES).read()
    return published_df.agg(
        lit(status).alias("status"),
        lit(invalid_line_count).cast("bigint").alias("offending_lines"),
        lit(min_invalid_value).cast("bigint").alias("lowest_bad_value"),
        count("*").alias("published_rows"),
        total("sls_sales").alias("published_amount"),
    )

"""Data-quality jobs for the raw feeds and their cleaned and joined outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATES,
)
from tillhouse.operators import profiles
from tillhouse.operators.joins import with_labels, union_by_name
from tillhouse.plans import silver
from tillhouse.plans.on_demand import read_order_lines, read_silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import (
    checks,
    drift,
    integration,
    order_lines,
    previews,
    reloads,
    scorecard,
    tracing,
)
from tillhouse.sources.inputs import (
    DEFAULT_AS_OF,
    read_feed,
    read_feeds,
    read_nightly_sales,
    read_uploads,
)


def dq_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer ids, product ids and product keys.

    Returns one row per column and offending value, with its raw row count.
    """
    key_columns = {CUSTOMERS: ["cst_id"], PRODUCTS: ["prd_id", "prd_key"]}
    return union_by_name(
        with_labels(
            checks.find_key_violations(df, key_columns[feed]), table_name=feed.table
        )
        for feed, df in read_feeds(spark, data_dir, key_columns).items()
    )


def dq_inspect_suspect_customers(
    spark: SparkSession, data_dir: str, customer_ids: Sequence[int] = ()
) -> DataFrame:
    """Return all raw records with null or duplicate customer ids, ranked in deduplication order.

    ``flag_last`` ranks each id's records from newest to oldest, so 1 marks the record that silver keeps.
    Pass ``customer_ids`` to inspect only those customers.
    """
    customers_df = read_feed(spark, data_dir, CUSTOMERS)
    return previews.find_null_or_duplicate_id_records(
        previews.filter_by_values(customers_df, "cst_id", customer_ids)
    )


def dq_preview_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer id, including the null id.

    This is a dry run of deduplication only, before names are trimmed and codes are mapped to labels.
    """
    return silver.get_latest_records(read_feed(spark, data_dir, CUSTOMERS), "cst_id")


def dq_untrimmed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw names and codes with leading or trailing spaces.

    Returns one row per column and untrimmed value, with its trimmed form and row count.
    """
    columns = {
        CUSTOMERS: ["cst_firstname", "cst_lastname", "cst_gndr"],
        PRODUCTS: ["prd_nm"],
    }
    bronze = read_feeds(spark, data_dir, columns)
    return union_by_name(
        checks.find_untrimmed_values(df, columns[feed]) for feed, df in bronze.items()
    )


def dq_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw values of the coded columns, with their sort positions and counts.

    Returns one row per column and value, including null. Use it to catch new spellings early.
    """
    columns = {
        CUSTOMERS: ["cst_gndr", "cst_marital_status"],
        PRODUCTS: ["prd_line"],
        LOCATIONS: ["cntry"],
    }
    bronze = read_feeds(spark, data_dir, columns)
    return checks.rank_domain_values(
        union_by_name(
            checks.value_counts(df, columns[feed]) for feed, df in bronze.items()
        )
    )


def dq_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned value and row count for each raw code.

    Returns one row per coded column and raw value. A frequent value that maps to ``n/a`` needs a new rule.
    """
    columns = {
        CUSTOMERS: ["cst_marital_status", "cst_gndr"],
        PRODUCTS: ["prd_line"],
        DEMOGRAPHICS: ["gen"],
        LOCATIONS: ["cntry"],
    }
    bronze = read_feeds(spark, data_dir, columns)
    return union_by_name(
        previews.audit_code_mappings(df, columns[feed]) for feed, df in bronze.items()
    )


def dq_bad_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions whose cost is negative or missing.

    Cleaning replaces missing costs with 0 and keeps negative ones, so both overstate margins.
    """
    products_df = read_feed(spark, data_dir, PRODUCTS)
    return products_df.filter("prd_cost IS NULL OR prd_cost < 0").select(
        "prd_id", "prd_key", "prd_cost"
    )


def dq_inverted_product_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw product versions whose end date precedes their start date.

    These rows are the reason silver recomputes end dates. They are returned unchanged, with all columns.
    """
    return read_feed(spark, data_dir, PRODUCTS).filter("prd_end_dt < prd_start_dt")


def dq_preview_product_rules(
    spark: SparkSession, data_dir: str, product_keys: Sequence[str] = ()
) -> DataFrame:
    """Preview the product key split and recomputed end dates, with old and new values side by side.

    Returns one row per raw version; ``end_changed`` flags those whose end date would change. Nothing is
    written. Pass raw ``product_keys`` to preview only those products.
    """
    return previews.preview_product_rules(
        previews.filter_by_values(
            read_feed(spark, data_dir, PRODUCTS), "prd_key", product_keys
        )
    )


def dq_preview_erp_rules(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview every id, birth date, gender and country that the ERP customer cleaning rules change.

    Returns one row per table, column and changed value, with the new value and the affected row count.
    Nothing is written.
    """
    transforms = {
        DEMOGRAPHICS: partial(silver.clean_demographics, as_of=as_of),
        LOCATIONS: silver.clean_locations,
    }
    return union_by_name(
        with_labels(
            previews.preview_value_changes(df, transforms[feed]), table_name=feed.table
        )
        for feed, df in read_feeds(spark, data_dir, transforms).items()
    )


def dq_preview_erp_rows(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Preview the ERP customer cleaning rules row by row, to show which customers they affect.

    Returns every demographics and location row, changed or not, with its raw and cleaned values.
    ``customer_count`` is the number of CRM customers whose customer number matches the cleaned id, and
    ``customer_id`` is the lowest of their ids. Nothing is written.
    """
    return previews.preview_erp_rows(
        read_feeds(spark, data_dir, [CUSTOMERS, DEMOGRAPHICS, LOCATIONS]), as_of
    )


def warehouse_trace_keys(
    spark: SparkSession,
    data_dir: str,
    customer_ids: Sequence[int] = (40025, 40223, 39999),
    product_numbers: Sequence[str] = ("HM-Q1018-17", "LB-Z1026"),
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Trace all records and order lines of the given customers and products through each layer.

    Returns one row per key and matching row in bronze, silver or a gold dimension, with that row's values
    delimited by ``|``. Use it to trace the lineage of a value in a report.
    """
    return tracing.trace_keys(
        read_feeds(spark, data_dir), customer_ids, product_numbers, as_of
    )


def dq_reload_differences(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Compare a year of nightly loads with its full reload, to find the days on which the feed was wrong.

    Returns one row per order date that differs, with the missing and extra lines and revenue in the
    nightly loads. Reports produced before the reload were off by those amounts.
    """
    return reloads.diff_by_day(
        read_nightly_sales(spark, data_dir), read_feed(spark, data_dir, SALES), year
    )


def dq_nonpositive_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines whose integer order date is zero or negative.

    These dates become null in silver, which excludes the lines from reports by period. The lines are
    returned unchanged.
    """
    return read_feed(spark, data_dir, SALES).filter("sls_order_dt <= 0")


def dq_invalid_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integer sales dates of the wrong length or outside the plausible range.

    Returns one row per line and date column with a value outside 19000101 to 20500101. A 0 is reported
    as null.
    """
    sales_df = read_feed(spark, data_dir, SALES)
    return checks.find_out_of_range_int_dates(
        sales_df, SALES_DATES, ["sls_ord_num", "sls_prd_key"]
    )


def dq_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw order lines with inconsistent amount, quantity and price, and propose repairs.

    Returns one row per inconsistent line. The proposed price is unrounded, to show where silver has to round.
    """
    return order_lines.find_inconsistent_measures(read_feed(spark, data_dir, SALES))


def dq_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find cleaned order lines whose unit price is an outlier for their product.

    Returns one row per line priced more than ``factor`` times above or below the product's median. Cleaning
    accepts any positive price and recomputes the amount from it, so a mistyped price distorts revenue.
    """
    return order_lines.find_price_outliers(read_order_lines(spark, data_dir), factor)


def dq_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with duplicate lines, conflicting customers or order dates, or out-of-sequence dates.

    Returns one row per such order, with counts of lines, duplicates, customers, order dates and lines
    whose ship or due date precedes the order date.
    """
    return order_lines.find_conflicting_orders(read_feed(spark, data_dir, SALES))


def sales_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write valid and invalid order lines to separate tables, and return the invalid ones.

    Each cleaned line goes to either ``silver.accepted_sales`` or ``silver.quarantined_sales``.
    ``reasons`` lists every validation rule that a line fails.
    """
    bronze = read_feeds(spark, data_dir, [SALES, CUSTOMERS, PRODUCTS])
    _, quarantine_table = order_lines.quarantine_sales(
        warehouse or Warehouse.scratch(spark), bronze
    )
    return quarantine_table.read()


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys across the cleaned sales, product, category, customer and ERP tables.

    Returns one row per relationship and unmatched value, with its row count. These cause null keys,
    categories, countries and birth dates in gold.
    """
    return integration.find_foreign_key_violations(read_silver(spark, data_dir))


def dq_key_repair_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for orphan keys that differ from a valid key only in case, spaces or punctuation.

    Returns one row per relationship and malformed value that matches exactly one valid key, with the
    number of rows that a fix at the source would recover.
    """
    return integration.suggest_foreign_key_repairs(read_silver(spark, data_dir))


def dq_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys in the dimensions, and measure how much they inflate the fact table.

    Returns one row per customer id or product number with multiple dimension rows, with the extra fact
    rows and revenue caused by that key alone.
    """
    return integration.find_join_fanout(read_silver(spark, data_dir))


def dq_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often CRM and ERP agree on gender, and which source takes precedence.

    Returns one row per pair of cleaned values. ``conflict`` flags the pairs in which both values are
    known and differ.
    """
    cleaned_feeds = read_silver(spark, data_dir, [CUSTOMERS, DEMOGRAPHICS])
    return integration.compare_gender_sources(
        cleaned_feeds[CUSTOMERS], cleaned_feeds[DEMOGRAPHICS]
    )


def dq_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order line counts and revenue across bronze, silver and gold.

    Returns one row per order month. Repairs change the amount between bronze and silver; duplicate
    dimension keys inflate the row count and amount between silver and gold.
    """
    return integration.reconcile_layers(read_feeds(spark, data_dir))


def dq_cleaning_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count the rows that fail each rule before and after cleaning.

    Returns one row per table and rule. Defects that remain in silver propagate to the reports.
    """
    bronze = read_feeds(spark, data_dir)
    return scorecard.build_cleaning_scorecard(
        bronze, silver.clean_feeds(bronze, as_of), as_of
    )


def dq_upload_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Compare each upload's null rates with the bronze baseline.

    Returns one row per upload and column. ``drifted`` flags a problem that schema checks miss: an export
    that is well formed but no longer populates a column.
    """
    return drift.detect_null_drift(
        read_uploads(spark, data_dir), read_feeds(spark, data_dir), tolerance
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column: null count, range and approximate distinct count.

    Returns one row per table and column, scanning each table once. Only the distinct count is an
    estimate, accurate to about 1%.
    """
    bronze = read_feeds(spark, data_dir)
    return union_by_name(
        with_labels(profiles.profile_columns(df), table_name=feed.table)
        for feed, df in bronze.items()
    )


def approx_hot_join_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys: customers and products that account for at least ``share`` of all order lines.

    Returns one row per column and value. A sketch finds the candidates, which are then counted exactly.
    """
    hot_keys_df = profiles.find_heavy_hitters(
        read_feed(spark, data_dir, SALES), ["sls_cust_id", "sls_prd_key"], share
    )
    return hot_keys_df.withColumnRenamed("row_count", "rows_estimate")

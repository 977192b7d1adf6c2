"""Tests for the silver refresh and the gold views and tables built on it."""

import pytest
from pyspark.sql.functions import raise_error

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_commit,
    create_df,
    reopen_warehouse,
)
from tillhouse.catalog import JOBS
from tillhouse.feeds import CATEGORIES, CUSTOMERS, SALES
from tillhouse.plans import gold, silver
from tillhouse.plans.on_demand import read_star
from tillhouse.plans.star import StarSchema
from tillhouse.reports import customers, products, sales
from tillhouse.sources.inputs import DEFAULT_AS_OF, read_feeds

pytestmark = pytest.mark.overlapped

SALES_LINE = ("A", "X1", 7, 20200115, 20200120, 20200125, 50, 2, 25)


def create_customers(spark, *ids):
    return create_df(
        spark,
        [(cst_id, f"K{cst_id}", "A", "B", "S", "F", None) for cst_id in ids],
        CUSTOMERS.schema,
    )


def test_failed_refresh_leaves_all_silver_tables_unchanged(spark, warehouse, awkward):
    raw = read_feeds(spark, awkward, [CUSTOMERS, CATEGORIES])
    silver.refresh_silver(warehouse, raw)
    failing_df = raw[CATEGORIES].withColumn(
        "cat", raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        silver.refresh_silver(
            warehouse, {CUSTOMERS: create_customers(spark, 1), CATEGORIES: failing_df}
        )
    assert_matches_sql(
        warehouse.read("silver", CUSTOMERS.table), "silver_customers", awkward
    )
    assert_matches_sql(
        warehouse.read("silver", CATEGORIES.table), "silver_categories", awkward
    )


def test_strict_refresh_rejects_invalid_dates_but_allows_missing_dates(
    spark, warehouse
):
    def refresh(*due_dates):
        lines = [(*SALES_LINE[:5], due_date, *SALES_LINE[6:]) for due_date in due_dates]
        silver.refresh_silver(
            warehouse, {SALES: create_df(spark, lines, SALES.schema)}, strict=True
        )

    refresh(0, None)
    with pytest.raises(silver.InvalidDatesError) as exc_info:
        refresh(20200125, 20200230, -2020012)
    assert (exc_info.value.lines, exc_info.value.lowest_value) == (2, -2020012)
    assert warehouse.read("silver", SALES.table).count() == 2


def test_views_reflect_silver_refresh_and_recompute_surrogate_keys(spark, warehouse):
    query = f"SELECT customer_key FROM {gold.publish_views(warehouse)[gold.FACT_SALES]}"
    assert spark.sql(query).collect() == []
    silver.refresh_silver(
        warehouse, {SALES: create_df(spark, [SALES_LINE], SALES.schema)}
    )
    assert spark.sql(query).collect() == [(None,)]
    silver.refresh_silver(warehouse, {CUSTOMERS: create_customers(spark, 7, 9)})
    assert spark.sql(query).collect() == [(1,)]
    gold.publish_views(warehouse)
    silver.refresh_silver(warehouse, {CUSTOMERS: create_customers(spark, 3, 7, 9)})
    assert spark.sql(query).collect() == [(2,)]


@pytest.mark.parametrize(
    "table",
    [
        CUSTOMERS.table,
        SALES.table,
        "keyed_dim_customers",
        "dim_customers_stored",
        "fact_sales_stored",
    ],
)
def test_order_joins_to_correct_customer_after_crash_at_any_commit(
    spark, warehouse, table
):
    def rebuild(target, customer_id, *other_ids):
        sales_df = create_df(
            spark,
            [(f"of {customer_id}", "X1", customer_id, *SALES_LINE[3:])],
            SALES.schema,
        )
        silver.refresh_silver(
            target,
            {
                CUSTOMERS: create_customers(spark, customer_id, *other_ids),
                SALES: sales_df,
            },
        )
        gold.store_star(target, target.read_silver())

    def read_order_customers(suffix):
        reopened = reopen_warehouse(warehouse)
        reopened.open_tables()
        gold.publish_views(reopened)
        fact_df, dim_df = (
            reopened.read("gold", name + suffix)
            for name in ("fact_sales", "dim_customers")
        )
        return (
            fact_df.join(dim_df, "customer_key")
            .select("order_number", "customer_id")
            .collect()
        )

    gold.publish_views(warehouse)
    rebuild(warehouse, 7)
    with crash_on_commit(warehouse, table) as failing_warehouse:
        rebuild(failing_warehouse, 8, 3)
    assert read_order_customers("_stored") == [("of 7", 7)]
    assert read_order_customers("") == (
        [("of 8", 8)] if table.endswith("_stored") else [("of 7", 7)]
    )


def test_view_published_after_refresh_returns_refreshed_rows(spark, warehouse):
    silver.refresh_silver(warehouse, {CUSTOMERS: create_customers(spark, 9, 7)})
    view_df = spark.table(gold.publish_dimension(warehouse, gold.DIM_CUSTOMERS))
    assert_same_rows(view_df.select("customer_key", "customer_id"), [(1, 7), (2, 9)])


def test_documented_view_columns_match_query_columns(spark, warehouse, awkward):
    star = read_star(spark, awkward)
    view_dfs = {
        dimension.name: dimension.keyed_rows(star.silver)
        for dimension in gold.DIMENSIONS
    }
    view_dfs[gold.FACT_SALES] = gold.build_fact_rows(
        star.silver[SALES], *view_dfs.values()
    )
    for view, qualified_name in gold.publish_views(warehouse).items():
        catalog_columns = spark.catalog.listColumns(qualified_name)
        assert [
            column.name for column in catalog_columns if column.description
        ] == view_dfs[view].columns


def test_month_filter_prunes_stored_fact_partitions(spark, warehouse, awkward):
    gold.store_star(warehouse, read_star(spark, awkward).silver)
    month_df = warehouse.read("gold", "fact_sales_stored").filter(
        "ship_month = '2020-01'"
    )
    assert month_df.count() > 0
    assert all("/ship_month=2020-01/" in file for file in month_df.inputFiles())


def test_reports_on_stored_tables_match_reference_sql(spark, warehouse, awkward):
    silver.refresh_silver(warehouse, read_feeds(spark, awkward), DEFAULT_AS_OF)
    star = StarSchema(warehouse.read_silver())
    reports = {
        "sales_cube": sales.cube,
        "sales_trends": sales.monthly_trends,
        "product_performance": products.performance,
        "top_products_by_country": products.top_by_country,
        "customer_behavior": customers.behavior,
        "sales_by_demographics": customers.by_demographics,
    }
    for name, report in reports.items():
        assert_matches_sql(report(star), name, awkward)


@pytest.mark.parametrize("name", ["load_once_ledger", "bronze_sales"])
def test_job_is_idempotent_across_sessions(spark, warehouse, awkward, name):
    JOBS[name](spark, awkward, warehouse)
    assert_matches_sql(
        JOBS[name](spark, awkward, reopen_warehouse(warehouse)), name, awkward
    )


def test_every_line_is_either_accepted_or_quarantined(spark, warehouse, awkward):
    quarantined_df = JOBS["sales_quarantine"](spark, awkward, warehouse)
    accepted_df = warehouse.read("silver", "accepted_sales")
    assert not accepted_df.isEmpty()
    assert_same_rows(
        accepted_df.union(quarantined_df.drop("reasons")),
        read_star(spark, awkward).silver[SALES],
    )

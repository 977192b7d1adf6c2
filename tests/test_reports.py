"""Report tests with hand-calculated expected results. All customers, products and orders are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import year

from tests.support import add_to_data_dir, assert_same_rows
from tillhouse.catalog import JOBS
from tillhouse.feeds import CATEGORIES, CUSTOMERS, LOCATIONS, PRODUCTS, SALES

pytestmark = pytest.mark.overlapped

BASE_TABLES = {
    CUSTOMERS.table: [(n, f"K{n}", "Ann", "Lee", "S", "F", None) for n in (1, 2)],
    LOCATIONS.table: [("K1", "DE"), ("K2", "Peru")],
    PRODUCTS.table: [
        (1, key, "Thing", 1, "M", None, None)
        for key in ("TE-NT-T1", "TE-NT-T2", "TE-NT-T3", "BO-OT-B1")
    ],
    CATEGORIES.table: [("TE_NT", "Tents", None, None), ("BO_OT", "Boots", None, None)],
}


def make_sales_line(
    ordered=20240101,
    *,
    order="A",
    product="T1",
    buyer=1,
    shipped=None,
    due=None,
    units=1,
    price=10,
):
    return order, product, buyer, ordered, shipped, due, units * price, units, price


def run_report(spark, data_dir, job_name, *lines):
    return JOBS[job_name](
        spark, add_to_data_dir(data_dir, BASE_TABLES | {SALES.table: lines})
    )


def january(day):
    return date(2024, 1, day)


def test_backlog_counts_lines_until_shipped_and_has_no_date_gaps(spark, tmp_path):
    lines = [
        make_sales_line(shipped=20240104, price=1),
        make_sales_line(shipped=20240101, price=20),
        make_sales_line(shipped=20231231, price=20),
        make_sales_line(shipped=0, price=300),
        make_sales_line(20240102, shipped=20240230, price=4000),
        make_sales_line(None, price=7),
    ]
    assert_same_rows(
        run_report(spark, tmp_path, "daily_order_backlog", *lines),
        [
            (january(1), 4, 2, 2, 301, 0),
            (january(2), 1, 0, 3, 4301, 1),
            (january(3), 0, 0, 3, 4301, 1),
            (january(4), 0, 1, 2, 4300, 1),
            (None, 1, 0, 1, 7, 0),
        ],
    )


def test_revenue_bridge_includes_returns_unknown_products_and_discontinued_categories(
    spark, tmp_path
):
    prior_year = [
        make_sales_line(20230101, units=2),
        make_sales_line(20230101, product="T2", price=7),
        make_sales_line(20230101, product="B1", price=50),
    ]
    current_year = [
        make_sales_line(units=3, price=12),
        make_sales_line(units=-1),
        make_sales_line(product="T3", price=100),
        make_sales_line(product="unlisted", price=5),
    ]
    assert_same_rows(
        run_report(
            spark, tmp_path, "category_revenue_bridge", *prior_year, *current_year
        ),
        [
            ("Tents", 2023, 0, 27, 0, 0, 27, 0, 0),
            ("Tents", 2024, 27, 126, 6, 10, 100, -7, -10),
            ("Boots", 2023, 0, 50, 0, 0, 50, 0, 0),
            ("Boots", 2024, 50, 0, 0, 0, 0, -50, 0),
            ("n/a", 2024, 0, 5, 0, 0, 5, 0, 0),
        ],
    )


def test_revenue_bridge_reconciles_with_fact_revenue(spark, sample):
    bridge_rows = JOBS["category_revenue_bridge"](spark, sample).collect()
    assert all(
        revenue - prior == sum(effects)
        for _, _, prior, revenue, *effects in bridge_rows
    )
    yearly_df = (
        JOBS["category_year_over_year"](spark, sample)
        .groupBy("category", year("order_month"))
        .sum("revenue")
    )
    assert_same_rows(
        [(row.category, row.order_year, row.revenue) for row in bridge_rows], yearly_df
    )


def test_cube_counts_multi_category_order_once_in_subtotal(spark, tmp_path):
    lines = [
        make_sales_line(),
        make_sales_line(product="B1", units=2),
        make_sales_line(order="B", buyer=2, price=5),
        make_sales_line(order=None, buyer=9, price=1),
    ]
    cube_rows = run_report(spark, tmp_path, "sales_cube", *lines).collect()
    cells = {
        (row.rolled_up, row.order_year, row.country, row.category): row[4:]
        for row in cube_rows
    }
    assert len(cube_rows) == len(cells) == 20
    assert cells[0, 2024, "Germany", "Boots"] == (1, 20, 2, 1)
    assert cells[1, 2024, "Germany", None] == (2, 30, 3, 1)
    assert cells[1, 2024, None, None] == (1, 1, 1, 0)
    assert cells[6, None, None, "Tents"] == (3, 16, 3, 2)
    assert cells[7, None, None, None] == (4, 36, 5, 2)


def test_cube_counts_distinct_orders_across_customers_years_and_duplicate_lines(
    spark, tmp_path
):
    same_order_lines = [
        make_sales_line(),
        make_sales_line(),
        make_sales_line(20240102),
        make_sales_line(20230101, buyer=2),
        make_sales_line(None, product=None, buyer=None),
    ]
    null_order_lines = [
        make_sales_line(order=None),
        make_sales_line(order=None),
        make_sales_line(None, order=None, product="B1", buyer=None),
    ]
    cube_df = run_report(
        spark,
        tmp_path,
        "sales_cube",
        *same_order_lines,
        *null_order_lines,
        make_sales_line(order=""),
        make_sales_line(order=" "),
    )
    cells = {row[:4]: (row.line_count, row.order_count) for row in cube_df.collect()}
    assert cells[0, 2024, "Germany", "Tents"] == (7, 3)
    assert cells[0, 2023, "Peru", "Tents"] == cells[0, None, None, None] == (1, 1)
    assert cells[0, None, None, "Boots"] == (1, 0)
    assert cells[3, None, None, None] == (2, 1)
    assert cells[6, None, None, "Tents"] == (8, 3)
    assert cells[7, None, None, None] == (10, 3)


def test_lead_times_use_discrete_percentiles(spark, tmp_path):
    lines = [
        make_sales_line(shipped=20240101 + days, due=20240104) for days in (0, 1, 3, 20)
    ] + [make_sales_line(shipped=20231231), make_sales_line()]
    lead_times_df = run_report(spark, tmp_path, "shipping_lead_times", *lines)
    assert_same_rows(lead_times_df, [("Germany", january(1), 4, 6.0, 1, 20, 1)])


def test_customer_cohort_is_first_order_month(spark, tmp_path):
    lines = [
        make_sales_line(),
        make_sales_line(20240131),
        make_sales_line(20240301, price=5),
        make_sales_line(buyer=2),
        make_sales_line(20240315, buyer=3),
        make_sales_line(buyer=None),
    ]
    assert_same_rows(
        run_report(spark, tmp_path, "customer_cohort_retention", *lines),
        [
            (january(1), 0, 2, 2, 1.0, 30),
            (january(1), 2, 1, 2, 0.5, 5),
            (date(2024, 3, 1), 0, 1, 1, 1.0, 10),
        ],
    )


def test_activity_spells_split_only_on_gaps_over_90_days(spark, tmp_path):
    lines = [
        make_sales_line(),
        make_sales_line(),
        make_sales_line(20240331),
        make_sales_line(20240630, price=1),
    ]
    assert_same_rows(
        run_report(spark, tmp_path, "customer_activity_spells", *lines),
        [
            (1, 1, january(1), date(2024, 3, 31), 2, 30, None),
            (1, 2, date(2024, 6, 30), date(2024, 6, 30), 1, 1, 91),
        ],
    )


def test_pareto_classifies_products_by_preceding_cumulative_revenue_share(
    spark, tmp_path
):
    prices = {"P": 70, "R": 10, "Q": 10, "S": 5, "T": 5}
    lines = [
        make_sales_line(product=key, price=price) for key, price in prices.items()
    ] + [make_sales_line(product="returned", units=-1)]
    assert_same_rows(
        run_report(spark, tmp_path, "product_revenue_pareto", *lines).drop("revenue"),
        [
            ("P", 1, 0.7, "A"),
            ("Q", 2, 0.8, "A"),
            ("R", 3, 0.9, "B"),
            ("S", 4, 0.95, "B"),
            ("T", 5, 1.0, "C"),
        ],
    )


def test_customer_history_has_contiguous_versions_and_one_current_row_per_customer(
    spark, tmp_path
):
    versions = [
        (7, "S", january(1)),
        (7, "M", january(9)),
        (8, "S", january(1)),
        (8, "M", None),
        (9, "S", None),
    ] * 2
    records = [
        (customer_id, "K", "Ann", "Lee", status, "F", day)
        for customer_id, status, day in versions
    ]
    history_df = JOBS["customer_history"](
        spark, add_to_data_dir(tmp_path, {CUSTOMERS.table: records})
    )
    assert_same_rows(
        history_df.select(
            "cst_id",
            "cst_marital_status",
            "valid_from",
            "valid_to",
            "is_current",
            "is_undated",
        ),
        [
            (7, "Single", january(1), january(8), False, False),
            (7, "Married", january(9), None, True, False),
            (8, "Single", january(1), january(1), False, False),
            (8, "Married", january(2), None, True, True),
            (9, "Single", None, None, True, True),
        ],
    )

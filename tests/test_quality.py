"""Tests for the data quality checks against hand-computed results. All keys and file contents are synthetic."""

import itertools
from datetime import date

import pytest

from tests.support import assert_same_rows, create_df, create_uploads
from tillhouse.catalog import JOBS
from tillhouse.feeds import CUSTOMERS, LOCATIONS, SALES
from tillhouse.plans.silver import clean_feeds, clean_sales
from tillhouse.quality import checks, drift, order_lines, scorecard
from tillhouse.sources.inputs import read_feeds

pytestmark = pytest.mark.overlapped


def make_sales_line(
    order="A", product="X1", ordered=20240101, shipped=20240101, price=10
):
    return order, product, 7, ordered, shipped, None, price, 1, price


def test_near_match_requires_exactly_one_matching_reference_key(spark):
    def create_keys_df(*values):
        return create_df(spark, [(value,) for value in values], "key string")

    source_df = create_keys_df("ab-1", "ab-1", "AB–1 ", "AB-1", "cd2", "ef3", "-", None)
    reference_df = create_keys_df("AB-1", "AB-1", "CD-2", "C-D2", "", None)
    matches_df = checks.find_near_matches({"sold": (source_df, reference_df)})
    assert_same_rows(
        matches_df, [("sold", "ab-1", "AB-1", 2), ("sold", "AB–1 ", "AB-1", 1)]
    )


def test_null_drift_requires_statistical_significance(spark):
    files = {
        1: ["K,DE"] * 90 + ["K,"] * 10,
        2: ["K,"] * 100,
        3: ["K,", "K,", "malformed"],
    }
    uploads = create_uploads(
        spark,
        [
            (n, LOCATIONS.path, "2025-02-01", ["header", *lines])
            for n, lines in files.items()
        ],
    )
    bronze = {
        LOCATIONS: create_df(spark, [("K", "DE")] * 9 + [("K", None)], LOCATIONS.schema)
    }
    drifted_df = drift.detect_null_drift(uploads, bronze, tolerance=0.05).filter(
        "drifted"
    )
    assert drifted_df.collect() == [(2, LOCATIONS.table, "cntry", 100, 1.0, 0.1, True)]


def test_price_outliers_are_detected_per_product(spark):
    prices = {"X1": [-100, 3, 4, 10, 10, 30, 31], "X2": [500, 600], None: [1, 1, 900]}
    sales_df = create_df(
        spark,
        [
            make_sales_line(product=key, price=price)
            for key in prices
            for price in prices[key]
        ],
        SALES.schema,
    )
    outliers_df = order_lines.find_price_outliers(clean_sales(sales_df), factor=3)
    assert_same_rows(
        outliers_df.select("sls_price", "usual_price"), [(3, 10), (31, 10)]
    )


def test_large_order_conflicts_only_when_line_is_duplicated(spark):
    lines = [make_sales_line(order, f"X{n}") for order in "AB" for n in range(200)] + [
        make_sales_line("B", "X77")
    ]
    assert order_lines.find_conflicting_orders(
        create_df(spark, lines, SALES.schema)
    ).collect() == [("B", 201, 1, 1, 1, 0)]


def test_scorecard_flags_invalid_dates_in_both_layers_and_duplicate_ids_only_in_bronze(
    spark, folders
):
    lines = [
        make_sales_line(ordered=order_date)
        for order_date in (20240101, 0, -1, 20240230, None)
    ]
    customers = [
        (customer_id, "K", "Ann", "Lee", "S", "F", None) for customer_id in (7, 7, 7, 8)
    ]
    bronze = read_feeds(spark, folders["empty"])
    bronze |= {
        SALES: create_df(spark, lines, SALES.schema),
        CUSTOMERS: create_df(spark, customers, CUSTOMERS.schema),
    }
    metrics = {
        row[:2]: row[2:]
        for row in scorecard.build_cleaning_scorecard(
            bronze, clean_feeds(bronze), date.max
        ).collect()
    }
    assert metrics[SALES.table, "missing_order_date"] == (5, 4, 5, 4)
    assert metrics[CUSTOMERS.table, "repeated_id"] == (4, 2, 2, 0)


def test_trace_returns_line_once_per_matching_key(spark, awkward):
    trace_df = JOBS["warehouse_trace_keys"](
        spark, awkward, customer_ids=[4, 4, 12345], product_numbers=[""]
    )
    matching_keys = [("customer", "4"), ("product", "")]
    country_gender_pairs = sorted(
        itertools.product(["Germany", "Germany", "de"], ["Male", "Male", "n/a"])
    )
    assert_same_rows(
        trace_df.filter("table_name NOT LIKE '%pr%'").select(
            "entity", "key_value", "layer", "row_text"
        ),
        [
            ("customer", "4", "bronze", "4|K3|| ||x|2020-01-01"),
            ("customer", "4", "silver", "4|K3|||n/a|n/a|2020-01-01"),
            *(
                (*key, "bronze", "D||4|0|-2021031|202103151|50|0|<null>")
                for key in matching_keys
            ),
            *(
                (*key, "silver", "D||4|<null>|<null>|<null>|50|0|<null>")
                for key in matching_keys
            ),
            *(
                (
                    "customer",
                    "4",
                    "gold",
                    f"{key}|4|K3|||{country}|n/a|{gender}|1990-01-01|2020-01-01",
                )
                for key, (country, gender) in enumerate(country_gender_pairs, start=14)
            ),
        ],
    )

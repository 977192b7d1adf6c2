"""Test approximate aggregations and previews against exact results."""

import json
from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from tests.support import to_multiset, connect_duckdb
from tillhouse.catalog import JOBS
from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES
from tillhouse.plain_sql import plain_sql

pytestmark = [
    pytest.mark.overlapped,
    pytest.mark.parametrize("size", ["awkward", "sf0.01", "sf0.1"]),
]


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_column_profile(spark, folders, size):
    data_dir = folders[size]
    profile = JOBS["approx_column_profile"](spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert len({row[:2] for row in profile}) == 32
    for table, column, *stats, estimate in profile:
        ((*expected_stats, distinct_count),) = connection.sql(f"""
            SELECT count(*), count(*) - count({column}), min({column})::TEXT, max({column})::TEXT,
                   count(DISTINCT {column})
            FROM {table}""").fetchall()
        assert (stats, estimate) == (expected_stats, approx_estimate(distinct_count))


def test_hot_join_keys(spark, folders, size):
    data_dir = folders[size]
    expected = (
        connect_duckdb(data_dir)
        .sql(
            """
        SELECT *, count(*)
        FROM (SELECT unnest(['sls_cust_id', 'sls_prd_key']), unnest([sls_cust_id::TEXT, sls_prd_key]) AS value
              FROM crm_sales_details)
        GROUP BY ALL HAVING 100 * count(value) >= (SELECT count(*) FROM crm_sales_details)"""
        )
        .fetchall()
    )
    assert expected and to_multiset(
        JOBS["approx_hot_join_keys"](spark, data_dir)
    ) == to_multiset(expected)


def test_active_customers(spark, folders, size):
    data_dir = folders[size]
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT period, count(*), count(DISTINCT sls_cust_id), count(DISTINCT sls_ord_num)
        FROM (SELECT *, unnest([strftime(sls_order_dt, '%Y-%m'), strftime(sls_order_dt, '%Y'), 'all']) AS period
              FROM ({plain_sql("silver_sales")}) WHERE sls_order_dt IS NOT NULL)
        GROUP BY period ORDER BY period""").fetchall()
    actual = sorted(
        map(tuple, JOBS["approx_active_customers"](spark, data_dir).collect())
    )
    assert actual == [
        (period, lines, approx_estimate(customers), approx_estimate(orders))
        for period, lines, customers, orders in expected
    ]


def test_order_value_quantiles(spark, folders, size):
    data_dir = folders[size]
    query = f"""
        SELECT year, list(value ORDER BY value)
        FROM (SELECT year(min(sls_order_dt)) AS year, sum(sls_sales) AS value FROM ({plain_sql("silver_sales")})
              WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL GROUP BY sls_ord_num)
        GROUP BY year"""
    values_by_year = dict(connect_duckdb(data_dir).sql(query).fetchall())
    actual = sorted(JOBS["approx_order_value_quantiles"](spark, data_dir).collect())
    assert [row[:2] for row in actual] == [
        (year, percentile)
        for year in sorted(values_by_year)
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.order_year, row.value_estimate)
    )
    for year, percentile, order_count, estimate in actual:
        values = values_by_year[year]
        assert order_count == len(values) and estimate in values
        assert (
            bisect_left(values, estimate)
            <= (percentile / 100 + 0.005) * order_count + 1
        )
        assert (
            bisect_right(values, estimate)
            >= (percentile / 100 - 0.005) * order_count - 1
        )


def test_bronze_preview_returns_complete_raw_rows(spark, folders, size):
    data_dir = folders[size]
    preview_rows = JOBS["bronze_preview"](spark, data_dir).collect()
    for feed in (CUSTOMERS, PRODUCTS, SALES):
        rows = connect_duckdb(data_dir).sql(f"FROM {feed.table}").fetchall()
        normalized_rows = to_multiset(
            [cell.isoformat() if isinstance(cell, date) else cell for cell in row]
            for row in rows
        )
        records = [
            json.loads(row.row_json)
            for row in preview_rows
            if row.table_name == feed.table
        ]
        assert len(records) == min(100, len(rows))
        assert (
            to_multiset(
                [record[column] for column in feed.columns] for record in records
            )
            <= normalized_rows
        )

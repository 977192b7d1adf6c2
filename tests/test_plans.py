"""Performance regression tests for the query plans that process every order line or uploaded line."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tillhouse.catalog import JOBS
from tillhouse.feeds import CUSTOMERS, SALES
from tillhouse.plans import gold, silver
from tillhouse.plans.on_demand import read_order_lines
from tillhouse.quality.order_lines import with_rejection_reasons
from tillhouse.sources.inputs import read_feed, read_feeds, read_uploads
from tillhouse.sources.uploads import filter_malformed_lines

# HotSpot does not JIT-compile methods above this bytecode size, which makes a scan several times slower.
HUGE_METHOD_LIMIT = 8000


def test_cleaning_order_lines_does_not_shuffle(spark, sample):
    assert "Exchange" not in get_physical_plan(read_order_lines(spark, sample))


def test_joining_small_dimensions_does_not_shuffle_order_lines(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(JOBS["sales_shipped_since"](spark, sample))
    assert "Exchange hashpartitioning" not in plan
    assert "GreaterThanOrEqual(sls_ship_dt,20240101)" in plan


def test_validating_uploaded_lines_does_not_shuffle(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            read_uploads(spark, sample).checked_lines()
        )


def test_report_scan_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(JOBS["approx_active_customers"](spark, sample))
    assert (
        "ReadSchema: struct<sls_ord_num:string,sls_cust_id:bigint,sls_order_dt:bigint>"
        in plan
    )


def test_superseded_customer_records_are_dropped_before_shuffle(spark, sample):
    plan = get_physical_plan(
        silver.clean_customers(read_feed(spark, sample, CUSTOMERS))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_gold_views_avoid_single_partition_exchange(spark, warehouse):
    assert "SinglePartition" not in get_physical_plan(
        spark.table(gold.publish_views(warehouse)[gold.FACT_SALES])
    )


def test_sales_cube_joins_order_lines_before_plan_branches(spark, awkward):
    assert "Join" not in get_physical_plan(JOBS["sales_cube"](spark, awkward))


def test_key_filters_are_pushed_down_to_scan(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        products_df = JOBS["dq_preview_product_rules"](
            spark, awkward, product_keys=["AA-BB-X2", "AA-BB"]
        )
        trace_df = JOBS["warehouse_trace_keys"](
            spark, awkward, customer_ids=[1, 2], product_numbers=[]
        )
        assert re.search(
            r"PushedFilters: \[In\(prd_key", get_physical_plan(products_df)
        )
        assert re.search(
            r"PushedFilters: \[In\(sls_cust_id", get_physical_plan(trace_df)
        )
    assert products_df.count() == 3
    assert {
        row.cst_id
        for row in JOBS["dq_inspect_suspect_customers"](
            spark, awkward, [1, 2, 4]
        ).collect()
    } == {1, 2}


def lines_with_possible_dates(spark, data_dir):
    return silver.clean_sales(
        read_feed(spark, data_dir, SALES).filter(~silver.has_invalid_date())
    )


@pytest.mark.parametrize(
    "query",
    [
        lines_with_possible_dates,
        pytest.param(
            lambda *args: read_uploads(*args).inspected_files(), id="inspected_files"
        ),
        pytest.param(
            lambda *args: filter_malformed_lines(read_uploads(*args).checked_lines()),
            id="malformed_lines",
        ),
        pytest.param(
            lambda *args: with_rejection_reasons(read_feeds(*args)),
            id="quarantine_reasons",
        ),
        JOBS["sales_shipped_since"],
        JOBS["shipping_lead_times"],
    ],
)
def test_codegen_method_size_is_within_jit_limit(spark, awkward, capsys, query):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        query(spark, awkward).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT

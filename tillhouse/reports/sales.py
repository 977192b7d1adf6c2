"""Sales reports by period, country and category.

All windows run over daily or monthly aggregates, so their partition sizes are bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    grouping_id,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    month,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tillhouse.functions.codes import coalesce_unknown
from tillhouse.functions.dates import int_to_date, month_label
from tillhouse.functions.measures import total
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.profiles import distinct_sketch
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.silver import clean_sales
from tillhouse.plans.star import MEASURES, StarSchema
from tillhouse.sources.scratch import materialize

CUBE_DIMENSIONS = ("order_year", "country", "category")
# ``lane`` is a salt, set only on lines with a null order number so they don't all go to one task.
SALTED_ORDER_KEYS = ("order_number", "lane")


def _order_month() -> Column:
    return trunc("order_date", "month").alias("order_month")


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, when(denominator > 0, denominator))


def monthly_trends(star: StarSchema) -> DataFrame:
    """Compute monthly revenue, orders and units, with the revenue change since the last month with sales."""
    month_window = Window.orderBy("order_month")
    return (
        star.sales_with()
        .dropna(subset="order_date")
        .groupBy(_order_month())
        .agg(
            total("revenue").alias("revenue"),
            count_distinct("order_number").alias("order_count"),
            total("units").alias("units"),
        )
        .select(
            "*",
            (col("revenue") - lag("revenue").over(month_window)).alias(
                "revenue_change"
            ),
            F.sum("revenue").over(month_window).alias("running_revenue"),
        )
    )


def _measure_sums() -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def _aggregate_order_cells(lines_df: DataFrame) -> DataFrame:
    """Sum the measures per order and cube cell. Each order's first row also lists all of its ``cells``.

    The list is bounded by the number of cube cells, regardless of how many lines the order has.
    """
    cells = arrays_zip(*(col(f"parts.{dim}").alias(dim) for dim in CUBE_DIMENSIONS))
    return (
        lines_df.groupBy(*SALTED_ORDER_KEYS, *CUBE_DIMENSIONS)
        .agg(*_measure_sums())
        .groupBy(*SALTED_ORDER_KEYS)
        .agg(
            sort_array(collect_list(struct(*CUBE_DIMENSIONS, *MEASURES))).alias("parts")
        )
        .select("*", posexplode("parts").alias("place", "part"))
        .select(
            "part.*",
            when(F.expr("place = 0 AND order_number IS NOT NULL"), cells).alias(
                "cells"
            ),
        )
    )


def _count_order_patterns(sales_df: DataFrame) -> DataFrame:
    """Explode each ``pattern`` (the set of cube cells an order spans) into one row per cell, with its order count."""
    return sales_df.dropna(subset="cells").select("pattern", "orders", inline("cells"))


def cube(star: StarSchema) -> DataFrame:
    """Aggregate sales by year, country and category with all subtotals.

    ``rolled_up`` is a bitmask that distinguishes subtotals from unknown values: 4 when year is rolled up,
    2 for country and 1 for category.

    A plain cube with a distinct count would shuffle every line eight times. Instead, the joined lines are
    shuffled once, by order, and each order is aggregated within its partition. Only the cell totals and the few
    distinct patterns (sets of cells an order spans) are expanded, and each pattern is counted once per subtotal.
    """
    sums = _measure_sums()
    salt = when(isnull("order_number"), F.hash("customer_id", "order_date"))
    lines_df = star.sales_by_order(
        "country",
        "category",
        # Join products first so that the product number, the wider join key, is shuffled only once.
        through=[DIM_PRODUCTS, DIM_CUSTOMERS],
        derived={"order_year": year("order_date"), "lane": salt},
        keys=SALTED_ORDER_KEYS,
        # Each task holds its rows twice: once aggregated by order and cell, and once by order.
        weight=2,
    )
    totals_df = (
        _aggregate_order_cells(lines_df)
        .groupBy(*CUBE_DIMENSIONS, "cells")
        .agg(*sums, count("cells").alias("orders"))
    )
    sales_df = materialize(
        totals_df.withColumn("pattern", monotonically_increasing_id())
    )
    grouping_sets = [
        ["pattern", *dims]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        union_by_name(
            [
                sales_df.groupBy(*CUBE_DIMENSIONS).agg(*sums),
                _count_order_patterns(sales_df),
            ]
        )
        .groupingSets(grouping_sets, "pattern", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.max("orders").alias("orders"),
            *sums,
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("lines").alias("line_count"),
            total("revenue").alias("revenue"),
            total("units").alias("units"),
            total("orders").alias("order_count"),
        )
    )


def category_year_over_year(star: StarSchema) -> DataFrame:
    """Compute monthly revenue per category, with year-over-year growth and share of the monthly total."""
    prior_year_window = (
        Window.partitionBy("category", month("order_month"))
        .orderBy(year("order_month"))
        .rangeBetween(-1, -1)
    )
    revenue = col("revenue")
    prior_revenue = col("prior_revenue")
    return (
        star.sales_with("category")
        .dropna(subset="order_date")
        .groupBy(coalesce_unknown("category").alias("category"), _order_month())
        .agg(total("revenue").alias("revenue"))
        .withColumn("prior_revenue", F.sum(revenue).over(prior_year_window))
        .withColumn("growth", _safe_ratio(revenue - prior_revenue, prior_revenue))
        .withColumn(
            "month_share",
            _safe_ratio(
                revenue, F.sum(revenue).over(Window.partitionBy("order_month"))
            ),
        )
    )


def revenue_bridge(star: StarSchema) -> DataFrame:
    """Decompose each category's year-over-year revenue change into five additive effects.

    Four compare each product's sales with positive revenue and units. The fifth covers returns and other
    lines without a unit price. A category's revenue is 0 in a year when only other categories had sales.
    """
    is_priced = "revenue > 0 AND units > 0"
    metrics = {
        "revenue": "revenue",
        "priced": f"IF({is_priced}, revenue, NULL)",
        "units": f"IF({is_priced}, units, NULL)",
    }
    unpriced_change = (
        total("revenue")
        - total("priced")
        - (total("prior_revenue") - total("prior_priced"))
    )
    yearly_sales_df = (
        star.sales_with(through=[DIM_CUSTOMERS])
        .dropna(subset="order_date")
        .groupBy("product_number", year("order_date").alias("order_year"))
        .agg(*(F.sum(F.expr(expr)).alias(name) for name, expr in metrics.items()))
    )
    products_df = DIM_PRODUCTS.counted_rows(star.silver)
    category_lookup_df = products_df.groupBy("product_number", "category").agg(
        F.sum("copies").alias("copies")
    )

    def sum_for_year(name: str, year_lag: int) -> Column:
        return F.sum(
            when(col("back") == year_lag, col(name) * coalesce("copies", lit(1)))
        )

    return (
        join_lookup(yearly_sales_df, category_lookup_df, "product_number")
        .withColumn("back", explode(lit([0, 1])))
        .groupBy(
            coalesce_unknown("category").alias("category"),
            "product_number",
            F.expr("order_year + back AS order_year"),
        )
        .agg(
            F.min("back").alias("back"),
            *(sum_for_year(name, 0).alias(name) for name in metrics),
            *(sum_for_year(name, 1).alias(f"prior_{name}") for name in metrics),
        )
        .withColumn(
            "at_prior_price",
            F.expr("cast(units AS DECIMAL(19, 0)) * prior_priced DIV prior_units"),
        )
        .groupBy("category", "order_year")
        .agg(
            total("prior_revenue").alias("prior_revenue"),
            total("revenue").alias("revenue"),
            total(F.expr("priced - at_prior_price")).alias("price_effect"),
            total(F.expr("at_prior_price - prior_priced")).alias("volume_effect"),
            total(when(isnull("prior_priced"), col("priced"))).alias("new_products"),
            total(when(isnull("priced"), -col("prior_priced"))).alias(
                "dropped_products"
            ),
            unpriced_change.alias("returns_effect"),
            F.min("back").alias("back"),
        )
        .withColumn("back", F.min("back").over(Window.partitionBy("order_year")))
        .filter("back = 0")
        .drop("back")
    )


def order_backlog(lines_df: DataFrame, max_gap_days: int = 366) -> DataFrame:
    """Compute the end-of-day backlog of unshipped lines from raw order lines.

    A line produces one event on entering the backlog and one on leaving it, however long it stays open.
    Lines without a ship date stay open; ``unreadable_lines`` counts open lines whose ship date is malformed
    rather than missing. Lines shipped before their order date are never open. Lines without an order
    date are aggregated into one row with a null ``day``.

    Days without events are forward-filled, unless the gap exceeds ``max_gap_days`` (e.g. due to a mistyped year).
    """
    is_malformed = (col("sls_ship_dt") != 0) & int_to_date("sls_ship_dt").isNull()
    intervals_df = (
        clean_sales(lines_df.withColumn("garbled", is_malformed))
        .groupBy(
            col("sls_order_dt").alias("ordered_on"),
            col("sls_ship_dt").alias("shipped_on"),
        )
        .agg(
            count("*").alias("lines"),
            total("sls_sales").alias("amount"),
            count_if("garbled").alias("garbled"),
        )
    )
    events_df = intervals_df.selectExpr(
        "shipped_on",
        """stack(2, ordered_on, lines, 0L, amount, garbled,
                    IF(shipped_on > ordered_on, shipped_on, ordered_on), 0L, lines, -amount, 0L)
           AS (day, ordered, shipped, change, garbled)""",
    ).filter("ordered > 0 OR shipped_on IS NOT NULL")
    metrics = ("ordered", "shipped", "change", "garbled")
    day_window = Window.partitionBy(isnull("day")).orderBy("day")
    gap_days = datediff(lead("day").over(day_window), "day")
    return (
        events_df.groupBy("day")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select(
            "*",
            F.sum(col("ordered") - col("shipped")).over(day_window).alias("open_lines"),
            F.sum("change").over(day_window).alias("open_amount"),
            F.sum("garbled").over(day_window).alias("unreadable_lines"),
            when(gap_days <= max_gap_days, gap_days - 1)
            .otherwise(0)
            .alias("quiet_days"),
        )
        .withColumn("later", explode(sequence(lit(0), "quiet_days")))
        .selectExpr(
            "date_add(day, later) AS day",
            "IF(later = 0, ordered, 0) AS lines_ordered",
            "IF(later = 0, shipped, 0) AS lines_shipped",
            "open_lines",
            "open_amount",
            "unreadable_lines",
        )
    )


def lead_times(star: StarSchema) -> DataFrame:
    """Compute days from order to shipment and the number of late lines per country and month.

    Exact percentiles are computed from a histogram of whole days, which avoids sorting the order lines.
    """
    histogram_df = (
        star.sales_with("country")
        .filter("shipping_date >= order_date")
        .groupBy(
            coalesce_unknown("country").alias("country"),
            _order_month(),
            datediff("shipping_date", "order_date").alias("days"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.expr("sum(IF(shipping_date > due_date, lines, 0))").alias("late"),
        )
    )
    country_month_window = Window.partitionBy("country", "order_month")

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("through") >= percent * col("overall"), col("days"))
        )

    return (
        histogram_df.withColumn(
            "through", F.sum("lines").over(country_month_window.orderBy("days"))
        )
        .withColumn("overall", F.sum("lines").over(country_month_window))
        .groupBy("country", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum(col("days").cast("double") * col("lines")) / F.sum("lines")).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.sum("late").alias("after_due"),
        )
    )


def active_customers(lines_df: DataFrame) -> DataFrame:
    """Estimate distinct customer and order counts per month, per year and overall from silver order lines.

    HyperLogLog sketches are built once per month and merged for the longer periods.
    """
    monthly_sketches_df = (
        lines_df.dropna(subset="sls_order_dt")
        .groupBy(trunc("sls_order_dt", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            distinct_sketch("sls_cust_id").alias("customers"),
            distinct_sketch("sls_ord_num").alias("orders"),
        )
    )
    periods = array(month_label(col("month")), year("month").cast("string"), lit("all"))
    return (
        monthly_sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def order_value_quantiles(
    lines_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per year, assigning each order to the year of its earliest silver line."""
    orders_df = (
        lines_df.dropna(subset=["sls_ord_num", "sls_order_dt", "sls_sales"])
        .groupBy("sls_ord_num")
        .agg(
            year(F.min("sls_order_dt")).alias("order_year"),
            F.sum("sls_sales").alias("value"),
        )
    )
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], 2000
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        orders_df.groupBy("order_year")
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .select(
            "order_year",
            "order_count",
            explode(percentile_map).alias("percentile", "value_estimate"),
        )
        .select("order_year", "percentile", "order_count", "value_estimate")
    )

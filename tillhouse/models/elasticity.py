"""Estimate price elasticity by regressing log units on log price, with product-year fixed effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, year

from tillhouse.functions.codes import coalesce_unknown
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.gold import DIM_CUSTOMERS, DIM_PRODUCTS
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize

GROUP_KEYS = ["product_number", "order_year"]


def _fit_group_regressions(star: StarSchema) -> DataFrame:
    """Fit one regression per product and year.

    Returns the line count (``lines``), the centred sum of squares of log price (``xx``), the ``slope`` and
    the residual sum of squares (``misfit``). Lines are pre-aggregated by price and quantity. Values are
    centred before summing to avoid catastrophic cancellation when prices barely vary.
    """
    observations = materialize(
        star.sales_with(through=[DIM_CUSTOMERS])
        .filter("order_date IS NOT NULL AND quantity > 0 AND price > 0")
        .groupBy(
            "product_number",
            year("order_date").alias("order_year"),
            "price",
            "quantity",
        )
        .agg(F.sum("lines").alias("lines"))
    )
    group_means = observations.groupBy(*GROUP_KEYS).agg(
        expr("sum(lines * ln(price)) / sum(lines) AS mean_x"),
        expr("sum(lines * ln(quantity)) / sum(lines) AS mean_y"),
        expr("min(price) < max(price) AS varied"),
    )
    centred = materialize(
        join_lookup(observations, group_means, GROUP_KEYS, "inner").selectExpr(
            *GROUP_KEYS,
            "lines",
            "varied",
            "IF(varied, ln(price) - mean_x, 0) AS x",
            "ln(quantity) - mean_y AS y",
        )
    )
    slope = expr(
        "zeroifnull(try_divide(sum(lines * x * y), sum(lines * x * x))) AS slope"
    )
    return (
        join_lookup(centred, centred.groupBy(*GROUP_KEYS).agg(slope), GROUP_KEYS)
        .groupBy(struct(*GROUP_KEYS, "varied", "slope").alias("fit"))
        .agg(
            F.sum("lines").alias("lines"),
            expr("sum(lines * x * x) AS xx"),
            expr("sum(lines * pow(y - slope * x, 2)) AS misfit"),
        )
        .select("fit.*", "lines", "xx", "misfit")
    )


def estimate_price_elasticity(star: StarSchema) -> DataFrame:
    """Estimate the pooled slope and its standard error for each category.

    The pooled slope is the mean of the group slopes, weighted by ``xx``. A group's residual sum of squares
    (RSS) under the pooled slope is its own RSS plus the squared slope difference times ``xx``. A product
    number with several dimension rows counts as one group per row, since each has its own key in the fact table.
    """
    product_key_counts = (
        DIM_PRODUCTS.counted_rows(star.silver)
        .groupBy("product_number", coalesce_unknown("category").alias("category"))
        .agg(F.sum("copies").alias("keys"))
    )
    group_fits = materialize(
        join_lookup(
            _fit_group_regressions(star), product_key_counts, "product_number", "inner"
        )
    )
    pooled_slopes = group_fits.groupBy("category").agg(
        expr("try_divide(sum(keys * xx * slope), sum(keys * xx)) AS elasticity")
    )
    degrees_of_freedom = "nullif(greatest(sum(keys * lines) - sum(keys) - 1, 0), 0)"
    pooled_rss = "sum(keys * (misfit + xx * pow(slope - elasticity, 2)))"
    return (
        group_fits.join(materialize(pooled_slopes), "category")
        .groupBy("category")
        .agg(
            expr("sum(keys * lines) AS line_count"),
            expr("sum(keys) AS group_count"),
            expr("sum(IF(varied, keys * lines, 0)) AS varied_lines"),
            F.max("elasticity").alias("elasticity"),
            expr(
                f"sqrt(try_divide({pooled_rss}, {degrees_of_freedom} * sum(keys * xx))) AS standard_error"
            ),
        )
    )

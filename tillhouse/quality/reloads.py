"""Reconcile the initial load of order lines against a later full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.measures import total
from tillhouse.operators.joins import compare_row_counts
from tillhouse.plans.silver import clean_sales


def diff_by_day(initial_df: DataFrame, reloaded_df: DataFrame, year: int) -> DataFrame:
    """Return the order dates in ``year`` whose raw lines differ, comparing all columns and counting duplicates."""
    in_year = col("sls_order_dt").between(year * 10_000, year * 10_000 + 1231)
    diff_counts = {
        "missing": expr("greatest(after - before, 0)"),
        "surplus": expr("greatest(before - after, 0)"),
    }
    return (
        clean_sales(
            compare_row_counts(initial_df.filter(in_year), reloaded_df.filter(in_year))
        )
        .dropna(subset="sls_order_dt")
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            F.sum("after").alias("reloaded_lines"),
            *(
                F.sum(count).alias(f"{name}_lines")
                for name, count in diff_counts.items()
            ),
            *(
                total(count * col("sls_sales")).alias(f"{name}_revenue")
                for name, count in diff_counts.items()
            ),
        )
        .filter("missing_lines + surplus_lines > 0")
    )

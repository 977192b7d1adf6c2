"""Compute each sales upload's impact on monthly revenue, for all uploads at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, get, lit, when

from tillhouse.functions.dates import month_label
from tillhouse.functions.measures import total
from tillhouse.incremental.deliveries import UploadBatches
from tillhouse.incremental.sales import MERGE_KEY
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.sizing import materialise_lookup_table
from tillhouse.plans.silver import clean_sales
from tillhouse.sources.scratch import materialize

CHANGE_TYPES = ("new", "restated", "displaced")


def _select_sales_amounts(sales_df: DataFrame, *extra_cols: str) -> DataFrame:
    return clean_sales(sales_df).select(
        *MERGE_KEY, "sls_order_dt", "sls_sales", *extra_cols
    )


def compute_revenue_changes(
    sales_df: DataFrame, deliveries: UploadBatches
) -> DataFrame:
    """Return the lines and revenue added and superseded per upload and order month, starting from raw ``sales_df``.

    A line is valid from its own batch (batch 0 for existing lines) until the next batch with the same merge
    key, so a single join to the list of batches per key gives both bounds. Existing lines are shuffled at
    most once: those whose key is in no upload only contribute to their month's opening revenue.
    """
    arrivals_by_key_df = materialise_lookup_table(
        deliveries.rows.groupBy(*MERGE_KEY).agg(
            collect_set("arrival").alias("arrivals")
        )
    )
    existing_df = _select_sales_amounts(sales_df)
    superseded_df = materialize(existing_df.join(arrivals_by_key_df, MERGE_KEY))
    existing_keys_df = superseded_df.select(
        *MERGE_KEY, lit(True).alias("was_stored")
    ).distinct()
    incoming_df = _select_sales_amounts(deliveries.rows, "arrival").join(
        arrivals_by_key_df, MERGE_KEY, "left"
    )
    order_month = month_label(col("sls_order_dt")).alias("order_month")
    agg_exprs = count("*").alias("lines"), total("sls_sales").alias("revenue")
    changes_df = (
        union_by_name(
            [
                superseded_df.withColumn("arrival", lit(0)),
                incoming_df.join(existing_keys_df, MERGE_KEY, "left"),
            ]
        )
        .groupBy(
            order_month,
            col("arrival").alias("enters"),
            expr(
                "IF(was_stored OR arrival > array_min(arrivals), 'restated', 'new') AS enters_as"
            ),
            expr("array_min(filter(arrivals, other -> other > arrival)) AS leaves"),
        )
        .agg(*agg_exprs)
        .selectExpr(
            "*", "stack(2, enters, enters_as, leaves, 'displaced') AS (arrival, kind)"
        )
        .filter("arrival > 0")
    )
    opening_totals_df = (
        existing_df.groupBy(order_month)
        .agg(*agg_exprs)
        .withColumns({"arrival": lit(0), "kind": lit("new")})
    )

    def sum_for_change_type(change_type: str, metric: str) -> Column:
        return total(when(col("kind") == change_type, col(metric))).alias(
            f"{change_type}_{metric}"
        )

    change_metrics = [
        (change_type, metric)
        for metric in ("lines", "revenue")
        for change_type in CHANGE_TYPES
    ]
    revenue_delta = expr("new_revenue + restated_revenue - displaced_revenue")
    file_id = get(
        lit([*deliveries.batches]).cast("array<bigint>"), col("arrival").cast("int") - 1
    )
    return (
        union_by_name([opening_totals_df, changes_df])
        .groupBy("arrival", "order_month")
        .agg(*(sum_for_change_type(*pair) for pair in change_metrics))
        .withColumn(
            "revenue_after",
            F.sum(revenue_delta).over(
                Window.partitionBy("order_month").orderBy("arrival")
            ),
        )
        .filter("arrival > 0")
        .select(
            file_id.alias("file_id"),
            "order_month",
            *map("_".join, change_metrics),
            (col("revenue_after") - revenue_delta).alias("revenue_before"),
            "revenue_after",
        )
    )

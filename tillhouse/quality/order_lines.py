"""Data-quality checks for order lines, and quarantine of the lines that fail validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    expr,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from tillhouse.feeds import CUSTOMERS, PRODUCTS, SALES, Layer
from tillhouse.functions.codes import product_number
from tillhouse.functions.measures import (
    implied_price,
    measures_conflict,
    repaired_amount,
    total,
)
from tillhouse.operators.joins import find_unmatched_keys
from tillhouse.operators.ordering import exact_medians
from tillhouse.operators.sizing import materialise_lookup_table
from tillhouse.plans.silver import clean_sales, sales_measures
from tillhouse.plans.warehouse import SILVER, Warehouse, silver_schema
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import VersionedTable, commit_atomically


def has_out_of_sequence_dates() -> Column:
    """Return a predicate that is true if a cleaned line's ship or due date precedes its order date."""
    return least("sls_ship_dt", "sls_due_dt") < col("sls_order_dt")


def find_inconsistent_measures(sales_df: DataFrame) -> DataFrame:
    """Return the raw lines whose amount, quantity and price are inconsistent, with proposed repairs."""
    measures = sales_measures()
    return sales_df.filter(measures_conflict(*measures)).select(
        "sls_ord_num",
        "sls_prd_key",
        col("sls_sales").alias("old_sales"),
        "sls_quantity",
        col("sls_price").alias("old_price"),
        repaired_amount(*measures).alias("new_sales"),
        implied_price(*measures).alias("new_price"),
    )


def find_price_outliers(sales_df: DataFrame, factor: float) -> DataFrame:
    """Return silver lines with a positive price more than ``factor`` times above or below the product's median."""
    priced_df = sales_df.filter("sls_price > 0")
    median_prices_df = materialize(
        exact_medians(priced_df, "sls_price", "sls_prd_key").toDF(
            "sls_prd_key", "usual_price"
        )
    )
    return (
        priced_df.join(median_prices_df, "sls_prd_key")
        .filter(
            greatest("sls_price", "usual_price") / least("sls_price", "usual_price")
            > factor
        )
        .select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_price", "usual_price"
        )
    )


def _find_conflict_candidates(sales_df: DataFrame) -> DataFrame:
    """Prefilter orders for conflicts in a single aggregation, without tracking distinct values.

    The result has no false negatives but may have a few false positives. Each line's hash sets one bit
    in a bitmask, so an order with as many set bits as lines cannot contain duplicate lines.
    """
    columns_sql = ", ".join(SALES.columns)
    bit_count_exprs = [
        f"bit_count(bit_or(shiftleft(1L, hash({seed}, {columns_sql}))))"
        for seed in (1, 2)
    ]
    conflict_conditions = [
        f"greatest({', '.join(bit_count_exprs)}) < count(*)",
        "min(sls_cust_id) < max(sls_cust_id)",
        "min(sls_order_dt) < max(sls_order_dt)",
        "bool_or(least(sls_ship_dt, sls_due_dt) < sls_order_dt)",
    ]
    order_flags_df = sales_df.groupBy("sls_ord_num").agg(
        expr(" OR ".join(conflict_conditions)).alias("suspect")
    )
    return order_flags_df.filter("suspect").select("sls_ord_num")


def find_conflicting_orders(sales_df: DataFrame) -> DataFrame:
    """Return orders with duplicate raw lines, conflicting customers or order dates, or out-of-sequence dates.

    Exact distinct counts require several shuffles, so they are computed only for candidate orders.
    """
    candidate_lines_df = sales_df.join(
        materialize(_find_conflict_candidates(sales_df)), "sls_ord_num", "left_semi"
    )
    # Grouping by a struct forces a separate shuffle, which lets Spark split skewed orders in the join.
    distinct_lines_df = (
        candidate_lines_df.groupBy(struct(*SALES.columns).alias("line"))
        .count()
        .select("line.*", "count")
    )
    return (
        clean_sales(distinct_lines_df)
        .groupBy("sls_ord_num")
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(col("count") - 1).alias("repeated_lines"),
            count_distinct("sls_cust_id").alias("customers"),
            count_distinct("sls_order_dt").alias("order_dates"),
            total(when(has_out_of_sequence_dates(), col("count"))).alias("early_lines"),
        )
        .filter(
            "repeated_lines > 0 OR early_lines > 0 OR customers > 1 OR order_dates > 1"
        )
    )


def with_rejection_reasons(bronze: Layer) -> DataFrame:
    """Return the cleaned order lines with their failed rules in ``reasons``, or an empty string if valid.

    The lines are joined to the unmatched keys, which avoids shuffling them as long as those keys are
    few enough to broadcast.
    """
    reference_keys = {
        "sls_prd_key": bronze[PRODUCTS].select(product_number(col("prd_key"))),
        "sls_cust_id": bronze[CUSTOMERS].select("cst_id"),
    }

    def build_unmatched_lookup(key: str) -> DataFrame:
        unmatched_df = find_unmatched_keys(bronze[SALES], key, reference_keys[key])
        return materialise_lookup_table(
            unmatched_df.selectExpr(f"{key} AS _{key}", f"true AS {key}_unknown")
        )

    sales_df = clean_sales(bronze[SALES])
    for key, lookup_df in zip(
        reference_keys,
        map_concurrently(sales_df.sparkSession, build_unmatched_lookup, reference_keys),
        strict=True,
    ):
        sales_df = sales_df.join(lookup_df, expr(f"{key} <=> _{key}"), "left")
    rejection_rules = {
        "order_number": isnull("sls_ord_num"),
        "order_date": isnull("sls_order_dt"),
        "date_sequence": has_out_of_sequence_dates(),
        "measures": measures_conflict(*sales_measures()),
        "product": col("sls_prd_key_unknown"),
        "customer": col("sls_cust_id_unknown"),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rejection_rules.items())
    )
    return sales_df.select(*SALES.columns, reasons.alias("reasons"))


def quarantine_sales(
    warehouse: Warehouse, bronze: Layer
) -> tuple[VersionedTable, VersionedTable]:
    """Overwrite ``accepted_sales`` and ``quarantined_sales``, writing each table separately to avoid a sort."""
    validated_df = with_rejection_reasons(bronze)
    accepted_table = warehouse.table(
        VersionedTable, SILVER, "accepted_sales", silver_schema(SALES)
    )
    quarantine_table = warehouse.table(
        VersionedTable, SILVER, "quarantined_sales", validated_df.schema
    )
    dfs_by_table = {
        accepted_table: validated_df.filter("reasons = ''"),
        quarantine_table: validated_df.filter("reasons != ''"),
    }
    commit_atomically(
        dict(
            map_concurrently(
                warehouse.spark,
                lambda table: (table, table.stage(dfs_by_table[table])),
                dfs_by_table,
            )
        )
    )
    return accepted_table, quarantine_table

"""Cluster customer ids linked by shared customer numbers, and merge them into golden records.

Ids that share a number are linked to the lowest of them instead of being joined pairwise,
so the cost stays linear even if a third of all records have the same number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    min_by,
    struct,
    when,
)

from tillhouse.functions.codes import UNKNOWN
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordering import nulls_last
from tillhouse.plans.gold import DIM_CUSTOMERS

MASTER_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)


def _resolve_master_ids(raw_customers: DataFrame) -> DataFrame:
    """Return ``cst_id`` and ``master_id`` for each id linked to a lower id through shared customer numbers."""
    id_key_pairs = raw_customers.filter(
        "cst_id IS NOT NULL AND trim(cst_key) != ''"
    ).select("cst_id", "cst_key")
    shared_keys = (
        id_key_pairs.groupBy("cst_key")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    edges = join_lookup(id_key_pairs, shared_keys, "cst_key", "inner").select(
        "cst_id", "first_id"
    )
    return find_component_roots(edges).toDF("cst_id", "master_id")


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Map each id to the lowest id reachable through shared customer numbers, and add the cluster size."""
    master_ids = _resolve_master_ids(raw_customers)
    cluster_sizes = master_ids.groupBy("master_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    id_mapping = (
        raw_customers.select("cst_id")
        .dropna()
        .distinct()
        .join(master_ids, "cst_id", "left")
        .withColumn("master_id", coalesce("master_id", "cst_id"))
    )
    return (
        join_lookup(id_mapping, cluster_sizes, "master_id")
        .select("cst_id", "master_id", "cluster_size")
        .fillna(1, "cluster_size")
    )


def build_golden_records(
    raw_customers: DataFrame, dim_customers: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Build one golden record per identity cluster from raw customers, the dimension and silver ``order_lines``.

    Each attribute takes the latest known value in the cluster. Order lines are joined to the cluster by
    customer id rather than through the dimension, so each is counted once.
    """
    master_ids = _resolve_master_ids(raw_customers)

    def group_by_master_id(df: DataFrame, id_column: str):
        return df.join(master_ids, col(id_column) == col("cst_id"), "left").groupBy(
            coalesce("master_id", id_column).alias("master_id")
        )

    recency_order = struct(
        *map(expr, ["-unix_date(create_date)", *nulls_last(*DIM_CUSTOMERS.key_order)])
    )

    def get_latest_known_value(name: str) -> Column:
        return min_by(
            name, when(~col(name).cast("string").isin("", UNKNOWN), recency_order)
        ).alias(name)

    master_records = group_by_master_id(dim_customers, "customer_id").agg(
        count_distinct("customer_id").alias("account_count"),
        *map(get_latest_known_value, MASTER_COLUMNS),
    )
    sales_totals = group_by_master_id(order_lines, "sls_cust_id").agg(
        count_distinct("sls_ord_num").alias("order_count"),
        F.sum("sls_sales").alias("revenue"),
    )
    return master_records.join(sales_totals, "master_id", "left").fillna(
        0, ["order_count", "revenue"]
    )

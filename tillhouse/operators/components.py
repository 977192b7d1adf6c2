"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
increases the edge count or collects a node's neighbours in one task, and the number of iterations
grows with the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize, scratch_folder


def _with_min_neighbour(edges_df: DataFrame, node_col: str) -> DataFrame:
    min_neighbours_df = edges_df.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges_df, min_neighbours_df, node_col)


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to a lower node in its component where possible; ``moved`` flags changed edges."""
    large_star_df = _with_min_neighbour(edges_df, "low").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )
    has_lower_neighbour = col("lowest") < col("low")
    small_star_df = _with_min_neighbour(large_star_df, "high").select(
        when(has_lower_neighbour, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | has_lower_neighbour).alias("moved"),
    )
    return small_star_df.groupBy("high", "low").agg(bool_or("moved").alias("moved"))


def find_component_roots(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its component. Roots themselves are omitted.

    ``links_df`` has two columns and one undirected edge per row.
    """
    oriented_df = links_df.select(
        greatest(*links_df.columns).alias("high"), least(*links_df.columns).alias("low")
    )
    checkpoint_dir = scratch_folder(links_df.sparkSession)
    edges_df = materialize(
        oriented_df.filter("high != low").withColumn("moved", lit(True)), checkpoint_dir
    )
    while not edges_df.filter("moved").isEmpty():
        previous_dir = checkpoint_dir
        checkpoint_dir = scratch_folder(links_df.sparkSession)
        edges_df = materialize(_contract_edges(edges_df.drop("moved")), checkpoint_dir)
        previous_dir.remove()
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))

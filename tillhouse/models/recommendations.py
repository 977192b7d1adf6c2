"""Recommend products from purchase history.

A buyer is modelled as picking a product family in proportion to their own past purchases, and then
a product by its popularity within the family. A global popularity prior handles the cold-start case of
buyers with little history.

Within a family, and within the prior, products rank the same for every buyer. If a buyer has purchased
``n`` products in a ranking, their top ``k`` unpurchased products must be among its first ``n + k``.
This gives the exact top ``k`` without a cross join of buyers and products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
    substring_index,
    when,
    zeroifnull,
)

from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.operators.ordering import with_running_totals
from tillhouse.operators.repeating import repeat_rows
from tillhouse.operators.sizing import repartition_by_row_count
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Weight of the global popularity prior, as an equivalent number of the buyer's own purchases.
PRIOR_PURCHASES = 8
# Key of the global ranking. It cannot collide with a product family, as families contain no hyphen.
ALL_PRODUCTS = "-"
# Most buyers need only this many top ranks, which are small enough to broadcast. The rest join the full ranking.
TOP_RANK_LIMIT = 100


def _ranking_groups(product_column: str) -> Column:
    """Explode a product into two ranking keys: its family (its number up to the first hyphen) and the global key."""
    return explode(
        array(substring_index(product_column, "-", 1), lit(ALL_PRODUCTS))
    ).alias("ranking")


def _rank_products(interactions: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) and ``share`` of buyers in its family and global rankings."""
    buyer_counts = (
        interactions.groupBy("sls_prd_key")
        .agg(count("*").alias("buyers"))
        .select("*", _ranking_groups("sls_prd_key"))
    )
    totals = buyer_counts.groupBy("ranking").agg(F.sum("buyers").alias("all_buyers"))
    ranked_products = with_running_totals(
        buyer_counts, {"place": "1"}, ["-buyers", "sls_prd_key"], ["ranking"]
    )
    return join_lookup(ranked_products, totals, "ranking").withColumn(
        "share", col("buyers") / col("all_buyers")
    )


def _count_owned_per_ranking(interactions: DataFrame) -> DataFrame:
    """Count the products each buyer has purchased in each ranking, as ``owns``."""
    buyer_rankings = interactions.select("sls_cust_id", _ranking_groups("sls_prd_key"))
    return buyer_rankings.groupBy("sls_cust_id", "ranking").agg(
        count("*").alias("owns")
    )


def _score_candidates(
    interactions: DataFrame, interaction_count: int, top_k: int
) -> DataFrame:
    """Generate and score the candidates for each buyer's ``top_k``, including products already purchased."""
    ranked_products, owned_counts = run_concurrently(
        interactions.sparkSession,
        lambda: materialize(_rank_products(interactions)),
        lambda: materialize(_count_owned_per_ranking(interactions)),
    )
    affinity = when(
        col("ranking") != ALL_PRODUCTS, col("owns") * col("share")
    ).otherwise(0.0)
    score = affinity + col("buyers") * (PRIOR_PURCHASES / max(interaction_count, 1))
    search_depth = f"owns + {top_k}"
    top_products = materialize(
        ranked_products.filter(col("place") <= TOP_RANK_LIMIT).hint("rebalance")
    )
    within_rank_limit = expr(search_depth) <= TOP_RANK_LIMIT

    def join_products(
        within_limit_df: DataFrame, over_limit_df: DataFrame
    ) -> DataFrame:
        return union_by_name(
            [
                within_limit_df.join(top_products, ["ranking", "place"]),
                over_limit_df.join(ranked_products, ["ranking", "place"]),
            ]
        )

    # A single ranking yields top_k candidates by its search depth, so prune anything below the score at that rank.
    cutoff_ranks = owned_counts.withColumn("place", expr(search_depth))
    cutoff_products = join_products(
        cutoff_ranks.filter(within_rank_limit), cutoff_ranks.filter(~within_rank_limit)
    )
    score_thresholds = cutoff_products.groupBy("sls_cust_id").agg(
        F.max(score).alias("bar")
    )
    counts_with_thresholds = materialize(
        join_lookup(owned_counts, score_thresholds, "sls_cust_id")
    )
    return (
        join_products(
            counts_with_thresholds.filter(within_rank_limit).withColumn(
                "place", expr(f"explode(sequence(1, {search_depth}))")
            ),
            repeat_rows(
                counts_with_thresholds.filter(~within_rank_limit),
                search_depth,
                ["sls_cust_id", "ranking"],
                "place",
            ),
        )
        .filter(score >= zeroifnull("bar"))
        .select("sls_cust_id", "sls_prd_key", score.alias("score"))
    )


def recommend_products(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` unpurchased products for each buyer in ``purchases``, ranked by score."""
    pairs = purchases.select("sls_cust_id", "sls_prd_key").dropna()
    interactions = materialize(
        repartition_by_row_count(pairs, pairs.count(), *pairs.columns).distinct()
    )
    interaction_count, buyer_count = interactions.agg(
        count("*"), approx_count_distinct("sls_cust_id")
    ).first()
    rank_window = Window.partitionBy("sls_cust_id").orderBy(
        desc("score"), "sls_prd_key"
    )
    return (
        repartition_by_row_count(
            union_by_name(
                [
                    _score_candidates(interactions, interaction_count, top_k),
                    interactions,
                ]
            ),
            2 * (interaction_count + top_k * buyer_count),
            *pairs.columns,
        )
        .groupBy("sls_cust_id", "sls_prd_key")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter("NOT is_owned")
        .select(
            "sls_cust_id",
            row_number().over(rank_window).alias("rec_rank"),
            "sls_prd_key",
        )
        .filter(col("rec_rank") <= top_k)
    )

"""Exact item co-occurrence counts for market basket analysis.

Three techniques limit the skew caused by very large baskets:

* Large baskets are split into *tiles* of a few hundred items, so pair generation is spread across tasks.
* Within *large* baskets, only items that appear in enough of them are paired. Any other qualifying pair
  must also occur in a regular basket, so it is generated there and then looked up in the few large
  baskets that contain its rarer item.
* The largest baskets are deferred and never expanded. An itemset with minimum support ``n`` is still
  found with ``n - 1`` baskets excluded, so those baskets only need a membership check afterwards.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    array_position,
    bit_and,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.measures import total
from tillhouse.operators.joins import join_lookup, union_by_name
from tillhouse.sources.scratch import materialize

TILE_SIZE = 256
# Basket sizes only determine how baskets are split, so a rough estimate is enough.
SIZE_ESTIMATE_ERROR = 0.25
# Each deferred basket takes one bit of a 64-bit mask.
MAX_DEFERRED_BASKETS = 64


class Baskets:
    """The distinct non-null ``item_col`` values of ``df``, grouped by non-null ``basket_col``.

    ``count`` is the number of baskets.
    """

    def __init__(
        self, df: DataFrame, basket_col: str, item_col: str, tile_size: int = TILE_SIZE
    ) -> None:
        self._members = df.select(basket_col, item_col).toDF("basket", "item").dropna()
        tile_count = F.ceil(
            approx_count_distinct("item", SIZE_ESTIMATE_ERROR) / tile_size
        ).alias("tile_count")
        # Keep one row per multi-tile basket and aggregate all other baskets into a single count.
        basket_stats_df = materialize(
            self._members.groupBy("basket")
            .agg(tile_count)
            .groupBy(
                expr("IF(tile_count > 1, basket, NULL)").alias("large_basket"),
                "tile_count",
            )
            .count()
        )
        self._large = basket_stats_df.dropna(subset="large_basket").drop("count")
        self.count, self._large_count = basket_stats_df.agg(
            total("count"), count("large_basket")
        ).first()

    @cached_property
    def supports(self) -> DataFrame:
        """Each ``item`` with its ``support``, the number of baskets that contain it."""
        return materialize(
            _explode_tiles(self._tiles).groupBy("item").agg(count("*").alias("support"))
        )

    def pairs(self, min_count: int) -> DataFrame:
        """Return pairs found in at least ``min_count`` baskets, as sorted ``items`` and a ``together`` count."""
        deferred_baskets = self._largest(min_count - 1)
        pairs_df = _pairs_within_tiles(self._tiles.filter("tile IS NULL"))
        if self._large_count > len(deferred_baskets):
            large_baskets_df = _explode_tiles(self._tiles.filter("tile IS NOT NULL"))
            item_flags_df = large_baskets_df.groupBy("item").agg(
                (count("*") >= min_count).alias("often_large")
            )
            basket_items_df = materialize(
                join_lookup(
                    large_baskets_df.filter(~col("basket").isin(deferred_baskets)),
                    item_flags_df,
                    "item",
                )
            )
            tiles_df = (
                basket_items_df.filter("often_large")
                .groupBy("basket", "tile")
                .agg(collect_list("item").alias("items"))
            )
            pairs_df = union_by_name(
                [
                    pairs_df,
                    _pairs_within_tiles(tiles_df),
                    _pairs_across_tiles(tiles_df),
                    _probe_candidate_pairs(pairs_df, basket_items_df),
                ]
            )
        counts_df = pairs_df.groupBy("a", "b").agg(count("*").alias("together"))
        return self._completed(
            counts_df.select(array("a", "b").alias("items"), "together"),
            deferred_baskets,
            min_count,
        )

    def frequent_sets(self, min_support: float, min_count: int) -> DataFrame:
        """Return itemsets of two or more items that meet both thresholds, as sorted ``items`` and a ``together`` count.

        Only items with enough rows are collected per basket, and the ``min_support`` fraction bounds their number.
        """
        required_count = max(min_count, ceil(Fraction(str(min_support)) * self.count))
        deferred_baskets = self._largest(required_count // 2)
        candidates_df = materialize(
            self._members.groupBy("item").count().filter(col("count") >= required_count)
        )
        transactions_df = materialize(
            self._members.filter(~col("basket").isin(deferred_baskets))
            .join(candidates_df, "item", "left_semi")
            .groupBy("basket")
            .agg(collect_set("item").alias("items"))
            .filter("size(items) > 1")
            .select("items")
        )
        transaction_count = transactions_df.count()
        if transaction_count < required_count - len(deferred_baskets):
            return transactions_df.select(
                "items", lit(0).cast("bigint").alias("together")
            ).limit(0)
        fp_growth = FPGrowth(
            minSupport=(required_count - len(deferred_baskets) - 0.5)
            / transaction_count,
            numPartitions=transactions_df.sparkSession.sparkContext.defaultParallelism,
        )
        itemsets_df = fp_growth.fit(transactions_df).freqItemsets.filter(
            "size(items) > 1"
        )
        counts_df = itemsets_df.select(
            sort_array("items").alias("items"), col("freq").alias("together")
        )
        return self._completed(counts_df, deferred_baskets, required_count)

    @cached_property
    def _tiles(self) -> DataFrame:
        """The ``items`` per ``basket`` and ``tile``. ``tile`` is null for single-tile baskets."""
        # Group by a derived expression instead of the join key so Spark can still split a skewed basket.
        basket_key = coalesce("large_basket", "basket").alias("basket")
        return materialize(
            self._members.join(self._large, expr("basket = large_basket"), "left")
            .groupBy(basket_key, pmod(xxhash64("item"), "tile_count").alias("tile"))
            .agg(collect_set("item").alias("items"))
        )

    def _largest(self, limit: int) -> list:
        largest_df = self._large.orderBy(desc("tile_count"), "large_basket")
        return [
            row.large_basket
            for row in largest_df.take(
                min(limit, self._large_count, MAX_DEFERRED_BASKETS)
            )
        ]

    def _completed(
        self, counts_df: DataFrame, deferred_baskets: list, min_count: int
    ) -> DataFrame:
        """Add occurrences in the deferred baskets to the counts, then filter by ``min_count``."""
        if deferred_baskets:
            bitmasks_df = (
                self._members.filter(col("basket").isin(deferred_baskets))
                .withColumn(
                    "place", array_position(lit(deferred_baskets), col("basket"))
                )
                .groupBy("item")
                .agg(expr("bit_or(shiftleft(1L, int(place) - 1))").alias("holders"))
            )
            candidates_df = counts_df.filter(
                col("together") >= min_count - len(deferred_baskets)
            )
            counts_df = (
                join_lookup(
                    candidates_df.withColumn("item", explode("items")),
                    bitmasks_df,
                    "item",
                )
                .groupBy("items", "together")
                .agg(bit_count(bit_and(zeroifnull("holders"))).alias("aside"))
                .select("items", (col("together") + col("aside")).alias("together"))
            )
        return counts_df.filter(col("together") >= min_count)


def _explode_tiles(tiles_df: DataFrame) -> DataFrame:
    return tiles_df.select("basket", "tile", explode("items").alias("item"))


def _pairs_within_tiles(tiles_df: DataFrame) -> DataFrame:
    """Generate the item pairs within each tile, as columns ``a`` and ``b`` with ``a < b``."""
    return (
        tiles_df.selectExpr("items", "explode(items) AS a")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
    )


def _pairs_across_tiles(tiles_df: DataFrame) -> DataFrame:
    """Generate the item pairs that span two tiles of a basket, distributing tile pairs across all partitions."""
    later_tiles_df = tiles_df.filter("tile > 0").selectExpr(
        "basket", "explode(sequence(0, tile - 1)) AS tile", "items AS others"
    )
    num_partitions = int(tiles_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles_df.join(later_tiles_df, ["basket", "tile"])
        .repartition(num_partitions, "basket", "tile", array_min("others"))
        .select("others", explode("items").alias("one"))
        .select("one", explode("others").alias("other"))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )


def _probe_candidate_pairs(
    candidates_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Return each candidate pair once per large basket containing it, unless both items are ``often_large``."""
    directed_pairs_df = candidates_df.distinct().selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (rare, item)"
    )
    return (
        directed_pairs_df.join(
            basket_items_df.filter("NOT often_large").select(
                "basket", col("item").alias("rare")
            ),
            "rare",
        )
        .join(basket_items_df, ["basket", "item"])
        .filter("often_large OR rare = a")
        .select("a", "b")
    )

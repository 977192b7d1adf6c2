"""Tests comparing the generic operators with simple single-task reference implementations."""

from collections import Counter
from datetime import date
from itertools import combinations
from random import Random
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    desc_nulls_first,
    explode,
    expr,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tests.support import assert_same_rows, create_df, settings
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import find_component_roots
from tillhouse.operators.history import join_as_of, with_end_dates
from tillhouse.operators.ordering import (
    count_below,
    exact_medians,
    nulls_last,
    explode_with_row_numbers,
    with_row_numbers,
    with_quantile_scores,
    with_running_totals,
)
from tillhouse.operators.repeating import COPIES_PER_CHUNK, repeat_rows

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 64,
}


def largest_task_share(df) -> float:
    """Return the largest partition's share of rows. Collects all columns so Spark cannot prune the work under test."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.mark.overlapped
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_match_window_function(spark, partitions):
    rng = Random(partitions)
    rows = [
        (rng.choice([None, "hot", "hot", str(n)]), rng.choice([None, 1, n % 40]))
        for n in range(1500)
    ]
    df = create_df(spark, rows, "key string, value long").repartition(partitions)
    key_window = Window.partitionBy("key").orderBy(desc_nulls_first("value"))
    global_window = Window.orderBy(asc_nulls_last("key"), "value")
    assert_same_rows(
        with_row_numbers(df, "n", ["-value"], ["key"]),
        df.withColumn("n", row_number().over(key_window)),
    )
    assert_same_rows(
        with_row_numbers(df, "n", [*nulls_last("key"), "value"]),
        df.withColumn("n", row_number().over(global_window)),
    )


@pytest.mark.overlapped
def test_running_totals_match_window_function(spark):
    df = spark.range(3000, numPartitions=5).selectExpr(
        "id", "id % 3 AS key", "hash(id) AS weight"
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    assert_same_rows(
        with_running_totals(df, {"place": "1", "through": "weight"}, ["-id"], ["key"]),
        df.select("*", row_number().over(window), F.sum("weight").over(window)),
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 1 THEN 7 WHEN id % 3 = 2 THEN id % 50 END AS key"
    )
    with settings(spark, NO_COALESCE_CONF):
        totals_df = with_running_totals(df, {"through": "id"}, ["id"], ["key"])
        assert_same_rows(
            totals_df,
            df.select("*", F.sum("id").over(Window.partitionBy("key").orderBy("id"))),
        )


@pytest.mark.parametrize("most", [3, 2 * COPIES_PER_CHUNK])
def test_exploded_rows_are_numbered_in_order_across_range_partitions(spark, most):
    copies = [most if key == 500 else key % 3 + 1 for key in range(1000)]
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = explode_with_row_numbers(
            create_df(spark, enumerate(copies), "key long, copies long"), "n", ["-key"]
        )
        expected_keys = (
            key for key in reversed(range(1000)) for _ in range(copies[key])
        )
        assert_same_rows(numbered_df, enumerate(expected_keys, start=1))


def test_row_numbering_distributes_identical_rows_across_partitions(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(df, "n", ["key"], ["key"])
        assert largest_task_share(numbered_df) < 0.15
        stats_df = numbered_df.filter("key = 0").agg(
            count_distinct("n"), F.min("n"), F.max("n")
        )
        assert stats_df.first() == (20_000, 1, 20_000)


@pytest.mark.overlapped
def test_filtering_numbered_rows_does_not_renumber_them(spark):
    assert with_row_numbers(spark.range(500), "n", ["id"]).filter(
        "id = 321"
    ).collect() == [(321, 322)]


@pytest.mark.overlapped
def test_ties_get_same_count_below_and_quantile_score(spark):
    df = create_df(
        spark,
        [("g", value) for value in (1, 1, 1, 1, 2, 3, 3, 4, 5, 9)],
        "key string, value long",
    )
    assert_same_rows(
        count_below(df, "value", ["key"]).drop("key"),
        [(1, 0), (2, 4), (3, 5), (4, 7), (5, 8), (9, 9)],
    )
    scored_df = with_quantile_scores(df, {"score": col("value")}, bands=5)
    assert dict(scored_df.select("value", "score").collect()) == {
        1: 1,
        2: 3,
        3: 3,
        4: 4,
        5: 5,
        9: 5,
    }


@pytest.mark.overlapped
def test_exact_medians_match_median_low(spark):
    rng = Random(4)
    groups = {
        size: [rng.randint(-size, size) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 1000)
    }
    rows = [(key, value) for key, group in groups.items() for value in (*group, None)]
    medians_df = exact_medians(
        create_df(spark, [*rows, (None, 1), (0, None)], "key long, value long"),
        "value",
        "key",
    )
    assert_same_rows(
        medians_df, [(key, median_low(group)) for key, group in groups.items()]
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    copies = 40 * COPIES_PER_CHUNK + 1
    with settings(spark, NO_COALESCE_CONF):
        repeated_df = repeat_rows(
            create_df(spark, [("hot", copies), ("one", 1)], "key string, n long"),
            "n",
            ["key"],
            "copy",
        )
        assert largest_task_share(repeated_df) < 0.15
        counts_df = repeated_df.groupBy("key").agg(
            count("*"), count_distinct("copy"), F.max("copy")
        )
        assert_same_rows(counts_df, [("hot", copies, copies, copies), ("one", 1, 1, 1)])


def test_end_dates_match_window_function_and_avoid_skew(spark):
    versions_df = spark.range(30_000, numPartitions=3).select(
        expr("IF(id % 2 = 0, NULL, id % 999)").alias("key"),
        date_add(lit(date(2020, 1, 1)), expr("int(nullif(id % 7, 0))")).alias("start"),
        expr("nullif(id % 1100, 4)").alias("tie"),
    )
    window = Window.partitionBy("key").orderBy(
        asc_nulls_last("start"), asc_nulls_last("tie")
    )
    with settings(spark, NO_COALESCE_CONF):
        actual_df = with_end_dates(versions_df, "key", "start", ["tie"], "end")
        assert_same_rows(
            actual_df,
            versions_df.withColumn("end", date_sub(lead("start").over(window), 1)),
        )
        assert largest_task_share(actual_df) < 0.15


@pytest.mark.overlapped
def test_as_of_join_matches_brute_force(spark):
    rng = Random(2)
    starts = {
        size: rng.sample(range(1000), size) for size in (1, 2, 3, 4, 255, 256, 257)
    }
    versions = [(key, start, -start) for key, days in starts.items() for start in days]
    events = [
        (key, day) for key in (*starts, 0, None) for day in (None, *range(-1, 1001, 3))
    ]

    def get_effective_version(key, day):
        eligible_starts = [
            start for start in starts.get(key, []) if day is not None and start <= day
        ]
        return (
            (max(eligible_starts), -max(eligible_starts))
            if eligible_starts
            else (None, None)
        )

    joined_df = join_as_of(
        create_df(spark, events, "key long, day long"),
        create_df(spark, versions, "key long, start long, cost long"),
        key="key",
        day="day",
        start="start",
    )
    assert_same_rows(
        joined_df, [(*event, *get_effective_version(*event)) for event in events]
    )


@pytest.mark.overlapped
def test_connected_components_handle_chain_star_and_cycle_graphs(spark):
    nodes = Random(3).sample(range(-1000, 1000), 900)
    chain = nodes[:500]
    star = nodes[500:850]
    cycle = nodes[850:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, edges, "one long, other long")), expected
    )


@pytest.fixture(scope="module")
def contents():
    rng = Random(11)
    sizes = [*(rng.randint(1, 4) for _ in range(150)), 7, 8, 9, 11, 12]
    return [sorted(rng.sample("abcdefghijklmn", size)) for size in sizes]


def create_baskets(spark, contents, tile_size):
    rows = [
        (f"o{order_id}", item)
        for order_id, items in enumerate(contents)
        for item in items
    ]
    edge_case_rows = [*rows[:20], (None, "a"), ("o1", None), ("only nulls", None)]
    return Baskets(
        create_df(spark, rows + edge_case_rows, "o string, p string"),
        "o",
        "p",
        tile_size,
    )


def collect_itemset_counts(itemsets_df):
    rows = itemsets_df.collect()
    assert len(rows) == len({tuple(row["items"]) for row in rows})
    return {tuple(row["items"]): row.together for row in rows}


@pytest.mark.overlapped
@pytest.mark.parametrize("tile_size, min_count", [(256, 3), (3, 1), (3, 3), (4, 9)])
def test_pairs_match_brute_force_for_any_tile_size(
    spark, contents, tile_size, min_count
):
    counts = Counter(pair for items in contents for pair in combinations(items, 2))
    baskets = create_baskets(spark, contents, tile_size)
    assert baskets.count == len(contents)
    assert collect_itemset_counts(baskets.pairs(min_count)) == {
        pair: n for pair, n in counts.items() if n >= min_count
    }


@pytest.mark.overlapped
@pytest.mark.parametrize("tile_size", [256, 4])
def test_frequent_itemsets_match_brute_force(spark, contents, tile_size):
    counts = Counter(
        itemset
        for items in contents
        for size in range(2, 13)
        for itemset in combinations(items, size)
    )
    expected = {itemset: n for itemset, n in counts.items() if n >= 4}
    assert max(map(len, expected)) > 3
    assert (
        collect_itemset_counts(
            create_baskets(spark, contents, tile_size).frequent_sets(0.02, 2)
        )
        == expected
    )


@pytest.mark.overlapped
def test_basket_with_all_items_avoids_pair_explosion(spark):
    """Generating every pair in the large basket would produce five billion rows."""
    items_df = spark.range(100_000).selectExpr("string(id) AS p", "id")
    order_col = explode(
        expr("array('all', 'first ' || (id DIV 2), 'second ' || (id DIV 2))")
    )
    pairs_df = Baskets(items_df.withColumn("o", order_col), "o", "p").pairs(3)
    assert pairs_df.agg(count("*"), F.min("together"), F.max("together")).first() == (
        50_000,
        3,
        3,
    )


@pytest.mark.overlapped
def test_large_disjoint_baskets_avoid_pair_explosion(spark):
    """Every item is frequent, and generating every pair in the five large baskets would produce a billion rows."""
    items_df = spark.range(100_000).selectExpr("string(id) AS p", "id")
    order_col = explode(
        expr(
            "array('large ' || (id DIV 20000), 'first ' || (id DIV 2), 'second ' || (id DIV 2))"
        )
    )
    pairs_df = Baskets(items_df.withColumn("o", order_col), "o", "p").pairs(3)
    assert pairs_df.agg(count("*"), F.min("together"), F.max("together")).first() == (
        50_000,
        3,
        3,
    )

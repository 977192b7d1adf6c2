"""Test the shuffle, sort and memory costs of jobs at scale. All customer and order data is synthetic."""

import re
from datetime import date, timedelta
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, expr

from tests.support import (
    add_to_data_dir,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    local_path,
    get_physical_plan,
    reopen_warehouse,
    settings,
)
from tillhouse.catalog import JOBS
from tillhouse.feeds import SALES
from tillhouse.incremental.sales import open_keyed_sales
from tillhouse.models.duplicates import find_likely_duplicates
from tillhouse.models.recommendations import recommend_products
from tillhouse.operators import sizing
from tillhouse.operators.profiles import CellCounter
from tillhouse.plans.bronze import seed_bronze
from tillhouse.plans.silver import ROW_LEVEL_FEEDS, clean_feed, refresh_silver
from tillhouse.sources.extracts import list_files, read_extract, write_extract
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import read_feed
from tillhouse.streaming.sales import deduplicate_by_month

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
REPARTITION_BY_NUM = "REPARTITION_BY_NUM"


class PlanNode(NamedTuple):
    text: str
    columns: set
    shuffled: int


def find_plan_nodes(dfs, node_type, column):
    """Return the ``node_type`` nodes in the physical plans of ``dfs`` whose output includes ``column``."""

    def walk(node):
        name = node.nodeName()
        if name == node_type:
            shuffled_rows = (
                node.metrics().apply("shuffleRecordsWritten").value()
                if name == "Exchange"
                else 0
            )
            yield PlanNode(
                node.simpleString(100), set(node.schema().fieldNames()), shuffled_rows
            )
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            children = node.children()
            for index in range(children.size()):
                yield from walk(children.apply(index))

    plans = [df._jdf.queryExecution().executedPlan() for df in dfs]
    return [node for plan in plans for node in walk(plan) if column in node.columns]


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def test_partition_count_scales_with_row_count(spark):
    assert (
        sizing.repartition_by_row_count(
            spark.range(1), 500 * sizing.ROWS_PER_TASK, "id"
        ).rdd.getNumPartitions()
        == 500
    )


def test_shuffle_hash_join_applies_only_to_medium_sized_tables(spark):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "2MB"}):
        assert [
            sizing.can_use_shuffle_hash_join(spark, size)
            for size in (2 << 20, 3 << 20, 1 << 40)
        ] == [False, True, False]


def test_name_variants_are_not_written_for_customers_matching_only_on_name(
    spark, written
):
    customers = [
        (n, f"K{n}", "Ola", "Fenn", date(1980, 5, 1) + timedelta(n), "Japan")
        for n in range(200)
    ]
    base_schema = (
        "customer_id long, customer_number string, first_name string, last_name string"
    )
    assert find_likely_duplicates(
        create_df(spark, customers, f"{base_schema}, birthdate date, country string")
    ).isEmpty()
    assert sum(df.count() for df in written if "variant" in df.columns) == 0


def test_customer_key_lookup_does_not_sort_order_lines(
    spark, warehouse, awkward, written
):
    sales_df = read_feed(spark, awkward, SALES)
    keys_df = create_df(spark, [(1, 7)], "customer_id long, customer_key long")
    with settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        assert (
            open_keyed_sales(warehouse, sales_df, keys_df).read().count()
            == sales_df.count()
        )
        assert not find_plan_nodes(written, "Sort", "sls_ord_num")
    assert not any("status" in df.columns for df in written)


def test_recommendations_do_not_shuffle_typical_customers_once_per_rank(spark):
    product_expr = (
        "concat('F', id % 10, '-', IF(id % 7 < 4, id, id % 97)) AS sls_prd_key"
    )
    purchases_df = spark.range(40_000).selectExpr(
        "id DIV 10 AS sls_cust_id", product_expr
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "64k"}):
        recommendations_df = recommend_products(purchases_df)
        assert len(recommendations_df.toArrow()) == 40_000
    assert (
        sum(
            node.shuffled
            for node in find_plan_nodes([recommendations_df], "Exchange", "place")
        )
        < 100_000
    )


def test_cube_sizes_partitions_by_row_count(spark, awkward, written):
    cube_df = JOBS["sales_cube"](spark, awkward)
    shuffles = find_plan_nodes([*written, cube_df], "Exchange", "order_number")
    assert shuffles and all(REPARTITION_BY_NUM in shuffle.text for shuffle in shuffles)


@pytest.mark.parametrize("lines, tasks", [(90, 180), (150, 200), (201, 402)])
def test_extra_cube_partitions_do_not_cross_shuffle_bypass_merge_threshold(
    spark, tmp_path, monkeypatch, written, lines, tasks
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1)
    orders = [(f"O{n}", "X1", 1, 20240101, None, None, 5, 1, 5) for n in range(lines)]
    JOBS["sales_cube"](spark, add_to_data_dir(tmp_path, {SALES.table: orders}))
    (shuffle,) = find_plan_nodes(written, "Exchange", "order_number")
    assert f", {tasks}), {REPARTITION_BY_NUM}" in shuffle.text


def test_cube_shuffles_joined_lines_once_without_customer_id_or_order_date(
    spark, awkward, written
):
    cube_df = JOBS["sales_cube"](spark, awkward)
    (shuffle,) = find_plan_nodes([*written, cube_df], "Exchange", "order_number")
    assert not shuffle.columns & {"customer_id", "order_date"}
    assert not any("order_number" in df.columns for df in written)


def test_cube_drops_product_number_before_shuffling_by_customer(
    spark, awkward, written
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        cube_df = JOBS["sales_cube"](spark, awkward)
        shuffles = find_plan_nodes([*written, cube_df], "Exchange", "order_number")
        assert [
            shuffle.columns & {"product_number", "country"}
            for shuffle in reversed(shuffles)
        ] == [
            {"product_number"},
            set(),
            {"country"},
        ]
        assert_matches_sql(cube_df, "sales_cube", awkward)


def test_extract_splits_large_partition_into_multiple_files(spark, tmp_path):
    sales_df = spark.range(300_000, numPartitions=1).selectExpr(
        *(f"id AS {name}" for name in SALES.columns)
    )
    source_dir = Folder(spark, str(tmp_path))
    write_extract(sales_df, source_dir, SALES)
    assert list_files(source_dir).count() == 2
    assert read_extract(source_dir, SALES, quoted_line_breaks=True).count() == 300_000


@pytest.mark.parametrize("feed", ROW_LEVEL_FEEDS, ids=lambda feed: feed.table)
def test_cleaning_row_level_feeds_does_not_shuffle(spark, awkward, feed):
    assert "Exchange" not in get_physical_plan(
        clean_feed(feed, read_feed(spark, awkward, feed))
    )


@pytest.mark.parametrize(
    "rows, counts",
    [
        ([], (0, 0, 0, 0)),
        (
            [(1, "n/a"), (1, "n/a"), (None, None), (2, ""), (None, " \U0001f600")],
            (5, 3, 2, 8),
        ),
    ],
)
def test_cell_counts_are_unaffected_by_downstream_transformations(
    spark, tmp_path, rows, counts
):
    counter = CellCounter(create_df(spark, rows, "id long, name string"))
    counter.rows.dropna().selectExpr("upper(name) AS name").write.parquet(
        str(tmp_path / "names")
    )
    assert_same_rows(counter.counts(), [counts])


def test_model_inference_works_after_counting_cells_in_same_session(spark, tmp_path):
    CellCounter(spark.range(4)).rows.write.parquet(str(tmp_path / "ids"))
    train_df = spark.range(4).select(
        expr("id DIV 2 AS label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 4
    )


def test_restatements_shuffle_only_key_date_and_amount_columns(spark, awkward, written):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        restatements_df = JOBS["sales_restatements"](spark, awkward)
        assert not find_plan_nodes([*written, restatements_df], "Exchange", "sls_price")
        joins = find_plan_nodes(
            [*written, restatements_df], "SortMergeJoin", "sls_ord_num"
        )
    assert all("was_stored" in join.columns for join in joins) and len(joins) <= 1


def test_streaming_dedup_shuffles_order_lines_once(spark, awkward, written):
    JOBS["stream_sales_dedup"](spark, awkward)
    (shuffle,) = find_plan_nodes(written, "Exchange", "sls_ord_num")
    assert re.search(f"rangepartitioning.*{REPARTITION_BY_NUM}", shuffle.text)


def test_streaming_dedup_combines_frequent_duplicates_before_shuffle(spark):
    sales_df = spark.range(300_000).selectExpr(
        "least(id, 100) AS _hash", "'2024-01' AS month", "id % 2 AS sls_sales"
    )
    deduplicated_df = deduplicate_by_month(sales_df)
    assert len(deduplicated_df.toArrow()) == 102
    assert (
        sum(
            node.shuffled
            for node in find_plan_nodes([deduplicated_df], "Exchange", "_hash")
        )
        < 1000
    )


def test_sales_by_demographics_sizes_partitions_by_row_count(spark, awkward):
    (shuffle,) = find_plan_nodes(
        [JOBS["sales_by_demographics"](spark, awkward)], "Exchange", "birthdate"
    )
    assert REPARTITION_BY_NUM in shuffle.text


def test_quarantine_does_not_shuffle_order_lines_when_few_keys_are_unmatched(
    spark, awkward, written
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 1000}):
        JOBS["sales_quarantine"](spark, awkward)
        assert not find_plan_nodes(written, "Exchange", "sls_ord_num")
    assert sum("sls_ord_num" in df.columns for df in written) == 2


def test_join_hint_requires_table_to_fit_in_memory_even_if_files_are_small(
    spark, monkeypatch
):
    def get_hint(name_length, prefer_broadcast=True):
        df = spark.range(1000).selectExpr("id", f"repeat('x', {name_length}) AS name")
        return sizing.choose_join_hint(df, 2000, prefer_broadcast=prefer_broadcast)

    monkeypatch.setattr(sizing, "MOST_BROADCAST_BYTES", 1 << 20)
    monkeypatch.setattr(sizing, "HASH_TABLE_BYTES_PER_TASK", 1 << 20)
    assert get_hint(10) is None
    with settings(spark, {BROADCAST_THRESHOLD_KEY: 1000}):
        assert [get_hint(10), get_hint(1000), get_hint(10_000)] == [
            "BROADCAST",
            "SHUFFLE_HASH",
            None,
        ]
        assert get_hint(10, prefer_broadcast=False) == "SHUFFLE_HASH"
    with settings(spark, {BROADCAST_THRESHOLD_KEY: -1}):
        assert get_hint(10) == "SHUFFLE_HASH"


@pytest.mark.parametrize(
    "master, memory, megabytes",
    [
        ("local[4]", {}, 256),
        ("local[4]", {"spark.driver.memory": "6g"}, 1536),
        ("yarn", {"spark.driver.memory": "6g", "spark.executor.memory": "2048"}, 512),
        ("yarn", {"spark.driver.memory": "2G", "spark.executor.memory": "6g"}, 512),
        (
            "local",
            {"spark.driver.memory": "6g", "spark.driver.maxResultSize": "50m"},
            100,
        ),
        (
            "local",
            {"spark.driver.memory": "64g", "spark.driver.maxResultSize": "0"},
            2048,
        ),
    ],
)
def test_broadcast_budget_uses_most_restrictive_memory_setting(
    master, memory, megabytes
):
    fake_spark = SimpleNamespace(
        conf={BROADCAST_THRESHOLD_KEY: "10MB", **memory},
        sparkContext=SimpleNamespace(master=master),
    )
    assert sizing.broadcast_memory_budget(fake_spark) == megabytes << 20


def test_sales_tables_keep_zstd_compression_across_sessions(spark, warehouse, awkward):
    seed_bronze(warehouse, {SALES: read_feed(spark, awkward, SALES)})
    warehouse.silver(SALES)
    reopened_warehouse = reopen_warehouse(warehouse)
    reopened_warehouse.open_tables()
    refresh_silver(reopened_warehouse, {SALES: reopened_warehouse.bronze(SALES).read()})
    for table in (reopened_warehouse.bronze(SALES), reopened_warehouse.silver(SALES)):
        file_metadata = [
            pq.read_metadata(local_path(uri)) for uri in table.read().inputFiles()
        ]
        assert {
            metadata.row_group(0).column(0).compression for metadata in file_metadata
        } == {"ZSTD"}

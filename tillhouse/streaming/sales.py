"""Streaming queries over order lines. No watermarks are used, as lines may be months late or undated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    when,
    xxhash64,
)

from tillhouse.feeds import SALES, Layer
from tillhouse.functions.dates import int_to_date, month_label
from tillhouse.functions.measures import total
from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.operators.sizing import estimate_num_partitions
from tillhouse.plans.gold import DIMENSIONS, Dimension, build_fact_rows
from tillhouse.plans.gold_columns import DIMENSION_SCHEMAS
from tillhouse.plans.silver import clean_sales
from tillhouse.plans.warehouse import BRONZE, GOLD, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize, temporary_folder
from tillhouse.sources.tables import AppendTable, VersionedTable
from tillhouse.streaming.catch_up import run_available_now

# Fraction of each micro-batch sampled to estimate its size and detect hot keys that would skew the shuffle.
SAMPLE_FRACTION = 0.001
HOT_DUPLICATE_THRESHOLD = 100_000


def append_to_fact(
    warehouse: Warehouse, sales_stream: DataFrame, silver: Layer
) -> AppendTable:
    """Clean new raw lines and append them to ``streamed_fact_sales`` with their dimension keys.

    The first call builds the dimensions from ``silver`` and stores them alongside the fact table. Later
    calls reuse them to keep surrogate keys stable.
    """

    def get_or_create_dimension(dimension: Dimension) -> DataFrame:
        table = warehouse.table(
            VersionedTable,
            GOLD,
            f"streamed_{dimension.name}",
            DIMENSION_SCHEMAS[dimension.name],
        )
        if not table.version().number:
            table.replace(dimension.keyed_rows(silver))
        return table.read()

    customers_df, products_df = map_concurrently(
        warehouse.spark, get_or_create_dimension, DIMENSIONS
    )
    fact_stream = build_fact_rows(clean_sales(sales_stream), customers_df, products_df)
    fact_table = warehouse.table(
        AppendTable, GOLD, "streamed_fact_sales", fact_stream.schema
    )
    run_available_now(
        warehouse,
        "fact",
        fact_stream,
        lambda batch_df, batch_id: fact_table.append(batch_id, batch_df),
    )
    return fact_table


def update_daily_totals(
    warehouse: Warehouse, sales_stream: DataFrame
) -> VersionedTable:
    """Update the ``daily_sales`` aggregates. The state store holds one row per calendar day."""
    totals_stream = (
        clean_sales(sales_stream.withColumn("raw_sales", col("sls_sales")))
        .groupBy(col("sls_order_dt").alias("order_date"))
        .agg(
            count("*").alias("line_count"),
            total("sls_sales").alias("revenue"),
            total("sls_quantity").alias("units"),
            count_if(expr("raw_sales IS DISTINCT FROM sls_sales")).alias(
                "repaired_lines"
            ),
        )
    )
    table = warehouse.table(VersionedTable, GOLD, "daily_sales", totals_stream.schema)
    run_available_now(
        warehouse,
        "daily",
        totals_stream,
        lambda batch_df, _: table.replace(batch_df),
        mode="complete",
    )
    return table


def find_stored_hash_matches(table: AppendTable, df: DataFrame) -> DataFrame:
    """Return the rows in ``table`` whose ``_hash`` matches a row in ``df``.

    Scans only the hash column of the month partitions present in ``df``, then reads full rows only from
    files that contain a match. A micro-batch with no matches reads no full rows.
    """
    months = [row.month for row in df.select("month").distinct().collect()]
    existing_df = table.read(_hash="long", month="string")
    file_path_col = col("_metadata.file_path")
    hashes_df = existing_df.filter(col("month").isin(months)).select(
        "_hash", file_path_col.alias("file")
    )
    files = [
        row.file
        for row in null_safe_semi_join(hashes_df, df, ["_hash"])
        .select("file")
        .distinct()
        .collect()
    ]
    return null_safe_semi_join(
        existing_df.filter(file_path_col.isin(files)), df, ["_hash"]
    )


def deduplicate_by_month(df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` in one shuffle, into size-bounded range partitions that each span few ``month`` values.

    Hot keys are deduplicated first to avoid skew. Sampling affects only the execution plan, never the result.
    """
    hash_counts_df = (
        df.select("_hash").sample(SAMPLE_FRACTION, seed=0).groupBy("_hash").count()
    )
    hot_hash_col = when(
        col("count") >= SAMPLE_FRACTION * HOT_DUPLICATE_THRESHOLD, col("_hash")
    )
    sample_size, hot_hashes = hash_counts_df.agg(
        total("count"), collect_list(hot_hash_col)
    ).first()
    if hot_hashes:
        is_hot_key = col("_hash").isin(hot_hashes)
        df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())
    return df.repartitionByRange(
        estimate_num_partitions(df.sparkSession, sample_size / SAMPLE_FRACTION),
        "month",
        "_hash",
    ).distinct()


def append_distinct_lines(warehouse: Warehouse, sales_stream: DataFrame) -> AppendTable:
    """Deduplicate raw order lines and append those not already in ``distinct_sales``.

    ``dropDuplicates`` would keep a second copy of every line ever seen in the state store and shuffle
    all duplicates of a line to one task. Instead, the target table serves as the deduplication state:
    candidate duplicates are found by hash and confirmed by comparing all columns.
    """
    table = warehouse.table(AppendTable, BRONZE, "distinct_sales", SALES.schema)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        new_df = batch_df.withColumns(
            {
                "_hash": xxhash64(*SALES.columns),
                "month": month_label(int_to_date("sls_order_dt")),
            }
        )
        with temporary_folder(warehouse.spark) as staging_dir:
            if table.batches():
                new_df = materialize(new_df, staging_dir / "fresh")
                existing_df = materialize(
                    find_stored_hash_matches(table, new_df), staging_dir / "stored"
                )
                new_df = new_df.join(
                    existing_df,
                    [new_df[c].eqNullSafe(existing_df[c]) for c in SALES.columns],
                    "anti",
                )
            table.append(batch_id, deduplicate_by_month(new_df), "month")

    run_available_now(warehouse, "distinct", sales_stream, write_batch)
    return table

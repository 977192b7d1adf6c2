"""Streaming ingestion of CSV lines into bronze, with line-level quarantine of malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, when

from tillhouse.feeds import FEEDS
from tillhouse.functions.measures import total
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.profiles import count_nulls_per_row
from tillhouse.plans.bronze import (
    REJECTED_SCHEMA,
    STREAM_NAME,
    require_single_ingest_mode,
)
from tillhouse.plans.warehouse import AUDIT, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import temporary_folder
from tillhouse.sources.tables import AppendTable
from tillhouse.sources.uploads import Uploads, filter_malformed_lines, read_csv_lines
from tillhouse.streaming.catch_up import run_available_now

REJECTED = "rejected"


def rejected_lines(warehouse: Warehouse) -> AppendTable:
    """Return the quarantine table for streamed lines that do not match their feed's schema."""
    return warehouse.table(AppendTable, AUDIT, "rejected_lines", REJECTED_SCHEMA)


def ingest_lines(warehouse: Warehouse, uploads: Uploads) -> None:
    """Append new valid lines to their feeds' bronze tables and quarantine malformed lines.

    Uploads are not deduplicated, so use this only for sources that never resend a file. An upload
    must be listed in ``uploads.files`` before its lines arrive in the ``uploads.lines`` stream. A warehouse
    that has already batch-loaded uploads is rejected, because the stream would ingest them again.
    """
    bronze_tables = {feed: warehouse.bronze(feed) for feed in FEEDS}
    for table in bronze_tables.values():
        require_single_ingest_mode(table, streamed=True)
    quarantine_table = rejected_lines(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        """Validate the batch once and stage it by target table, so each append reads only its own partition."""
        target = when(isnotnull("defect"), REJECTED).otherwise(col("table_name"))
        validated_df = (
            Uploads(uploads.files, batch_df)
            .checked_lines()
            .withColumn("target", target)
        )
        with temporary_folder(warehouse.spark) as staging_dir:
            validated_df.filter("table_name IS NOT NULL").write.partitionBy(
                "target"
            ).parquet(staging_dir.uri)
            staged_df = warehouse.spark.read.schema(validated_df.schema).parquet(
                staging_dir.uri
            )
            dfs_by_table = {
                quarantine_table: filter_malformed_lines(
                    staged_df.filter(col("target") == REJECTED)
                )
            }
            for feed, table in bronze_tables.items():
                parsed_df = read_csv_lines(
                    staged_df.filter(col("target") == feed.table), feed
                )
                dfs_by_table[table] = parsed_df.withColumnRenamed("file_id", "_file_id")
            map_concurrently(
                warehouse.spark,
                lambda table: table.append(batch_id, dfs_by_table[table]),
                dfs_by_table,
            )

    run_available_now(warehouse, STREAM_NAME, uploads.lines, write_batch)


def count_ingested_per_file(warehouse: Warehouse) -> DataFrame:
    """Count appended rows, rejected rows and null values per upload from the bronze and quarantine tables."""
    appended_dfs = [
        warehouse.bronze(feed)
        .read(_file_id="long")
        .filter("_file_id IS NOT NULL")
        .select(
            col("_file_id").alias("file_id"),
            lit(feed.table).alias("table_name"),
            count_nulls_per_row(feed.columns).alias("nulls"),
        )
        for feed in FEEDS
    ]
    rejected_df = (
        rejected_lines(warehouse).read().select("file_id", "table_name", "reason")
    )
    return (
        union_by_name([*appended_dfs, rejected_df])
        .groupBy("file_id", "table_name")
        .agg(
            count("nulls").alias("rows_appended"),
            count("reason").alias("rows_rejected"),
            total("nulls").alias("null_values"),
        )
    )

"""Readers for a data directory with one ``<table>.parquet`` file or folder per raw feed and landing table.

A warehouse root can also be used as a data directory, with its bronze tables as the raw feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS, SALES, Feed, Layer
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import VERSION
from tillhouse.sources.uploads import FILES_SCHEMA, LINES_SCHEMA, Uploads

LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
NIGHTLY_SALES = "nightly_sales"

# Jobs on a data directory use this as the current date, so reruns are deterministic.
DEFAULT_AS_OF = date(2025, 1, 1)

# Streams process a backlog in micro-batches of this size, so a failure replays at most one micro-batch.
MICRO_BATCH_BYTES = 1 << 40


def _table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a table's path relative to ``data_dir``."""
    warehouse_path = (
        f"{'audit' if table in (LANDING_FILES, LANDING_LINES) else 'bronze'}/{table}"
    )
    versions = (Folder(spark, data_dir) / warehouse_path).children(f"{VERSION}=")
    return (
        f"{warehouse_path}/{VERSION}={max(map(int, versions))}"
        if versions
        else f"{table}.parquet"
    )


def _read_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    df = spark.read.schema(schema).parquet(
        f"{data_dir}/{_table_path(spark, data_dir, table)}"
    )
    return df.selectExpr(*schema.names)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw rows of one feed."""
    return _read_table(spark, data_dir, feed.table, feed.schema)


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> Layer:
    """Read the raw rows of several feeds, keyed by feed."""
    return {feed: read_feed(spark, data_dir, feed) for feed in feeds}


def read_nightly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one year of raw order lines as ingested by the nightly loads, before that year's full reload."""
    return _read_table(spark, data_dir, NIGHTLY_SALES, SALES.schema)


def read_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read the CSV uploads that arrived after the snapshot of the raw tables."""
    return Uploads(
        _read_table(spark, data_dir, LANDING_FILES, FILES_SCHEMA),
        _read_table(spark, data_dir, LANDING_LINES, LINES_SCHEMA),
    )


def _stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    parent, _, name = f"{data_dir}/{_table_path(spark, data_dir, table)}".rpartition(
        "/"
    )
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, recursiveFileLookup=True
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def stream_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw rows of one feed as a file stream."""
    return _stream_table(spark, data_dir, feed.table, feed.schema)


def stream_uploads(spark: SparkSession, data_dir: str) -> Uploads:
    """Read the uploads with ``lines`` as a stream and ``files`` as a static snapshot."""
    return Uploads(
        _read_table(spark, data_dir, LANDING_FILES, FILES_SCHEMA),
        _stream_table(spark, data_dir, LANDING_LINES, LINES_SCHEMA),
    )

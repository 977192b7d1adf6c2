"""Uploaded CSV files, stored as one row per line so that any file can be processed in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillhouse.feeds import FEEDS, SOURCE_SYSTEMS, Feed
from tillhouse.functions.codes import translate
from tillhouse.functions.csv_lines import (
    defect_position,
    describe_defect,
    split_fields,
    cast_fields,
)
from tillhouse.operators.history import first_per_key

FILES_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("file_path", "string")
    .add("uploaded_at", "timestamp")
)
LINES_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("line_no", "long")
    .add("line_text", "string")
)

IS_DATA_LINE = "line_no > 1"
# Enough for centuries of daily uploads, while keeping the broadcast to tens of megabytes.
MAX_BROADCAST_UPLOADS = 1_000_000


def table_name_from_path(path: Column) -> Column:
    """Map a file path to its target bronze table, or null if the path matches no feed."""
    return translate(path, {feed.path: feed.table for feed in FEEDS})


def read_csv_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse valid CSV lines directly from ``lines_df`` using the feed's schema, skipping headers.

    Preserves ``file_id`` and ``line_no``. Used by streams and merges, which don't persist the files.
    """
    fields_df = lines_df.filter(IS_DATA_LINE).withColumn(
        "fields", split_fields("line_text")
    )
    return fields_df.select("file_id", "line_no", *cast_fields("fields", feed))


def _apply_by_feed(rule: Callable[[str, Feed], Column], column: str) -> Column:
    """Apply ``rule`` to ``column`` using the feed that matches each row's ``table_name``; null if none matches."""
    table_name = col("table_name")
    return coalesce(
        *(when(table_name == feed.table, rule(column, feed)) for feed in FEEDS)
    )


def _fingerprint() -> Column:
    """Aggregate a file's numbered lines into a line count and 128-bit hash, independent of partitioning."""
    hashes = (
        F.hex(bit_xor(xxhash64(lit(seed), "line_no", "line_text"))) for seed in (1, 2)
    )
    return concat_ws("-", count("*"), *hashes)


@dataclass(frozen=True)
class Uploads:
    """CSV uploads: ``files`` has a row per upload (a few per day) and ``lines`` has their text (line 1 is the header)."""

    files: DataFrame
    lines: DataFrame

    def to_feed(self, feed: Feed) -> Uploads:
        """Filter ``files`` to the uploads at the feed's path."""
        return Uploads(self.files.filter(col("file_path") == feed.path), self.lines)

    def with_ids(self, file_ids: Iterable[int]) -> Uploads:
        """Filter uploads by file ID. The predicate is pushed down to the scan to skip other files' lines."""
        predicate = col("file_id").isin(list(file_ids))
        return Uploads(self.files.filter(predicate), self.lines.filter(predicate))

    def routed_files(self) -> DataFrame:
        """Return ``files`` with each upload's target ``table_name``."""
        return self.files.withColumn(
            "table_name", table_name_from_path(col("file_path"))
        )

    def checked_lines(self) -> DataFrame:
        """Validate all lines, adding ``table_name`` and a ``defect`` that is null unless the line is malformed."""
        routes_df = self.routed_files().select("file_id", "table_name")
        # Broadcast when possible, since a shuffle join would validate each file in a single task.
        if routes_df.offset(MAX_BROADCAST_UPLOADS).isEmpty():
            routes_df = broadcast(routes_df)
        defect = when(expr(IS_DATA_LINE), _apply_by_feed(defect_position, "line_text"))
        return self.lines.join(routes_df, "file_id").withColumn("defect", defect)

    def inspected_files(self) -> DataFrame:
        """Return one row per upload with its line counts, first defect and content fingerprint."""
        bad_line_no = when(isnotnull("defect"), col("line_no"))
        file_stats_df = (
            self.checked_lines()
            .groupBy("file_id")
            .agg(
                count_if(expr(IS_DATA_LINE)).alias("data_lines"),
                count("defect").alias("bad_lines"),
                F.min(bad_line_no).alias("first_bad_line"),
                min_by("defect", bad_line_no).alias("first_defect"),
                _fingerprint().alias("fingerprint"),
            )
        )
        return (
            self.routed_files()
            .join(file_stats_df, "file_id", "left")
            .withColumn(
                "first_reason",
                _apply_by_feed(describe_defect, "first_defect")["reason"],
            )
            .drop("first_defect")
            .fillna({"data_lines": 0, "bad_lines": 0, "fingerprint": "empty"})
        )

    def waiting_files(self) -> DataFrame:
        """List the files currently in the source folders, taking the latest upload for each path."""
        path = col("file_path")
        source_system = coalesce(
            *(when(path.startswith(f"{name}/"), name) for name in SOURCE_SYSTEMS)
        )
        source_files_df = self.files.withColumn("source_system", source_system).dropna(
            subset="source_system"
        )
        latest_df = first_per_key(
            source_files_df, ["file_path"], [desc("uploaded_at"), desc("file_id")]
        )
        sizes_df = self.lines.groupBy("file_id").agg(
            F.sum(octet_length("line_text") + 1).alias("size_bytes")
        )
        return latest_df.join(sizes_df, "file_id", "left").select(
            "file_path",
            "source_system",
            "file_id",
            "uploaded_at",
            zeroifnull("size_bytes").alias("size_bytes"),
            table_name_from_path(path).alias("table_name"),
        )


def filter_malformed_lines(checked_lines_df: DataFrame) -> DataFrame:
    """Return the malformed rows of :meth:`Uploads.checked_lines` with each defect's ``reason`` and ``column_name``."""
    # inline() drops valid lines, whose array is null. A filter would make Spark validate each line twice.
    defect_details = when(
        isnotnull("defect"), array(_apply_by_feed(describe_defect, "defect"))
    )
    return checked_lines_df.select(
        "file_id", "line_no", "table_name", "line_text", inline(defect_details)
    )

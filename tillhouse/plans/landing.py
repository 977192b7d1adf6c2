"""Ingest source CSV files into the landing tables before the next delivery overwrites them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.feeds import FEEDS, Feed
from tillhouse.plans.warehouse import AUDIT, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import LANDING_FILES, LANDING_LINES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import AppendTable
from tillhouse.sources.uploads import FILES_SCHEMA, LINES_SCHEMA, Uploads


def read_numbered_lines(file: Folder) -> DataFrame:
    """Read a text file as ``line_no`` and ``line_text``, with parallelism that scales with file size.

    Each task numbers the lines of its own block. Per-block line counts, one row per task, then give the
    offsets that convert those to global line numbers, so the text itself is never shuffled.
    """
    lines_df = materialize(
        file.spark.read.text(file.uri, lineSep="\n").select(
            col("value").alias("line_text"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
        )
    )
    last_line_no = F.sum(count("*")).over(Window.orderBy("block"))
    offsets_df = lines_df.groupBy("block").agg(
        (last_line_no - F.max("place")).alias("shift")
    )
    return lines_df.join(materialize(offsets_df), "block").selectExpr(
        "place + shift AS line_no", "line_text"
    )


def land_source_files(warehouse: Warehouse, source: Folder) -> Uploads:
    """Copy the new and changed feed files under ``source`` into the warehouse's landing tables.

    Returns every upload received so far. The source files are not modified.
    """
    files_table = warehouse.table(AppendTable, AUDIT, LANDING_FILES, FILES_SCHEMA)
    lines_table = warehouse.table(AppendTable, AUDIT, LANDING_LINES, LINES_SCHEMA)

    def land_feed(feed: Feed) -> None:
        file = source / feed.path
        size, mtime_ms = file.file_state()
        previous_batches = [
            batch
            for batch in files_table.batches()
            if batch.startswith(f"{feed.table}-")
        ]
        if previous_batches and previous_batches[-1].endswith(f"-{size}-{mtime_ms}"):
            return
        batch = f"{feed.table}-{len(previous_batches) + 1:06d}-{size}-{mtime_ms}"
        file_id = xxhash64(lit(batch)).alias("file_id")
        if not lines_table.holds(batch):
            staging_dir = lines_table.stage(
                read_numbered_lines(file).select(file_id, "*")
            )
            if file.file_state() != (size, mtime_ms):
                raise OSError(f"{file.uri} changed while it was being read")
            lines_table.commit(batch, staging_dir)
        # A file restored from a backup has an old modification time, but must still sort after the one it replaces.
        uploaded_at = expr(
            f"greatest(timestamp_millis({mtime_ms}), max(uploaded_at) + INTERVAL 1 MILLISECOND)"
        )
        history_df = files_table.read().filter(col("file_path") == feed.path)
        entry_df = history_df.agg(
            file_id, lit(feed.path).alias("file_path"), uploaded_at.alias("uploaded_at")
        )
        files_table.append(batch, entry_df)

    map_concurrently(
        warehouse.spark,
        land_feed,
        [feed for feed in FEEDS if (source / feed.path).exists()],
    )
    return Uploads(files_table.read(), lines_table.read())

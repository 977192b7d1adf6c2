"""Bronze ingestion: typed but uncleaned rows, with each file's content appended at most once.

Each upload is validated line by line. Accepted uploads are written as CSV to the warehouse's ``archive``
folder, so that the raw text outlives the landing tables, and are read back with the declared schema.

An upload's rows form a batch identified by its content fingerprint. The batch is appended first and
recorded in the ledger afterwards, so a load interrupted at any point can safely be rerun.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, row_number, when

from tillhouse.feeds import FEEDS, Feed, Layer
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.profiles import count_nulls_per_row
from tillhouse.plans.warehouse import AUDIT, Warehouse
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_files import read_csv_files, write_csv_files
from tillhouse.sources.extracts import get_extract_fingerprint, read_extract
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import AppendTable, VersionedTable
from tillhouse.sources.uploads import Uploads, filter_malformed_lines

# Batches are named by content fingerprint, except for these reserved names and prefixes.
SEED_BATCH = "start"
EXTRACT_NAME = "extract"
STREAM_NAME = "ingest"
# Columns that trace a bronze row to its upload. Rewrites must preserve them.
LINEAGE_COLUMNS = {"batch": "string", "_file_id": "long"}

INSPECTION_SCHEMA = """
    file_id bigint, file_path string, uploaded_at timestamp, table_name string, data_lines bigint,
    bad_lines bigint, first_bad_line bigint, first_reason string, fingerprint string"""
LEDGER_SCHEMA = """
    file_id bigint, file_path string, table_name string, data_lines bigint, bad_lines bigint,
    status string, rows_loaded bigint, fingerprint string"""
REJECTED_SCHEMA = """
    file_id bigint, line_no bigint, table_name string, line_text string, reason string,
    column_name string"""

OnAppend = Callable[[int], None]


def seed_bronze(warehouse: Warehouse, raw: Layer) -> None:
    """Seed bronze from existing raw tables, skipping tables that are already seeded."""
    map_concurrently(
        warehouse.spark,
        lambda feed: warehouse.bronze(feed).append(SEED_BATCH, raw[feed]),
        raw,
    )


def load_extracts(
    warehouse: Warehouse, source: Folder, *, quoted_line_breaks: bool = False
) -> None:
    """Append the full extracts of all feeds under ``source``; unchanged ones are skipped."""

    def load_extract(feed: Feed) -> None:
        extract_df = read_extract(source, feed, quoted_line_breaks=quoted_line_breaks)
        warehouse.bronze(feed).append(
            f"{EXTRACT_NAME}-{get_extract_fingerprint(source, feed)}", extract_df
        )

    map_concurrently(warehouse.spark, load_extract, FEEDS)


def inspect_uploads(warehouse: Warehouse, uploads: Uploads) -> DataFrame:
    """Return the results of :meth:`Uploads.inspected_files`, stored so that each upload is scanned once."""
    inspection_table = warehouse.table(
        AppendTable, AUDIT, "inspected_uploads", INSPECTION_SCHEMA
    )
    new_files = (
        uploads.files.join(inspection_table.read(), "file_id", "left_anti")
        .select("file_id")
        .collect()
    )
    if new_files:
        inspection_table.append_next(
            uploads.with_ids(row.file_id for row in new_files).inspected_files()
        )
    return inspection_table.read().join(uploads.files, "file_id", "left_semi")


def seed_and_inspect(warehouse: Warehouse, raw: Layer, uploads: Uploads) -> None:
    """Prepare the initial load by seeding bronze and validating the pending uploads concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: seed_bronze(warehouse, raw),
        lambda: inspect_uploads(warehouse, uploads),
    )


def assign_load_status(
    inspected_df: DataFrame, ledger_df: DataFrame | None = None
) -> DataFrame:
    """Return the inspected uploads not yet in ``ledger_df``, with ``status`` and ``rows_loaded`` added.

    Among uploads with the same path and fingerprint, only the first is loaded. An upload already in the
    ledger takes precedence, even over a late-arriving one with an earlier upload time.
    """
    if ledger_df is None:
        flagged_df = inspected_df.withColumn("handled", lit(None))
    else:
        processed_df = ledger_df.select("file_id", lit(True).alias("handled"))
        flagged_df = inspected_df.join(processed_df, "file_id", "left")
    dedup_window = Window.partitionBy("file_path", "fingerprint").orderBy(
        isnull("handled"), "uploaded_at", "file_id"
    )
    status = (
        when(isnull("table_name"), "ignored")
        .when(col("bad_lines") > 0, "failed")
        .when(row_number().over(dedup_window) > 1, "unchanged")
        .otherwise("loaded")
    )
    status_df = (
        flagged_df.withColumn("status", status)
        .filter(isnull("handled"))
        .drop("handled")
    )
    return status_df.withColumn(
        "rows_loaded", expr("IF(status = 'loaded', data_lines, 0)")
    )


def upload_ledger(warehouse: Warehouse) -> AppendTable:
    """Return the ledger table, which has one entry per upload processed on arrival."""
    return warehouse.table(AppendTable, AUDIT, "upload_ledger", LEDGER_SCHEMA)


def new_ledger_entries(warehouse: Warehouse, uploads: Uploads) -> DataFrame:
    """Build ledger entries, including load status, for the uploads not yet recorded."""
    return assign_load_status(
        inspect_uploads(warehouse, uploads), upload_ledger(warehouse).read()
    )


def require_single_ingest_mode(table: AppendTable, *, streamed: bool) -> None:
    """Raise if streaming and whole-file ingestion would be mixed, as neither tracks what the other has loaded."""
    batch_prefixes = {batch.partition("-")[0] for batch in table.batches()} - {
        SEED_BATCH,
        EXTRACT_NAME,
    }
    if any((prefix == STREAM_NAME) != streamed for prefix in batch_prefixes):
        raise ValueError(
            f"{table.name} takes its uploads {'as whole files' if streamed else 'from a stream'} already"
        )


def append_uploads(
    warehouse: Warehouse,
    uploads: Uploads,
    status_df: DataFrame,
    on_append: OnAppend | None = None,
) -> None:
    """Append the uploads whose ``rows_loaded`` is positive, with one write per feed.

    ``on_append`` is called with each upload's ``file_id`` as soon as its rows are committed to bronze.
    """
    feeds_by_table = {feed.table: feed for feed in FEEDS}
    pending_uploads: dict[Feed, dict[int, str]] = defaultdict(dict)
    accepted_df = status_df.filter("rows_loaded > 0").select(
        "table_name", "file_id", "fingerprint"
    )
    for table_name, file_id, fingerprint in accepted_df.collect():
        feed = feeds_by_table[table_name]
        if not warehouse.bronze(feed).holds(fingerprint):
            pending_uploads[feed][file_id] = fingerprint
    if not pending_uploads:
        return
    for feed in pending_uploads:
        require_single_ingest_mode(warehouse.bronze(feed), streamed=False)
    archive_dir = warehouse.root / "archive" / uuid4().hex
    write_csv_files(uploads.with_ids(chain(*pending_uploads.values())), archive_dir)

    def append_feed(feed: Feed) -> None:
        table = warehouse.bronze(feed)
        staging_dir = table.stage(
            read_csv_files(archive_dir, pending_uploads[feed], feed), "file_id"
        )
        for file_id, fingerprint in pending_uploads[feed].items():
            table.commit(fingerprint, staging_dir / f"file_id={file_id}")
            if on_append:
                on_append(file_id)

    map_concurrently(warehouse.spark, append_feed, pending_uploads)


def load_uploads(
    warehouse: Warehouse, uploads: Uploads, on_append: OnAppend | None = None
) -> None:
    """Append every new, well-formed, changed upload to bronze, and record all outcomes in the ledger.

    A changed file is appended in full, so rows it shares with its previous version are duplicated.
    """
    ledger = upload_ledger(warehouse)
    staging_dir = ledger.stage(new_ledger_entries(warehouse, uploads))
    append_uploads(warehouse, uploads, ledger.read_folder(staging_dir), on_append)
    ledger.commit(ledger.next_batch(), staging_dir)


def count_rows_per_upload(warehouse: Warehouse) -> DataFrame:
    """Count the rows and null values actually stored in bronze for each loaded upload."""
    null_counts_df = union_by_name(
        warehouse.bronze(feed)
        .read(batch="string")
        .select(
            lit(feed.table).alias("table_name"),
            col("batch").alias("fingerprint"),
            count_nulls_per_row(feed.columns).alias("nulls"),
        )
        for feed in FEEDS
    )
    batch_stats_df = (
        null_counts_df.groupBy("table_name", "fingerprint")
        .agg(count("*").alias("row_count"), F.sum("nulls").alias("null_values"))
        .withColumn(
            "table_rows", F.sum("row_count").over(Window.partitionBy("table_name"))
        )
    )
    loaded_df = upload_ledger(warehouse).read().filter("status = 'loaded'")
    return batch_stats_df.join(loaded_df, ["table_name", "fingerprint"]).select(
        "file_id", "table_name", "row_count", "null_values", "table_rows"
    )


def quarantine_malformed_lines(
    warehouse: Warehouse, uploads: Uploads
) -> VersionedTable:
    """Store the uploads' malformed lines with their rejection reasons, for the feed's owner to correct."""
    quarantine_table = warehouse.table(
        VersionedTable, AUDIT, "malformed_lines", REJECTED_SCHEMA
    )
    quarantine_table.replace(filter_malformed_lines(uploads.checked_lines()))
    return quarantine_table

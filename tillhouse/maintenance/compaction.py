"""Compaction of the small files that daily loads write to bronze tables."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.feeds import FEEDS
from tillhouse.operators.joins import with_labels, union_by_name
from tillhouse.operators.profiles import cell_counts
from tillhouse.plans.bronze import LINEAGE_COLUMNS
from tillhouse.plans.daily_load import load_report
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.tables import AppendTable


def count_files(table: AppendTable) -> int:
    return len(table.spark.table(table.name).inputFiles())


def compact(table: AppendTable, target_bytes: int) -> None:
    """Rewrite a bronze table into files of about ``target_bytes``, if that at least halves the file count.

    The threshold avoids rewriting a large table for a single day's small files. Files are coalesced
    without a shuffle. Replaced files are deleted if the current run wrote them.
    """
    target_file_count = max(ceil(table.size() / target_bytes), 1)
    if count_files(table) >= 2 * target_file_count:
        table.rewrite(table.read(**LINEAGE_COLUMNS).coalesce(target_file_count))
        table.release()


def profile_by_upload(warehouse: Warehouse) -> DataFrame:
    """Count bronze rows, nulls and text characters per table and daily upload. Other rows get a null ``file_id``."""
    counts = union_by_name(
        with_labels(
            cell_counts(warehouse.bronze(feed).read(batch="string"), "batch"),
            table_name=feed.table,
        )
        for feed in FEEDS
    )
    successful_loads = load_report(warehouse).read().filter("status = 'loaded'")
    uploads = successful_loads.groupBy(
        "table_name", col("fingerprint").alias("batch")
    ).agg(F.min("file_id").alias("file_id"))
    return (
        counts.join(uploads, ["table_name", "batch"], "left")
        .groupBy("table_name", "file_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_values", "text_chars")
            )
        )
    )

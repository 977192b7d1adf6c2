"""Jobs that validate uploads and load the bronze layer."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.plans import bronze, daily_load
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.inputs import read_feeds, read_uploads


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files currently in the CRM and ERP folders, with size and upload time.

    Returns the latest upload for each path, without loading anything. A null ``table_name`` marks
    an unrecognised file that no load will ingest.
    """
    return read_uploads(spark, data_dir).waiting_files()


def feed_line_validation(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate every uploaded line against its feed's schema and quarantine the malformed ones.

    Overwrites ``audit.malformed_lines`` and returns it: one row per malformed line, with its text and its
    leftmost error, which is ``field_count``, ``bad_integer``, ``bad_date`` or ``too_long``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    return bronze.quarantine_malformed_lines(
        warehouse, read_uploads(spark, data_dir)
    ).read()


def load_once_ledger(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign and record each upload's load status: loaded, unchanged, failed or ignored.

    Returns ``audit.upload_ledger``, one row per upload. Sources reuse their file names, so duplicates are
    detected by content fingerprint. Uploads already in the ledger are not recorded again.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ledger = bronze.upload_ledger(warehouse)
    ledger.append_next(
        bronze.new_ledger_entries(warehouse, read_uploads(spark, data_dir))
    )
    return ledger.read().drop("fingerprint")


def _load_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, feed: Feed
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: bronze.seed_bronze(warehouse, read_feeds(spark, data_dir, [feed])),
        lambda: bronze.load_uploads(
            warehouse, read_uploads(spark, data_dir).to_feed(feed)
        ),
    )
    return warehouse.bronze(feed).read()


def bronze_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new CRM customer file to bronze once, and return the table.

    Values are typed but not cleaned, so an id may have many records. Files with previously loaded
    content or any malformed line are skipped entirely. Both cases are recorded in
    ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, CUSTOMERS)


def bronze_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new CRM product file to bronze once, and return the table.

    Every product version is stored as received, with the source's end date. Files with previously
    loaded content or any malformed line are skipped entirely. Both cases are recorded in
    ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, PRODUCTS)


def bronze_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new CRM order line file to bronze once, and return the table.

    Dates remain integers, and a changed file is appended in full, so redelivered lines are duplicated.
    Files with previously loaded content or any malformed line are skipped entirely. Both cases are
    recorded in ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, SALES)


def bronze_categories(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new ERP category file to bronze once, and return the table.

    Ids are not deduplicated. Files with previously loaded content or any malformed line are skipped
    entirely. Both cases are recorded in ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, CATEGORIES)


def bronze_demographics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new ERP demographics file to bronze once, and return the table.

    Id prefixes and raw gender values are preserved. Files with previously loaded content or any
    malformed line are skipped entirely. Both cases are recorded in ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, DEMOGRAPHICS)


def bronze_locations(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each new ERP location file to bronze once, and return the table.

    Hyphens in ids and raw country values are preserved. Files with previously loaded content or any
    malformed line are skipped entirely. Both cases are recorded in ``audit.upload_ledger``.
    """
    return _load_feed(spark, data_dir, warehouse, LOCATIONS)


def bronze_load_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the daily loads for all six feeds, and report the outcome per run and feed.

    A run loads the latest file of each feed as of 04:00 UTC. The ``status`` is ``loaded``, ``unchanged``,
    ``absent``, ``failed``, or ``skipped`` once an earlier feed has failed. ``table_rows`` is the
    table's row count after the run. Runs scheduled after ``now`` (default: the current time) are deferred.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    uploads = read_uploads(spark, data_dir)
    bronze.seed_and_inspect(warehouse, read_feeds(spark, data_dir), uploads)
    daily_load.run_daily_loads(warehouse, uploads, now)
    report_df = daily_load.last_attempts(
        daily_load.load_report(warehouse), "table_name"
    )
    return report_df.select(
        "run_date", "table_name", "file_id", "status", "rows_loaded", "table_rows"
    )


def bronze_load_notices(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Run the daily loads, and return the success or failure notification for each run.

    Returns ``audit.load_notices`` for downstream alerting. A failure reports the table, the first malformed
    line and its rejection reason, and recurs in every run until the file is replaced.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_load.run_daily_loads(warehouse, read_uploads(spark, data_dir), now)
    return daily_load.last_attempts(daily_load.load_notices(warehouse))


def bronze_load_restart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load, restart it, and count the bronze rows per upload.

    The failure is injected after an upload's rows are committed to bronze but before the ledger
    is updated. The restart relies only on the state persisted in the warehouse.
    """

    def inject_failure(file_id: int) -> None:
        raise InterruptedError(f"stopped after upload {file_id}")

    initial_warehouse = warehouse or Warehouse.scratch(spark)
    uploads = read_uploads(spark, data_dir)
    bronze.seed_and_inspect(initial_warehouse, read_feeds(spark, data_dir), uploads)
    with suppress(InterruptedError):
        bronze.load_uploads(initial_warehouse, uploads, on_append=inject_failure)

    restarted_warehouse = Warehouse(
        spark, initial_warehouse.root.uri, initial_warehouse.prefix
    )
    bronze.load_uploads(restarted_warehouse, uploads)
    return bronze.count_rows_per_upload(restarted_warehouse)


def bronze_preview(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return a few raw rows of each CRM table as JSON, to preview the loaded data.

    Row selection is non-deterministic, which avoids a full table scan.
    """
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return union_by_name(
        df.limit(rows).select(
            lit(feed.table).alias("table_name"), row_json.alias("row_json")
        )
        for feed, df in read_feeds(
            spark, data_dir, [CUSTOMERS, PRODUCTS, SALES]
        ).items()
    )

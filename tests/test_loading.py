"""Tests for loading bronze from uploads, source folders and extracts. All file contents are synthetic."""

import os
from itertools import product

import pytest
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    reopen_warehouse,
    settings,
    create_uploads,
)
from tillhouse.catalog import JOBS
from tillhouse.feeds import FEEDS, LOCATIONS, PRODUCTS
from tillhouse.plans import bronze
from tillhouse.plans.landing import read_numbered_lines
from tillhouse.sources.extracts import list_files, read_extract, write_extract
from tillhouse.sources.folders import Folder

FIRST_UPLOAD = (
    1,
    LOCATIONS.path,
    "2025-02-01 01:00:00",
    ["cid,cntry", "K1,DE", "K1,DE"],
)
CHANGED_UPLOAD = (
    2,
    LOCATIONS.path,
    "2025-02-02 01:00:00",
    ["cid,cntry", "K1,DE", "K2,"],
)
DUPLICATE_UPLOAD = (3, LOCATIONS.path, "2025-02-03 01:00:00", FIRST_UPLOAD[3])
ROWS = [("K1", "DE")] * 3 + [("K2", None)]
INVALID_PRODUCTS_UPLOAD = (
    4,
    PRODUCTS.path,
    "2025-02-02 02:00:00",
    ["header", "1,K,Tent,cheap,M,,"],
)
VALID_PRODUCTS_UPLOAD = (
    5,
    PRODUCTS.path,
    "2025-02-04 02:00:00",
    ["header", "1,K,Tent,5,M,,"],
)


@pytest.mark.overlapped
def test_load_uploads_is_idempotent_across_calls_and_sessions(spark, warehouse):
    for batch in (
        [FIRST_UPLOAD],
        [FIRST_UPLOAD],
        [FIRST_UPLOAD, CHANGED_UPLOAD, DUPLICATE_UPLOAD],
        [FIRST_UPLOAD, CHANGED_UPLOAD, DUPLICATE_UPLOAD],
    ):
        bronze.load_uploads(reopen_warehouse(warehouse), create_uploads(spark, batch))
    assert_same_rows(warehouse.bronze(LOCATIONS).read(), ROWS)
    ledger_df = bronze.upload_ledger(warehouse).read()
    assert_same_rows(
        ledger_df.select("file_id", "status"),
        [(1, "loaded"), (2, "loaded"), (3, "unchanged")],
    )


@pytest.mark.overlapped
def test_late_arriving_upload_does_not_duplicate_rows(spark, warehouse):
    for batch in ([DUPLICATE_UPLOAD], [FIRST_UPLOAD, DUPLICATE_UPLOAD]):
        bronze.load_uploads(warehouse, create_uploads(spark, batch))
    assert warehouse.bronze(LOCATIONS).read().count() == 2
    ledger_df = bronze.upload_ledger(warehouse).read()
    assert_same_rows(
        ledger_df.select("file_id", "status"), [(3, "loaded"), (1, "unchanged")]
    )


@pytest.mark.overlapped
def test_load_interrupted_before_ledger_write_resumes_without_rewriting_files(
    spark, warehouse
):
    def interrupt(_):
        raise InterruptedError

    uploads = create_uploads(spark, [FIRST_UPLOAD, CHANGED_UPLOAD])
    with pytest.raises(InterruptedError):
        bronze.load_uploads(warehouse, uploads, on_append=interrupt)
    partial_df = warehouse.bronze(LOCATIONS).read()
    assert partial_df.count() == 2 and bronze.upload_ledger(warehouse).read().isEmpty()
    bronze.load_uploads(reopen_warehouse(warehouse), uploads)
    assert_same_rows(warehouse.bronze(LOCATIONS).read(), ROWS)
    assert set(partial_df.inputFiles()) < set(
        warehouse.bronze(LOCATIONS).read().inputFiles()
    )


def test_run_dates_do_not_depend_on_session_time_zone(spark, awkward):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_matches_sql(
            JOBS["bronze_load_notices"](spark, awkward), "bronze_load_notices", awkward
        )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {n}\r" if n % 9 else "" for n in range(1, 2001)]
    (tmp_path / "file.csv").write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        assert_same_rows(
            read_numbered_lines(Folder(spark, str(tmp_path / "file.csv"))),
            enumerate(lines, start=1),
        )


@pytest.mark.overlapped
def test_list_files_returns_path_and_size(spark, tmp_path):
    (tmp_path / "CRM").mkdir()
    (tmp_path / "CRM" / "a.csv").write_text("12345")
    ((path, length, _),) = list_files(Folder(spark, str(tmp_path))).collect()
    assert path.endswith("/CRM/a.csv") and length == 5


@pytest.mark.overlapped
def test_extract_round_trips_special_characters(spark, tmp_path):
    texts = map(
        "".join, product(["", *'a"\\,# \t\r\n\0\x1a\x85\ufeff\uffff'], repeat=3)
    )
    rows = [(text, text) for text in set(texts) - {""}] + [(None, None)]
    source = Folder(spark, str(tmp_path))
    write_extract(create_df(spark, rows, LOCATIONS.schema), source, LOCATIONS)
    assert_same_rows(read_extract(source, LOCATIONS, quoted_line_breaks=True), rows)


@pytest.mark.overlapped
def test_extract_with_malformed_record_loads_no_rows(spark, warehouse, tmp_path):
    for feed in FEEDS:
        (tmp_path / feed.path).parent.mkdir(exist_ok=True)
        (tmp_path / feed.path).write_text("header\n")
    (tmp_path / PRODUCTS.path).write_text(
        "header\n1,K,Tent,5,M,,\n2,K,Tent,cheap,M,,\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        bronze.load_extracts(warehouse, Folder(spark, str(tmp_path)))
    assert warehouse.bronze(PRODUCTS).read().isEmpty()

"""End-to-end CLI tests, from CSV files to query results. All file contents are synthetic."""

from uuid import uuid4

import pytest

from tillhouse.catalog import JOBS
from tillhouse.cli import main
from tillhouse.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

RECORDS = {
    CUSTOMERS: "7,K7, Ann,Lee,s,,2020-01-01",
    PRODUCTS: "1,AA-BB-X1,Tent,10,M ,2020-01-01,",
    SALES: "SO1,X1,7,20240115,20240120,20240125,,2,25",
    CATEGORIES: "AA_BB,Shelter,Tents,Yes",
    DEMOGRAPHICS: "NASK7,1980-05-01,female",
    LOCATIONS: "K-7,DE",
}


def write_source_files(tmp_path):
    for feed, record in RECORDS.items():
        csv_path = tmp_path / "source" / feed.path
        csv_path.parent.mkdir(parents=True, exist_ok=True)
        csv_path.write_bytes(f"{','.join(feed.columns)}\r\n{record}".encode())
    return tmp_path / "source"


def make_unique_prefix() -> str:
    return f"cli_{uuid4().hex[:8]}_"


@pytest.mark.overlapped
@pytest.mark.parametrize("options", [["--store"], ["--store", "--extracts"]])
def test_load_twice_then_query_and_run_job(spark, tmp_path, options):
    source_dir = write_source_files(tmp_path)
    root = str(tmp_path / "warehouse")
    prefix = make_unique_prefix()
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    "--source",
                    str(source_dir),
                    "--warehouse",
                    root,
                    "--prefix",
                    make_unique_prefix(),
                    *options,
                ]
            )
            == 0
        )
    query = f"""
        SELECT first_name, gender, country, category, sales_amount
        FROM {prefix}gold.fact_sales_stored
        JOIN {prefix}gold.dim_customers USING (customer_key) JOIN {prefix}gold.dim_products USING (product_key)"""
    main(
        [
            "sql",
            query,
            "--warehouse",
            root,
            "--prefix",
            prefix,
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [
        ("Ann", "Female", "Germany", "Shelter", 50)
    ]
    for since, expected_count in (("2024-01-20", 1), ("2024-01-21", 0)):
        output_path = str(tmp_path / since)
        main(
            [
                "run",
                "sales_shipped_since",
                "--data",
                root,
                "--set",
                f"since={since}",
                "--output",
                output_path,
            ]
        )
        assert spark.read.parquet(output_path).count() == expected_count


def test_load_fails_until_malformed_file_is_fixed(spark, tmp_path, capsys):
    source_dir = write_source_files(tmp_path)
    load_args = [
        "load",
        "--source",
        str(source_dir),
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        make_unique_prefix(),
    ]
    (source_dir / LOCATIONS.path).write_text("cid,cntry\nK-7\n")
    assert main(load_args) == 1
    assert "field_count in erp_loc_a101, first at line 2" in capsys.readouterr().out
    (source_dir / LOCATIONS.path).write_text("cid,cntry\nK-7,DE\n")
    assert main(load_args) == 0
    capsys.readouterr()
    main(["obsolete", *load_args[3:]])
    assert f"silver/{LOCATIONS.table}/version=1\n" in capsys.readouterr().out


def test_files_command_lists_pending_files(spark, tmp_path, capsys):
    source_dir = write_source_files(tmp_path)
    main(["files", "--source", str(source_dir)])
    stdout = capsys.readouterr().out
    assert all(feed.path in stdout for feed in RECORDS)


def test_list_command_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_describe_command_shows_job_description_and_parameters(capsys):
    main(["describe", "customer_activity_spells"])
    stdout = capsys.readouterr().out
    assert "One row per" in stdout and "--set gap_days=90" in stdout


@pytest.mark.overlapped
def test_run_command_accepts_list_parameter(spark, awkward, tmp_path):
    output_path = str(tmp_path / "versions")
    list_param = "product_keys=AA-BB,CC-DD-X1"
    main(
        [
            "run",
            "dq_preview_product_rules",
            "--data",
            awkward,
            "--set",
            list_param,
            "--output",
            output_path,
        ]
    )
    assert {row.prd_id for row in spark.read.parquet(output_path).collect()} == {3, 6}


@pytest.mark.parametrize(
    "options, complaint",
    [
        (["sales_cube", "--set", "top=3"], "no parameter top"),
        (["sales_shipped_since", "--set", "since=soon"], "bad value for since"),
        (
            ["warehouse_trace_keys", "--set", "customer_ids=1,two"],
            "bad value for customer_ids",
        ),
        (["bronze_load_all", "--set", "now=noon"], "bad value for now"),
        (["sales_cube", "--warehouse", "anywhere"], "stores no tables"),
        (["bronze_sales", "--warehouse", "data"], "must differ"),
    ],
)
def test_invalid_arguments_exit_with_error_message(spark, options, complaint):
    with pytest.raises(SystemExit, match=complaint):
        main(["run", *options, "--data", "data"])

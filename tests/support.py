"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import Warehouse
from tillhouse.feeds import FEEDS, SALES
from tillhouse.plain_sql import plain_sql
from tillhouse.sources.inputs import LANDING_FILES, LANDING_LINES, NIGHTLY_SALES
from tillhouse.sources.uploads import FILES_SCHEMA, LINES_SCHEMA, Uploads

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    LANDING_FILES: FILES_SCHEMA,
    LANDING_LINES: LINES_SCHEMA,
    NIGHTLY_SALES: SALES.schema,
}
MULTI_TASK_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}

Upload = tuple[int, str, str, Sequence[str]]
"""An uploaded file as (file ID, path, UTC upload timestamp string, lines)."""


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def build_landing_tables(uploads: Sequence[Upload]) -> dict[str, list[tuple]]:
    return {
        LANDING_FILES: [
            (file_id, path, datetime.fromisoformat(timestamp).replace(tzinfo=UTC))
            for file_id, path, timestamp, _ in uploads
        ],
        LANDING_LINES: [
            (file_id, line_no, text)
            for file_id, _, _, lines in uploads
            for line_no, text in enumerate(lines, start=1)
        ],
    }


def create_uploads(spark: SparkSession, uploads: Sequence[Upload]) -> Uploads:
    return Uploads(
        *(
            create_df(spark, rows, SCHEMAS[table])
            for table, rows in build_landing_tables(uploads).items()
        )
    )


def add_to_data_dir(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one Parquet file to each table in ``data_dir``. Tables with no given rows get an empty file."""
    for table, schema in SCHEMAS.items():
        table_dir = data_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(tables.get(table, ()), schema),
            table_dir / f"{uuid4().hex}.parquet",
        )
    return str(data_dir)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new session would, with the same files but no tables registered in the catalog."""
    return Warehouse(
        warehouse.spark, warehouse.root.uri, prefix=f"again_{uuid4().hex[:8]}_"
    )


def connect_duckdb(data_dir: str | Path):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Count each row's occurrences for order-independent comparison, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        ntz_columns = {
            name: rows[name].cast("timestamp_ntz")
            for name, dtype in rows.dtypes
            if dtype == "timestamp"
        }
        rows = rows.withColumns(ntz_columns).collect()
    return Counter(
        tuple(
            float(f"{cell:.12g}") if isinstance(cell, float) else cell for cell in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the result of the reference SQL query ``query_name``."""
    connection = connect_duckdb(data_dir)
    query = plain_sql(query_name)
    sql_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert actual_df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in sql_schema
    ]
    assert_same_rows(actual_df, connection.sql(query).fetchall())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def crash_on_commit(warehouse: Warehouse, table: str, survives: int = 0):
    """Yield a warehouse whose commits to ``table`` fail after ``survives`` successes, and assert that one fails."""
    commit_counter = count()

    class FailingWarehouse(Warehouse):
        def table(self, kind, layer, name, schema, **options):
            class FailingTable(kind):
                def _move_in(self, *folders):
                    if next(commit_counter) >= survives:
                        raise OSError("simulated crash")
                    super()._move_in(*folders)

            return super().table(
                FailingTable if name == table else kind, layer, name, schema, **options
            )

    with pytest.raises(Exception, match="simulated crash"):
        yield FailingWarehouse(
            warehouse.spark, warehouse.root.uri, prefix=f"doomed_{uuid4().hex[:8]}_"
        )


def assert_survives_lost_shuffles(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> None:
    """Assert that a result is unchanged after dropping half of its shuffle map outputs to simulate executor loss."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    with settings(spark, MULTI_TASK_CONF):
        result_df = build_df()
        existing_ids = get_shuffle_ids()
        expected_rows = result_df.collect()
        output_counts = {
            shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in get_shuffle_ids() - existing_ids
        }
        for shuffle_id, num_outputs in output_counts.items():
            for map_index in range(0, num_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
            assert tracker.getNumAvailableOutputs(shuffle_id) == num_outputs // 2
        assert_same_rows(result_df.collect(), expected_rows)
    assert any(
        tracker.getNumAvailableOutputs(shuffle_id) == num_outputs
        for shuffle_id, num_outputs in output_counts.items()
    )


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def count_rows_written(warehouse: Warehouse, layer: str, table: str) -> int:
    """Return the total row count of all Parquet files ever written for a table."""
    files = local_path((warehouse.root / layer / table).uri).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which includes AQE changes once the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

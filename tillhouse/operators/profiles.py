"""Table profiling summaries whose output size is independent of the row count."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode

from tillhouse.functions.codes import UNKNOWN
from tillhouse.functions.measures import total
from tillhouse.session import with_isolated_session

# A mergeable sketch of a column's distinct non-null values. Its 2**14 HyperLogLog buckets give a standard
# error of about 0.8%. Values are hashed first because the sketch rejects dates and ignores empty strings.
DISTINCT_SKETCH = "hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), 14)"

ROW_AND_NULL_COUNTS = {
    "row_count": "count(*)",
    "null_count": "count(*) - count({column})",
}


def distinct_sketch(column: str) -> Column:
    """Build a sketch of the distinct values of ``column``, for ``hll_union_agg`` and ``hll_sketch_estimate``."""
    return F.expr(DISTINCT_SKETCH.format(column=column))


def _row_sum(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(["0L", *terms]))


def count_nulls_per_row(columns: Iterable[str]) -> Column:
    """Count how many of ``columns`` are null in each row."""
    return _row_sum(f"int({column} IS NULL)" for column in columns)


def _cell_count_aggregates(df: DataFrame) -> list[Column]:
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return [
        count("*").alias("row_count"),
        total(count_nulls_per_row(df.columns)).alias("null_values"),
        total(
            _row_sum(f"int({column} <=> '{UNKNOWN}')" for column in string_cols)
        ).alias("unknown_values"),
        total(
            _row_sum(f"coalesce(length({column}), 0)" for column in string_cols)
        ).alias("text_chars"),
    ]


def cell_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows, null values, ``n/a`` values and string code points, grouped by ``group_cols``."""
    return df.groupBy(*group_cols).agg(*_cell_count_aggregates(df.drop(*group_cols)))


class CellCounter:
    """Collects a table's :func:`cell_counts` as observed metrics while ``rows`` is written, avoiding an extra scan.

    The write must consume all of ``rows`` and must not shuffle. Upstream of a shuffle, Spark would count
    a task's rows again every time the task is rerun.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._observation = Observation()
        # Isolate the session: observing makes it unserializable, and fitted MLlib models hold a reference to theirs.
        self.rows = with_isolated_session(df).observe(
            self._observation, *_cell_count_aggregates(df)
        )

    def counts(self) -> DataFrame:
        """Return the counts as a single-row DataFrame. Blocks until the write completes."""
        select_list = ", ".join(
            f"{value}L AS {name}" for name, value in self._observation.get.items()
        )
        return self._spark.sql(f"SELECT {select_list}")


def _aggregate_per_column(df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Compute ``metrics`` in a single scan, returning one row per column.

    Each metric is a SQL template that may use ``{column}``, ``{position}`` and ``{type}``.
    """
    fields_template = ", ".join(
        f"{expr} AS {name}"
        for name, expr in {"column_name": "'{column}'", **metrics}.items()
    )
    structs_sql = ", ".join(
        f"struct({fields_template.format(column=column, position=position, type=data_type)})"
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(f"array({structs_sql}) AS entries").selectExpr(
        "inline(entries)"
    )


def column_catalog(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and null count."""
    return _aggregate_per_column(
        df,
        {
            "column_position": "{position}",
            "data_type": "'{type}'",
            **ROW_AND_NULL_COUNTS,
        },
    )


def column_layout(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and the table's row count. Reads no column data."""
    return _aggregate_per_column(
        df,
        {
            "column_position": "{position}",
            "data_type": "'{type}'",
            "table_rows": "count(*)",
        },
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts, min, max and an approximate distinct count."""
    metrics = {
        **ROW_AND_NULL_COUNTS,
        "min_value": "string(min({column}))",
        "max_value": "string(max({column}))",
        "distinct_estimate": f"hll_sketch_estimate({DISTINCT_SKETCH})",
    }
    return _aggregate_per_column(df, metrics)


def unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value_col``, casting the values to strings."""
    strings_df = df.select(*(col(column).cast("string") for column in columns))
    return strings_df.unpivot([], list(columns), "column_name", value_col)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the non-null values that occur in at least ``min_fraction`` of the rows, with their row counts.

    The first pass keeps ``2 / min_fraction`` counters per column, which guarantees no false negatives.
    The second pass counts only those candidates, so rare values are never shuffled.
    """
    frequent_items_df = df.stat.freqItems(list(columns), min_fraction / 2).toDF(
        *columns
    )
    candidates_df = (
        frequent_items_df.select(
            *(col(column).cast("array<string>") for column in columns)
        )
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", explode("values").alias("key_value"))
    )
    return (
        unpivot_as_strings(df, columns, "key_value")
        .join(broadcast(candidates_df), ["column_name", "key_value"], "left_semi")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") / df.select(count("*")).scalar() >= min_fraction)
    )

"""Join and union helpers for large tables with skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

from tillhouse.operators.sizing import repartition_by_row_count


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small at runtime. Otherwise it splits
    the skewed partitions of ``df``, but only when both sides come directly from the join's own shuffle.
    A lookup table just grouped by the join key would skip that shuffle, so it is rebalanced first.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``other_df``, using null-safe equality."""
    keys_df = other_df.select(*(col(key).alias(f"_{key}") for key in keys)).distinct()
    join_condition = reduce(and_, (col(key).eqNullSafe(col(f"_{key}")) for key in keys))
    return join_lookup(df, keys_df, join_condition, "left_semi")


def find_unmatched_keys(df: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Return the distinct ``key`` values in ``df`` that are missing from the single-column ``reference_df``.

    The result always includes null, which never matches.
    """
    keys_df = df.select(key).union(df.sparkSession.sql("SELECT NULL")).distinct()
    # Spark would push an anti join below the aggregation and shuffle a key for every input row.
    joined_df = keys_df.join(
        reference_df.toDF("_known").distinct(), col(key) == col("_known"), "left"
    )
    return joined_df.filter("_known IS NULL").select(key)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_row_counts(
    before_df: DataFrame, after_df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Return each distinct row of two tables with its ``before`` and ``after`` counts. Nulls compare equal.

    If given, ``estimated_rows`` is the approximate combined row count, used to bound partition sizes.
    """
    combined_df = union_by_name(
        [
            before_df.withColumn("_is_after", lit(False)),
            after_df.withColumn("_is_after", lit(True)),
        ]
    )
    if estimated_rows is not None:
        combined_df = repartition_by_row_count(
            combined_df, estimated_rows, *before_df.columns
        )
    return combined_df.groupBy(*before_df.columns).agg(
        count_if(~col("_is_after")).alias("before"),
        count_if("_is_after").alias("after"),
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of each row after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")

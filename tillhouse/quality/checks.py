"""Generic data-quality checks. Each returns the failing values or rows for manual review."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count,
    lit,
    nullifzero,
    regexp_replace,
    trim,
    upper,
)

from tillhouse.operators.joins import with_labels, union_by_name
from tillhouse.operators.ordering import nulls_last, with_running_totals
from tillhouse.operators.profiles import unpivot_as_strings

# The plausible range of sales dates, as yyyymmdd integers.
EARLIEST_DATE = 19000101
LATEST_DATE = 20500101


def value_counts(
    df: DataFrame, columns: Sequence[str], value_column: str = "raw_value"
) -> DataFrame:
    """Count the occurrences of each value, including null, in each of ``columns`` in a single scan."""
    unpivoted_df = unpivot_as_strings(df, columns, value_column)
    return unpivoted_df.groupBy("column_name", value_column).agg(
        count("*").alias("row_count")
    )


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate and null values in each of ``key_columns``."""
    return value_counts(df, key_columns, "key_value").filter(
        "row_count > 1 OR key_value IS NULL"
    )


def find_untrimmed_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the values with leading or trailing spaces, alongside their trimmed form."""
    return (
        unpivot_as_strings(df, columns, "raw_value")
        .withColumn("trimmed_value", trim("raw_value"))
        .filter("raw_value != trimmed_value")
        .groupBy("column_name", "raw_value", "trimmed_value")
        .agg(count("*").alias("row_count"))
    )


def rank_domain_values(counts_df: DataFrame) -> DataFrame:
    """Rank the output of :func:`value_counts` by value within each column, with nulls last."""
    return with_running_totals(
        counts_df, {"sort_position": "1"}, nulls_last("raw_value"), ["column_name"]
    )


def find_out_of_range_int_dates(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str],
    min_date: int = EARLIEST_DATE,
    max_date: int = LATEST_DATE,
) -> DataFrame:
    """Return one row per yyyymmdd value outside the inclusive range. A 0 (missing date) is reported as null."""

    def is_out_of_range(column: str) -> str:
        return f"{column} < {min_date} OR {column} > {max_date}"

    return (
        df.filter(" OR ".join(map(is_out_of_range, columns)))
        .unpivot(list(id_columns), list(columns), "column_name", "date_value")
        .filter(is_out_of_range("date_value"))
        .withColumn("date_value", nullifzero("date_value"))
    )


def find_orphan_keys(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return the child keys with no matching parent, for each named (child, parent) pair of key columns.

    Both sides are unioned and aggregated instead of joined, so partial aggregation reduces skewed keys
    before the shuffle.
    """
    all_keys_df = union_by_name(
        key_df.select(
            lit(name).alias("link"),
            key_df[0].cast("string").alias("key_value"),
            lit(is_child).alias("refers"),
        )
        for name, key_dfs in relationships.items()
        for key_df, is_child in zip(key_dfs, (True, False))
    )
    return (
        all_keys_df.filter("refers OR key_value IS NOT NULL")
        .groupBy("link", "key_value")
        .agg(count("*").alias("row_count"), bool_and("refers").alias("unmatched"))
        .filter("unmatched")
        .drop("unmatched")
    )


def find_near_matches(
    relationships: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return the keys from :func:`find_orphan_keys` that match exactly one parent key once normalised.

    The comparison ignores case, spaces and punctuation.
    """

    def normalise_key(column: str) -> Column:
        return upper(regexp_replace(column, "[^A-Za-z0-9]", "")).alias("essence")

    unambiguous_keys_df = (
        union_by_name(
            with_labels(parent_df.toDF("target"), link=name)
            for name, (_, parent_df) in relationships.items()
        )
        .groupBy("link", normalise_key("target"))
        .agg(
            F.min("target").alias("suggested_key"), F.max("target").alias("last_target")
        )
        .filter("suggested_key = last_target AND essence != ''")
    )
    orphans_df = find_orphan_keys(relationships).select("*", normalise_key("key_value"))
    return orphans_df.join(unambiguous_keys_df, ["link", "essence"]).select(
        "link", "key_value", "suggested_key", "row_count"
    )

"""Operators for versioned records: deduplication, effective dating, as-of joins and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    date_sub,
    expr,
    inline,
    lead,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

SALT_BUCKETS = 256


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``.

    Spark keeps only each task's top row per key before the shuffle, so hot keys do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def with_end_dates(
    versions_df: DataFrame, key: str, start: str, tiebreakers: Sequence[str], end: str
) -> DataFrame:
    """Set ``end`` to the day before the key's next version starts, or null for its last version.

    Versions are ordered by ``start``, then by ``tiebreakers``, with nulls last.

    A version superseded on the same day can be end-dated without its key's full history. These are
    resolved first, within salt buckets. That leaves at most one version per bucket and calendar day
    to sort in the per-key window, however many rows the key has.
    """
    tiebreak_order = [asc_nulls_last(column) for column in tiebreakers]
    # The partition ID spreads exact duplicates too. A retried task reads the same partition, so the salt is stable.
    salt = pmod(xxhash64(*tiebreakers, spark_partition_id()), lit(SALT_BUCKETS))
    same_day_window = Window.partitionBy(key, start, "_lane").orderBy(*tiebreak_order)
    is_resolved = col("_settled")
    unresolved_window = Window.partitionBy(
        key, when(is_resolved, xxhash64(start, "_lane"))
    ).orderBy(asc_nulls_last(start), *tiebreak_order)
    next_start = when(is_resolved, col(start)).otherwise(
        lead(start).over(unresolved_window)
    )
    return (
        versions_df.withColumn("_lane", salt)
        .withColumn("_settled", lead("_lane").over(same_day_window).isNotNull())
        .withColumn(end, date_sub(next_start, 1))
        .drop("_lane", "_settled")
    )


def join_as_of(
    events_df: DataFrame, versions_df: DataFrame, *, key: str, day: str, start: str
) -> DataFrame:
    """Join each event to the latest version of its key that started on or before its ``day``.

    ``versions_df`` must have one row per key and non-null start date, which limits a key's history to
    one version per day. Unmatched events are kept.

    A range join would compare every event with every version of its key. Instead, each event joins to
    a single row holding its key's sorted history and finds its version by binary search.
    """
    version_cols = [
        start,
        *(name for name in versions_df.columns if name not in (key, start)),
    ]
    histories_df = materialize(
        versions_df.groupBy(key).agg(
            sort_array(collect_list(struct(*version_cols))).alias("_all")
        )
    )
    max_versions = histories_df.agg(F.max(size("_all"))).first()[0] or 0
    joined_df = events_df.join(histories_df, key, "left").withColumn("_started", lit(0))
    for power in reversed(range(max_versions.bit_length())):
        probe_index_sql = f"_started + {2**power}"
        has_started_sql = f"try_element_at(_all, {probe_index_sql}).{start} <= {day}"
        joined_df = joined_df.withColumn(
            "_started", expr(f"IF({has_started_sql}, {probe_index_sql}, _started)")
        )
    return joined_df.withColumn("_version", expr("get(_all, _started - 1)")).select(
        *events_df.columns, "_version.*"
    )


def diff_fields(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key and column of ``after_df`` that differs from ``before_df``, with values as strings."""
    value_pairs = [
        struct(
            lit(column).alias("column_name"),
            col(f"old.{column}").cast("string").alias("old_value"),
            col(column).cast("string").alias("new_value"),
        )
        for column in after_df.columns
        if column != key
    ]
    change_type = when(col("old").isNull(), "insert").otherwise("update")
    return (
        after_df.join(before_df.select(key, struct("*").alias("old")), key, "left")
        .select(key, change_type.alias("change_type"), inline(array(*value_pairs)))
        .filter("old_value IS DISTINCT FROM new_value")
        .select(key, "column_name", "change_type", "old_value", "new_value")
    )

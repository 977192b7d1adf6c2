"""Partition sizing and join strategy selection that bound per-task memory regardless of input size."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, octet_length, zeroifnull

from tillhouse.sources.scratch import materialize, scratch_folder

# This many order lines take about 100 MB in a sort or a hash table.
ROWS_PER_TASK = 500_000
# A hash table cannot spill, so cap each task's build side at this many bytes of Parquet.
HASHED_BYTES_PER_TASK = 16 << 20
# The equivalent in-memory limit, for tables whose size was estimated from their rows.
HASH_TABLE_BYTES_PER_TASK = 256 << 20
# Maximum heap fraction for one broadcast, leaving room for a second broadcast and for running tasks.
BROADCAST_HEAP_SHARE = 0.25
MOST_BROADCAST_BYTES = 2 << 30


def estimate_num_partitions(spark: SparkSession, count: float) -> int:
    """Return the number of partitions to use for ``count`` rows."""
    return max(math.ceil(count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def weighted_count(spark: SparkSession, count: int, weight: int) -> int:
    """Return ``count * weight``, capped if the weight alone would push the shuffle past the bypass-merge threshold.

    Up to that many partitions, Spark streams rows to shuffle files. Above it, each map task first buffers
    its output in memory.
    """
    max_bypass_rows = ROWS_PER_TASK * int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        weight * count
        if count > max_bypass_rows
        else min(weight * count, max_bypass_rows)
    )


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` into partitions of bounded size before an aggregation.

    Intended for high-cardinality keys, where Spark's map-side partial aggregation saves little and
    holds a task's entire input in memory.
    """
    return df.repartition(estimate_num_partitions(df.sparkSession, count), *keys)


def _bytes(setting: str, default_unit: str = "b") -> int:
    number, unit = re.match(r"\s*(-?\d+)([bkmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)


def _broadcast_threshold(spark: SparkSession) -> int:
    return _bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_use_shuffle_hash_join(spark: SparkSession, size: int) -> bool:
    """Return whether a table of ``size`` bytes is too large to broadcast but small enough to hash per partition."""
    return (
        _broadcast_threshold(spark)
        < size
        <= HASHED_BYTES_PER_TASK * _shuffle_partitions(spark)
    )


def broadcast_memory_budget(spark: SparkSession) -> int:
    """Return the bytes available for one broadcast on the driver and each executor, or 0 if broadcasts are disabled."""
    if _broadcast_threshold(spark) <= 0:
        return 0
    memory_config_keys = ["spark.driver.memory"]
    if spark.sparkContext.master.partition("[")[0] != "local":
        memory_config_keys.append("spark.executor.memory")
    min_heap_bytes = min(
        _bytes(spark.conf.get(key, "1g"), "m") for key in memory_config_keys
    )
    # The rows are first collected to the driver, at no more than half their hash table size. 0 means unlimited.
    collect_limit_bytes = (
        2 * _bytes(spark.conf.get("spark.driver.maxResultSize", "1g"))
        or MOST_BROADCAST_BYTES
    )
    return min(
        int(BROADCAST_HEAP_SHARE * min_heap_bytes),
        collect_limit_bytes,
        MOST_BROADCAST_BYTES,
    )


def estimate_hash_table_size(df: DataFrame) -> int:
    """Estimate the size in bytes of a join hash table for ``df``, assuming string, numeric or date columns.

    Each row is counted twice, to cover the copy of its key and room for growth, plus one index entry.
    """
    string_sizes = (
        8 * ceil(zeroifnull(octet_length(name)) / 8)
        for name, data_type in df.dtypes
        if data_type == "string"
    )
    row_size = sum(string_sizes, lit(8 + 8 * len(df.columns)))
    return df.agg(F.sum(2 * row_size + 48)).first()[0] or 0


def choose_join_hint(
    df: DataFrame, size_on_disk: int, *, prefer_broadcast: bool
) -> str | None:
    """Choose a join hint for ``df`` that avoids shuffling, or at least sorting, the other side if memory allows.

    No hint is returned if ``size_on_disk`` (in bytes) is within the auto-broadcast threshold. Above it, the
    size is estimated from the rows, since file size is a poor predictor of the memory some columns need.
    """
    spark = df.sparkSession
    if size_on_disk <= max(_broadcast_threshold(spark), 0):
        return None
    size = estimate_hash_table_size(df)
    if prefer_broadcast and size < broadcast_memory_budget(spark):
        return "BROADCAST"
    return (
        "SHUFFLE_HASH"
        if size <= HASH_TABLE_BYTES_PER_TASK * _shuffle_partitions(spark)
        else None
    )


def materialise_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so joins can broadcast or hash it where possible, avoiding a sort of the other side."""
    scratch_dir = scratch_folder(df.sparkSession)
    materialized_df = materialize(df, scratch_dir)
    return (
        materialized_df.hint("shuffle_hash")
        if can_use_shuffle_hash_join(df.sparkSession, scratch_dir.size())
        else materialized_df
    )

"""A merge-on-read table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_semi_join
from tillhouse.sources.folders import Folder
from tillhouse.sources.tables import PartitionedTable

PART = "part"
# Partition value prefixes. A change set sorts lexicographically after every partition it supersedes.
BUCKET, CHANGE = "bucket-", "change-"

BUCKET_BYTES = 256 << 20
# Change sets are compacted into the buckets above this size ratio, and merged into one at this count.
COMPACTION_RATIO = 0.25
MAX_CHANGE_SETS = 32


class KeyedTable(PartitionedTable):
    """A table that stores each upsert as a *change set* and reads each key's rows from its latest change set.

    Base rows are hash-partitioned into *buckets* by the first key column, so small lookups scan few buckets.
    Keys need not be unique, and key comparison is null-safe.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        self.columns = schema.names
        self.keys = list(keys)
        self.bucket_bytes = bucket_bytes
        super().__init__(name, folder, StructType(list(schema)).add(PART, "string"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        selected_partitions = (
            self.version().partitions if partitions is None else partitions
        )
        return self.spark.sql(
            self._query(selected_partitions), stored=super().read(selected_partitions)
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up the rows that match ``keys_df`` on the first key column."""
        buckets = self._labels(BUCKET)
        if self._bytes(BUCKET) > 2 * len(buckets) * self.bucket_bytes:
            self.fold()
            buckets = self._labels(BUCKET)
        if buckets and (num_buckets := int(buckets[0].rpartition("-")[2])) > 1:
            buckets = [
                row[0]
                for row in keys_df.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        partitions = {*buckets, *self._labels(CHANGE)}
        return self.spark.sql(
            self._query(partitions),
            stored=null_safe_semi_join(
                super().read(partitions), keys_df, self.keys[:1]
            ),
        )

    def replace(self, df: DataFrame, merging: Iterable[str] = ()) -> None:
        """Overwrite the table with ``df`` as one bucket to avoid a shuffle. The first lookup splits it if oversized."""
        super().replace(df.withColumn(PART, self._bucket(1)), merging)

    def upsert(self, updates_df: DataFrame, merging: Iterable[str] = ()) -> None:
        """Upsert ``updates_df``, replacing all rows with matching keys, and record the ``merging`` batches as merged."""
        if not self.version().partitions:
            self.replace(updates_df, merging)
            return
        if self._bytes(CHANGE) > COMPACTION_RATIO * max(
            self._bytes(BUCKET), self.bucket_bytes
        ):
            self.fold()
        elif len(change_sets := self._labels(CHANGE)) >= MAX_CHANGE_SETS:
            self.replace_partitions(
                change_sets,
                self._as_next_change(self.read(change_sets).hint("rebalance")),
            )
        self.replace_partitions([], self._as_next_change(updates_df), merging)

    def fold(self) -> None:
        """Compact the table into buckets of the target size, so reads can skip the join with the change sets."""
        num_buckets = max(math.ceil(self._bytes("") / self.bucket_bytes), 1)
        super().replace(
            self.read()
            .withColumn(PART, self._bucket(num_buckets))
            .hint("rebalance", PART)
        )

    def _as_next_change(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PART, lit(f"{CHANGE}{self._next_number():09d}"))

    def _bucket(self, num_buckets: int) -> Column:
        bucket_id = (
            pmod(xxhash64(self.keys[0]), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )
        return concat(lit(BUCKET), bucket_id.cast("string"), lit(f"-of-{num_buckets}"))

    def _labels(self, prefix: str) -> list[str]:
        return [
            partition
            for partition in self.version().partitions
            if partition.startswith(prefix)
        ]

    def _bytes(self, prefix: str) -> int:
        partitions = self.version().partitions.items()
        return sum(
            self._partition_folder(partition, n).size()
            for partition, n in partitions
            if partition.startswith(prefix)
        )

    def _query(self, partitions: Collection[str]) -> str:
        base_query = f"SELECT {', '.join(self.columns)} FROM {{stored}} AS stored"
        if not any(partition.startswith(CHANGE) for partition in partitions):
            return base_query
        join_condition = " AND ".join(
            f"stored.{key} <=> changed.{key}" for key in self.keys
        )
        # Rebalancing gives the join its own shuffle, so AQE can split skewed partitions.
        return f"""
            {base_query} LEFT ANTI JOIN (
                SELECT /*+ REBALANCE */ * FROM (
                    SELECT {", ".join(self.keys)}, max({PART}) AS last_change FROM {{stored}}
                    WHERE {PART} > '{CHANGE}' GROUP BY ALL)) AS changed
            ON {join_condition} AND stored.{PART} < last_change"""

"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a sort when writing to only a few partitions, such as accepted and quarantined lines.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # Streaming state can hold a row per customer, so it must stay off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A load runs dozens of similar queries. These settings reduce the planning overhead per query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's config, leaving master and resources to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(map={**SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def with_isolated_session(df: DataFrame) -> DataFrame:
    """Return ``df`` bound to a clone of its session, so session state changes don't affect the original."""
    spark = df.sparkSession
    view = f"rows_{uuid4().hex}"
    df.createTempView(view)
    try:
        return SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        ).table(view)
    finally:
        spark.catalog.dropTempView(view)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to all items concurrently, so small tables don't queue behind large ones.

    Waits for every call, then raises the first error, if any.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, operator.call, steps)

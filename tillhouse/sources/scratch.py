"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _process_temp_folder() -> tempfile.TemporaryDirectory:
    """Return this process's temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(_process_temp_folder().name).as_uri()


@cache
def _application_folder(spark: SparkSession, shared: str) -> Folder:
    """Create a folder under ``shared`` that is deleted when the application exits."""
    folder = (
        Folder(spark, shared)
        / f"tillhouse-{spark.sparkContext.applicationId}-{uuid4().hex}"
    ).create()
    folder.remove_on_exit()
    return folder


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path under the shared folder. Its contents are deleted when the application exits."""
    return _application_folder(spark, shared_folder(spark)) / uuid4().hex


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to a scratch folder (a new one by default) and read it back.

    This truncates the lineage like ``checkpoint()`` and gives downstream joins accurate size statistics.
    """
    folder = folder or scratch_folder(df.sparkSession)
    df.write.parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a scratch folder and delete it afterwards. Use for repeated work in long-running applications."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        folder.remove()

"""Silver and gold as lazy queries over a data folder, for jobs that do not need them materialised."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.feeds import FEEDS, SALES, Feed, Layer
from tillhouse.plans import silver
from tillhouse.plans.star import StarSchema
from tillhouse.sources.inputs import DEFAULT_AS_OF, read_feed, read_feeds


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the order lines."""
    return silver.clean_sales(read_feed(spark, data_dir, SALES))


def read_silver(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed] = FEEDS,
    as_of: date = DEFAULT_AS_OF,
) -> Layer:
    """Read and clean the given feeds."""
    return silver.clean_feeds(read_feeds(spark, data_dir, feeds), as_of)


def read_star(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> StarSchema:
    """Build the star schema from the cleaned feeds."""
    return StarSchema(read_silver(spark, data_dir, as_of=as_of))

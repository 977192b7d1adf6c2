"""Customer segments by k-means on recency, frequency and spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    greatest,
    lit,
    log1p,
    min_by,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

MEASURES = ("recency_days", "frequency", "monetary")
# The model is fitted on a grid whose cells are a tenth of a standard deviation wide. The buyers of a cell are
# dealt into this many parts, so that even buyers who crowd into a few cells can be told apart.
PARTS_PER_CELL = 32
# Seeding depends on how the points are partitioned, so that must not vary with the cluster.
TRAINING_TASKS = 4
SEED = 7


def _standardised_features(buyers: DataFrame) -> list[Column]:
    """The logarithm of each measure, standardised over all buyers."""
    logs = [log1p(greatest(col(name), lit(0))) for name in MEASURES]
    # The last digits of these sums depend on the order of the rows, which must not move a buyer.
    moments = buyers.agg(
        *(array(F.round(F.mean(x), 9), F.round(stddev_pop(x), 9)) for x in logs)
    ).first()
    return [
        (x - mean) / spread if spread else lit(0.0)
        for x, (mean, spread) in zip(logs, moments)
    ]


def _sample_grid_points(buyers: DataFrame, coordinates: Sequence[Column]) -> DataFrame:
    """One buyer's point for each part of each cell, with the ``count`` of buyers that it stands for.

    The grid bounds their number, however many buyers there are.
    """
    lot = xxhash64(*MEASURES)
    return (
        buyers.groupBy(
            *(F.round(x, 1) for x in coordinates), pmod(lot, lit(PARTS_PER_CELL))
        )
        .agg(min_by(array(*coordinates), lot).alias("point"), count("*").alias("count"))
        .repartition(TRAINING_TASKS, "point")
        .sortWithinPartitions("point", "count")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )


def _fit_centroids(
    buyers: DataFrame, coordinates: Sequence[Column], segments: int
) -> list[list[float]]:
    points = _sample_grid_points(buyers, coordinates).persist()
    try:
        if points.isEmpty():
            return [[0.0] * len(coordinates)]
        model = KMeans(
            k=segments, weightCol="count", seed=SEED, maxIter=60, tol=0.005
        ).fit(points)
        return [centre.tolist() for centre in model.clusterCenters()]
    finally:
        points.unpersist()


def assign_segments(buyers: DataFrame, segments: int = 5) -> DataFrame:
    """Add each buyer's ``segment``. Segments are numbered from 0 by rising spend."""
    coordinates = _standardised_features(buyers)
    centres = sorted(
        _fit_centroids(buyers, coordinates, segments), key=lambda centre: centre[::-1]
    )
    distances = [
        struct(
            sum((x - at) * (x - at) for x, at in zip(coordinates, centre)).alias(
                "distance"
            ),
            lit(number).alias("segment"),
        )
        for number, centre in enumerate(centres)
    ]
    return buyers.withColumn("segment", array_min(array(*distances))["segment"])

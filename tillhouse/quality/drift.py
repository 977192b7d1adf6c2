"""Drift detection for uploads that are well formed but differ from the feed's historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from tillhouse.feeds import Layer
from tillhouse.functions.csv_lines import split_fields
from tillhouse.operators.joins import with_labels, union_by_name
from tillhouse.operators.profiles import column_catalog
from tillhouse.sources.uploads import IS_DATA_LINE, Uploads

# A difference must exceed this many standard errors, which avoids false positives on small files.
DRIFT_Z_THRESHOLD = 4


def detect_null_drift(uploads: Uploads, bronze: Layer, tolerance: float) -> DataFrame:
    """Compare each column's null rate in each upload's valid lines with the bronze baseline.

    ``drifted`` is true if the difference exceeds ``tolerance`` and is statistically significant.
    """
    baseline_df = union_by_name(
        with_labels(column_catalog(df), table_name=feed.table)
        for feed, df in bronze.items()
    ).select(
        "table_name",
        "column_position",
        "column_name",
        try_divide("null_count", "row_count").alias("usual_share"),
    )
    upload_stats_df = (
        uploads.checked_lines()
        .filter(f"{IS_DATA_LINE} AND defect IS NULL")
        .select(
            "file_id",
            "table_name",
            posexplode(split_fields("line_text")).alias("offset", "field"),
        )
        .groupBy("file_id", "table_name", expr("offset + 1").alias("column_position"))
        .agg(
            count("*").alias("row_count"),
            expr("count_if(field = '') / count(*)").alias("null_share"),
        )
    )
    # The standard error of a proportion is at most 0.5 / sqrt(n), regardless of the true proportion.
    threshold = greatest(lit(tolerance), DRIFT_Z_THRESHOLD * 0.5 / sqrt("row_count"))
    has_drifted = coalesce(
        F.abs(col("null_share") - col("usual_share")) > threshold, lit(False)
    )
    return upload_stats_df.join(baseline_df, ["table_name", "column_position"]).select(
        "file_id",
        "table_name",
        "column_name",
        "row_count",
        "null_share",
        "usual_share",
        has_drifted.alias("drifted"),
    )

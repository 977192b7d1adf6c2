"""Detect daily sales anomalies against a seasonal baseline. All windows are partitioned by time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    median,
    percentile,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.codes import coalesce_unknown
from tillhouse.functions.measures import total
from tillhouse.models.seasonality import detect_trading_days
from tillhouse.operators.joins import union_by_name
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize

# The local level of a series is estimated from this many days on either side. The global level acts as a
# prior weighted as PRIOR_DAYS extra days, so it dominates in the middle of a long outage.
NEIGHBOUR_DAYS = 45
PRIOR_DAYS = 3
# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
MAD_TO_DEVIATION = 1.4826


def _daily_sales_series(star: StarSchema) -> DataFrame:
    """Aggregate daily line counts and revenue for the whole feed, each category and each country."""
    return (
        star.sales_with("category", "country")
        .dropna(subset="order_date")
        .groupBy(
            *(coalesce_unknown(name).alias(name) for name in ("category", "country")),
            col("order_date").alias("day"),
        )
        .agg(F.sum("lines").alias("lines"), total("revenue").alias("revenue"))
        .withColumn("feed", lit("all"))
        .unpivot(
            ["day", "lines", "revenue"],
            ["feed", "category", "country"],
            "dimension",
            "member",
        )
        .groupBy("dimension", "member", "day")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    )


def _fill_missing_days(daily_sales: DataFrame) -> DataFrame:
    """Zero-fill each series over the trading period, starting at its first sale, and add the ``typical`` volume."""
    trading_days = detect_trading_days(
        daily_sales.groupBy("day").agg(F.sum("lines").alias("volume"))
    )
    if trading_days is None:
        return daily_sales.withColumns(
            {"traded": lit(False), "typical": lit(None).cast("double")}
        )
    series_starts = daily_sales.groupBy("dimension", "member").agg(
        F.min("day").alias("first_sale")
    )
    return (
        union_by_name(
            [
                daily_sales,
                series_starts.select("*", trading_days.period.each_day()).filter(
                    "day >= first_sale"
                ),
            ]
        )
        .groupBy("dimension", "member", "day")
        .agg(total("lines").alias("lines"), total("revenue").alias("revenue"))
        .join(trading_days.typical_volumes(trading_days.period), "day")
    )


def detect_sales_anomalies(
    star: StarSchema, threshold: float = 5.0, inlier_threshold: float = 3.0
) -> DataFrame:
    """Return the days with an anomalous line count or revenue for the whole feed, a category or a country.

    ``expected`` is the seasonal baseline scaled to the series' level in the surrounding weeks. That level
    is estimated from inliers only: days within ``inlier_threshold`` standard deviations of the global level.
    This keeps outliers and long outages from skewing the expected value. Days without an expected value,
    such as a mistyped date far outside the trading period, are not scored.

    ``score`` is a robust z-score, computed after a square-root transform so that low- and high-volume days
    are comparable. The standard deviation is estimated from the series' MAD and floored at Poisson noise.
    A missing file appears as a ``drop``; a file loaded twice, or a promotion, appears as a ``spike``.
    """
    series_window = Window.partitionBy("dimension", "member", "measure")
    rolling_window = series_window.orderBy(unix_date("day")).rangeBetween(
        -NEIGHBOUR_DAYS, NEIGHBOUR_DAYS
    )
    is_trading_day = col("traded")
    typical = col("typical")
    clipped_actual = greatest("actual", lit(0))

    def anscombe_transform(value: Column) -> Column:
        return 2 * sqrt(try_divide(value, col("per_line")) + 0.375)

    def add_scores(df: DataFrame, level: Column) -> DataFrame:
        robust_stddev = (
            median(when(is_trading_day, F.abs("residual"))).over(series_window)
            * MAD_TO_DEVIATION
        )
        return (
            df.withColumn("expected", typical * level)
            .withColumn(
                "residual",
                anscombe_transform(clipped_actual)
                - anscombe_transform(col("expected")),
            )
            .withColumn("score", col("residual") / greatest(robust_stddev, lit(1.0)))
        )

    def sum_neighbouring_inliers(value: Column) -> Column:
        inlier_value = when(
            is_trading_day & (F.abs("score") < inlier_threshold), value
        ).otherwise(0)
        return F.sum(inlier_value).over(rolling_window) - inlier_value

    # The median is robust to outliers. Scale it by the fraction of days with sales to handle sparse series.
    nonzero_rate = avg(when(is_trading_day, (clipped_actual > 0).cast("int"))).over(
        series_window
    )
    global_level = (
        median(
            when(is_trading_day & (clipped_actual > 0), clipped_actual / typical)
        ).over(series_window)
        * nonzero_rate
    )
    prior_weight = PRIOR_DAYS * typical
    local_level = (
        sum_neighbouring_inliers(clipped_actual) + prior_weight * col("overall")
    ) / (sum_neighbouring_inliers(typical) + prior_weight)
    # Normalize revenue by the 90th percentile of daily revenue per line, as a few expensive lines drive its variance.
    per_line = percentile(try_divide(F.abs("actual"), "line_count"), 0.9).over(
        series_window
    )
    id_columns = ["dimension", "member", "day", "traded", "typical", "line_count"]
    daily_measures = (
        _fill_missing_days(materialize(_daily_sales_series(star)))
        .withColumn("line_count", col("lines"))
        .unpivot(id_columns, ["lines", "revenue"], "measure", "actual")
        .withColumn("per_line", per_line)
        .withColumn("overall", global_level)
    )
    return (
        add_scores(add_scores(daily_measures, col("overall")), local_level)
        .filter(F.abs("score") >= threshold)
        .select(
            "dimension",
            "member",
            col("day").alias("order_date"),
            "measure",
            "actual",
            "expected",
            "score",
            when(col("score") > 0, "spike").otherwise("drop").alias("direction"),
        )
    )

"""Sales seasonality model used by forecasts and alerts.

The fact table is first aggregated by day and series. A single regression on the overall daily volume
then fits the trend, day-of-week effects and yearly seasonality. Each series scales this shared
baseline, so low-volume categories benefit from the data of high-volume ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    log,
    sequence,
    unix_date,
    when,
)

from tillhouse.sources.scratch import materialize

# Number of knots in the piecewise linear model of yearly seasonality.
SEASON_KNOTS = 26


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def has(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def each_day(self) -> Column:
        return explode(sequence(lit(self.first), lit(self.last))).alias("day")


@dataclass(frozen=True)
class TradingCalendar:
    """The ``day`` and ``volume`` of every trading day, and the date range they span, including outages."""

    days: DataFrame
    period: Period

    def typical_volumes(
        self, target_period: Period, growth_years: float = 1.0
    ) -> DataFrame:
        """Return each ``day`` in ``target_period`` with its baseline volume (``typical``) and a ``traded`` flag.

        The trend is extrapolated for ``growth_years`` past the last trading day, then held constant.
        """
        features = _calendar_features(self.period.last, growth_years).alias("features")
        training_df = self.days.select(features, log("volume").alias("label"))
        calendar_df = self.days.sparkSession.range(1, numPartitions=1).select(
            target_period.each_day()
        )
        calendar_df = calendar_df.join(self.days, "day", "left").select(
            "day", isnotnull("volume").alias("traded")
        )
        if training_df.agg(F.min("label") == F.max("label")).first()[0]:
            return calendar_df.withColumn("typical", lit(1.0))
        model = LinearRegression(solver="normal", regParam=0.005).fit(training_df)
        predictions_df = model.transform(calendar_df.select("*", features))
        return materialize(
            predictions_df.select("day", "traded", exp("prediction").alias("typical"))
        )


def detect_trading_days(
    volumes_df: DataFrame, min_volume_ratio: float = 0.1, min_days: int = 7
) -> TradingCalendar | None:
    """Identify trading days on either side of any gap, excluding outages and mistyped dates.

    A trading day has at least ``min_volume_ratio`` of the volume-weighted median daily volume. It also needs
    ``min_days`` such days within a year before or after it, or the highest count found if no day has that many.
    ``volumes_df`` has one row per calendar day, so an unpartitioned window is safe.
    """
    global_window = Window.partitionBy()
    reaches_median = 2 * F.sum("volume").over(Window.orderBy("volume")) >= F.sum(
        "volume"
    ).over(global_window)
    trading_days_df = materialize(
        volumes_df.withColumn("past_half", reaches_median)
        .withColumn(
            "usual", F.min(when(col("past_half"), col("volume"))).over(global_window)
        )
        .filter(col("volume") >= min_volume_ratio * col("usual"))
        .withColumn(
            "nearby",
            count("*").over(Window.orderBy(unix_date("day")).rangeBetween(-365, 365)),
        )
        .withColumn("needed", least(F.max("nearby").over(global_window), lit(min_days)))
        .filter("nearby >= needed")
        .select("day", "volume")
    )
    first_day, last_day = trading_days_df.agg(F.min("day"), F.max("day")).first()
    return first_day and TradingCalendar(trading_days_df, Period(first_day, last_day))


def _calendar_features(last_day: date, growth_years: float) -> Column:
    """Build the feature vector: trend in years, one-hot weekday and piecewise linear seasonal basis."""
    trend_sql = (
        f"array(least(datediff(day, DATE '{last_day}') / 365.25D, {growth_years}D))"
    )
    weekday_sql = "transform(sequence(0, 6), each -> double(weekday(day) = each))"
    year_position_sql = f"(dayofyear(day) - 1) * {SEASON_KNOTS} / 365.25D"
    knot_weight_sql = f"greatest(1 - abs(pmod({year_position_sql} - knot + 1, {SEASON_KNOTS}) - 1), 0)"
    seasonality_sql = (
        f"transform(sequence(0, {SEASON_KNOTS - 1}), knot -> {knot_weight_sql})"
    )
    return array_to_vector(
        expr(f"concat({trend_sql}, {weekday_sql}, {seasonality_sql})")
    )

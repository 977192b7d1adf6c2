"""Forecast daily units per category by scaling the seasonal baseline of total sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    month,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.codes import coalesce_unknown
from tillhouse.functions.measures import total
from tillhouse.models.seasonality import Period, detect_trading_days
from tillhouse.plans.star import StarSchema
from tillhouse.sources.scratch import materialize

# Number of days before the forecast horizon used to estimate a category's level.
LEVEL_WINDOW_DAYS = 365
# Number of units a category must have sold in a calendar month for its own seasonality in that month
# to carry the same weight as the overall seasonality.
CATEGORY_SEASONALITY_UNITS = 3000


def _forecast_by_category(
    history: DataFrame, horizon: Period, growth_years: float
) -> DataFrame:
    """Forecast units per category and day as seasonal baseline x recent level x the category's monthly factor.

    Feed outage days carry no information about demand, so they are excluded from the level estimates.
    """
    trading_days = detect_trading_days(
        history.groupBy("day").agg(F.sum("units").alias("volume"))
    )
    if trading_days is None:
        return history.select("category", "day", lit(0.0).alias("forecast_units"))
    full_period = Period(trading_days.period.first, horizon.last)
    lookback_period = Period(
        horizon.first - timedelta(days=LEVEL_WINDOW_DAYS),
        horizon.first - timedelta(days=1),
    )
    is_trading_day = col("traded")
    is_recent_trading_day = col("traded") & lookback_period.has("day")
    category_window = Window.partitionBy("category")
    month_window = Window.partitionBy("category", month("day"))

    def sum_if(measure: str, condition: Column, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(when(condition, col(measure))).over(window))

    global_level = try_divide(
        sum_if("units", is_trading_day, category_window),
        sum_if("typical", is_trading_day, category_window),
    )
    recent_level = try_divide(
        sum_if("units", is_recent_trading_day, category_window),
        sum_if("typical", is_recent_trading_day, category_window),
    )
    level = coalesce(recent_level, global_level)
    monthly_factor = (
        sum_if("units", is_trading_day, month_window) + CATEGORY_SEASONALITY_UNITS
    ) / (
        sum_if("typical", is_trading_day, month_window) * global_level
        + CATEGORY_SEASONALITY_UNITS
    )
    return (
        history.select("category")
        .distinct()
        .select("category", full_period.each_day())
        .join(trading_days.typical_volumes(full_period, growth_years), "day")
        .join(history, ["category", "day"], "left")
        .select(
            "category",
            "day",
            (col("typical") * level * monthly_factor).alias("forecast_units"),
        )
    )


def forecast_units(
    star: StarSchema, horizon: Period, growth_years: float = 1.0
) -> DataFrame:
    """Forecast daily units per category over ``horizon``, using only data from before it.

    For backtesting, each row also includes the actual units and a naive baseline: the daily mean of the
    preceding period of equal length. The growth trend is extrapolated for ``growth_years``.
    """
    daily_units = materialize(
        star.sales_with("category")
        .filter((col("units") > 0) & (col("order_date") <= horizon.last))
        .groupBy(
            coalesce_unknown("category").alias("category"),
            col("order_date").alias("day"),
        )
        .agg(F.sum("units").alias("units"))
    )
    history = daily_units.filter(col("day") < horizon.first)
    in_baseline_period = col("day") >= horizon.first - timedelta(days=len(horizon))
    return (
        history.groupBy("category")
        .agg(
            (total(when(in_baseline_period, col("units"))) / len(horizon)).alias(
                "baseline_units"
            )
        )
        .select("*", horizon.each_day())
        .join(daily_units, ["category", "day"], "left")
        .join(
            _forecast_by_category(history, horizon, growth_years),
            ["category", "day"],
            "left",
        )
        .select(
            "category",
            col("day").alias("forecast_date"),
            zeroifnull("units").alias("actual_units"),
            "baseline_units",
            zeroifnull("forecast_units").alias("forecast_units"),
        )
    )

"""Predict which buyers will order again."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    log1p,
    sqrt,
    when,
)

from tillhouse.reports.customers import filter_attributable_lines
from tillhouse.sources.scratch import materialize


def _build_labeled_histories(
    order_lines: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Aggregate each buyer's history before each cutoff, labelled by whether they ordered again within the horizon."""
    days_before_cutoff = datediff("cutoff", "sls_order_dt")
    past_order_age = when(days_before_cutoff > 0, days_before_cutoff)
    return (
        filter_attributable_lines(order_lines)
        .select("sls_cust_id", "sls_order_dt")
        .distinct()
        .withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .groupBy("sls_cust_id", "cutoff")
        .agg(
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            count(past_order_age).alias("order_days"),
            count_if(past_order_age <= 180).alias("days_in_half_year"),
            count_if(past_order_age <= 365).alias("days_in_year"),
            bool_or(days_before_cutoff.between(1 - horizon_days, 0)).alias(
                "bought_again"
            ),
        )
        .filter("order_days > 0")
    )


def _feature_vector() -> Column:
    overdue_ratio = col("recency") * col("order_days") / col("tenure")
    raw_features = (
        "recency",
        "tenure",
        "order_days",
        "days_in_half_year",
        "days_in_year",
        overdue_ratio,
    )
    return array_to_vector(array(*map(log1p, raw_features), sqrt("recency")))


def predict_repeat_purchases(
    order_lines: DataFrame, cutoff: date, until: date
) -> DataFrame:
    """Predict the ``probability`` that each existing buyer orders again from ``cutoff`` through ``until``.

    A logistic regression is trained on two earlier cutoffs whose outcomes were known by ``cutoff``:
    the latest possible one, and the one in the same season a year before. ``bought_again`` is the actual
    outcome, for evaluation. Falls back to a recency heuristic if the training set is empty or has only one class.
    """
    horizon_days = (until - cutoff).days + 1
    training_cutoffs = [
        cutoff - timedelta(days=days) for days in (horizon_days, max(horizon_days, 365))
    ]
    histories = materialize(
        _build_labeled_histories(order_lines, [*training_cutoffs, cutoff], horizon_days)
    ).withColumn("features", _feature_vector())
    train_df = histories.filter(col("cutoff") < cutoff).withColumn(
        "label", col("bought_again").cast("double")
    )
    scoring_df = histories.filter(col("cutoff") == cutoff)
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        scoring_df = (
            LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = horizon_days / (horizon_days + col("recency")) / 2
    return scoring_df.select(
        "sls_cust_id",
        date_sub("cutoff", "recency").alias("last_order_date"),
        "bought_again",
        probability.alias("probability"),
    )

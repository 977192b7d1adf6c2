"""Tests for the models, using holdout periods and brute-force references. All customer records are synthetic."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tests.support import assert_same_rows, connect_duckdb, create_df, settings
from tillhouse.catalog import JOBS
from tillhouse.feeds import SALES
from tillhouse.models import (
    anomalies,
    duplicates,
    forecast,
    recommendations,
    repeat_purchase,
    seasonality,
    segments,
)
from tillhouse.plain_sql import plain_sql
from tillhouse.plans.on_demand import read_order_lines, read_star
from tillhouse.plans.star import StarSchema

MIDYEAR = date(2024, 7, 1)
LAST_QUARTER = seasonality.Period(date(2024, 10, 1), date(2024, 12, 31))
CUSTOMER_SCHEMA = """
    customer_id long, customer_number string, first_name string, last_name string, birthdate date, country string"""
OUTAGE = seasonality.Period(date(2024, 1, 1), date(2024, 2, 19))

parametrize_scale_factors = pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])


def with_sales_lines(star, sales_df):
    return StarSchema({**star.silver, SALES: sales_df})


@pytest.mark.overlapped
def test_fuzzy_matching_requires_consistent_evidence(spark):
    birthdate = date(1980, 5, 1)
    other_birthdate = date(1991, 1, 1)
    customers = [
        (1, "K1", "Marta", "Quill", birthdate, "Norway"),
        (1, "K1", "Marta", "Quill", birthdate, "Norway"),
        (2, "K2", " MÁRTA", "Qiull", birthdate, "Norway"),
        (3, "K3", "Martha", "Quill", birthdate, "n/a"),
        (4, None, "Marta", "Quill", None, "Norway"),
        (5, "K1", "Marta", "Quill", birthdate, "Norway"),
        (6, "K6", "Berta", "Quill", birthdate, "Norway"),
        (10, "K10", "Ola", "Fenn", birthdate, "Japan"),
        (11, "K11", "Ola", "Fenn", other_birthdate, "Japan"),
        (12, "K12", "Ola", "Fenn", None, "Japan"),
        (13, "K13", "Ola", "Fenn", birthdate, "Portugal"),
        (14, "K14", "Ola", "Fenn", birthdate, None),
        (20, "K20", None, " ", birthdate, "Norway"),
        (21, "K21", None, " ", birthdate, "Norway"),
    ]
    matches_df = duplicates.find_likely_duplicates(
        create_df(spark, customers, CUSTOMER_SCHEMA)
    )
    assert_same_rows(
        matches_df.select(
            "customer_id", "matched_customer_id", "evidence", "score", "name_distance"
        ),
        [
            (2, 1, "name_birthdate_country", 1.0, 2),
            (3, 1, "name_birthdate", 0.95, 1),
            (4, 1, "name_country", 0.7, 0),
            (5, 3, "name_birthdate", 0.95, 1),
            (12, 10, "name_country", 0.35, 0),
            (13, 10, "name_birthdate_moved", 0.9, 0),
            (14, 10, "name_birthdate_moved", 0.9, 0),
        ],
    )


@pytest.mark.overlapped
def test_fuzzy_matching_handles_common_and_short_names(spark):
    birthdate = date(1980, 5, 1)
    same_name_customers = [
        (n, f"K{n}", "Ola", "Fenn", birthdate + timedelta(n + 1), "Japan")
        for n in range(1000)
    ]
    customers = [
        (2000, "A", "Ola", "Fenn", birthdate, "Japan"),
        (2001, "B", "Ola", "Fenn", birthdate, "Portugal"),
        (3000, "C", "Min", "Lee-Kim", birthdate, "Japan"),
        (3001, "D", "Min", "Kim", birthdate, "Japan"),
        (4000, "E", "Jan", "van Quill", birthdate, "Japan"),
        (4001, "F", "Jan", "van Fenn", birthdate, "Japan"),
    ]
    matches_df = duplicates.find_likely_duplicates(
        create_df(spark, same_name_customers + customers, CUSTOMER_SCHEMA)
    )
    assert_same_rows(
        matches_df.select("customer_id", "matched_customer_id"),
        [(2001, 2000), (3001, 3000)],
    )


@pytest.mark.overlapped
@parametrize_scale_factors
def test_fuzzy_matching_meets_precision_and_recall_thresholds(spark, folders, size):
    """Matching uses only current records, so customer numbers on superseded records are independent ground truth."""
    data_dir = folders[size]
    clusters = (
        connect_duckdb(data_dir).sql(plain_sql("customer_identity_clusters")).fetchall()
    )
    master_ids = {customer_id: master_id for customer_id, master_id, _ in clusters}
    matches = JOBS["customer_fuzzy_matching"](spark, data_dir).collect()
    true_positives = sum(
        master_ids[row.customer_id] == master_ids[row.matched_customer_id]
        for row in matches
    )
    assert true_positives / len(matches) >= 0.95
    assert (
        true_positives
        / sum(customer_id != master_id for customer_id, master_id in master_ids.items())
        >= 0.85
    )


@parametrize_scale_factors
def test_segments_are_compact_and_deterministic(spark, folders, size):
    data_dir = folders[size]
    segments_df = JOBS["customer_segments"](spark, data_dir)
    segments_pdf = segments_df.orderBy("monetary", "sls_cust_id").toPandas()
    log_features = np.log1p(
        segments_pdf[list(segments.MEASURES)].clip(lower=0).to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters = [points[segments_pdf.segment == segment] for segment in range(5)]

    def compute_inertia(groups):
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    nearest_centroid = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    assert (
        all(map(len, clusters))
        and (nearest_centroid == segments_pdf.segment).mean() >= 0.97
    )
    assert compute_inertia(clusters) <= 0.8 * compute_inertia(np.array_split(points, 5))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert_same_rows(JOBS["customer_segments"](spark, data_dir), segments_df)


@pytest.mark.overlapped
def test_all_segments_are_populated_when_customers_form_two_dense_clusters(spark):
    rfm_df = spark.range(300).selectExpr(
        "id % 2 AS recency_days",
        "1 AS frequency",
        "(id % 2 * 999 + 1) * 1e7 + id AS monetary",
    )
    assert segments.assign_segments(rfm_df).select("segment").distinct().count() == 5


@pytest.mark.overlapped
@parametrize_scale_factors
def test_repeat_purchase_model_meets_recency_baseline_auc_and_is_calibrated(
    spark, folders, size
):
    data_dir = folders[size]
    predictions_df = JOBS["repeat_purchase_model"](spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql(
            f"""
        SELECT sls_cust_id, max(sls_order_dt) FILTER (sls_order_dt < '2024-07-01') AS last,
               bool_or(sls_order_dt BETWEEN '2024-07-01' AND '2024-12-31')
        FROM ({plain_sql("attributable_sales")}) GROUP BY ALL HAVING last IS NOT NULL"""
        )
        .fetchall()
    )
    assert_same_rows(predictions_df.drop("probability"), expected)
    predictions_pdf = predictions_df.toPandas()
    labels = predictions_pdf.bought_again

    def compute_auc(scores):
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert predictions_pdf.probability.between(0, 1).all()
    assert compute_auc(predictions_pdf.probability) >= compute_auc(
        predictions_pdf.last_order_date
    )
    assert predictions_pdf.probability.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.overlapped
def test_repeat_purchase_model_has_no_future_data_leakage(spark, sample):
    def predict(sales_df):
        predictions_df = repeat_purchase.predict_repeat_purchases(
            sales_df, MIDYEAR, LAST_QUARTER.last
        )
        return dict(predictions_df.select("sls_cust_id", "probability").collect())

    sales_df = read_order_lines(spark, sample)
    assert predict(sales_df.where(col("sls_order_dt") < MIDYEAR)) == pytest.approx(
        predict(sales_df), abs=1e-6
    )


@pytest.mark.overlapped
def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(5)
    catalog = [f"{family}-{n}" for family in "ABC" for n in range(12)] + [
        "plain",
        "",
        "-",
    ]
    purchased = {
        buyer: set(rng.choices(catalog, range(len(catalog)), k=rng.randint(1, 25)))
        for buyer in range(60)
    }
    purchased |= {100: set(catalog), 101: set(catalog[3:])}
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )

    def get_family(product):
        return product.split("-")[0]

    def score(buyer, product):
        family = [
            other for other in catalog if get_family(other) == get_family(product)
        ]
        affinity = Fraction(
            len(purchased[buyer] & set(family)),
            sum(buyer_counts[other] for other in family),
        )
        return buyer_counts[product] * (
            affinity + Fraction(recommendations.PRIOR_PURCHASES, buyer_counts.total())
        )

    purchases = [
        (buyer, product)
        for buyer, products in purchased.items()
        for product in products
    ]
    df = create_df(
        spark,
        [*purchases, *purchases[:50], (None, "A-1"), (7, None)],
        "sls_cust_id long, sls_prd_key string",
    )
    recommended = defaultdict(list)
    for buyer, rank, product in sorted(
        recommendations.recommend_products(df).collect()
    ):
        assert rank == len(recommended[buyer]) + 1 and product not in {
            *recommended[buyer],
            *purchased[buyer],
        }
        recommended[buyer].append(product)
    for buyer, products in purchased.items():
        ranked_scores = sorted(
            (score(buyer, product) for product in catalog if product not in products),
            reverse=True,
        )
        assert [
            score(buyer, product) for product in recommended[buyer]
        ] == ranked_scores[:10]


@pytest.mark.overlapped
def test_recommendations_outperform_popularity_baseline(spark, folders):
    data_dir = folders["sf0.1"]
    purchases = (
        connect_duckdb(data_dir)
        .sql(f"""
        SELECT DISTINCT sls_cust_id, sls_prd_key, sls_order_dt < '2024-07-01'
        FROM ({plain_sql("attributable_sales")}) WHERE sls_prd_key IS NOT NULL""")
        .fetchall()
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for buyer, product, is_train in purchases:
        (train if is_train else holdout)[buyer].add(product)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_best_sellers(buyer):
        return [
            product
            for product in best_sellers[: len(train[buyer]) + 10]
            if product not in train[buyer]
        ][:10]

    recommended = JOBS["product_recommendations"](spark, data_dir).collect()
    assert len(recommended) == 10 * len(train)
    hits = {buyer for buyer, _, product in recommended if product in holdout[buyer]}
    assert len(hits) >= 1.5 * sum(
        not holdout[buyer].isdisjoint(recommend_best_sellers(buyer)) for buyer in train
    )


@pytest.mark.overlapped
@parametrize_scale_factors
def test_forecast_outperforms_trailing_mean_baseline(spark, folders, size):
    data_dir = folders[size]
    forecast_df = JOBS["sales_forecast"](spark, data_dir)
    expected = connect_duckdb(data_dir).sql(f"""
        WITH sold AS (SELECT coalesce(category, 'n/a') AS category, order_date, sum(quantity) AS units
                      FROM ({plain_sql("sales_with_dimensions")}) WHERE quantity > 0 GROUP BY ALL)
        SELECT category, day::DATE, coalesce(sum(units) FILTER (order_date = day), 0),
               coalesce(sum(units) FILTER (order_date BETWEEN '2024-07-01' AND '2024-09-30'), 0) / 92
        FROM sold, range(DATE '2024-10-01', DATE '2025-01-01', INTERVAL 1 DAY) days (day)
        GROUP BY ALL HAVING min(order_date) < '2024-10-01'""").fetchall()
    assert_same_rows(forecast_df.drop("forecast_units"), expected)
    pdf = forecast_df.toPandas()
    assert np.isfinite(pdf.forecast_units).all() and (pdf.forecast_units >= 0).all()
    abs_errors = {
        name: (pdf[name] - pdf.actual_units).abs().sum()
        for name in ("forecast_units", "baseline_units")
    }
    assert abs_errors["forecast_units"] <= 0.9 * abs_errors["baseline_units"]


@pytest.mark.overlapped
def test_forecast_ignores_future_data_and_outlier_dates(spark, sample):
    def run_forecast(sales_df):
        rows = forecast.forecast_units(
            with_sales_lines(star, sales_df), LAST_QUARTER
        ).collect()
        return {row[:2]: row.forecast_units for row in rows}

    star = read_star(spark, sample)
    sales_df = star.silver[SALES]
    outliers_df = sales_df.limit(5).withColumn("sls_order_dt", lit(date(1024, 3, 1)))
    history_df = sales_df.where(col("sls_order_dt") < LAST_QUARTER.first)
    assert run_forecast(history_df.union(outliers_df)) == pytest.approx(
        run_forecast(sales_df)
    )


@pytest.mark.overlapped
def test_alerts_detect_missing_day_and_misscaled_amounts_with_few_false_positives(
    spark, folders
):
    star = read_star(spark, folders["sf0.1"])
    missing_date = date(2023, 6, 24)
    misscaled_date = date(2022, 3, 15)
    order_date = col("sls_order_dt")
    amount = col("sls_sales")
    misscaled_amount = when(order_date == misscaled_date, amount * 100).otherwise(
        amount
    )
    corrupted_df = (
        star.silver[SALES]
        .where(order_date != missing_date)
        .withColumn("sls_sales", misscaled_amount)
    )
    alerts = anomalies.detect_sales_anomalies(
        with_sales_lines(star, corrupted_df)
    ).collect()
    alert_keys = {
        (row.member, row.order_date, row.measure, row.direction) for row in alerts
    }
    for member in ("Footwear", "United States"):
        assert {
            (member, missing_date, "lines", "drop"),
            (member, misscaled_date, "revenue", "spike"),
        } <= alert_keys
    assert ("Footwear", misscaled_date, "lines", "spike") not in alert_keys
    nearby_alerts = [
        row
        for row in alerts
        if timedelta(0) < abs(row.order_date - misscaled_date) <= timedelta(days=20)
    ]
    assert not [row for row in nearby_alerts if row.direction == "drop"]
    assert sum(row.member == "Footwear" for row in alerts) < 0.02 * 2 * 4 * 365


@pytest.mark.overlapped
def test_long_outage_alerts_every_day_without_masking_later_anomalies(spark, folders):
    star = read_star(spark, folders["sf0.1"])
    missing_date = date(2024, 6, 12)
    incomplete_df = star.silver[SALES].where(
        ~OUTAGE.has("sls_order_dt") & (col("sls_order_dt") != missing_date)
    )
    alerts = anomalies.detect_sales_anomalies(
        with_sales_lines(star, incomplete_df)
    ).collect()
    drop_dates = {
        row.order_date
        for row in alerts
        if (row.member, row.measure, row.direction) == ("all", "lines", "drop")
    }
    assert drop_dates == {
        missing_date,
        *(OUTAGE.first + timedelta(n) for n in range(len(OUTAGE))),
    }
    assert all(row.expected > 0 for row in alerts)
    baseline_alert_count = (
        anomalies.detect_sales_anomalies(star)
        .where(col("order_date") > OUTAGE.last)
        .count()
    )
    assert (
        sum(missing_date != row.order_date > OUTAGE.last for row in alerts)
        <= 1.2 * baseline_alert_count
    )


@pytest.mark.overlapped
def test_nightly_alerts_detect_days_with_reload_differences(spark, folders):
    data_dir = folders["sf0.1"]
    differences = (
        connect_duckdb(data_dir).sql(plain_sql("dq_reload_differences")).fetchall()
    )
    mismatch_rates = {
        day: (missing + surplus) / line_count
        for day, line_count, missing, surplus, *_ in differences
    }
    alerts = JOBS["nightly_load_alerts"](spark, data_dir).collect()
    high_mismatch_dates = {day for day, rate in mismatch_rates.items() if rate >= 0.5}
    assert len(high_mismatch_dates & {row.order_date for row in alerts}) >= 0.95 * len(
        high_mismatch_dates
    )
    drop_dates = {row.order_date for row in alerts if row.direction == "drop"}
    assert len(drop_dates & mismatch_rates.keys()) >= 0.95 * len(drop_dates)


@pytest.mark.overlapped
def test_forecast_uses_history_before_and_after_outage(spark, sample):
    def forecast_total_units(sales_df):
        return (
            forecast.forecast_units(with_sales_lines(star, sales_df), LAST_QUARTER)
            .agg(F.sum("forecast_units"))
            .first()[0]
        )

    star = read_star(spark, sample)
    incomplete_df = star.silver[SALES].where(~OUTAGE.has("sls_order_dt"))
    volumes_df = incomplete_df.groupBy(col("sls_order_dt").alias("day")).agg(
        count("*").alias("volume")
    )
    assert seasonality.detect_trading_days(volumes_df).period == seasonality.Period(
        date(2021, 1, 1), date(2024, 12, 31)
    )
    assert forecast_total_units(incomplete_df) == pytest.approx(
        forecast_total_units(star.silver[SALES]), rel=0.03
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("data", ["awkward", "random", "sf0.01"])
def test_price_elasticities_match_reference_regression(spark, folders, data):
    expected = sorted(
        connect_duckdb(folders[data]).sql(plain_sql("price_response")).fetchall()
    )
    actual = sorted(JOBS["category_price_elasticity"](spark, folders[data]).collect())
    assert [tuple(row) for row in actual] == [
        pytest.approx(row, abs=1e-10) for row in expected
    ]

"""Test the models for holdout accuracy, data leakage and robustness to messy data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tests.support import as_tuples, assert_rows_approx_equal, query_duckdb
from tillroll.functions.dates import is_before_date
from tillroll.models import queries
from tillroll.models.customers import predict_repeat_purchase
from tillroll.models.forecast import forecast_revenue
from tillroll.models.product_category import predict_categories
from tillroll.models.recommendations import recommend_products
from tillroll.models.return_risk import predict_return_risk
from tillroll.schemas import Shop
from tillroll.sources.tables import read_shop_tables

CUTOFF = date(2024, 10, 1)


@pytest.fixture(scope="module")
def messy(spark, messy_dir) -> Shop:
    return read_shop_tables(spark, messy_dir)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def assert_same_probabilities(
    left_df: DataFrame, right_df: DataFrame, key_col: str, probability_col: str
) -> None:
    left_probs, right_probs = (
        dict(df.select(key_col, probability_col).collect())
        for df in (left_df, right_df)
    )
    assert left_probs and left_probs == pytest.approx(right_probs, abs=1e-6)
    assert all(0 <= value <= 1 for value in left_probs.values())


def get_purchases_by_customer(data_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"SELECT user_id, product_id FROM order_items WHERE user_id + product_id IS NOT NULL AND {condition}"
    purchases = defaultdict(set)
    for user, product in as_tuples(query_duckdb(data_dir, sql)):
        purchases[user].add(product)
    return purchases


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    daily_revenue = queries.category_revenue_forecast(spark, medium_dir).toPandas()
    actual = daily_revenue.actual_revenue
    forecast = daily_revenue.forecast_revenue
    assert set(daily_revenue.groupby("category").size()) == {28}
    assert (forecast - actual).abs().sum() < (
        daily_revenue.baseline_revenue - actual
    ).abs().sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_forecast_does_not_leak_future_sales(messy):
    full_data_forecast, pre_cutoff_forecast = (
        forecast_revenue(items, messy.products, CUTOFF).drop("actual_revenue")
        for items in (
            messy.items,
            messy.items.where(is_before_date("created_at", CUTOFF)),
        )
    )
    assert_rows_approx_equal(full_data_forecast, pre_cutoff_forecast)
    assert full_data_forecast.toPandas().forecast_revenue.between(0, 1e9).all()


def test_return_risk_meets_auc_and_calibration_thresholds(spark, medium_dir):
    items = queries.return_risk_model(spark, medium_dir).toPandas()
    assert items.id.is_unique
    assert compute_roc_auc(items.was_returned, items.return_probability) >= 0.6
    assert items.return_probability.mean() == pytest.approx(
        items.was_returned.mean(), abs=0.04
    )


def test_return_risk_does_not_leak_holdout_labels(messy):
    scored_df = predict_return_risk(messy.items, messy.products, CUTOFF)
    returned_items = messy.items.join(scored_df, "id", "semi").withColumn(
        "status", lit("returned")
    )
    rescored_df = predict_return_risk(
        messy.items.unionByName(returned_items), messy.products, CUTOFF
    )
    assert_same_probabilities(scored_df, rescored_df, "id", "return_probability")


def test_repeat_purchase_meets_auc_and_calibration_thresholds(spark, medium_dir):
    customers = queries.repeat_purchase_model(spark, medium_dir).toPandas()
    assert customers.user_id.is_unique
    assert compute_roc_auc(customers.ordered_again, customers.repeat_probability) >= 0.7
    assert customers.repeat_probability.mean() == pytest.approx(
        customers.ordered_again.mean(), abs=0.08
    )


def test_repeat_purchase_does_not_leak_future_orders(messy, messy_dir):
    scored_df = predict_repeat_purchase(messy.orders, CUTOFF, horizon_days=14)
    pre_cutoff_df = predict_repeat_purchase(
        messy.orders.where(is_before_date("created_at", CUTOFF)),
        CUTOFF,
        horizon_days=14,
    )
    assert_same_probabilities(scored_df, pre_cutoff_df, "user_id", "repeat_probability")
    expected_sql = f"""SELECT user_id, count(DISTINCT order_id) FILTER (created_at < '{CUTOFF}'),
                       bool_or(created_at::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 13)
                FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1 HAVING min(created_at) < '{CUTOFF}'"""
    assert_rows_approx_equal(
        scored_df.drop("repeat_probability"),
        as_tuples(query_duckdb(messy_dir, expected_sql)),
    )


def test_category_model_meets_accuracy_threshold_on_new_products(spark, sample_dirs):
    products = queries.product_category_model(
        spark, str(sample_dirs / "sf0.1")
    ).toPandas()
    labelled_products = products.dropna(subset="known_category")
    assert products.predicted_category.notna().all() and len(labelled_products) >= 100
    assert (
        labelled_products.known_category == labelled_products.predicted_category
    ).mean() >= 0.6


def test_category_model_does_not_leak_holdout_labels(messy):
    predicted_df = predict_categories(messy.products, date(2024, 1, 1)).drop(
        "known_category"
    )
    is_holdout = ~is_before_date("landed_at", date(2024, 1, 1))
    relabelled_df = messy.products.withColumn(
        "category", when(is_holdout, "Other").otherwise(col("category"))
    )
    assert not predicted_df.isEmpty()
    assert_rows_approx_equal(
        predict_categories(relabelled_df, date(2024, 1, 1)).drop("known_category"),
        predicted_df,
    )


def test_category_model_learns_from_rare_terms(spark):
    # Synthetic catalog in which each of 70,000 terms occurs in one training product and one holdout product.
    catalog = spark.range(140_000).selectExpr(
        "id",
        "concat('c', id div 2 % 3) AS category",
        "translate(string(id div 2), '0123456789', 'abcdefghij') AS name",
        "if(id % 2 = 0, TIMESTAMP_NTZ '2022-01-01', TIMESTAMP_NTZ '2025-01-01') AS landed_at",
        *(f"1.00 AS {name}" for name in ("cost", "retail_price")),
        *(f"'' AS {name}" for name in ("sku", "brand", "department")),
    )
    correct_count_df = predict_categories(catalog, CUTOFF).selectExpr(
        "count_if(known_category = predicted_category)"
    )
    assert_rows_approx_equal(correct_count_df, [(70_000,)])


def test_customer_segments_form_compact_clusters(spark, medium_dir):
    customers = queries.customer_segments(spark, medium_dir).toPandas()
    log_features = np.log1p(
        customers[
            ["recency_days", "total_orders", "total_revenue", "return_rate"]
        ].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= (scaled_features**2).to_numpy().sum() / 2
    )
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95


def test_customer_segment_features_match_sql(spark, messy_dir):
    expected_sql = """SELECT o.user_id, DATE '2025-01-01' - max(o.created_at)::DATE, count(DISTINCT order_id) AS orders,
                      ifnull(sum(sale_price), 0)::DOUBLE, count(*) FILTER (i.status = 'returned') / orders
               FROM shop_orders o LEFT JOIN order_items i USING (order_id)
               WHERE o.user_id IS NOT NULL AND order_id IS NOT NULL AND o.created_at IS NOT NULL GROUP BY 1"""
    assert_rows_approx_equal(
        queries.customer_segments(spark, messy_dir).drop("segment"),
        as_tuples(query_duckdb(messy_dir, expected_sql)),
    )


def test_recommendations_exclude_past_purchases_and_meet_hit_rate_and_coverage_thresholds(
    spark, medium_dir
):
    history, holdout = (
        get_purchases_by_customer(medium_dir, f"created_at {op} '{CUTOFF}'")
        for op in ("<", ">=")
    )
    recommendations = (
        queries.product_recommendations(spark, medium_dir)
        .toPandas()
        .sort_values("suggestion_rank")
    )
    recs_by_user = recommendations.groupby("user_id").product_id.agg(set).to_dict()
    assert recs_by_user.keys() == history.keys()
    assert all(
        len(products) == 10 and not products & history[user]
        for user, products in recs_by_user.items()
    )
    assert recommendations.groupby("user_id").score.is_monotonic_decreasing.all()

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        user: set(islice((p for p in popular if p not in purchased), 10))
        for user, purchased in history.items()
    }
    hits, baseline_hits = (
        sum(bool(recs[user] & holdout[user]) for user in history)
        for recs in (recs_by_user, baseline)
    )
    assert hits >= baseline_hits / 2 > 25
    assert len(set().union(*recs_by_user.values())) >= 2 * len(
        set().union(*baseline.values())
    )


def test_recommendations_do_not_leak_future_purchases(messy):
    pre_cutoff_df = recommend_products(
        messy.items.where(is_before_date("created_at", CUTOFF)), CUTOFF
    )
    assert_rows_approx_equal(recommend_products(messy.items, CUTOFF), pre_cutoff_df)

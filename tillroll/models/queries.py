"""Entry points that train and apply each model on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import customers
from tillroll.models.forecast import forecast_revenue
from tillroll.models.product_category import predict_categories
from tillroll.models.recommendations import recommend_products
from tillroll.models.return_risk import predict_return_risk
from tillroll.sources.tables import read_items, read_orders, read_products


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 10, 1)
) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue per category."""
    return forecast_revenue(
        read_items(spark, data_dir), read_products(spark, data_dir), start
    )


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict the return probability of each item sold on or after the cutoff."""
    return predict_return_risk(
        read_items(spark, data_dir), read_products(spark, data_dir), cutoff
    )


def product_category_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict a category for each product that is uncategorised or first listed on or after the cutoff."""
    return predict_categories(read_products(spark, data_dir), cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days of the cutoff."""
    return customers.predict_repeat_purchase(read_orders(spark, data_dir), cutoff)


def customer_segments(
    spark: SparkSession, data_dir: str, today: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, orders, revenue and return rate."""
    return customers.segment_customers(
        read_orders(spark, data_dir), read_items(spark, data_dir), today
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Recommend ten products per customer based on purchases before the cutoff."""
    return recommend_products(read_items(spark, data_dir), cutoff)

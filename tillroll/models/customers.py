"""Repeat purchase prediction and customer segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import as_double, coalesce_zero, safe_divide
from tillroll.models.logistic import fit_logistic_regression
from tillroll.reports.orders import order_totals
from tillroll.storage import materialized

_PURCHASE_FEATURES = (
    "log_orders",
    "log_orders_90_days",
    "log_orders_365_days",
    "log_days_since_last",
    "log_days_since_first",
)
_SEGMENT_FEATURES = ("recency_days", "total_orders", "total_revenue", "return_rate")


def _build_purchase_features(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build order history features and a repeat purchase label per cutoff and customer with a prior order."""
    age_days = datediff("cutoff", parse_date("created_at"))
    past_age_days = when(age_days > 0, age_days)
    per_order = (
        orders.where(col("user_id").isNotNull() & col("created_at").isNotNull())
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("cutoff", "user_id", "order_id")
        .agg(
            F.min(past_age_days).alias("newest"),
            F.max(past_age_days).alias("oldest"),
            bool_or(age_days.between(1 - horizon_days, 0)).alias("in_horizon"),
        )
    )
    feature_exprs = [
        F.count("newest"),
        count_if(col("newest") <= 90),
        count_if(col("newest") <= 365),
        F.min("newest"),
        F.max("oldest"),
    ]
    return (
        per_order.groupBy("cutoff", "user_id")
        .agg(
            F.count(when(col("newest").isNotNull(), col("order_id"))).alias(
                "past_orders"
            ),
            bool_or("in_horizon").alias("ordered_again"),
            *(
                log1p(expr).alias(name)
                for name, expr in zip(_PURCHASE_FEATURES, feature_exprs)
            ),
        )
        .where(col("log_orders") > 0)
    )


def predict_repeat_purchase(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's probability of ordering within `horizon_days` from `cutoff`, with the actual outcome.

    The model is trained on a cutoff one horizon earlier, so all training labels are known by `cutoff`.
    """
    train_cutoff = cutoff - timedelta(horizon_days)
    features = materialized(
        _build_purchase_features(orders, [train_cutoff, cutoff], horizon_days)
    )
    probability = fit_logistic_regression(
        features.where(col("cutoff") == train_cutoff),
        _PURCHASE_FEATURES,
        "ordered_again",
    )
    return features.where(col("cutoff") == cutoff).select(
        "user_id",
        "past_orders",
        "ordered_again",
        probability.alias("repeat_probability"),
    )


def _compute_customer_metrics(
    orders: DataFrame, items: DataFrame, today: date
) -> DataFrame:
    valid_orders = orders.dropna(subset=["order_id", "user_id", "created_at"])
    recency = valid_orders.groupBy("user_id").agg(
        datediff(lit(today), F.max(parse_date("created_at"))).alias("recency_days")
    )
    return recency.join(
        order_totals(
            valid_orders, items, ["user_id"], ["total_orders", "total_revenue"]
        ),
        "user_id",
    ).select(
        "user_id",
        "recency_days",
        "total_orders",
        as_double(coalesce_zero("revenue")).alias("total_revenue"),
        safe_divide("returned_rows", "total_orders").alias("return_rate"),
    )


def _standardise(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > 1e-12 else lit(0.0)


def segment_customers(
    orders: DataFrame,
    items: DataFrame,
    today: date,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers with k-means on the standardised logarithms of recency, orders, revenue and return rate."""
    customers = materialized(_compute_customer_metrics(orders, items, today))
    log_features = [
        log1p(greatest(as_double(name), lit(0.0))) for name in _SEGMENT_FEATURES
    ]
    count, *feature_stats = customers.agg(
        F.count("*"), *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    if count == 0:
        return customers.withColumn("segment", lit(0))
    scaled_features = array(
        *(_standardise(x, *stats) for x, stats in zip(log_features, feature_stats))
    )
    features = customers.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")

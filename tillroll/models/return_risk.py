"""Item return prediction from features known at the time of sale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    lower,
    trim,
    when,
)

from tillroll.functions.dates import is_before_date
from tillroll.functions.measures import as_double, is_returned, coalesce_zero
from tillroll.models.logistic import fit_logistic_regression
from tillroll.operators.joins import skew_join
from tillroll.storage import materialized

# A category, product or customer needs about this many past sales before its own return rate outweighs the prior.
_SMOOTHING_SALES = 30


def _build_item_features(
    items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Build one row per item, taking the minimum of each feature so that duplicate records have no effect."""
    deduplicated_items = (
        items.where(col("id").isNotNull())
        .groupBy("id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("created_at", "product_id", "user_id", "sale_price")
            ),
            bool_or(is_returned()).alias("was_returned"),
        )
        .where(col("created_at").isNotNull())
    )
    category = F.min(lower(trim("category")))
    catalog = products.groupBy(col("id").alias("product_id")).agg(
        category.alias("category")
    )
    return skew_join(deduplicated_items, catalog, "product_id", "left").select(
        "id",
        "product_id",
        "user_id",
        "was_returned",
        coalesce("category", lit("")).alias("category"),
        log1p(greatest(as_double("sale_price"), lit(0.0))).alias("log_price"),
        is_before_date("created_at", cutoff).alias("is_past"),
    )


def _with_excess_return_rate(
    sales: DataFrame, past_sales: DataFrame, key: str
) -> DataFrame:
    """Add the key's smoothed, leave-one-out historical return rate in excess of the category baseline."""
    key_stats = past_sales.groupBy(key).agg(
        F.sum("surprise").alias("surprises"), count("*").alias("past_sales")
    )
    num_other_sales = coalesce_zero("past_sales") - col("is_past").cast("int")
    excess = (col("surprises") - coalesce_zero("surprise")) / (
        num_other_sales + _SMOOTHING_SALES
    )
    return skew_join(sales, key_stats, key, "left").select(
        *sales.columns, coalesce_zero(excess).alias(f"{key}_excess")
    )


def predict_return_risk(
    items: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the items sold before `cutoff` and predict `return_probability` for each later item.

    The features are the price and the historical return rates of the item's category, product and customer.
    """
    sales = materialized(_build_item_features(items, products, cutoff))
    num_sold, num_returned = (
        sales.where("is_past").agg(count("*"), count_if("was_returned")).first()
    )
    global_rate = (num_returned + 1) / (num_sold + 2)
    category_rates = (
        sales.where("is_past")
        .groupBy("category")
        .agg(
            (
                (count_if("was_returned") + _SMOOTHING_SALES * global_rate)
                / (count("*") + _SMOOTHING_SALES)
            ).alias("rate")
        )
    )
    rate = coalesce("rate", lit(global_rate))
    sales_with_rates = skew_join(
        sales, materialized(category_rates), "category", "left"
    ).withColumns(
        {
            "category_odds": log(rate / (1 - rate)),
            "surprise": when(col("is_past"), col("was_returned").cast("int") - rate),
        }
    )
    past_sales = sales_with_rates.where("is_past")
    feature_cols = ["category_odds", "log_price", "product_id_excess", "user_id_excess"]
    enriched = _with_excess_return_rate(
        _with_excess_return_rate(sales_with_rates, past_sales, "product_id"),
        past_sales,
        "user_id",
    )
    features = materialized(
        enriched.select("id", "was_returned", "is_past", *feature_cols)
    )
    probability = fit_logistic_regression(
        features.where("is_past"), feature_cols, "was_returned"
    )
    return features.where(~col("is_past")).select(
        "id", "was_returned", probability.alias("return_probability")
    )

"""Category KPIs: items joined to the catalog and aggregated by *item* date.

Revenue is gross, regardless of status. The return rate is returned items per order and can exceed 1. Nothing
is deduplicated: an item counts once per catalog row matching its product ID, and unmatched items are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.functions.dates import parse_date
from tillroll.functions.id_sets import (
    count_bitmap_ids,
    with_id_bitmap,
    bitmap_word_aggregates,
)
from tillroll.functions.measures import as_double, is_returned, safe_divide
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import skew_join


def item_sales(items: DataFrame) -> DataFrame:
    """Rename `id` to `item_id` and add the derived columns used by the KPIs: `order_date` and `returned`."""
    return items.withColumnRenamed("id", "item_id").withColumns(
        {"order_date": parse_date("created_at"), "returned": is_returned().cast("int")}
    )


def items_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the detail rows for the category KPIs: one per item and matching catalog row."""
    catalog = products.select(col("id").alias("product_id"), "category")
    return skew_join(item_sales(items), catalog, "product_id").select(
        "item_id",
        "order_id",
        "product_id",
        "category",
        "order_date",
        "sale_price",
        "returned",
    )


def count_catalog_rows(products: DataFrame, *attributes: str) -> DataFrame:
    """Count catalog rows per `product_id` and combination of attribute values, returning the count as `pairs`."""
    return products.groupBy(col("id").alias("product_id"), *attributes).agg(
        count("*").alias("pairs")
    )


def with_weighted_amounts(sales: DataFrame) -> DataFrame:
    """Add `revenue` and `returned`, weighted by the item's number of catalog matches (`pairs`)."""
    return sales.withColumns(
        {
            "revenue": col("sale_price") * col("pairs"),
            "returned": is_returned().cast("int") * col("pairs"),
        }
    )


def catalog_sales(items: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Join items to the given catalog attributes and add weighted `revenue` and `returned` columns.

    Catalog rows with the same ID and attributes are pre-aggregated, with their count in `pairs`. Sums match
    those of a row-level join, but duplicate listings cause no join fan-out.
    """
    return with_weighted_amounts(
        skew_join(items, count_catalog_rows(products, *attributes), "product_id")
    )


def sales_aggregates() -> list[Column]:
    """Return the three base aggregates for all category KPIs, applied to the output of `bitmap_word_aggregates`."""
    return [
        F.sum("revenue").alias("revenue"),
        count_bitmap_ids("bits").alias("total_orders"),
        F.sum("returned").alias("returned_rows"),
    ]


def aggregate_sales_by(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute exact revenue, distinct orders and returned items per key, pre-aggregating by order bitmap word to limit skew."""
    per_word = (
        with_id_bitmap(sales, "order_id")
        .groupBy(*keys, "word")
        .agg(*bitmap_word_aggregates())
    )
    return per_word.groupBy(*keys).agg(*sales_aggregates())


def category_kpi_columns() -> list[Column]:
    """Return the three category KPI expressions, derived from the columns of `sales_aggregates`."""
    return [
        as_double("revenue").alias("daily_revenue"),
        safe_divide("revenue", "total_orders").alias("avg_order_value"),
        safe_divide("returned_rows", "total_orders").alias("avg_return_rate"),
    ]


def _daily_kpis(sales: DataFrame) -> DataFrame:
    totals = aggregate_sales_by(
        sales.withColumn("order_date", parse_date("created_at")),
        "category",
        "order_date",
    )
    return totals.select("category", "order_date", *category_kpi_columns())


def category_kpis(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue, average order value and return rate per category, keeping null categories and dates."""
    return _daily_kpis(catalog_sales(items, products, "category"))


def category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute only the `daily_revenue` category KPI, avoiding the distinct order count."""
    grouped = catalog_sales(items, products, "category").groupBy(
        "category", parse_date("created_at").alias("order_date")
    )
    return grouped.agg(as_double(F.sum("revenue")).alias("daily_revenue"))


def category_kpis_as_of_sale(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute category KPIs counting each item once, under its product's category at the time of sale.

    A catalog row is valid from its `landed_at` until the product's next version; the first version also covers
    all earlier sales. Items without a sale timestamp are dropped.
    """
    sales = items.select(
        "product_id",
        "order_id",
        "created_at",
        col("sale_price").alias("revenue"),
        is_returned().cast("int").alias("returned"),
    )
    versions = products.select(col("id").alias("product_id"), "landed_at", "category")
    categorized_sales = as_of_join(
        sales,
        versions,
        key="product_id",
        at="created_at",
        since="landed_at",
        value="category",
    )
    return _daily_kpis(categorized_sales)

"""Catalog-based checks for errors that distort the category KPIs: inconsistent spellings and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, desc, first, trim, when

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import to_money_decimal
from tillroll.operators.joins import skew_join
from tillroll.reports.category import catalog_sales


def _build_category_mapping(products_df: DataFrame) -> DataFrame:
    """Map each raw `category` to its canonical spelling, `usual_category`, and count its `catalog_rows`.

    Spellings are grouped if they differ only in case, surrounding spaces or Unicode form. The canonical one
    has the most catalog rows, with ties broken by ascending code point order.
    """
    counts_df = (
        products_df.dropna(subset="category")
        .groupBy("category")
        .agg(count("*").alias("catalog_rows"))
    )
    spelling_window = Window.partitionBy(
        collate(trim("category"), "UNICODE_CI")
    ).orderBy(desc("catalog_rows"), "category")
    return counts_df.select(
        "category",
        first("category").over(spelling_window).alias("usual_category"),
        "catalog_rows",
    )


def audit_category_spellings(items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return every category spelling with the `revenue` that the category KPIs attribute to it."""
    revenue_df = (
        catalog_sales(items_df, products_df, "category")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        _build_category_mapping(products_df)
        .join(revenue_df, "category", "left")
        .withColumn("revenue", to_money_decimal("revenue"))
    )


def with_canonical_categories(products_df: DataFrame) -> DataFrame:
    """Return the catalog with categories normalized to their canonical spelling, for use in any report."""
    mapped_df = skew_join(
        products_df, _build_category_mapping(products_df), "category", "left"
    )
    return mapped_df.withColumn("category", col("usual_category")).select(
        *products_df.columns
    )


def find_mispriced_items(
    items_df: DataFrame, products_df: DataFrame, factor: int = 10
) -> DataFrame:
    """Return items sold above their product's maximum list price times `factor`, or below its minimum divided by `factor`.

    `list_price` is the nearer of those two list prices, and `excess` is the sale price minus `list_price`. Only
    positive list prices are considered, so a sale price of 0 or less is always too low.
    """
    price_ranges_df = (
        products_df.where(col("retail_price") > 0)
        .groupBy(col("id").alias("product_id"))
        .agg(
            F.min("retail_price").alias("lowest"),
            F.max("retail_price").alias("highest"),
        )
    )
    sale_price, min_price, max_price = map(col, ("sale_price", "lowest", "highest"))
    list_price = when(sale_price > max_price, max_price).otherwise(min_price)
    return (
        skew_join(items_df, price_ranges_df, "product_id")
        .where((sale_price > max_price * factor) | (sale_price * factor < min_price))
        .select(
            col("id").alias("item_id"),
            "order_id",
            "product_id",
            parse_date("created_at").alias("order_date"),
            "sale_price",
            list_price.alias("list_price"),
            to_money_decimal(sale_price - list_price).alias("excess"),
        )
    )

"""Audits of the KPI join keys. Rows are partially aggregated per key before the shuffle."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    posexplode,
    translate,
    trim,
    when,
)

from tillroll.functions.measures import to_money_decimal
from tillroll.operators.components import connected_components
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.operators.sizing import run_with_small_tasks
from tillroll.schemas import MONEY_TOTAL, TableSpec, Shop
from tillroll.storage import materialized


def _find_duplicate_keys(spec: TableSpec, df: DataFrame) -> DataFrame:
    versions = (
        df.where(col(spec.key).isNotNull())
        .groupBy(*spec.columns)
        .agg(
            count("*").alias("copies"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    return (
        versions.groupBy(
            lit(spec.name).alias("table_name"), col(spec.key).alias("key_value")
        )
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.min("first").alias("first_landed"),
            F.max("last").alias("last_landed"),
        )
        .where(col("row_count") > 1)
    )


def duplicate_key_audit(tables: Shop) -> DataFrame:
    """Find duplicate keys. `versions` is 1 for exact duplicates and greater when the rows conflict."""
    return union_by_name(
        _find_duplicate_keys(spec, df) for spec, df in tables.by_export()
    )


def _find_unmatched_keys(
    items: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    """Find keys present in only one table, using one aggregation over their union. `is_item` identifies the side."""
    combined = union_by_name(
        [
            items.select(
                join_key, "landed_at", "sale_price", lit(True).alias("is_item")
            ),
            reference_df.select(join_key, "landed_at", lit(False).alias("is_item")),
        ]
    )
    # Null keys never match, so group each table's nulls separately.
    null_side = when(col(join_key).isNull(), col("is_item")).alias("null_side")
    return (
        combined.groupBy(col(join_key).alias("key_value"), null_side)
        .agg(
            count("*").alias("row_count"),
            F.sum("sale_price").cast(MONEY_TOTAL).alias("revenue"),
            F.min("landed_at").alias("first_landed"),
            bool_and("is_item").alias("is_item"),
            bool_or("is_item").alias("has_item"),
        )
        .where(col("is_item") | ~col("has_item"))
    )


def unmatched_key_audit(tables: Shop) -> DataFrame:
    """Find items with an unknown product or order, with the revenue a KPI table omits, and orders without items."""
    by_product = _find_unmatched_keys(
        tables.items,
        tables.products.withColumnRenamed("id", "product_id"),
        "product_id",
    )
    by_order = _find_unmatched_keys(tables.items, tables.orders, "order_id")
    findings = [
        by_product.where("is_item").withColumn("problem", lit("unknown_product")),
        by_order.withColumn(
            "problem",
            when(col("is_item"), "unknown_order").otherwise("order_without_items"),
        ),
    ]
    return union_by_name(findings).select(
        "problem", "key_value", "row_count", "revenue", "first_landed"
    )


def _find_inconsistent_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    combined = union_by_name(
        [
            orders.select(
                "order_id", "user_id", "num_of_item", lit(True).alias("is_order")
            ),
            items.select("order_id", "user_id", "id"),
        ]
    )
    return (
        combined.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max("num_of_item").alias("declared_items"),
            count_distinct("id").alias("found_items"),
            count_distinct("user_id").alias("customers"),
            bool_or("is_order").alias("is_order"),
        )
        .withColumn(
            "count_differs",
            coalesce(col("declared_items") != col("found_items"), lit(False)),
        )
        .withColumn("customer_differs", col("customers") > 1)
        .where(col("is_order") & (col("count_differs") | col("customer_differs")))
        .drop("is_order")
    )


def check_order_item_consistency(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose declared and actual item counts differ, or whose rows reference multiple customers."""
    # Each row contributes to three groups: order, (order, item) and (order, customer).
    return run_with_small_tasks(
        _find_inconsistent_orders, orders, items, groups_per_row=3
    )


def _normalize_text(col_name: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return nullif(
        translate(trim(col_name), string.ascii_uppercase, string.ascii_lowercase),
        lit(""),
    )


def find_catalog_duplicate_groups(products: DataFrame, items: DataFrame) -> DataFrame:
    """Group product IDs that share a SKU, or a brand and name, directly or transitively.

    IDs that share a match key are each linked to the minimum ID rather than pairwise, so the edge count is
    linear in the catalog size regardless of how many IDs share a key.
    """
    catalog = products.where(col("id").isNotNull()).withColumnRenamed(
        "id", "product_id"
    )
    brand = _normalize_text("brand")
    # Prefix the brand's length so that ("ab", "c") and ("a", "bc") do not collide.
    brand_name_key = concat(
        length(brand).cast("string"), lit(":"), brand, _normalize_text("name")
    )
    match_keys = catalog.select(
        "product_id",
        posexplode(array(_normalize_text("sku"), brand_name_key)).alias(
            "kind", "label"
        ),
    )
    shared_keys = (
        match_keys.where(col("label").isNotNull())
        .groupBy("kind", "label")
        .agg(
            F.min("product_id").alias("smallest"), F.max("product_id").alias("greatest")
        )
        .where(col("smallest") < col("greatest"))
    )
    components = connected_components(
        skew_join(match_keys, shared_keys, ["kind", "label"]).select(
            "product_id", "smallest"
        )
    )
    members = materialized(
        catalog.select("product_id")
        .distinct()
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .join(
            items.groupBy("product_id").agg(F.sum("sale_price").alias("revenue")),
            "product_id",
            "left",
        )
        .select(
            "product_id", coalesce("root", "product_id").alias("group_id"), "revenue"
        )
    )
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        to_money_decimal(F.sum("revenue")).alias("group_revenue"),
    )
    return skew_join(members, group_totals, "group_id").select(
        "product_id", "group_id", "group_size", "group_revenue"
    )

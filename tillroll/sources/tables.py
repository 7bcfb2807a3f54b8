"""Readers for a *data directory*, which stores the shop's history as one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import (
    TABLE_SPECS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STRING,
    TIMESTAMP,
    BIGINT,
    TableSpec,
    Shop,
    build_schema,
)

ARCHIVE_SCHEMA = build_schema(object_key=STRING, landed_at=TIMESTAMP, content=STRING)
NOTIFICATION_SCHEMA = build_schema(
    delivery_id=BIGINT, received_at=TIMESTAMP, payload=STRING
)

LANDING_BUCKET = "example-shop-landing"

_TABLE_NAMES = {
    ORDERS.name: "shop_orders",
    ORDER_ITEMS.name: "order_items",
    PRODUCTS.name: "products",
}


def read_source_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read all delivered rows of a source table, parsed but not cleaned, with their `landed_at`."""
    return spark.read.schema(spec.landed_schema).parquet(
        f"{data_dir}/{_TABLE_NAMES[spec.name]}.parquet"
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source_table(spark, data_dir, ORDERS)


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source_table(spark, data_dir, ORDER_ITEMS)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source_table(spark, data_dir, PRODUCTS)


def read_shop_tables(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(*(read_source_table(spark, data_dir, spec) for spec in TABLE_SPECS))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing archive: one row per object, with its full content."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/landing_files.parquet"
    )


def read_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the object store's event notifications: one row per delivery."""
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(
        f"{data_dir}/object_events.parquet"
    )

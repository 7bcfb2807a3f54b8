"""Queries that run the CSV readers on files restored from a data directory's landing archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators.rows import union_by_name
from tillroll.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec
from tillroll.sources.archive import restore_landing_area
from tillroll.sources.inference import infer_columns, read_inferred, unpivot_values
from tillroll.sources.pieces import for_each_table
from tillroll.sources.records import scan


def scan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files as typed rows."""
    return scan(restore_landing_area(spark, data_dir, ORDERS), ORDERS)


def scan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order item files as typed rows."""
    return scan(restore_landing_area(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS)


def scan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product files as typed rows."""
    return scan(restore_landing_area(spark, data_dir, PRODUCTS), PRODUCTS)


def scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's column names and types from its files."""
    return infer_columns(restore_landing_area(spark, data_dir))


def read_inferred_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null value in every file with its column's inferred type, including undeclared columns."""
    area = restore_landing_area(spark, data_dir)

    def read_table_values(spec: TableSpec) -> DataFrame:
        values = unpivot_values(read_inferred(area, spec))
        return values.select(
            *values.columns[:2], lit(spec.name).alias("table_name"), *values.columns[2:]
        )

    return union_by_name(for_each_table(spark, read_table_values))

"""Streaming jobs that read only the item stream and keep their state in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, window
from pyspark.sql.types import DateType, DoubleType
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import as_double, is_returned, coalesce_zero
from tillroll.operators.joins import salted_join
from tillroll.operators.rows import union_by_name
from tillroll.reports.category import (
    count_catalog_rows,
    category_kpi_columns,
    with_weighted_amounts,
)
from tillroll.schemas import ORDER_ITEMS, STRING, TIMESTAMP, BIGINT, build_schema
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.storage import materialized
from tillroll.streaming.runner import start, start_upserts

MAX_BROADCAST_CATALOG_BYTES = 256 * 2**20
# Estimated hash table overhead per catalog entry, excluding the category string.
_BYTES_PER_ENTRY = 64


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the micro-batch where it first appears.

    Streaming `dropDuplicates` has no map-side combine and cannot follow an aggregation, so every duplicate
    of a row would be shuffled to the same task. Deduplicating each Arrow batch first reduces that skew.
    """
    return rows.mapInArrow(_deduplicate_within_batches, rows.schema).dropDuplicates()


def _running_totals(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate row count, revenue, returned items and exact distinct order count per key.

    Streaming does not support distinct aggregations, so orders are deduplicated per key and then counted.
    The deduplication state holds one small entry per key and order, partitioned by both.
    """
    distinct_orders = deduplicate_stream(
        sales.select(*keys, "order_id").dropna(subset="order_id")
    )
    return (
        union_by_name([sales.select(*keys, "revenue", "returned"), distinct_orders])
        .groupBy(*keys)
        .agg(
            count("returned").alias("item_rows"),
            F.sum("revenue").alias("revenue"),
            F.sum("returned").alias("returned_rows"),
            count("order_id").alias("total_orders"),
        )
    )


def _join_product_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Join items to a pre-aggregated catalog, using a broadcast join if it is small and a salted join otherwise."""
    catalog = materialized(count_catalog_rows(products, "category"))
    catalog_bytes = catalog.agg(
        coalesce_zero(F.sum(coalesce_zero(octet_length("category")) + _BYTES_PER_ENTRY))
    ).first()[0]
    if catalog_bytes <= MAX_BROADCAST_CATALOG_BYTES:
        return items.join(broadcast(catalog), "product_id")
    return salted_join(
        items, catalog, "product_id", spread_by=struct("id", "order_id", "created_at")
    )


def category_kpi_table(spark: SparkSession, path: str) -> KeyedTable:
    measures = dict.fromkeys(
        ("daily_revenue", "avg_order_value", "avg_return_rate"), DoubleType()
    )
    schema = build_schema(category=STRING, order_date=DateType(), **measures)
    return KeyedTable(spark, path, schema, ["category", "order_date"])


def start_category_kpis(
    items: DataFrame,
    products: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact category KPIs in `category_kpi_table(output)` from an item stream and a static catalog."""
    sales = with_weighted_amounts(_join_product_categories(items, products)).withColumn(
        "order_date", parse_date("created_at")
    )
    kpis = _running_totals(sales, ["category", "order_date"]).select(
        "category", "order_date", *category_kpi_columns()
    )
    return start_upserts(
        kpis, category_kpi_table(items.sparkSession, output), checkpoint, interval
    )


def sliding_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    counts = dict.fromkeys(("item_rows", "returned_rows", "total_orders"), BIGINT)
    schema = build_schema(
        window_start=TIMESTAMP, window_end=TIMESTAMP, **counts, revenue=DoubleType()
    )
    return KeyedTable(spark, path, schema, ["window_start"])


def start_sliding_revenue(
    items: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain revenue, orders and returns per sliding event-time window in `sliding_revenue_table(output)`."""
    sales = items.select(window("created_at", length, slide), "*").select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "order_id",
        col("sale_price").alias("revenue"),
        is_returned().cast("int").alias("returned"),
    )
    totals = _running_totals(sales, ["window_start", "window_end"]).withColumn(
        "revenue", as_double("revenue")
    )
    return start_upserts(
        totals, sliding_revenue_table(items.sparkSession, output), checkpoint, interval
    )


def read_distinct_items(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ORDER_ITEMS.schema).parquet(path)


def start_distinct_items(
    items: DataFrame, output: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the item stream on all exported columns and append it to the Parquet table at `output`.

    Status updates and corrections to an item differ in at least one column, so they are retained.
    """
    writer = (
        deduplicate_stream(items.select(*ORDER_ITEMS.columns))
        .writeStream.format("parquet")
        .option("path", output)
    )
    return start(items.sparkSession, writer, checkpoint, interval)

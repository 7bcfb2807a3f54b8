"""Ingestion audits: header drift, duplicate files, missing notifications and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    datediff,
    lit,
    sha2,
    sort_array,
    struct,
)

from tillroll.functions.dates import parse_date, seconds_between
from tillroll.functions.measures import safe_divide
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.schemas import ORDER_ITEMS, ORDERS, TableSpec
from tillroll.sources.archive import get_data_files
from tillroll.sources.landing import DEFAULT_BASE
from tillroll.sources.notices import parse_object_created_events
from tillroll.storage import materialized


def _column_name_set(header_col: str) -> Column:
    return sort_array(array_distinct(header_col))


def detect_header_drift(archive: DataFrame) -> DataFrame:
    """Return each table's header layouts with file counts, record counts and first and last landing times.

    `is_usual` flags the layout used by the most files. `only_reordered` flags other layouts with the same column set.
    """
    layouts = materialized(
        get_data_files(archive)
        .where(col("header").isNotNull())
        .groupBy("table_name", array_join("header", "|").alias("layout"))
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.min(_column_name_set("header")).alias("names"),
        )
    )
    most_common_layout = F.min(struct(-col("files"), "layout", "names")).alias("usual")
    is_usual, has_usual_names = (
        col(name) == col(f"usual.{name}") for name in ("layout", "names")
    )
    return (
        skew_join(
            layouts, layouts.groupBy("table_name").agg(most_common_layout), "table_name"
        )
        .withColumns(
            {"is_usual": is_usual, "only_reordered": ~is_usual & has_usual_names}
        )
        .drop("names", "usual")
    )


def find_duplicate_files(archive: DataFrame) -> DataFrame:
    """Find files with records whose content already landed under another object key, double-counting revenue.

    Files are compared by SHA-256 digest, so their content is read once and never shuffled.
    """
    files = materialized(
        get_data_files(archive).select(
            "object_key",
            "table_name",
            "landed_at",
            "records",
            sha2("content", 256).alias("digest"),
        )
    ).where(col("records") > 0)
    originals = (
        files.groupBy("table_name", "digest")
        .agg(
            F.min(struct("landed_at", "object_key")).alias("original"),
            count("*").alias("deliveries"),
        )
        .where(col("deliveries") > 1)
    )
    return (
        skew_join(files, originals, ["table_name", "digest"])
        .where(col("object_key") != col("original.object_key"))
        .select(
            "object_key",
            "table_name",
            col("original.object_key").alias("original_key"),
            "records",
            seconds_between(col("original.landed_at"), col("landed_at")).alias(
                "seconds_later"
            ),
        )
    )


def find_files_without_notifications(
    archive: DataFrame, notifications: DataFrame, bucket: str
) -> DataFrame:
    """Find data files with no valid notification. An event-driven load never ingests their `records`."""
    notified_keys = (
        parse_object_created_events(notifications, bucket, f"{DEFAULT_BASE}/")
        .select("object_key")
        .distinct()
    )
    files = get_data_files(archive).select(
        "object_key", "table_name", "landed_at", "records"
    )
    return files.join(notified_keys, "object_key", "anti")


def _count_keys_by_arrival_delay(df: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        df.where(col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            datediff(
                F.min(parse_date("landed_at")), F.min(parse_date("created_at"))
            ).alias("days_late")
        )
        .where(col("days_late").isNotNull())
        .groupBy(lit(spec.name).alias("table_name"), "days_late")
        .agg(count("*").alias("key_count"))
    )


def late_arrival_report(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count orders and items by days from creation to first landing, with the cumulative share arrived."""
    counts = union_by_name(
        [
            _count_keys_by_arrival_delay(items, ORDER_ITEMS),
            _count_keys_by_arrival_delay(orders, ORDERS),
        ]
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("key_count").over(table_window.orderBy("days_late"))
    return counts.withColumn(
        "arrived_share",
        safe_divide(cumulative_count, F.sum("key_count").over(table_window)),
    )

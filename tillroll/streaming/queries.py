"""Entry points that replay historical data from `data_dir` through each streaming job and return its output.

Data is replayed unmodified, in consecutive ranges of arrival time. The job stops at the end of each range
and resumes from its checkpoint. Tables are written under `output`, which defaults to a scratch directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import build_time_range_filters
from tillroll.plans.loading import LoadedTables
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.archive import restore_archive, restore_landing_area
from tillroll.sources.tables import (
    LANDING_BUCKET,
    read_archive,
    read_items,
    read_notifications,
    read_orders,
    read_products,
)
from tillroll.storage import create_scratch_folder
from tillroll.streaming import arrivals, items, notices, orders
from tillroll.streaming.replay import replay

TABLE_RESTART_DATES = (date(2023, 10, 1), date(2024, 6, 1))
FILE_RESTART_DATES = (date(2025, 3, 1),)


def _get_result_and_checkpoint_paths(
    spark: SparkSession, output: str | None
) -> tuple[str, str]:
    output_dir = output or create_scratch_folder(spark)
    return f"{output_dir}/result", f"{output_dir}/checkpoint"


def refresh_kpis_on_arrival(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = FILE_RESTART_DATES,
) -> DataFrame:
    """Refresh both KPI tables as CSV files arrive in the landing area."""
    output_dir = output or create_scratch_folder(spark)
    landing_root = create_scratch_folder(spark)
    tables = LoadedTables(spark, f"{output_dir}/loaded")
    store = KpiStore.under(spark, output_dir)
    for time_filter in build_time_range_filters("landed_at", stops):
        landing_area = restore_archive(
            read_archive(spark, data_dir).where(time_filter), landing_root
        )
        arrivals.start_refresh_on_arrival(
            landing_area, tables, store, f"{output_dir}/checkpoint"
        ).awaitTermination()
    return store.read()


def stream_notified_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = FILE_RESTART_DATES,
    bucket: str = LANDING_BUCKET,
) -> DataFrame:
    """Load the CSV files named in object store notifications and return the outcome for each object key."""
    output_dir = output or create_scratch_folder(spark)
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output_dir)
    landing_area = restore_landing_area(spark, data_dir)
    tables = LoadedTables(spark, f"{output_dir}/loaded")
    replay(
        [read_notifications(spark, data_dir)],
        lambda stream: notices.start_notified_loads(
            stream, bucket, landing_area, tables, result_path, checkpoint
        ),
        stops,
        time="received_at",
    )
    return notices.notice_outcome_table(spark, result_path).read()


def stream_category_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = TABLE_RESTART_DATES,
) -> DataFrame:
    """Compute exact category KPIs from the item stream."""
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output)
    history = [read_items(spark, data_dir)]
    catalog = read_products(spark, data_dir)
    replay(
        history,
        lambda stream: items.start_category_kpis(
            stream, catalog, result_path, checkpoint
        ),
        stops,
    )
    return items.category_kpi_table(spark, result_path).read()


def stream_sliding_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = TABLE_RESTART_DATES,
) -> DataFrame:
    """Compute revenue, orders and returns from the item stream over 24-hour windows sliding every 6 hours."""
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output)
    replay(
        [read_items(spark, data_dir)],
        lambda stream: items.start_sliding_revenue(stream, result_path, checkpoint),
        stops,
    )
    return items.sliding_revenue_table(spark, result_path).read()


def stream_distinct_items(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = TABLE_RESTART_DATES,
) -> DataFrame:
    """Deduplicate the item stream to remove redelivered rows."""
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output)
    replay(
        [read_items(spark, data_dir)],
        lambda stream: items.start_distinct_items(stream, result_path, checkpoint),
        stops,
    )
    return items.read_distinct_items(spark, result_path)


def stream_order_kpis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = TABLE_RESTART_DATES,
) -> DataFrame:
    """Compute exact daily order KPIs from the order and item streams."""
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output)
    history = [read_orders(spark, data_dir), read_items(spark, data_dir)]
    replay(
        history,
        lambda *streams: orders.start_order_kpis(*streams, result_path, checkpoint),
        stops,
    )
    return orders.order_kpi_table(spark, result_path).read()


def stream_order_completion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stops: Sequence[date] = TABLE_RESTART_DATES,
) -> DataFrame:
    """Track when each order has received all its declared items, using the order and item streams."""
    result_path, checkpoint = _get_result_and_checkpoint_paths(spark, output)
    history = [read_orders(spark, data_dir), read_items(spark, data_dir)]
    replay(
        history,
        lambda *streams: orders.start_order_completion(
            *streams, result_path, checkpoint
        ),
        stops,
    )
    return orders.order_completion_table(spark, result_path).read()

"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import json
import os
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_approx_equal,
    create_df,
    stopped_before_commit,
)
from tillroll.definitions import load_sql_definition
from tillroll.schemas import ORDER_ITEMS
from tillroll.session import create_child_session, get_shuffle_partitions
from tillroll.sinks import commits
from tillroll.sources.tables import NOTIFICATION_SCHEMA, read_items
from tillroll.streaming import items, orders, queries
from tillroll.streaming.arrivals import start_refresh_on_arrival
from tillroll.streaming.notices import notice_outcome_table, start_notified_loads
from tillroll.streaming.replay import replay
from tillroll.streaming.runner import read_parquet_stream

# Job name -> (start function, input table names, output table factory).
JOBS = {
    "stream_category_kpis": (
        items.start_category_kpis,
        ("items", "products"),
        items.category_kpi_table,
    ),
    "stream_sliding_revenue": (
        items.start_sliding_revenue,
        ("items",),
        items.sliding_revenue_table,
    ),
    "stream_order_kpis": (
        orders.start_order_kpis,
        ("orders", "items"),
        orders.order_kpi_table,
    ),
    "stream_order_completion": (
        orders.start_order_completion,
        ("orders", "items"),
        orders.order_completion_table,
    ),
}


def test_replay_preserves_session_shuffle_partitions(spark, messy_dir):
    session = create_child_session(spark, {"spark.sql.shuffle.partitions": 7})
    partition_counts = []

    def start_job(source) -> mock.Mock:
        partition_counts.append(get_shuffle_partitions(session))
        return mock.Mock()

    replay([read_items(session, messy_dir)], start_job, stops=())
    assert partition_counts == [7]


def test_category_kpis_match_when_catalog_exceeds_broadcast_threshold(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(items, "MAX_BROADCAST_CATALOG_BYTES", 0)
    kpis = queries.stream_category_kpis(spark, messy_dir, stops=())
    assert_matches_sql(kpis, messy_dir, load_sql_definition("reports/category_kpis"))


def test_redelivered_items_are_deduplicated(spark, messy_dir, tmp_path):
    items_df = read_items(spark, messy_dir)
    source_path = str(tmp_path / "feed")
    output_path = str(tmp_path / "result")
    for _ in range(2):
        items_df.write.parquet(source_path, mode="append")
        stream = read_parquet_stream(spark, source_path, items_df.schema)
        items.start_distinct_items(
            stream, output_path, str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert_rows_approx_equal(
        items.read_distinct_items(spark, output_path),
        items_df.select(*ORDER_ITEMS.columns).distinct(),
    )


def test_files_are_counted_exactly_once_and_late_data_updates_past_dates(shop):
    def run_refresh() -> None:
        start_refresh_on_arrival(
            shop.area, shop.tables, shop.store, str(shop.folder / "checkpoint")
        ).awaitTermination()

    shop.land_item("early", 2, order_id=2, product_id=2, day=3, price=5)
    run_refresh()
    shop.assert_revenue({("Toys", 1): 10}, {1: 10})

    shop.land_order("late", 2, day=2)
    shop.land_product("late", 2, "Books")
    os.utime(shop.base / "products/late.csv", (10**9, 10**9))
    with stopped_before_commit(lambda path: "/by_day/" in path):
        run_refresh()
    run_refresh()
    shop.assert_revenue({("Toys", 1): 10, ("Books", 3): 5}, {1: 10, 2: 5})

    markers_before = shop.commit_markers()
    run_refresh()
    assert shop.commit_markers() == markers_before


@pytest.mark.parametrize("other_files", [1, 1100])
def test_file_deleted_during_load_does_not_fail_notification_stream(
    spark, shop, other_files
):
    def build_notification(key: str) -> tuple[str, str]:
        # Synthetic S3 event notification for this test.
        detail = {"bucket": {"name": "test-bucket"}, "object": {"key": key}}
        return "2025-01-01", json.dumps(
            {"source": "aws.s3", "detail-type": "Object Created", "detail": detail}
        )

    shop.land_item("second", 2, order_id=1, product_id=1, day=1, price=500)
    header_only_keys = shop.land_header_only_items(other_files)
    source_path, output_path, checkpoint_path = (
        str(shop.folder / name) for name in ("feed", "outcomes", "checkpoint")
    )
    keys = [
        "Data/orders/first.csv",
        "Data/orders/first.csv",
        "Data/order_items/second.csv",
        *header_only_keys,
    ]
    create_df(
        spark,
        NOTIFICATION_SCHEMA,
        "received_at payload",
        *map(build_notification, keys),
        ("2025-01-01", "{"),
    ).write.parquet(source_path)
    job_args = (
        read_parquet_stream(spark, source_path, NOTIFICATION_SCHEMA),
        "test-bucket",
        shop.area,
        shop.tables,
        output_path,
        checkpoint_path,
    )
    with shop.withdrawing_before_reads("order_items/second.csv"):
        start_notified_loads(*job_args, store=shop.store).awaitTermination()
    assert_rows_approx_equal(
        notice_outcome_table(spark, output_path).read().drop("first_received"),
        [
            ("Data/orders/first.csv", 2, "loaded", 1),
            ("Data/order_items/second.csv", 1, "gone", 0),
            *((key, 1, "loaded", 0) for key in header_only_keys),
        ],
    )
    shop.assert_revenue({}, {1: 0})

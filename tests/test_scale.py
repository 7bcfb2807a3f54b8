"""Scalability tests: efficient query plans, skew handling and shared scratch storage on a cluster."""

from __future__ import annotations

import random
import re
import threading
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when, xxhash64

from tests.support import assert_rows_approx_equal, create_items_df, create_products_df
from tillroll.models.recommendations import recommend_products
from tillroll.operators import joins, sizing
from tillroll.operators.rows import union_by_name
from tillroll.quality.keys import check_order_item_consistency
from tillroll.quality.profile import profile_columns
from tillroll.reports import queries
from tillroll.reports.baskets import compute_product_pagerank, find_product_pairs
from tillroll.reports.category import category_kpis
from tillroll.reports.customers import customer_kpis
from tillroll.reports.estimates import approx_order_kpis
from tillroll.reports.merchandise import merchandise_kpi_rollup
from tillroll.reports.orders import order_kpis
from tillroll.reports.periods import order_kpi_revisions
from tillroll.reports.returns import revenue_by_status
from tillroll.schemas import STRING, BIGINT, TableSpec, Shop, build_schema
from tillroll.session import settings
from tillroll.storage import materialized, create_scratch_folder, short_lived_folder

NUM_ROWS = 100_000
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def deadline(spark) -> Iterator[None]:
    """Cancel Spark jobs after a timeout, so work quadratic in `NUM_ROWS` fails instead of running for hours."""
    timer = threading.Timer(90, spark.sparkContext.cancelAllJobs)
    timer.start()
    yield
    timer.cancel()


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    monkeypatch.setattr(sizing, "TASK_ROWS", NUM_ROWS // 10)
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 << 10)


@pytest.fixture
def wide_stages(spark, tiny_tasks) -> Callable[[], int]:
    """Return a function that counts this test's stages with at least ten tasks (the session default is three)."""
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    def count_stages() -> int:
        jobs = map(
            tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids
        )
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(stage.numCompletedTasks >= 10 for stage in stages if stage)

    return count_stages


@pytest.fixture(scope="module")
def one_key(spark) -> Shop:
    """Build fully skewed tables: one order ID and product ID, with unique customers, items and landing dates."""
    df = spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id",
        "1L AS order_id",
        "1L AS product_id",
        "id AS user_id",
        "'returned' AS status",
        "CAST(1 AS DECIMAL(18, 2)) AS sale_price",
        "TIMESTAMP_NTZ '2024-01-01' AS created_at",
        "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(int(id)) AS landed_at",
    )
    return Shop(df, df, df.selectExpr("1L AS id", "'Toys' AS category"))


@pytest.mark.parametrize("query", [queries.category_kpis, queries.order_kpis])
def test_kpi_plans_stay_in_jvm_and_prune_columns(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|Expand|SinglePartition", plan
    )
    assert not re.search("shipped_at|landed_at|retail_price", plan)


def test_daily_orders_does_not_scan_order_items(spark, small_dir):
    assert not any(
        "order_items" in path
        for path in queries.daily_orders(spark, small_dir).inputFiles()
    )


def test_hot_key_triggers_aqe_skew_join(spark, one_key, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    id_hash = F.hash("id")
    items = one_key.items.withColumns(
        {
            "order_id": skewed_key,
            "product_id": skewed_key,
            "id": id_hash,
            "sale_price": id_hash,
        }
    )
    lookup_df = one_key.orders.withColumns(
        {"order_id": col("id"), "category": lit("Toys")}
    )
    with settings(spark, FORCE_SHUFFLE_CONFIG):
        max_id_df = joins.filter_by_batch_keys(items, lookup_df, "order_id").agg(
            F.max("id")
        )
        for result in (
            category_kpis(items, lookup_df),
            order_kpis(lookup_df, items),
            max_id_df,
        ):
            result.collect()
            assert "skew=true" in plan_of(result)


def test_duplicate_keys_do_not_cause_join_explosion(one_key, deadline):
    orders, items, products = one_key
    num_pairs = float(NUM_ROWS**2)
    assert_rows_approx_equal(
        category_kpis(items, products).select("daily_revenue"), [(num_pairs,)]
    )
    assert_rows_approx_equal(
        order_kpis(orders, items).drop("order_date"),
        [(1, num_pairs, NUM_ROWS, num_pairs, NUM_ROWS)],
    )
    assert_rows_approx_equal(
        revenue_by_status(orders, items).select("item_rows"), [(NUM_ROWS**2,)]
    )
    assert_rows_approx_equal(
        customer_kpis(orders, items)
        .groupBy("total_items_sold", "revenue_rank")
        .count(),
        [(NUM_ROWS, 1, NUM_ROWS)],
    )
    assert_rows_approx_equal(
        order_kpi_revisions(orders, items).select("wait_days", "total_revenue"),
        [(3, 9), (7, 49), (30, 900)],
    )


def test_order_with_many_dates_does_not_fan_out_items(one_key, deadline):
    orders = one_key.orders.where("id < 700").withColumn("created_at", col("landed_at"))
    for compute_kpis in (order_kpis, approx_order_kpis):
        daily_rows = compute_kpis(orders, one_key.items).collect()
        assert [row.total_revenue for row in daily_rows] == [NUM_ROWS] * 700
        assert [row.total_items_sold for row in daily_rows] == pytest.approx(
            [NUM_ROWS] * 700, rel=0.05
        )


def test_customer_kpis_scale_when_skewed_order_shares_items_with_other_orders(
    one_key, deadline
):
    orders, items = (
        df.union(df.withColumn("order_id", -col("id")))
        for df in (one_key.orders, one_key.items)
    )
    assert_rows_approx_equal(
        customer_kpis(orders, items)
        .groupBy("total_orders", "total_items_sold")
        .count(),
        [(2, NUM_ROWS, NUM_ROWS)],
    )


def test_large_basket_is_not_expanded_into_pairs(one_key, deadline):
    items = one_key.items.withColumn("product_id", col("id"))
    assert_rows_approx_equal(find_product_pairs(items), [])
    ranks = compute_product_pagerank(items, iterations=1)
    assert_rows_approx_equal(
        ranks.agg(F.min("neighbours"), F.sum("score")), [(NUM_ROWS - 1, 1.0)]
    )


def test_pagerank_and_recommendations_scale_to_full_catalog_orders(one_key, deadline):
    full_catalog_baskets = one_key.items.selectExpr(
        "explode(array(1L, 2L, 3L)) AS order_id", "id AS product_id", "created_at"
    )
    customer_baskets = full_catalog_baskets.withColumn("user_id", col("order_id"))
    two_item_baskets = one_key.items.selectExpr(
        "-1 - id div 2 AS order_id", "id AS product_id", "created_at"
    )
    new_customer_items = one_key.items.where("id = 0").selectExpr(
        "4L AS user_id", "0L AS product_id", "created_at"
    )
    items = union_by_name([customer_baskets, two_item_baskets, new_customer_items])
    ranks = compute_product_pagerank(items, iterations=1)
    assert_rows_approx_equal(
        ranks.groupBy("neighbours", "total_weight").count(),
        [(NUM_ROWS - 1, 3 * (NUM_ROWS - 1) + 1, NUM_ROWS)],
    )
    recommendations = recommend_products(items, date(2025, 1, 1)).select(
        "user_id", "product_id"
    )
    assert_rows_approx_equal(
        recommendations, [(4, product) for product in range(1, 11)]
    )


def test_neighbour_counts_are_exact_for_mixed_basket_sizes(spark):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(400), size)
        for size in [300, 200, 150, 90, 60, 60, 40, 33, *[2, 5, 32] * 20]
    ]
    baskets += [range(380, 440)] * 2
    rows = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    co_purchases = {
        product: set().union(*(basket for basket in baskets if product in basket))
        for _, product in rows
    }
    ranks = compute_product_pagerank(
        create_items_df(spark, "order_id product_id", *rows), iterations=0
    )
    assert_rows_approx_equal(
        ranks.select("product_id", "neighbours"),
        [(product, len(ids) - 1) for product, ids in co_purchases.items()],
    )


def test_recommendations_do_not_broadcast_customer_ranks(spark, plan_of, monkeypatch):
    monkeypatch.setattr(sizing, "materialized", lambda df: df)
    items = create_items_df(
        spark,
        "user_id product_id created_at",
        (1, 7, "2024-01-01"),
        (2, 8, "2024-01-01"),
    )
    recommendations = recommend_products(items, date(2025, 1, 1))
    assert_rows_approx_equal(recommendations, [(1, 1, 8, 5.0), (2, 1, 7, 5.0)])
    assert set(
        re.findall(r"(\w+Join).*\nLeft keys.*rank", plan_of(recommendations))
    ) == {"SortMergeJoin"}


def test_partition_sizes_are_bounded_before_and_after_shuffle(spark, tiny_tasks):
    def count_rows_per_partition(df: DataFrame) -> DataFrame:
        return union_by_name(
            stage_df.groupBy(spark_partition_id()).count()
            for stage_df in (df, df.distinct())
        )

    original_conf = spark.conf.getAll
    single_partition_df = spark.range(NUM_ROWS, numPartitions=1).select(
        xxhash64("id").alias("id")
    )
    sizes = [
        row["count"]
        for row in sizing.run_with_small_tasks(
            count_rows_per_partition, single_partition_df, groups_per_row=2
        ).collect()
    ]
    assert sum(sizes) == 2 * NUM_ROWS and max(sizes) <= sizing.TASK_ROWS
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("orders", [1, NUM_ROWS // 4])
def test_rollup_parallelizes_uniform_and_skewed_orders(
    spark, one_key, wide_stages, orders
):
    order_id = xxhash64(expr(f"id div {NUM_ROWS // orders}"))
    items = one_key.items.withColumns(
        {"order_id": order_id, "product_id": col("id") % 2}
    )
    products = create_products_df(
        spark, "id department brand", (0, "Home", "Oak"), (1, "Home", None)
    )
    assert sizing.key_groups_fit_in_task(items, "order_id") == (orders > 1)
    item_counts = {
        ("total", None, None, None): NUM_ROWS,
        ("department", "Home", None, None): NUM_ROWS,
        ("category", "Home", None, None): NUM_ROWS,
        ("brand", "Home", None, None): NUM_ROWS / 2,
        ("brand", "Home", None, "Oak"): NUM_ROWS / 2,
    }
    expected = [
        (date(2024, 1, 1), *key, count, orders, count / orders, count / orders)
        for key, count in item_counts.items()
    ]
    assert_rows_approx_equal(merchandise_kpi_rollup(items, products), expected)
    assert wide_stages() >= (2 if orders > 1 else 1)


def test_column_profile_parallelizes_distinct_counts(one_key, wide_stages):
    table_spec = TableSpec("items", "id", build_schema(id=BIGINT, status=STRING))
    expected = [
        ("id", NUM_ROWS, 0, NUM_ROWS, 1, "0", str(NUM_ROWS - 1)),
        ("status", NUM_ROWS, 0, 1, NUM_ROWS, "returned", "returned"),
    ]
    assert_rows_approx_equal(
        profile_columns(table_spec, one_key.items).drop("table_name"), expected
    )
    assert wide_stages() >= 2


def test_consistency_check_parallelizes_all_three_aggregations(one_key, wide_stages):
    items = one_key.items.withColumn(
        "order_id", when(col("id") < NUM_ROWS // 4, 1).otherwise(xxhash64("id"))
    )
    orders = items.withColumn("num_of_item", lit(1))
    assert_rows_approx_equal(
        check_order_item_consistency(orders, items),
        [(1, 1, NUM_ROWS // 4, NUM_ROWS // 4, True, True)],
    )
    assert wide_stages() >= 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized(spark.range(5)).inputFiles()
    )
    with short_lived_folder(spark) as folder:
        local_path = Path(folder.removeprefix("file:"))
        assert local_path.is_dir()
    assert not local_path.exists() and local_path.parent.is_dir()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)

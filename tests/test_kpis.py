"""Test the semantics of the eight KPIs on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import rand

from tests.support import (
    assert_rows_approx_equal,
    create_items_df,
    create_orders_df,
    create_products_df,
)
from tillroll.plans.kpi_job import store_kpis
from tillroll.reports.category import category_kpis
from tillroll.reports.customers import customer_kpis
from tillroll.reports.orders import ORDER_KPIS, order_kpis
from tillroll.schemas import Shop
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sinks.records import to_records
from tillroll.sources.tables import read_shop_tables


def february(day: int) -> date:
    return date(2024, 2, day)


@pytest.fixture(scope="module")
def awkward(spark) -> Shop:
    products = create_products_df(
        spark, "id category", (1, "Toys"), (2, "Books"), (2, "Books"), (3, None)
    )
    orders = create_orders_df(
        spark,
        "order_id user_id created_at",
        (1, 10, "2024-02-01 23:50"),
        (2, 10, "2024-02-01 08:00"),
        (3, 11, "2024-02-03 09:00"),
        (4, None, "2024-02-04 09:00"),
        (5, 12, None),
    )
    items = create_items_df(
        spark,
        "id order_id product_id sale_price status created_at",
        (1, 1, 1, 10, "returned", "2024-02-02 00:10"),
        (2, 1, 1, 20, "returned", "2024-02-02 00:15"),
        (3, 2, 2, 5, "Returned", "2024-02-01 08:05"),
        (4, 2, 99, 7, "returned", "2024-02-01 08:06"),
        (5, 4, 3, None, None, "2024-02-04 09:05"),
        (6, 77, 1, 3, "shipped", "2024-02-05 10:00"),
        (7, None, 1, 4, "shipped", "2024-02-06 10:00"),
        (8, 5, 1, 6, "shipped", None),
        (8, 5, 1, 6, "shipped", None),
    )
    return Shop(orders, items, products)


def test_kpis_accept_minimal_schema_with_string_timestamps_and_float_prices(spark):
    products = spark.createDataFrame(
        [(1, "Electronics"), (2, "Home"), (3, "Electronics")],
        "id long, category string",
    )
    orders = spark.createDataFrame(
        [
            (101, 1, "2023-01-15 10:00:00"),
            (102, 2, "2023-01-15T11:30:00"),
            (103, 1, "2023-01-16 09:00:00"),
        ],
        "order_id long, user_id long, created_at string",
    )
    items = spark.createDataFrame(
        [
            (1, 101, 1, 10.5, "shipped", "2023-01-15 10:01:00"),
            (2, 101, 2, 25.0, "shipped", "2023-01-15 10:01:00"),
            (3, 102, 1, 11.0, "returned", "2023-01-15T11:31:00"),
            (4, 103, 3, 5.0, "pending", "2023-01-16 09:01:00"),
        ],
        "id long, order_id long, product_id long, sale_price double, status string, created_at string",
    )
    first_day = date(2023, 1, 15)
    second_day = date(2023, 1, 16)
    assert_rows_approx_equal(
        category_kpis(items, products),
        [
            ("Electronics", first_day, 21.5, 10.75, 0.5),
            ("Electronics", second_day, 5.0, 5.0, 0.0),
            ("Home", first_day, 25.0, 25.0, 0.0),
        ],
    )
    assert_rows_approx_equal(
        order_kpis(orders, items),
        [(first_day, 2, 46.5, 3, 0.5, 2), (second_day, 1, 5.0, 1, 0.0, 1)],
    )


def test_category_kpis_group_by_item_date_without_deduplicating(awkward):
    assert_rows_approx_equal(
        category_kpis(awkward.items, awkward.products),
        [
            ("Books", february(1), 10.0, 10.0, 0.0),
            ("Toys", february(2), 30.0, 30.0, 2.0),
            ("Toys", february(5), 3.0, 3.0, 0.0),
            ("Toys", february(6), 4.0, None, None),
            ("Toys", None, 12.0, 12.0, 0.0),
            (None, february(4), None, None, 0.0),
        ],
    )


def test_order_kpis_group_by_order_date_and_keep_orders_without_items(awkward):
    assert_rows_approx_equal(
        order_kpis(awkward.orders, awkward.items),
        [
            (february(1), 2, 42.0, 4, 1.5, 1),
            (february(3), 1, None, 0, 0.0, 1),
            (february(4), 1, None, 1, 0.0, 0),
            (None, 1, 12.0, 1, 0.0, 1),
        ],
    )


@pytest.mark.parametrize("kpi", ORDER_KPIS)
def test_single_order_kpi_matches_full_report_column(awkward, kpi):
    expected_df = order_kpis(awkward.orders, awkward.items).select("order_date", kpi)
    assert_rows_approx_equal(
        order_kpis(awkward.orders, awkward.items, [kpi]), expected_df
    )


def test_null_keys_are_rejected_and_null_measures_are_stored_as_zero(
    spark, awkward, tmp_path
):
    store = KpiStore.under(spark, str(tmp_path))
    store_kpis(awkward, store)
    assert_rows_approx_equal(
        store.category.read().where("order_date = '2024-02-06'"),
        [("Toys", "2024-02-06", 4.0, 0.0, 0.0)],
    )
    assert_rows_approx_equal(
        store.category.rejects.read().select("category", "order_date"),
        [("Toys", None), (None, "2024-02-04")],
    )
    assert_rows_approx_equal(
        store.order.read().select("total_revenue"), [(42.0,), (0.0,), (0.0,)]
    )
    assert_rows_approx_equal(store.order.rejects.read(), [(None, 1, 12, 1, 0, 1)])


def test_to_records_preserves_decimal_representation_of_doubles(spark):
    kpis = spark.createDataFrame(
        [(0.1,), (1234567.89,), (1 / 3,), (float("nan"),), (None,)], "measure double"
    )
    expected = ["0.1", "1234567.89", "0.3333333333333333", "0", "0"]
    assert_rows_approx_equal(
        to_records(kpis), [(Decimal(value),) for value in expected]
    )


def test_revenue_is_exact_when_cents_exceed_int64_range(spark):
    max_price = Decimal("9999999999999999.99")
    prices = [max_price] * 20 + [Decimal("0.01")] + [-max_price] * 20
    items = create_items_df(
        spark, "order_id product_id sale_price", *((1, 1, price) for price in prices)
    )
    assert (
        category_kpis(items, create_products_df(spark, "id", (1,)))
        .first()
        .daily_revenue
        == 0.01
    )
    assert (
        order_kpis(create_orders_df(spark, "order_id", (1,)), items)
        .first()
        .total_revenue
        == 0.01
    )


def test_customer_kpis_deduplicate_items_across_orders(spark):
    orders = create_orders_df(
        spark, "order_id user_id", (1, 10), (2, 10), (2, 11), (3, 12)
    )
    items = create_items_df(
        spark,
        "id order_id",
        (100, 1),
        (100, 2),
        (101, 2),
        (101, 2),
        (None, 2),
        (102, 9),
        (102, 3),
    )
    assert_rows_approx_equal(
        customer_kpis(orders, items).select("user_id", "total_items_sold"),
        [(10, 2), (11, 2), (12, 1)],
    )


def test_kpis_are_independent_of_row_order_and_partitioning(spark, messy_dir):
    shop = read_shop_tables(spark, messy_dir)
    shuffled = Shop(*(df.repartition(7).sortWithinPartitions(rand(1)) for df in shop))
    assert_rows_approx_equal(
        category_kpis(shuffled.items, shuffled.products),
        category_kpis(shop.items, shop.products),
    )
    assert_rows_approx_equal(
        order_kpis(shuffled.orders, shuffled.items), order_kpis(shop.orders, shop.items)
    )

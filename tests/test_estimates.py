"""Check that sketch- and sample-based estimates stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    create_items_df,
    query_duckdb,
)
from tillroll.definitions import load_sql_definition
from tillroll.reports import estimates, queries
from tillroll.sources.tables import read_shop_tables

ORDER_VALUES_SQL = """
    SELECT date_trunc('month', created_at)::DATE AS order_month, amount
    FROM (SELECT order_id, min(created_at) AS created_at FROM shop_orders GROUP BY ALL)
    LEFT JOIN (SELECT order_id, sum(sale_price) AS amount FROM order_items GROUP BY ALL) USING (order_id)
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
"""
CUSTOMERS_PER_PERIOD_SQL = """
    SELECT category, grain, date_trunc(grain, created_at)::DATE AS period_start,
           count(DISTINCT created_at::DATE), count(DISTINCT user_id)
    FROM order_items JOIN products ON products.id = product_id, (VALUES ('month'), ('year')) grains(grain)
    WHERE category IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY grain, period_start, ROLLUP (category)
"""
UNITS_SOLD_SQL = """
    SELECT year(created_at), product_id, count(*) FROM order_items
    WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["messy", "large"])
def data_dir(request, messy_dir, sample_dirs) -> str:
    return messy_dir if request.param == "messy" else str(sample_dirs / "sf0.1")


def is_within_tolerance(estimate: int, exact_count: int) -> bool:
    return abs(estimate - exact_count) <= max(
        0.05 * exact_count, 2 if exact_count else 0
    )


def test_approx_order_kpis_have_exact_revenue_and_counts_within_tolerance(
    spark, data_dir
):
    exact = {
        row["order_date"]: row
        for row in query_duckdb(
            data_dir, load_sql_definition("reports/order_kpis")
        ).to_pylist()
    }
    estimated = queries.approx_order_kpis(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        expected = exact[row.order_date]
        assert row.total_revenue == expected["total_revenue"]
        assert all(
            is_within_tolerance(row[name], expected[name])
            for name in ("total_orders", "total_items_sold", "unique_customers")
        )
        assert row.returned_rows == round(
            (expected["return_rate"] or 0) * expected["total_orders"]
        )


def test_stored_daily_sketches_roll_up_to_months_and_years(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in as_tuples(query_duckdb(data_dir, CUSTOMERS_PER_PERIOD_SQL))
    }
    estimated = queries.approx_customer_rollup(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for *key, active_days, customers in estimated:
        exact_days, exact_customers = exact[tuple(key)]
        assert active_days == exact_days and is_within_tolerance(
            customers, exact_customers
        )


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    sql = f"SELECT order_month, list(amount ORDER BY amount) FROM ({ORDER_VALUES_SQL}) WHERE amount NOTNULL GROUP BY 1"
    exact = dict(as_tuples(query_duckdb(data_dir, sql)))
    estimated = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    for month, count, *quantiles in estimated:
        assert count == len(exact[month])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(exact[month], value) + 1
            max_rank = bisect_right(exact[month], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_best_sellers_match_exact_top_k_within_error_bound(spark, data_dir):
    units_sold = as_tuples(query_duckdb(data_dir, UNITS_SOLD_SQL))
    best_sellers = queries.approx_best_sellers(spark, data_dir).collect()
    for year in {year for year, _, _ in units_sold}:
        exact = {
            product: count
            for sale_year, product, count in units_sold
            if sale_year == year
        }
        top_products = {
            row.product_id: row for row in best_sellers if row.sale_year == year
        }
        error_bound = 0.0002 * sum(exact.values())
        assert len(top_products) == min(50, len(exact))
        assert all(
            row.year_units == sum(exact.values()) for row in top_products.values()
        )
        assert all(
            abs(row.estimated_units - exact[product]) <= error_bound
            for product, row in top_products.items()
        )
        max_excluded_units = max(
            (count for product, count in exact.items() if product not in top_products),
            default=0,
        )
        assert (
            max_excluded_units
            <= min(exact[product] for product in top_products) + 2 * error_bound
        )


def test_approx_best_sellers_returns_k_products_for_uniform_sales(spark):
    items = create_items_df(
        spark,
        "product_id created_at",
        *((product, "2024-05-05") for product in range(2000)),
    )
    assert_rows_approx_equal(
        estimates.approx_best_sellers(items, 3),
        [(2024, product, 1, 2000) for product in range(3)],
    )


def test_sampling_keeps_complete_orders_and_is_independent_of_row_order(
    spark, messy_dir
):
    orders, items, _ = read_shop_tables(spark, messy_dir)
    sampled_orders, sampled_items = estimates.sample_orders(orders, items, one_in=10)
    assert_rows_approx_equal(
        sampled_orders, orders.join(sampled_orders, "order_id", "semi")
    )
    assert_rows_approx_equal(
        sampled_items,
        items.join(sampled_orders, "order_id", "semi").select(*items.columns),
    )
    assert_rows_approx_equal(
        estimates.sample_orders(orders.repartition(5), items, one_in=10)[0],
        sampled_orders,
    )


def test_sampled_order_kpis_are_within_four_standard_errors(spark, data_dir):
    sql = f"""SELECT order_month, count(*), ifnull(sum(amount), 0)::DOUBLE, ifnull(sum(amount::DOUBLE ** 2), 0)
              FROM ({ORDER_VALUES_SQL}) GROUP BY 1"""
    exact = {month: totals for month, *totals in as_tuples(query_duckdb(data_dir, sql))}
    within_bounds = []
    for month, _, orders, revenue in queries.sampled_order_kpis(
        spark, data_dir
    ).collect():
        exact_orders, exact_revenue, sum_of_squares = exact.pop(month)
        within_bounds.append(
            abs(orders - exact_orders) <= 12 * math.sqrt(exact_orders)
            and abs(revenue - exact_revenue) <= 12 * math.sqrt(sum_of_squares)
        )
    assert not exact and sum(within_bounds) >= 0.9 * len(within_bounds)

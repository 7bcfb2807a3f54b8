"""Report entry points. Each function runs one report on the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import (
    baskets,
    category,
    customers,
    estimates,
    fulfilment,
    merchandise,
    orders,
    periods,
    preview,
    returns,
    trends,
)
from tillroll.sources.tables import (
    read_items,
    read_orders,
    read_products,
    read_shop_tables,
)
from tillroll.storage import create_scratch_folder, write_and_read_back

CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2024, 12, 31)


def _read_items_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_items(spark, data_dir), read_products(spark, data_dir)


def _read_orders_and_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, data_dir), read_items(spark, data_dir)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, average order value and return rate per category."""
    return category.category_kpis(*_read_items_and_products(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only daily revenue per category, which avoids a distinct count."""
    return category.category_revenue(*_read_items_and_products(spark, data_dir))


def category_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily revenue per order containing that category."""
    return category_kpis(spark, data_dir).select(
        "category", "order_date", "avg_order_value"
    )


def category_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily returned items per order containing that category."""
    return category_kpis(spark, data_dir).select(
        "category", "order_date", "avg_return_rate"
    )


def category_kpis_as_of_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category KPIs using each product's category as of the time of sale."""
    return category.category_kpis_as_of_sale(*_read_items_and_products(spark, data_dir))


def items_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item rows used to compute the category KPIs."""
    return category.items_with_category(*_read_items_and_products(spark, data_dir))


def returned_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item row's status and whether the KPIs count it as returned."""
    return category.item_sales(read_items(spark, data_dir)).select(
        "item_id", "status", "returned"
    )


def order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item row's sale timestamp and the date the category KPIs attribute it to."""
    return category.item_sales(read_items(spark, data_dir)).select(
        "item_id", "created_at", "order_date"
    )


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders, revenue, items sold, return rate and unique customers."""
    return orders.order_kpis(*_read_orders_and_items(spark, data_dir))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per day without scanning the items table."""
    return orders.order_kpis(*_read_orders_and_items(spark, data_dir), ["total_orders"])


def daily_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by order date."""
    return orders.order_kpis(
        *_read_orders_and_items(spark, data_dir), ["total_revenue"]
    )


def daily_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct items by order date."""
    return orders.order_kpis(
        *_read_orders_and_items(spark, data_dir), ["total_items_sold"]
    )


def daily_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned items per order, by order date."""
    return orders.order_kpis(*_read_orders_and_items(spark, data_dir), ["return_rate"])


def daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per day without scanning the items table."""
    return orders.order_kpis(
        *_read_orders_and_items(spark, data_dir), ["unique_customers"]
    )


def orders_with_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined order and item rows used to compute the order KPIs."""
    return orders.orders_with_items(*_read_orders_and_items(spark, data_dir))


def deduplicated_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order KPIs from the latest record of each order and item."""
    return orders.deduplicated_order_kpis(*_read_orders_and_items(spark, data_dir))


def kpi_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Preview the first rows of both KPI results, sorted by key, before anything is written."""
    return preview.kpi_preview(read_shop_tables(spark, data_dir), rows)


def order_kpis_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order KPIs by week, month, quarter and year."""
    return periods.order_kpis_by_period(*_read_orders_and_items(spark, data_dir))


def rolling_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order KPIs over trailing 7-day and 28-day windows."""
    return periods.rolling_order_kpis(*_read_orders_and_items(spark, data_dir))


def order_kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's order KPIs as of 3, 7 and 30 days later."""
    return periods.order_kpi_revisions(*_read_orders_and_items(spark, data_dir))


def merchandise_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs per brand, category and department, with subtotals."""
    return merchandise.merchandise_kpi_rollup(
        *_read_items_and_products(spark, data_dir)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    return merchandise.top_products_per_category(
        *_read_items_and_products(spark, data_dir)
    )


def product_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, return rate and ABC class for each product."""
    return merchandise.product_kpis(*_read_items_and_products(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross margin and discount per category."""
    return merchandise.category_margin(*_read_items_and_products(spark, data_dir))


def category_price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity: how each category's unit share responds to discounts off list price."""
    return merchandise.category_price_elasticity(
        *_read_items_and_products(spark, data_dir)
    )


def category_revenue_calendar(
    spark: SparkSession,
    data_dir: str,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Return gap-filled daily revenue per category, with week-over-week and year-over-year comparisons."""
    return trends.category_revenue_calendar(
        *_read_items_and_products(spark, data_dir), first, last
    )


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a category's KPIs are outliers against the previous four weeks."""
    return trends.detect_kpi_anomalies(*_read_items_and_products(spark, data_dir))


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue net of refunds."""
    return returns.net_revenue_daily(read_items(spark, data_dir))


def return_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's cumulative return rate by days since sale."""
    return returns.return_maturity(read_items(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly gross revenue by order and item status."""
    return returns.revenue_by_status(*_read_orders_and_items(spark, data_dir))


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly mean, median and 95th percentile of shipping, delivery and return times."""
    return fulfilment.fulfilment_times(read_orders(spark, data_dir))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Count orders awaiting shipment and in transit at the end of each day."""
    return fulfilment.open_order_backlog(read_orders(spark, data_dir), first, last)


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order KPIs per customer, ranked by revenue."""
    return customers.customer_kpis(*_read_orders_and_items(spark, data_dir))


def new_and_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts and revenue for new and returning customers."""
    return customers.new_and_returning_customers(
        *_read_orders_and_items(spark, data_dir)
    )


def customer_cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by cohort (month of first order)."""
    return customers.customer_cohort_kpis(*_read_orders_and_items(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.find_product_pairs(read_items(spark, data_dir))


def product_basket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(read_items(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of categories bought in the same order."""
    return baskets.find_frequent_category_sets(
        *_read_items_and_products(spark, data_dir)
    )


def approx_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order KPIs using approximate distinct counts."""
    return estimates.approx_order_kpis(*_read_orders_and_items(spark, data_dir))


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily customer sketches per category and roll them up into monthly and yearly estimates."""
    sketches = estimates.daily_customer_sketches(
        *_read_items_and_products(spark, data_dir)
    )
    return estimates.estimate_customers_per_period(
        write_and_read_back(
            sketches, f"{output or create_scratch_folder(spark)}/customer_sketches"
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate monthly median and upper quantiles of order value."""
    return estimates.approx_order_value_quantiles(
        *_read_orders_and_items(spark, data_dir)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's 50 best-selling products, with estimated units sold."""
    return estimates.approx_best_sellers(read_items(spark, data_dir))


def sampled_order_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None, one_in: int = 10
) -> DataFrame:
    """Write a sample of orders with all their items, and estimate monthly orders and revenue from it."""
    all_orders, all_items = _read_orders_and_items(spark, data_dir)
    sampled_orders, sampled_items = estimates.sample_orders(
        all_orders, all_items, one_in
    )
    output_dir = output or create_scratch_folder(spark)
    return estimates.estimate_from_sample(
        all_orders,
        write_and_read_back(sampled_orders, f"{output_dir}/orders"),
        write_and_read_back(sampled_items, f"{output_dir}/order_items"),
        one_in,
    )

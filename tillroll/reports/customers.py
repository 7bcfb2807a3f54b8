"""Customer reports, keyed by the order's `user_id`. Orders are joined to items as in the order KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    month,
    struct,
    when,
    year,
)

from tillroll.functions.dates import trunc_to_month, cumulative_window
from tillroll.functions.id_sets import count_bitmap_ids
from tillroll.functions.measures import as_double, coalesce_zero, safe_divide
from tillroll.operators.joins import filter_by_batch_keys, skew_join
from tillroll.operators.rows import union_by_name
from tillroll.operators.running import with_running_total
from tillroll.reports.orders import (
    item_totals,
    build_item_bitmaps,
    order_totals,
    with_order_date,
)
from tillroll.storage import materialized


def _filter_valid_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.where(col("user_id").isNotNull() & col("created_at").isNotNull())


def _find_shared_item_ids(items: DataFrame) -> DataFrame:
    item_flags = (
        items.dropna(subset="id")
        .groupBy("id")
        .agg((F.min("order_id") < F.max("order_id")).alias("is_shared"))
    )
    return materialized(item_flags.where("is_shared").select("id"))


def _count_duplicate_items(
    customer_orders: DataFrame, shared_items: DataFrame
) -> DataFrame:
    """Count duplicates (`repeats`) per customer and item, for the few item ids that appear in multiple orders.

    An item's primary order (`home`) is the one with the most customers. It is only looked up from the item's
    other orders, which avoids a cross product of items and customers for an order that has many of both.
    """
    user_counts = customer_orders.groupBy("order_id").agg(count("*").alias("users"))
    item_orders = materialized(
        skew_join(
            shared_items.select("order_id", "id").distinct(), user_counts, "order_id"
        )
    )
    primary_orders = item_orders.groupBy("id").agg(
        F.max(struct("users", "order_id"))["order_id"].alias("home")
    )
    other_orders = skew_join(item_orders, primary_orders, "id").where(
        col("order_id") != col("home")
    )
    other_counts = (
        skew_join(customer_orders, other_orders, "order_id")
        .groupBy("user_id", "id", "home")
        .agg(count("*").alias("away"))
    )
    primary_lookup = customer_orders.select(
        "user_id", col("order_id").alias("home"), lit(1).alias("at_home")
    )
    occurrences = skew_join(other_counts, primary_lookup, ["user_id", "home"], "left")
    return occurrences.select(
        "user_id", (col("away") + coalesce_zero("at_home") - 1).alias("repeats")
    )


def _customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    customer_orders = materialized(
        with_order_date(orders)
        .where(col("user_id").isNotNull())
        .groupBy("user_id", "order_id")
        .agg(
            count("*").alias("pairs"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("revenue", "returned"))
    per_order = (
        build_item_bitmaps(items)
        .groupBy("order_id")
        .agg(count_bitmap_ids("bits").alias("items"), *sum_exprs)
    )
    parts = [
        skew_join(customer_orders, per_order, "order_id", "left").withColumn(
            "repeats", lit(0)
        )
    ]
    shared_ids = _find_shared_item_ids(items)
    if not shared_ids.isEmpty():
        parts.append(
            _count_duplicate_items(
                customer_orders, filter_by_batch_keys(items, shared_ids, "id")
            )
        )
    return (
        union_by_name(parts)
        .groupBy("user_id")
        .agg(
            F.min("first").alias("first_order_date"),
            F.max("last").alias("last_order_date"),
            count("order_id").alias("total_orders"),
            (coalesce_zero(F.sum("items")) - F.sum("repeats")).alias(
                "total_items_sold"
            ),
            coalesce_zero(F.sum(col("revenue") * col("pairs"))).alias("revenue"),
            coalesce_zero(F.sum(col("returned") * col("pairs"))).alias("returned_rows"),
        )
    )


def customer_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute lifetime order KPIs per customer, with first and last order dates and a revenue rank."""
    customers = materialized(_customer_totals(orders, items))
    tie_counts = customers.groupBy("revenue").agg(count("*").alias("tied"))
    ranks = with_running_total(tie_counts, "tied", [desc("revenue")]).select(
        "revenue", (col("running_total") - col("tied") + 1).alias("revenue_rank")
    )
    return skew_join(customers, ranks, "revenue").select(
        "user_id",
        "first_order_date",
        "last_order_date",
        "total_orders",
        "total_items_sold",
        as_double("revenue").alias("total_revenue"),
        safe_divide("revenue", "total_orders").alias("avg_order_value"),
        safe_divide("returned_rows", "total_orders").alias("return_rate"),
        "revenue_rank",
    )


def new_and_returning_customers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily customer counts and revenue, split into new (on their first order date) and returning."""
    customer_days = (
        skew_join(
            with_order_date(_filter_valid_customer_orders(orders)),
            item_totals(items),
            "order_id",
            "left",
        )
        .groupBy("user_id", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "is_new",
            col("order_date")
            == F.min("order_date").over(Window.partitionBy("user_id")),
        )
    )
    is_new = col("is_new")
    return (
        customer_days.groupBy("order_date")
        .agg(
            count_if(is_new).alias("new_customers"),
            count_if(~is_new).alias("returning_customers"),
            as_double(coalesce_zero(F.sum(when(is_new, col("revenue"))))).alias(
                "new_revenue"
            ),
            as_double(coalesce_zero(F.sum(when(~is_new, col("revenue"))))).alias(
                "returning_revenue"
            ),
        )
        .withColumn(
            "customers_to_date",
            F.sum("new_customers").over(cumulative_window("order_date")),
        )
    )


def customer_cohort_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retention, orders and revenue by cohort (month of first order) and months elapsed."""
    monthly_orders = _filter_valid_customer_orders(orders).select(
        "order_id", "user_id", trunc_to_month("created_at").alias("month")
    )
    cohorts = monthly_orders.groupBy("user_id").agg(
        F.min("month").alias("cohort_month")
    )
    year_diff, month_diff = (
        date_part("month") - date_part("cohort_month") for date_part in (year, month)
    )
    cohort_orders = skew_join(monthly_orders, cohorts, "user_id").withColumn(
        "months_since", year_diff * 12 + month_diff
    )
    totals = order_totals(
        cohort_orders,
        items,
        ["cohort_month", "months_since"],
        ["total_orders", "unique_customers", "total_revenue"],
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("unique_customers").over(cohort_window)
    return totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        col("unique_customers").alias("active_customers"),
        "total_orders",
        safe_divide("unique_customers", cohort_size).alias("retention"),
        as_double(coalesce_zero("revenue")).alias("revenue"),
        safe_divide(
            F.sum(coalesce_zero("revenue")).over(cohort_window), cohort_size
        ).alias("revenue_per_member_to_date"),
    )

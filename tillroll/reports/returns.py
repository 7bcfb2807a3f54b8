"""Reports on what gross revenue does not reflect: refunds, cancellations and late returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    last_day,
    lit,
    lower,
    make_dt_interval,
    posexplode,
    struct,
    trim,
    when,
)

from tillroll.functions.dates import parse_date, trunc_to_month, cumulative_window
from tillroll.functions.measures import (
    as_double,
    to_money_decimal,
    is_returned,
    coalesce_zero,
    safe_divide,
)
from tillroll.operators.joins import skew_join


def net_revenue_daily(items: DataFrame) -> DataFrame:
    """Compute daily sales minus refunds. Refunds are booked on the return date, falling back to the sale date."""
    refund_date = when(
        is_returned(), coalesce(parse_date("returned_at"), parse_date("created_at"))
    )
    booking_dates = posexplode(array(parse_date("created_at"), refund_date)).alias(
        "is_refund", "booking_date"
    )
    bookings = (
        items.where(col("created_at").isNotNull() & col("sale_price").isNotNull())
        .select("sale_price", booking_dates)
        .where(col("booking_date").isNotNull())
    )
    return (
        bookings.groupBy("booking_date")
        .agg(
            to_money_decimal(
                F.sum(when(col("is_refund") == 0, col("sale_price")))
            ).alias("gross_revenue"),
            to_money_decimal(
                F.sum(when(col("is_refund") == 1, col("sale_price")))
            ).alias("refunds"),
        )
        .withColumn(
            "net_revenue", to_money_decimal(col("gross_revenue") - col("refunds"))
        )
        .withColumn(
            "net_to_date",
            to_money_decimal(
                F.sum("net_revenue").over(cumulative_window("booking_date"))
            ),
        )
    )


def return_maturity(
    items: DataFrame, within_days: Sequence[int] = (7, 14, 30, 60)
) -> DataFrame:
    """Compute each sales month's return rate within N days of sale, for each N in `within_days`.

    `is_mature` is true once the latest `landed_at` date is more than N days after the end of the month.
    """

    def count_returns_within(days: int) -> Column:
        cutoff = col("created_at") + make_dt_interval(lit(days))
        returned_by_cutoff = is_returned() & col("returned_at").between(
            col("created_at"), cutoff
        )
        return struct(
            lit(days).alias("within_days"),
            count_if(returned_by_cutoff).alias("returned_rows"),
        )

    monthly_totals = items.groupBy(
        trunc_to_month("created_at").alias("order_month")
    ).agg(
        count_distinct("order_id").alias("total_orders"),
        array(*map(count_returns_within, within_days)).alias("returns"),
        F.max(parse_date("landed_at")).alias("last_landed"),
    )
    return (
        monthly_totals.withColumn(
            "today", F.max("last_landed").over(Window.partitionBy())
        )
        .where(col("order_month").isNotNull())
        .select("*", inline("returns"))
        .select(
            "order_month",
            "within_days",
            "total_orders",
            "returned_rows",
            safe_divide("returned_rows", "total_orders").alias("return_rate"),
            (datediff("today", last_day("order_month")) > col("within_days")).alias(
                "is_mature"
            ),
        )
    )


def revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly gross revenue by order and item status, both trimmed and lower-cased.

    `respelled_rows` counts the items whose status needed normalizing; the return rate misses those.
    """
    normalized_status = lower(trim("status"))
    grouped_orders = orders.groupBy(
        "order_id",
        trunc_to_month("created_at").alias("order_month"),
        normalized_status.alias("order_status"),
    )
    item_totals = items.groupBy("order_id", "status").agg(
        count("*").alias("rows"), F.sum("sale_price").alias("paid")
    )
    joined_row_count = col("rows") * col("copies")
    totals = (
        skew_join(
            grouped_orders.agg(count("*").alias("copies")), item_totals, "order_id"
        )
        .groupBy("order_month", "order_status", normalized_status.alias("item_status"))
        .agg(
            F.sum(joined_row_count).alias("item_rows"),
            coalesce_zero(
                F.sum(when(normalized_status != col("status"), joined_row_count))
            ).alias("respelled_rows"),
            coalesce_zero(F.sum(col("paid") * col("copies"))).alias("revenue"),
        )
    )
    revenue_share = safe_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy("order_month"))
    )
    return totals.withColumn("revenue_share", revenue_share).withColumn(
        "revenue", as_double("revenue")
    )

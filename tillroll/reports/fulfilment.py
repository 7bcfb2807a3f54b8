"""Fulfilment time and backlog reports. Orders are deduplicated by id, keeping the earliest of each timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from tillroll.functions.dates import (
    parse_date,
    explode_date_range,
    seconds_between,
    cumulative_window,
    trunc_to_week,
)
from tillroll.functions.measures import coalesce_zero, safe_divide
from tillroll.operators.rows import union_by_name
from tillroll.operators.running import with_running_total

_STAGES = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}


def _build_order_timelines(orders: DataFrame) -> DataFrame:
    timestamp_cols = ("created_at", "shipped_at", "delivered_at", "returned_at")
    return (
        orders.where(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            *(F.min(name).alias(name) for name in timestamp_cols),
            bool_or(col("status").eqNullSafe("cancelled")).alias("cancelled"),
        )
        .where(col("created_at").isNotNull())
    )


def fulfilment_times(
    orders: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute the weekly mean and exact percentiles of shipping, delivery and return times, in seconds.

    Percentiles come from a distributed histogram, because Spark's exact percentile buffers each group in one task.
    """
    stage_intervals = array(
        *(
            struct(
                lit(stage).alias("stage"),
                col(start).alias("start"),
                col(end).alias("end"),
            )
            for stage, (start, end) in _STAGES.items()
        )
    )
    histogram = (
        _build_order_timelines(orders)
        .select(
            trunc_to_week("created_at").alias("order_week"), inline(stage_intervals)
        )
        .where(col("end") >= col("start"))
        .groupBy(
            "order_week",
            "stage",
            seconds_between(col("start"), col("end")).alias("seconds"),
        )
        .agg(count("*").alias("orders"))
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = col("running_total") * 100 >= col("group_total") * percent
        return F.min(when(reaches_percentile, col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    total_seconds = F.sum(col("seconds").cast("decimal(18,0)") * col("orders"))
    return (
        with_running_total(
            histogram, "orders", ["seconds"], group=["order_week", "stage"]
        )
        .groupBy("order_week", "stage")
        .agg(
            F.sum("orders").alias("order_count"),
            safe_divide(total_seconds, F.sum("orders")).alias("mean_seconds"),
            *map(compute_percentile, percentiles),
        )
    )


def open_order_backlog(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day counts of orders awaiting shipment or in transit, and their mean age.

    Each order emits a delta on the day it enters a state and on the day it leaves. A running sum over a date
    spine then gives the backlog, which avoids exploding long-open orders into one row per day.
    """
    created_date = parse_date("created_at")

    def clamp_date(timestamp_col: str, *lower_bounds: Column) -> Column:
        return when(
            col(timestamp_col).isNotNull(),
            greatest(parse_date(timestamp_col), *lower_bounds),
        )

    def build_delta(day: Column, open_orders: int = 0, in_transit: int = 0) -> Column:
        return struct(
            day.alias("day"),
            lit(open_orders).alias("open"),
            lit(in_transit).alias("in_transit"),
        )

    shipped_date = clamp_date("shipped_at", created_date)
    deltas = array(
        build_delta(created_date, open_orders=1),
        build_delta(clamp_date("delivered_at", created_date), open_orders=-1),
        build_delta(shipped_date, in_transit=1),
        build_delta(
            when(shipped_date.isNotNull(), clamp_date("delivered_at", shipped_date)),
            in_transit=-1,
        ),
    )
    delta_rows = (
        _build_order_timelines(orders)
        .where(~col("cancelled"))
        .select(unix_date(created_date).alias("created_number"), inline(deltas))
        .where(col("day") <= end_date)
        .select(
            greatest("day", lit(start_date)).alias("report_date"),
            "open",
            "in_transit",
            (col("open") * col("created_number")).alias("created_numbers"),
        )
    )
    date_spine = orders.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias("report_date")
    )
    running_totals = (
        union_by_name([delta_rows, date_spine])
        .groupBy("report_date")
        .agg(
            *(
                coalesce_zero(
                    F.sum(F.sum(name)).over(cumulative_window("report_date"))
                ).alias(name)
                for name in ("open", "in_transit", "created_numbers")
            )
        )
    )
    days_open = unix_date("report_date") * col("open") - col("created_numbers")
    return running_totals.select(
        "report_date",
        (col("open") - col("in_transit")).alias("awaiting_shipment"),
        "in_transit",
        safe_divide(days_open, "open").alias("mean_age_days"),
    )

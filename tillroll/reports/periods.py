"""Order KPIs over calendar periods and rolling windows, and their revisions due to late-arriving data.

Daily distinct counts are not additive. All three reports join and aggregate the rows once into daily bitmaps,
and derive their results from those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    date_add,
    datediff,
    desc,
    explode,
    first,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    when,
)

from tillroll.functions.dates import parse_date, explode_periods
from tillroll.functions.id_sets import bitmap_difference
from tillroll.functions.measures import coalesce_zero
from tillroll.operators.rows import union_by_name
from tillroll.reports.orders import (
    COUNTED_KINDS,
    build_kpi_entries,
    build_item_entries,
    build_item_bitmaps,
    merge_bitmaps,
    build_order_entries,
    order_kpi_columns,
    aggregate_bitmap_totals,
    with_order_date,
)


def _filter_dated_orders(orders: DataFrame) -> DataFrame:
    return with_order_date(orders).where(col("order_date").isNotNull())


def _build_daily_bitmaps(orders: DataFrame, items: DataFrame) -> DataFrame:
    return merge_bitmaps(
        build_kpi_entries(_filter_dated_orders(orders), items, ["order_date"]),
        ["order_date"],
    )


def order_kpis_by_period(
    orders: DataFrame,
    items: DataFrame,
    grains: Sequence[str] = ("week", "month", "quarter", "year"),
) -> DataFrame:
    """Compute the five order KPIs per calendar period. Weeks start on Monday."""
    period_cols = ["grain", "period_start"]
    bitmaps = _build_daily_bitmaps(orders, items).select(
        "*", explode_periods("order_date", grains)
    )
    return aggregate_bitmap_totals(
        merge_bitmaps(bitmaps, period_cols), period_cols
    ).select(*period_cols, *order_kpi_columns())


def _rolling_window_deltas(days: int) -> list[Column]:
    """Return the deltas for a daily bitmap word entering a trailing window and expiring from it `days` later."""
    # Each kind and bitmap word has at most one row per day, regardless of order volume or duplicates.
    word_window = Window.partitionBy("kind", "word").orderBy(unix_date("order_date"))

    def build_delta(
        sign: int, offset_days: int, exclusion_range: tuple[int, int]
    ) -> Column:
        changed_bits = bitmap_difference(
            col("bits"), bit_or("bits").over(word_window.rangeBetween(*exclusion_range))
        )
        return struct(
            date_add("order_date", offset_days).alias("order_date"),
            lit(days).alias("window_days"),
            lit(sign).alias("sign"),
            bit_count(changed_bits).alias("members"),
        )

    return [
        build_delta(1, offset_days=0, exclusion_range=(-days, -1)),
        build_delta(-1, offset_days=days, exclusion_range=(1, days)),
    ]


def rolling_order_kpis(
    orders: DataFrame, items: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute the five order KPIs over trailing calendar-day windows, for each date that has an order.

    Exploding each row into every window that contains it would multiply the shuffle by 35 with the defaults.
    Instead, an order, item or customer adds 1 when it appears, unless already in the window, and subtracts 1 when
    it expires, unless it has reappeared since. Running sums of these deltas give the exact distinct counts.
    """
    running_window = Window.partitionBy("window_days").orderBy("order_date")

    def accumulate_deltas(amount: Column) -> Column:
        return coalesce_zero(F.sum(F.sum(amount * col("sign"))).over(running_window))

    deltas = [delta for days in window_days for delta in _rolling_window_deltas(days)]
    has_price = accumulate_deltas(col("revenue").isNotNull().cast("int")) > 0
    return (
        _build_daily_bitmaps(orders, items)
        .withColumn("changes", array(*deltas))
        .select("kind", "revenue", "returned", inline("changes"))
        .groupBy("order_date", "window_days")
        .agg(
            *(
                accumulate_deltas(when(col("kind") == kind, col("members"))).alias(kpi)
                for kpi, kind in COUNTED_KINDS.items()
            ),
            when(has_price, accumulate_deltas(col("revenue"))).alias("revenue"),
            accumulate_deltas(col("returned")).alias("returned_rows"),
            (F.max("sign") > 0).alias("has_order"),
        )
        .where("has_order")
        .select("order_date", "window_days", *order_kpi_columns())
    )


def _build_bitmaps_by_lateness(
    orders: DataFrame, items: DataFrame, wait_days: Sequence[int]
) -> DataFrame:
    """Build daily bitmaps grouped by the largest `wait_days` cutoff their rows missed, or 0 if they missed none."""
    arrival_delay_days = datediff(parse_date("landed_at"), "order_date")
    missed_cutoff = greatest(
        lit(0), *(when(arrival_delay_days >= cutoff, cutoff) for cutoff in wait_days)
    )
    dated_orders = _filter_dated_orders(orders).withColumn("missed", missed_cutoff)
    group_cols = ["order_date", "missed"]
    item_entries = build_item_entries(
        dated_orders,
        build_item_bitmaps(items, parse_date("landed_at").alias("landed_at")),
        group_cols,
    )
    return merge_bitmaps(
        union_by_name(
            [
                build_order_entries(dated_orders, group_cols),
                item_entries.withColumn("missed", greatest("missed", missed_cutoff)),
            ]
        ),
        group_cols,
    )


def order_kpi_revisions(
    orders: DataFrame, items: DataFrame, wait_days: Sequence[int] = (3, 7, 30)
) -> DataFrame:
    """Compute daily KPIs from the rows that landed within each `wait_days` cutoff, alongside the final figures.

    An item is included once both it and its order have landed.
    """
    if min(wait_days) < 1:
        raise ValueError(f"a wait is at least one day, not {min(wait_days)}")
    # No row is marked as having missed this sentinel cutoff, so it yields the final figures.
    final_cutoff = max(wait_days) + 1
    group_cols = ["order_date", "wait_days"]
    is_within_cutoff = col("missed") < col("wait_days")
    snapshots = (
        _build_bitmaps_by_lateness(orders, items, wait_days)
        .withColumn("wait_days", explode(lit([*wait_days, final_cutoff])))
        .withColumns(
            {
                name: when(is_within_cutoff, col(name))
                for name in ("bits", "revenue", "returned")
            }
        )
    )
    latest_cutoff_window = Window.partitionBy("order_date").orderBy(desc("wait_days"))
    return (
        aggregate_bitmap_totals(merge_bitmaps(snapshots, group_cols), group_cols)
        .select(*group_cols, *order_kpi_columns())
        .fillna(0)
        .withColumns(
            {
                f"final_{name}": first(f"total_{name}").over(latest_cutoff_window)
                for name in ("orders", "revenue")
            }
        )
        .where(col("wait_days") < final_cutoff)
    )

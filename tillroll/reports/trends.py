"""Category KPI time series. Each series has one row per day, so the date range bounds window partition size."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_sub,
    map_from_entries,
    stddev_samp,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from tillroll.functions.dates import parse_date, explode_date_range
from tillroll.functions.measures import as_double, coalesce_zero, safe_divide
from tillroll.reports.category import catalog_sales, category_kpis

_WEEK, _YEAR_OF_WEEKS = 7, 364


def category_revenue_calendar(
    items: DataFrame, products: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily revenue from `start_date` to `end_date` for every category that ever sold, filling gaps with 0.

    Each row includes month-to-date revenue and comparisons with the same weekday a week and a year earlier.
    """
    sale_date = parse_date("created_at")
    # Keep out-of-range sales with a null date so that their category still appears in the output.
    date_in_range = when(
        sale_date.between(start_date - timedelta(_YEAR_OF_WEEKS), end_date), sale_date
    ).alias("day")
    map_entry = when(col("day").isNotNull(), struct("day", "revenue"))
    series = (
        catalog_sales(items, products.where(col("category").isNotNull()), "category")
        .groupBy("category", date_in_range)
        .agg(F.sum("revenue").alias("revenue"))
        .groupBy("category")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
        .withColumn(
            "order_date", explode_date_range(start_date.replace(day=1), end_date)
        )
    )
    daily_revenue, week_ago_revenue, year_ago_revenue = (
        coalesce_zero(try_element_at("by_day", date_sub("order_date", lag_days)))
        for lag_days in (0, _WEEK, _YEAR_OF_WEEKS)
    )
    month_to_date_window = Window.partitionBy(
        "category", trunc("order_date", "month")
    ).orderBy("order_date")
    return (
        series.select(
            "category",
            "order_date",
            daily_revenue.alias("today"),
            week_ago_revenue.alias("week"),
            year_ago_revenue.alias("year"),
        )
        .select(
            "category",
            "order_date",
            as_double("today").alias("daily_revenue"),
            as_double(F.sum("today").over(month_to_date_window)).alias("month_to_date"),
            as_double("week").alias("week_ago_revenue"),
            as_double("year").alias("year_ago_revenue"),
            safe_divide("today", "week").alias("week_ratio"),
            safe_divide("today", "year").alias("year_ratio"),
        )
        .where(col("order_date") >= start_date)
    )


def detect_kpi_anomalies(
    items: DataFrame,
    products: DataFrame,
    baseline_days: int = 28,
    min_observations: int = 7,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return days on which a category's revenue or return rate is a z-score outlier against its trailing baseline."""
    unpivoted_kpis = (
        category_kpis(items, products)
        .dropna(subset=["category", "order_date"])
        .unpivot(
            ["category", "order_date"],
            ["daily_revenue", "avg_return_rate"],
            "measure",
            "measure_value",
        )
        .dropna(subset=["measure_value"])
    )
    value = col("measure_value")
    baseline_window = (
        Window.partitionBy("category", "measure")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-baseline_days, -1)
    )
    kpis_with_baseline = unpivoted_kpis.select(
        "*",
        avg(value).over(baseline_window).alias("baseline_mean"),
        stddev_samp(value).over(baseline_window).alias("baseline_stddev"),
        (count(value).over(baseline_window) >= min_observations).alias("long_enough"),
        (F.min(value).over(baseline_window) < F.max(value).over(baseline_window)).alias(
            "varies"
        ),
    )
    deviation = value - col("baseline_mean")
    # The epsilon stops floating-point error from flagging a value exactly on the threshold.
    is_outlier = F.abs(deviation) > (z_threshold + 1e-9) * col("baseline_stddev")
    return (
        kpis_with_baseline.where(col("long_enough") & col("varies") & is_outlier)
        .withColumn("direction", when(deviation > 0, "high").otherwise("low"))
        .drop("long_enough", "varies")
    )

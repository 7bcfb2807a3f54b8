"""A multiplicative forecast of category revenue: recent level x weekday factor x seasonal factor.

The level is estimated per category. Weekday and seasonal factors are pooled across all categories, because estimates
for small categories are mostly noise. Fitting uses only daily totals, whose size is bounded by the date range.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    get,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    when,
)

from tillroll.functions.dates import is_before_date, explode_date_range
from tillroll.functions.measures import coalesce_zero
from tillroll.reports.category import category_revenue
from tillroll.storage import materialized

_WEEK, _LEVEL_DAYS, _YEAR_OF_WEEKS = 7, 56, 364
# A factor estimated from this many category-days is shrunk halfway towards 1.
_SHRINKAGE_STRENGTH = 50


def _sum_baseline_revenue(condition: Column) -> Column:
    return coalesce_zero(F.sum(when(condition, col("usual_revenue"))))


def _shrink_towards_one(factor: float, sample_size: int) -> float:
    return 1 + (factor - 1) * sample_size / (sample_size + _SHRINKAGE_STRENGTH)


def _compute_weekday_factors(history: DataFrame, horizon_days: int) -> list[float]:
    """Return the level multiplier for each weekday, including seasonality, starting from the first forecast day."""
    age = col("age")
    last_year = age <= _YEAR_OF_WEEKS
    prior_year_horizon = age.between(_YEAR_OF_WEEKS - horizon_days + 1, _YEAR_OF_WEEKS)
    prior_year_lookback = age.between(_YEAR_OF_WEEKS + 1, _YEAR_OF_WEEKS + _LEVEL_DAYS)
    before_lookback = (age - _YEAR_OF_WEEKS - _LEVEL_DAYS).between(1, _LEVEL_DAYS)
    totals = history.agg(
        array(
            *(
                _sum_baseline_revenue(last_year & (pmod(-age, _WEEK) == day))
                for day in range(_WEEK)
            )
        ).alias("weekdays"),
        count_if(last_year).alias("year_points"),
        _sum_baseline_revenue(prior_year_horizon).alias("same_days"),
        _sum_baseline_revenue(prior_year_lookback).alias("run_up"),
        least(count_if(prior_year_horizon), count_if(before_lookback)).alias(
            "season_points"
        ),
    ).first()
    year_revenue = sum(totals.weekdays)
    seasonal_factor = (
        (totals.same_days / horizon_days) / (totals.run_up / _LEVEL_DAYS)
        if totals.run_up
        else 1.0
    )
    return [
        _shrink_towards_one(
            _WEEK * weekday_revenue / year_revenue if year_revenue else 1.0,
            totals.year_points // _WEEK,
        )
        * _shrink_towards_one(seasonal_factor, totals.season_points // _WEEK)
        for weekday_revenue in totals.weekdays
    ]


def forecast_revenue(
    items: DataFrame, products: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily revenue per category for `horizon_days` days from `start`, fitting on earlier dates only.

    The output includes actual revenue and a seasonal naive baseline: the same weekday in the week before `start`.
    """
    daily = materialized(
        category_revenue(
            items.where(is_before_date("created_at", start + timedelta(horizon_days))),
            products,
        )
        .where(col("category").isNotNull())
        .select(
            "category", "order_date", coalesce_zero("daily_revenue").alias("revenue")
        )
    )
    # Cap outliers so that one mistyped price cannot inflate four weeks of forecasts.
    revenue_cap = percentile("revenue", 0.99).over(Window.partitionBy("category"))
    capped_revenue = greatest(least("revenue", revenue_cap), lit(0.0))
    history = daily.where(col("order_date") < start).withColumns(
        {"age": datediff(lit(start), "order_date"), "usual_revenue": capped_revenue}
    )
    last_week = (
        coalesce_zero(F.max(when(col("age") == _WEEK - day, col("revenue"))))
        for day in range(_WEEK)
    )
    days_on_sale = greatest(least(F.max("age"), lit(_LEVEL_DAYS)), lit(_WEEK))
    levels = history.groupBy("category").agg(
        (_sum_baseline_revenue(col("age") <= _LEVEL_DAYS) / days_on_sale).alias(
            "level"
        ),
        array(*last_week).alias("last_week"),
    )
    weekday = datediff("order_date", lit(start)) % _WEEK
    return (
        levels.withColumn(
            "order_date", explode_date_range(start, start + timedelta(horizon_days - 1))
        )
        .join(daily, ["category", "order_date"], "left")
        .select(
            "category",
            "order_date",
            coalesce_zero("revenue").alias("actual_revenue"),
            get("last_week", weekday).alias("baseline_revenue"),
            (
                col("level")
                * get(lit(_compute_weekday_factors(history, horizon_days)), weekday)
            ).alias("forecast_revenue"),
        )
    )

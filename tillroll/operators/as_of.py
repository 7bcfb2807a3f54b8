"""An as-of join for slowly changing dimensions, such as a product's category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from tillroll.operators.joins import skew_join


def _week_number(timestamp_col: str) -> Column:
    return floor(unix_date(col(timestamp_col).cast("date")) / 7)


def _build_validity_intervals(
    versions: DataFrame, key: str, since: str, value: str
) -> DataFrame:
    """Return one row per interval in which a key's value is unchanged. The outermost bounds are open (null)."""
    version_window = Window.partitionBy(key).orderBy(since)
    is_first = lag(since).over(version_window).isNull()
    return (
        versions.where(col(key).isNotNull())
        .groupBy(key, since)
        .agg(F.max(value).alias(value))
        .withColumns(
            {
                "_from": when(~is_first, col(since)),
                "_changed": is_first
                | ~lag(value).over(version_window).eqNullSafe(col(value)),
            }
        )
        .where("_changed")
        .select(key, value, "_from", lead(since).over(version_window).alias("_until"))
    )


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, at: str, since: str, value: str
) -> DataFrame:
    """Join each event to the `value` in effect for its key at time `at`.

    A version is valid from `since` (inclusive) until the next version; the first also covers all earlier events.
    Timestamp ties are broken by the greatest value. Events with a null timestamp or an unmatched key are dropped.

    Comparing each event with every version of its key would be quadratic for a hot key that changes often.
    Instead, intervals are bucketed by the weeks they overlap between the key's first and last change, and each
    event is joined only to the intervals in its own week. A key that never changes has one row.
    """
    key_window = Window.partitionBy(key)
    intervals = _build_validity_intervals(versions, key, since, value).withColumns(
        {
            "_first_week": coalesce(
                F.min(_week_number("_from")).over(key_window), lit(0)
            ),
            "_last_week": coalesce(
                F.max(_week_number("_from")).over(key_window), lit(0)
            ),
        }
    )
    week_bounds = intervals.where(col("_from").isNull()).select(
        key, "_first_week", "_last_week"
    )
    weeks = sequence(
        coalesce(_week_number("_from"), "_first_week"),
        coalesce(_week_number("_until"), "_last_week"),
    )
    bucketed_intervals = intervals.select(
        key, explode(weeks).alias("_week"), "_from", "_until", value
    )

    event_week = least(greatest(_week_number(at), "_first_week"), "_last_week")
    bucketed_events = skew_join(
        events.where(col(at).isNotNull()), week_bounds, key
    ).withColumn("_week", event_week)
    has_started = col("_from").isNull() | (col("_from") <= col(at))
    not_expired = col("_until").isNull() | (col(at) < col("_until"))
    return (
        skew_join(bucketed_events, bucketed_intervals, [key, "_week"])
        .where(has_started & not_expired)
        .select(*events.columns, value)
    )

"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    typeof,
    when,
)

from tillroll.functions.parsing import parse_field
from tillroll.schemas import TIMESTAMP


def parse_date(time_col: str) -> Column:
    """Extract the date without time zone conversion. Strings give null unless they are `T`- or space-separated timestamps."""
    parsed_timestamp = when(
        typeof(time_col) == "string", parse_field(f"string({time_col})", TIMESTAMP)
    )
    return parsed_timestamp.otherwise(col(time_col).try_cast(TIMESTAMP)).cast("date")


def trunc_to_month(time_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(parse_date(time_col), "month")


def trunc_to_week(time_col: str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(parse_date(time_col), "week")


def explode_periods(date_col: str, grains: Sequence[str]) -> Column:
    """Explode a date into one (`grain`, `period_start`) row per grain."""
    periods = (
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start"))
        for grain in grains
    )
    return inline(array(*periods))


def is_before_date(time_col: str, cutoff: date) -> Column:
    """Return true for timestamps before midnight at the start of `cutoff`."""
    return col(time_col) < lit(cutoff.isoformat()).cast(TIMESTAMP)


def build_time_range_filters(
    time_col: str, cutoffs: Sequence[date]
) -> Iterator[Column]:
    """Yield filters for disjoint time ranges: before the first cutoff, between cutoffs, and from the last onward."""
    before_previous_cutoff = lit(False)
    for cutoff in sorted(cutoffs):
        yield ~before_previous_cutoff & is_before_date(time_col, cutoff)
        before_previous_cutoff = is_before_date(time_col, cutoff)
    yield ~before_previous_cutoff


def format_date(date_col: Column) -> Column:
    """Format a date as `yyyy-MM-dd`."""
    return date_col.cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (end - start).cast("long")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar ends ({end_date}) before it starts ({start_date})"
        )
    return explode(sequence(lit(start_date), lit(end_date)))


def cumulative_window(date_col: str) -> WindowSpec:
    """Return a window over the current and all preceding rows of a series already aggregated to one row per day.

    The row count is bounded by the number of days regardless of data volume, so an unpartitioned window is safe.
    """
    return Window.orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

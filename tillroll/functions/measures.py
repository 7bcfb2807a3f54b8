"""Column expressions shared by all measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

from tillroll.schemas import MONEY_TOTAL

STORED_DECIMAL = DecimalType(38, 18)


def is_returned() -> Column:
    """Return true if an item's status is exactly `returned`. Different casing, padding or null gives false."""
    return col("status").eqNullSafe("returned")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def as_double(value: Column | str) -> Column:
    """Cast to double. Sum monetary amounts as exact decimals first, and cast only the final result."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money_decimal(value: Column | str) -> Column:
    """Cast a monetary amount to a decimal rounded to the cent, replacing null with 0."""
    return coalesce_zero(value).cast(MONEY_TOTAL)


def double_to_decimal(value: Column) -> Column:
    """Cast a double to its printed decimal value, up to 18 places, so 0.1 is exactly 0.1. NaN becomes null."""
    return value.cast(STORED_DECIMAL)

"""Exact column statistics for the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, StructField

from tillroll.functions.measures import coalesce_zero
from tillroll.functions.parsing import TIMESTAMP_LENGTH
from tillroll.operators.rows import union_by_name
from tillroll.operators.sizing import run_with_small_tasks
from tillroll.schemas import MONEY, STRING, TIMESTAMP, BIGINT, TableSpec, Shop

# Columns are unpivoted into one value field per data type, which preserves each type's sort order.
_VALUE_FIELD_TYPES = {
    "whole": BIGINT,
    "money": MONEY,
    "time": TIMESTAMP,
    "text": STRING,
}


def _build_value_struct(position: int, field: StructField) -> Column:
    value_fields = (
        (col(field.name) if field.dataType == dtype else lit(None).cast(dtype)).alias(
            name
        )
        for name, dtype in _VALUE_FIELD_TYPES.items()
    )
    return struct(lit(position).alias("position"), *value_fields)


def _format_value(value: Column, dtype: DataType) -> Column:
    text = value.cast("string")
    return substring(text, 1, TIMESTAMP_LENGTH) if dtype == TIMESTAMP else text


def _compute_profile(spec: TableSpec, df: DataFrame) -> DataFrame:
    unpivoted = df.select(
        inline(
            array(
                *(_build_value_struct(i, field) for i, field in enumerate(spec.schema))
            )
        )
    )
    frequencies = unpivoted.groupBy("position", *_VALUE_FIELD_TYPES).agg(
        count("*").alias("rows")
    )
    all_columns = df.sparkSession.range(len(spec.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("rows")
    )
    is_not_null = greatest(*(col(name).isNotNull() for name in _VALUE_FIELD_TYPES))
    return (
        union_by_name([frequencies, all_columns])
        .groupBy("position")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(~is_not_null, col("rows"))).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            coalesce_zero(F.max(when(is_not_null, col("rows")))).alias("top_count"),
            coalesce(
                *(
                    _format_value(F.min(name), dtype)
                    for name, dtype in _VALUE_FIELD_TYPES.items()
                )
            ).alias("min_value"),
            coalesce(
                *(
                    _format_value(F.max(name), dtype)
                    for name, dtype in _VALUE_FIELD_TYPES.items()
                )
            ).alias("max_value"),
        )
        .select(
            lit(spec.name).alias("table_name"),
            get(lit(spec.columns), col("position")).alias("column_name"),
            "*",
        )
        .drop("position")
    )


def profile_columns(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Compute each column's null count, distinct count, min, max and top value frequency in a single scan."""
    return run_with_small_tasks(
        lambda table_df: _compute_profile(spec, table_df),
        df,
        groups_per_row=len(spec.columns),
    )


def column_profile(tables: Shop) -> DataFrame:
    return union_by_name(profile_columns(spec, df) for spec, df in tables.by_export())

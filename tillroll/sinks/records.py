"""Convert KPI rows to the storage format: string dates, decimal measures and no null measures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    NumericType,
    StructType,
)

from tillroll.functions.dates import format_date
from tillroll.functions.measures import (
    STORED_DECIMAL,
    as_double,
    coalesce_zero,
    double_to_decimal,
)
from tillroll.operators.rows import union_by_name
from tillroll.schemas import STRING, BIGINT, build_schema


@dataclass(frozen=True)
class RecordLayout:
    name: str
    keys: tuple[str, ...]
    schema: StructType

    @property
    def measures(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def has_whole_key(self) -> Column:
        return reduce(and_, (col(key).isNotNull() for key in self.keys))


CATEGORY_RECORDS = RecordLayout(
    "category_kpis_table",
    ("category", "order_date"),
    build_schema(
        category=STRING,
        order_date=STRING,
        daily_revenue=STORED_DECIMAL,
        avg_order_value=STORED_DECIMAL,
        avg_return_rate=STORED_DECIMAL,
    ),
)
ORDER_RECORDS = RecordLayout(
    "order_kpis_table",
    ("order_date",),
    build_schema(
        order_date=STRING,
        total_orders=BIGINT,
        total_revenue=STORED_DECIMAL,
        total_items_sold=BIGINT,
        return_rate=STORED_DECIMAL,
        unique_customers=BIGINT,
    ),
)


def _get_columns_by_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def with_string_dates(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {name: format_date(col(name)) for name in _get_columns_by_type(kpis, DateType)}
    )


def with_decimal_measures(kpis: DataFrame) -> DataFrame:
    """Convert double measures to decimals that match their string representation. Counts remain integers."""
    return kpis.withColumns(
        {
            name: double_to_decimal(col(name))
            for name in _get_columns_by_type(kpis, DoubleType)
        }
    )


def fill_nulls_with_zero(kpis: DataFrame) -> DataFrame:
    return kpis.withColumns(
        {name: coalesce_zero(name) for name in _get_columns_by_type(kpis, NumericType)}
    )


def to_records(kpis: DataFrame) -> DataFrame:
    """Convert category or order KPIs to the storage format."""
    return fill_nulls_with_zero(with_decimal_measures(with_string_dates(kpis)))


def with_double_measures(records: DataFrame) -> DataFrame:
    """Convert stored decimal measures to doubles for analysis and charting."""
    return records.withColumns(
        {name: as_double(name) for name in _get_columns_by_type(records, DecimalType)}
    )


def union_kpi_tables(category_df: DataFrame, order_df: DataFrame) -> DataFrame:
    """Union both KPI tables, tagging rows with `table_name` and filling missing columns with null."""
    tables = ((CATEGORY_RECORDS, category_df), (ORDER_RECORDS, order_df))
    return union_by_name(
        df.select(lit(layout.name).alias("table_name"), "*") for layout, df in tables
    )

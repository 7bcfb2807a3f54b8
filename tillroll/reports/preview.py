"""Preview of the category and order KPIs before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.rows import get_first_n_rows
from tillroll.reports.category import category_kpis
from tillroll.reports.orders import order_kpis
from tillroll.schemas import Shop
from tillroll.sinks.records import CATEGORY_RECORDS, ORDER_RECORDS, union_kpi_tables


def kpi_preview(tables: Shop, num_rows: int) -> DataFrame:
    """Return the first `num_rows` rows of each KPI result in key order, nulls first, without a global sort."""
    return union_kpi_tables(
        get_first_n_rows(
            category_kpis(tables.items, tables.products),
            CATEGORY_RECORDS.keys,
            num_rows,
        ),
        get_first_n_rows(
            order_kpis(tables.orders, tables.items), ORDER_RECORDS.keys, num_rows
        ),
    )

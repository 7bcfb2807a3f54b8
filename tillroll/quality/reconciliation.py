"""Revenue reconciliation and drift detection for the KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillroll.functions.dates import parse_date
from tillroll.functions.measures import as_double, to_money_decimal
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name
from tillroll.schemas import Shop
from tillroll.sinks.records import CATEGORY_RECORDS, to_records

_AMOUNT_COLUMNS = (
    "item_revenue",
    "unknown_product",
    "repeated_product",
    "category_revenue",
    "unknown_order",
    "repeated_order",
    "date_shift",
    "order_revenue",
)


def _daily_sales_by(items: DataFrame, key: str) -> DataFrame:
    return items.groupBy(key, parse_date("created_at").alias("order_date")).agg(
        F.sum("sale_price").alias("amount")
    )


def _with_join_discrepancies(
    sales: DataFrame, reference_df: DataFrame, join_key: str, suffix: str
) -> DataFrame:
    """Add the revenue that a join to `reference_df` drops for unmatched keys and overcounts for duplicate keys."""
    match_counts = reference_df.groupBy(join_key).agg(count("*").alias("matches"))
    return skew_join(sales, match_counts, join_key, "left").withColumns(
        {
            f"unknown_{suffix}": when(col("matches").isNull(), col("amount")),
            f"repeated_{suffix}": col("amount") * (col("matches") - 1),
        }
    )


def reconcile_kpis(tables: Shop) -> DataFrame:
    """Reconcile daily item revenue with the revenue in each KPI table, exact to the cent.

        category_revenue = item_revenue - unknown_product + repeated_product
        order_revenue    = item_revenue - unknown_order + repeated_order + date_shift

    `date_shift` is the net change in a day's revenue because the order KPIs attribute items to their order's date.
    """
    matched_amount = col("amount") * col("matches")
    catalog = tables.products.withColumnRenamed("id", "product_id")
    by_product = _with_join_discrepancies(
        _daily_sales_by(tables.items, "product_id"), catalog, "product_id", "product"
    )
    order_sales = _daily_sales_by(tables.items, "order_id")
    by_order = _with_join_discrepancies(order_sales, tables.orders, "order_id", "order")
    order_dates = tables.orders.groupBy(
        "order_id", parse_date("created_at").alias("order_date")
    ).agg(count("*").alias("matches"))
    order_amounts = order_sales.groupBy("order_id").agg(F.sum("amount").alias("amount"))
    by_order_date = skew_join(order_dates, order_amounts, "order_id", "left")
    revenue_entries = [
        by_product.withColumns(
            {"item_revenue": col("amount"), "category_revenue": matched_amount}
        ),
        by_order.withColumn("date_shift", -matched_amount),
        by_order_date.withColumns(
            {"date_shift": matched_amount, "order_revenue": matched_amount}
        ),
    ]
    return (
        union_by_name(revenue_entries)
        .groupBy("order_date")
        .agg(*(to_money_decimal(F.sum(name)).alias(name) for name in _AMOUNT_COLUMNS))
    )


def detect_stored_kpi_drift(
    stored_records: DataFrame, recomputed_kpis: DataFrame
) -> DataFrame:
    """Find stored category records that are missing from (`stale`) or changed in (`different`) the recomputed KPIs.

    Upserts never delete, so a record becomes stale when its last product moves to another category.
    """
    keys = list(CATEGORY_RECORDS.keys)
    measures = struct(*CATEGORY_RECORDS.measures)
    stored = stored_records.select(*keys, measures.alias("stored"))
    recomputed = to_records(recomputed_kpis).select(*keys, measures.alias("fresh"))
    return (
        stored.join(recomputed, keys, "left")
        .where(~col("stored").eqNullSafe(col("fresh")))
        .select(
            "category",
            col("order_date").cast("date"),
            when(col("fresh").isNull(), "stale")
            .otherwise("different")
            .alias("finding"),
            as_double("stored.daily_revenue").alias("stored_revenue"),
            as_double("fresh.daily_revenue").alias("fresh_revenue"),
        )
    )

"""Low-cost approximate reports based on sketches and samples. Every sketch is bounded in size and merges map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
    year,
)

from tillroll.functions.dates import parse_date, trunc_to_month, explode_periods
from tillroll.functions.measures import as_double, coalesce_zero
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name, get_top_n_per_group
from tillroll.reports.category import catalog_sales
from tillroll.reports.orders import (
    COUNTED_KINDS,
    item_aggregates,
    build_item_entries,
    item_totals,
    order_kpi_columns,
    with_order_date,
)
from tillroll.schemas import MONEY_TOTAL

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Quantiles have a relative rank error of at most 1 / 2000.
QUANTILE_ACCURACY = 2_000


def _hll_sketch(id_col: str) -> Column:
    return hll_sketch_agg(id_col, HLL_LOG_REGISTERS)


def approx_order_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily order KPIs with exact sums and approximate distinct counts.

    Items are pre-aggregated to one row and sketch per order before the join, and no ids are shuffled after it.
    """
    dated_orders = with_order_date(orders)
    order_sketches = dated_orders.groupBy("order_date").agg(
        _hll_sketch("order_id").alias("total_orders"),
        _hll_sketch("user_id").alias("unique_customers"),
    )
    item_sketches = items.groupBy("order_id").agg(
        _hll_sketch("id").alias("total_items_sold"), *item_aggregates()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(kpi, True)).alias(kpi)
        for kpi in COUNTED_KINDS
    )
    return (
        union_by_name(
            [
                order_sketches,
                build_item_entries(dated_orders, item_sketches, ["order_date"]),
            ]
        )
        .groupBy("order_date")
        .agg(
            *estimates,
            F.sum("revenue").alias("revenue"),
            coalesce_zero(F.sum("returned")).alias("returned_rows"),
        )
        .select("order_date", *order_kpi_columns(), "returned_rows")
    )


def daily_customer_sketches(items: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customers per category and day. Sketches of late-arriving rows can be appended."""
    sales = catalog_sales(
        items.where(col("user_id").isNotNull() & col("created_at").isNotNull()),
        products.where(col("category").isNotNull()),
        "category",
    )
    return sales.groupBy("category", parse_date("created_at").alias("order_date")).agg(
        _hll_sketch("user_id").alias("customers")
    )


def estimate_customers_per_period(
    sketches: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Estimate unique customers per category and period from daily sketches. A null category means all categories."""
    return (
        sketches.select("*", explode_periods("order_date", grains))
        .withColumn("category", explode(array("category", lit(None))))
        .groupBy("category", "grain", "period_start")
        .agg(
            bitmap_count(
                bitmap_construct_agg(datediff("order_date", "period_start"))
            ).alias("active_days"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        )
    )


def _order_months(orders: DataFrame) -> DataFrame:
    """Return one row per order, with the month of its earliest creation time."""
    valid_orders = orders.where(
        col("order_id").isNotNull() & col("created_at").isNotNull()
    )
    return valid_orders.groupBy("order_id").agg(
        F.min(trunc_to_month("created_at")).alias("order_month")
    )


def approx_order_value_quantiles(
    orders: DataFrame, items: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate monthly percentiles of order value. Results are actual order values, not interpolated."""
    order_values = _order_months(orders).join(
        item_totals(items.where(col("sale_price").isNotNull())), "order_id"
    )
    quantiles = percentile_approx(
        "revenue", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return order_values.groupBy("order_month").agg(
        count("*").alias("order_count"),
        *(
            quantiles[i].cast(MONEY_TOTAL).alias(f"p{percent}_value")
            for i, percent in enumerate(percentiles)
        ),
    )


def approx_best_sellers(items: DataFrame, top_n: int = 50) -> DataFrame:
    """Return each year's top products by units sold, breaking ties by the lowest product id.

    The counts are exact: partial aggregation leaves one row per product before the shuffle, and a frequent-items
    sketch would return too few products in a year with evenly distributed sales.
    """
    sales = items.where(
        col("product_id").isNotNull() & col("created_at").isNotNull()
    ).select(year(parse_date("created_at")).alias("sale_year"), "product_id")
    units = sales.groupBy("sale_year", "product_id").agg(
        count("*").alias("estimated_units")
    )
    top_products = get_top_n_per_group(
        units, ["sale_year"], [desc("estimated_units"), "product_id"], top_n, "rank"
    ).drop("rank")
    return top_products.join(
        units.groupBy("sale_year").agg(F.sum("estimated_units").alias("year_units")),
        "sale_year",
    )


def _is_sampled(one_in: int, seed: int) -> Column:
    return col("order_id").isNotNull() & (
        pmod(xxhash64("order_id", lit(seed)), lit(one_in)) == 0
    )


def sample_orders(
    orders: DataFrame, items: DataFrame, one_in: int, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Sample orders deterministically, returning all rows of the sampled orders and all their items.

    Sampling uses a hash of the order id, so both tables are filtered during the scan, before any join.
    """
    sampled_orders = orders.where(_is_sampled(one_in, seed))
    sampled_ids = sampled_orders.select("order_id").distinct()
    return sampled_orders, skew_join(
        items.where(_is_sampled(one_in, seed)), sampled_ids, "order_id", "semi"
    ).select(*items.columns)


def estimate_from_sample(
    orders: DataFrame, sampled_orders: DataFrame, sampled_items: DataFrame, one_in: int
) -> DataFrame:
    """Extrapolate monthly order counts and revenue from a sample, for every month present in `orders`."""
    sample_totals = (
        _order_months(sampled_orders)
        .join(item_totals(sampled_items), "order_id", "left")
        .groupBy("order_month")
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    months = _order_months(orders).select("order_month").distinct()
    return months.join(sample_totals, "order_month", "left").select(
        "order_month",
        coalesce_zero("orders").alias("sampled_orders"),
        (coalesce_zero("orders") * one_in).alias("estimated_orders"),
        as_double(coalesce_zero("revenue") * one_in).alias("estimated_revenue"),
    )

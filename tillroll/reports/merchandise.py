"""Sales reports by product, brand, category and department."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_slope,
    row_number,
    var_pop,
    when,
    xxhash64,
)

from tillroll.functions.dates import parse_date, trunc_to_month, trunc_to_week
from tillroll.functions.id_sets import with_id_bitmap, bitmap_word_aggregates
from tillroll.functions.measures import (
    as_double,
    to_money_decimal,
    is_returned,
    coalesce_zero,
    safe_divide,
)
from tillroll.operators.rows import get_top_n_per_group
from tillroll.operators.running import with_running_total
from tillroll.operators.sizing import key_groups_fit_in_task, run_with_small_tasks
from tillroll.reports.category import (
    catalog_sales,
    sales_aggregates,
    aggregate_sales_by,
)
from tillroll.session import get_shuffle_partitions

_HIERARCHY = ("department", "category", "brand")
_LEVELS = ("total", *_HIERARCHY)


def _hierarchy_column_at_depth(name: str) -> Column:
    """Return a hierarchy column, set to null at rollup levels above its own."""
    return when(col("depth") >= _LEVELS.index(name), col(name)).alias(name)


def _rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    sales = catalog_sales(
        items.withColumn("order_month", trunc_to_month("created_at")),
        products,
        *_HIERARCHY,
    )
    bitmaps = with_id_bitmap(sales, "order_id")
    # Partitioning by bitmap word lets all levels aggregate locally, so each sale is shuffled once, not once per level.
    if key_groups_fit_in_task(with_id_bitmap(items, "order_id"), "word"):
        bitmaps = bitmaps.repartition("order_month", "word")
    return (
        bitmaps.withColumn("depth", explode(lit(list(range(len(_LEVELS))))))
        .groupBy(
            "order_month", "word", "depth", *map(_hierarchy_column_at_depth, _HIERARCHY)
        )
        .agg(*bitmap_word_aggregates())
        .withColumn("rollup_level", get(lit(list(_LEVELS)), col("depth")))
        .groupBy("order_month", "rollup_level", *_HIERARCHY)
        .agg(*sales_aggregates())
        .select(
            "order_month",
            "rollup_level",
            *_HIERARCHY,
            as_double("revenue").alias("revenue"),
            "total_orders",
            safe_divide("revenue", "total_orders").alias("avg_order_value"),
            safe_divide("returned_rows", "total_orders").alias("avg_return_rate"),
        )
    )


def merchandise_kpi_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up the monthly category KPIs by brand, category, department and shop total.

    Distinct orders are counted separately at every level, since one order may span several brands.
    """
    dated_items = items.where(col("created_at").isNotNull())
    return run_with_small_tasks(
        _rollup, dated_items, products, groups_per_row=len(_LEVELS)
    )


def top_products_per_category(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per category and month, with their revenue share and return rate."""
    dated_items = items.withColumn("order_month", trunc_to_month("created_at")).where(
        col("created_at").isNotNull()
    )
    sales = catalog_sales(dated_items, products, "category")
    per_product = aggregate_sales_by(
        sales, "category", "order_month", "product_id"
    ).where(col("revenue").isNotNull())
    # Rank and sum each category's products in hash buckets first; only each bucket's top N reach the final ranking.
    num_buckets = get_shuffle_partitions(items.sparkSession)
    sort_order = [desc("revenue"), asc("product_id")]
    bucket_window = Window.partitionBy(
        "category", "order_month", pmod(xxhash64("product_id"), lit(num_buckets))
    )
    candidates = per_product.withColumns(
        {
            "slice_rank": row_number().over(bucket_window.orderBy(*sort_order)),
            "slice_revenue": F.sum("revenue").over(bucket_window),
        }
    ).where(col("slice_rank") <= top_n)
    first_row_bucket_revenue = when(col("slice_rank") == 1, col("slice_revenue"))
    with_total = candidates.withColumn(
        "category_revenue",
        F.sum(first_row_bucket_revenue).over(
            Window.partitionBy("category", "order_month")
        ),
    )
    return get_top_n_per_group(
        with_total, ["category", "order_month"], sort_order, top_n, "revenue_rank"
    ).select(
        "category",
        "order_month",
        "revenue_rank",
        "product_id",
        as_double("revenue").alias("revenue"),
        safe_divide("revenue", "category_revenue").alias("revenue_share"),
        "total_orders",
        safe_divide("returned_rows", "total_orders").alias("return_rate"),
    )


def product_kpis(
    items: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Compute revenue, orders, return rate and ABC class for every catalog product, including unsold ones.

    Ranked by descending revenue, a product is `A` if those before it account for less than `a_percent` of all
    positive revenue, `B` if less than `b_percent`, and `C` otherwise. Products without positive revenue are `none`.
    """
    product_sales = items.groupBy("product_id").agg(
        F.sum("sale_price").alias("revenue"),
        count_distinct("order_id").alias("total_orders"),
        count_if(is_returned()).alias("returned_rows"),
        F.max(parse_date("created_at")).alias("last_sold"),
    )
    catalog = products.select(col("id").alias("product_id")).dropna().distinct()
    product_totals = catalog.join(product_sales, "product_id", "left").withColumn(
        "earned", greatest("revenue", lit(0))
    )
    ranked = with_running_total(
        product_totals, "earned", [desc("earned"), asc("product_id")]
    )
    has_positive_revenue = col("earned") > 0
    preceding_revenue_x100 = (col("running_total") - col("earned")) * 100
    total = col("group_total")
    return ranked.select(
        "product_id",
        as_double(coalesce_zero("revenue")).alias("revenue"),
        coalesce_zero("total_orders").alias("total_orders"),
        safe_divide("returned_rows", "total_orders").alias("return_rate"),
        "last_sold",
        when(has_positive_revenue, safe_divide("running_total", total)).alias(
            "cumulative_share"
        ),
        when(~has_positive_revenue, "none")
        .when(preceding_revenue_x100 < total * a_percent, "A")
        .when(preceding_revenue_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def category_margin(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly gross margin and discount from retail price per category, for sales with all three prices."""
    price_cols = ("sale_price", "cost", "retail_price")
    has_prices = (
        col("sale_price").isNotNull()
        & col("cost").isNotNull()
        & col("retail_price").isNotNull()
    )
    totals = (
        catalog_sales(items, products, "category", "cost", "retail_price")
        .groupBy("category", trunc_to_month("created_at").alias("order_month"))
        .agg(
            coalesce_zero(F.sum(when(has_prices, col("pairs")))).alias("priced_rows"),
            coalesce_zero(F.sum(when(~has_prices, col("pairs")))).alias(
                "unpriced_rows"
            ),
            *(
                to_money_decimal(
                    F.sum(when(has_prices, col(name) * col("pairs")))
                ).alias(name)
                for name in price_cols
            ),
        )
    )
    revenue, cost, retail_value = map(col, price_cols)
    return totals.select(
        "category",
        "order_month",
        "priced_rows",
        "unpriced_rows",
        revenue.alias("revenue"),
        to_money_decimal(revenue - cost).alias("gross_margin"),
        to_money_decimal(retail_value - revenue).alias("discount"),
        safe_divide(revenue - cost, revenue).alias("margin_rate"),
        safe_divide(retail_value - revenue, retail_value).alias("discount_rate"),
    )


def category_price_elasticity(
    items: DataFrame,
    products: DataFrame,
    min_weeks: int = 10,
    min_variance: float = 1e-6,
) -> DataFrame:
    """Fit a least-squares regression per category of log weekly unit share on mean log(sale price / retail price).

    The slope is the `elasticity`. It is null when there are too few weeks or the price variance is too low.
    """
    sales = catalog_sales(
        items.where(col("created_at").isNotNull() & (col("sale_price") > 0)),
        products.where(col("category").isNotNull() & (col("retail_price") > 0)),
        "category",
        "retail_price",
    )
    weekly_sales = sales.groupBy(
        "category", trunc_to_week("created_at").alias("week")
    ).agg(
        F.sum("pairs").alias("units"),
        (
            F.sum(log(safe_divide("sale_price", "retail_price")) * col("pairs"))
            / F.sum("pairs")
        ).alias("x"),
    )
    points = weekly_sales.withColumn(
        "y", log(safe_divide("units", F.sum("units").over(Window.partitionBy("week"))))
    )
    has_enough_data = (count("*") >= min_weeks) & (var_pop("x") >= min_variance)
    return points.groupBy("category").agg(
        count("*").alias("weeks"),
        when(has_enough_data, regr_slope("y", "x")).alias("elasticity"),
        when(has_enough_data, regr_intercept("y", "x")).alias("intercept"),
    )

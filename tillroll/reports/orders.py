"""Order KPIs: orders joined to their items and grouped by the *order* date.

Orders without items are included; items without an order are excluded. Inputs are not deduplicated: duplicates
inflate revenue and returned items, but not the distinct counts.

Three exact distinct counts over a left join would make Spark expand every joined row into four, and a left join
cannot split skewed partitions on its item side. Instead, each counted id becomes a narrow *entry*: a bitmap word
of order, customer or item ids (see `functions.id_sets`) tagged with its `kind`. Only item entries need the join,
which is an inner join with both sides pre-aggregated. Entries are merged per bitmap word, which distributes a
high-volume day across all tasks, and then aggregated into totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.id_sets import (
    count_bitmap_ids,
    with_id_bitmap,
    bitmap_word_aggregates,
)
from tillroll.functions.measures import (
    as_double,
    is_returned,
    coalesce_zero,
    safe_divide,
)
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import get_latest_per_key, union_by_name

ORDER, CUSTOMER, ITEM = range(3)
COUNTED_KINDS = {
    "total_orders": ORDER,
    "total_items_sold": ITEM,
    "unique_customers": CUSTOMER,
}
ORDER_KPIS = (
    "total_orders",
    "total_revenue",
    "total_items_sold",
    "return_rate",
    "unique_customers",
)


def with_order_date(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", parse_date("created_at"))


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Left join orders to their items, returning the detail rows underlying the order KPIs."""
    order_side = with_order_date(orders).select(
        "order_id", "user_id", col("status").alias("order_status"), "order_date"
    )
    item_side = items.select(
        "order_id",
        col("id").alias("item_id"),
        "product_id",
        col("status").alias("item_status"),
        parse_date("created_at").alias("item_date"),
        "sale_price",
    )
    # Unlike a left join, an inner join can split a skewed partition when one order has a large share of the items.
    without_items = skew_join(
        order_side, items.select("order_id").distinct(), "order_id", "anti"
    )
    return union_by_name([skew_join(order_side, item_side, "order_id"), without_items])


def item_aggregates() -> list[Column]:
    """Return the aggregate expressions for item `revenue` and the count of `returned` rows."""
    return [
        F.sum("sale_price").alias("revenue"),
        count_if(is_returned()).alias("returned"),
    ]


def item_totals(items: DataFrame) -> DataFrame:
    """Compute `revenue` and the count of `returned` item rows per order id."""
    return items.groupBy("order_id").agg(*item_aggregates())


def build_item_bitmaps(items: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate like `item_totals`, but per bitmap word of item ids, so distinct items can still be counted."""
    grouped = with_id_bitmap(items, "id").groupBy("order_id", "word", *extra_group_cols)
    return grouped.agg(bit_or("bits").alias("bits"), *item_aggregates())


def build_order_entries(
    orders: DataFrame, group_cols: Sequence[str], customers: bool = True
) -> DataFrame:
    """Build an order entry and, optionally, a customer entry per order row. Neither carries revenue or returns."""
    ids = array("order_id", "user_id") if customers else array("order_id")
    bitmaps = with_id_bitmap(
        orders.select(*group_cols, posexplode(ids).alias("kind", "id")), "id"
    ).drop("id")
    return bitmaps.withColumns({"revenue": lit(None), "returned": lit(0).cast("long")})


def build_item_entries(
    orders: DataFrame, aggregated_items: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row of `aggregated_items` (e.g. from `build_item_bitmaps`) to every group its order belongs to.

    An order's rows within a group are collapsed before the join, and the measures are weighted by their row count.
    """
    order_groups = orders.groupBy("order_id", *group_cols).agg(
        count("*").alias("pairs")
    )
    weighted = {name: col(name) * col("pairs") for name in ("revenue", "returned")}
    return (
        skew_join(aggregated_items, order_groups, "order_id")
        .withColumns({"kind": lit(ITEM), **weighted})
        .drop("order_id", "pairs")
    )


def build_kpi_entries(
    orders: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    kpis: Sequence[str] = ORDER_KPIS,
) -> DataFrame:
    """Build the entries needed for the requested KPIs, keyed by the order columns `group_cols`."""
    parts = [
        build_order_entries(orders, group_cols, customers="unique_customers" in kpis)
    ]
    if "total_items_sold" in kpis:
        parts.append(build_item_entries(orders, build_item_bitmaps(items), group_cols))
    elif {"total_revenue", "return_rate"} & set(kpis):
        # No distinct item count is needed, so each order row gets one entry with its item totals and no bitmap.
        parts.append(
            skew_join(
                orders.select("order_id", *group_cols), item_totals(items), "order_id"
            )
        )
    return union_by_name(parts)


def merge_bitmaps(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge entries into one per group, kind and bitmap word. Finer grains, such as days, roll up to coarser ones."""
    return entries.groupBy(*group_cols, "kind", "word").agg(*bitmap_word_aggregates())


def aggregate_bitmap_totals(bitmaps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate merged bitmaps into the three distinct counts, exact `revenue` and `returned_rows` per group."""
    return bitmaps.groupBy(*group_cols).agg(
        *(
            count_bitmap_ids(when(col("kind") == kind, col("bits"))).alias(name)
            for name, kind in COUNTED_KINDS.items()
        ),
        F.sum("revenue").alias("revenue"),
        F.sum("returned").alias("returned_rows"),
    )


def order_totals(
    orders: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    kpis: Sequence[str] = ORDER_KPIS,
) -> DataFrame:
    """Compute the totals needed for the requested KPIs, grouped by the order columns `group_cols`."""
    return aggregate_bitmap_totals(
        merge_bitmaps(build_kpi_entries(orders, items, group_cols, kpis), group_cols),
        group_cols,
    )


def order_kpi_columns(kpis: Sequence[str] = ORDER_KPIS) -> list[Column]:
    """Return expressions that derive the requested KPIs from the output of `aggregate_bitmap_totals`."""
    derived = {
        "total_revenue": as_double("revenue"),
        "return_rate": safe_divide(coalesce_zero("returned_rows"), "total_orders"),
    }
    return [derived.get(name, col(name)).alias(name) for name in kpis]


def order_kpis(
    orders: DataFrame, items: DataFrame, kpis: Sequence[str] = ORDER_KPIS
) -> DataFrame:
    """Compute daily orders, revenue, items sold, return rate and unique customers. Null dates form their own group.

    Requesting fewer `kpis` skips unneeded work; the order and customer counts do not read `items` at all.
    """
    totals = order_totals(with_order_date(orders), items, ["order_date"], kpis)
    return totals.select("order_date", *order_kpi_columns(kpis))


def deduplicated_order_kpis(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order KPIs from the latest record of each order and item, so resent and corrected rows count once."""
    return order_kpis(
        get_latest_per_key(orders, "order_id"), get_latest_per_key(items, "id")
    )

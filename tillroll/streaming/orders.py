"""Streaming jobs that join orders to their items, with no limit on how late either side arrives.

A stream-stream join would keep all rows of an order in one state partition, could not split a hot key, and
would produce a Cartesian product of duplicate rows. These jobs keep their state in tables instead. Each
micro-batch is pre-aggregated, is committed under its batch ID to make replays idempotent, and looks up state
only for its own orders. Old batches are compacted into a few tables sorted by their lookup keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.id_sets import bitmap_difference, bitmap_word_aggregates
from tillroll.functions.measures import coalesce_zero
from tillroll.operators.joins import filter_by_batch_keys
from tillroll.operators.rows import cluster_by_keys, union_by_name
from tillroll.reports.orders import (
    build_item_entries,
    build_item_bitmaps,
    merge_bitmaps,
    build_order_entries,
    order_kpi_columns,
    aggregate_bitmap_totals,
    with_order_date,
)
from tillroll.schemas import TIMESTAMP, BIGINT, build_schema
from tillroll.sinks.commits import Commit, CommitFolder
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.storage import names_in
from tillroll.streaming.runner import start

_DAILY_KEY = ["order_date"]
# Lookup key columns for each state table that accumulates rows across batches.
_LOOKUP_KEYS = {
    "rows": ["order_id"],
    "words": ["kind", "word"],
    "arrivals": ["order_id"],
}


def _compact_old_batches(state: CommitFolder) -> None:
    """Compact old state batches, keeping only the latest snapshot of tables that do not accumulate rows."""
    if batches := state.due_for_folding():
        with state.fold(batches, batches[-1].tag) as compaction:
            for table_name in names_in(state.spark, batches[-1].folder):
                source_batches = batches if table_name in _LOOKUP_KEYS else batches[-1:]
                df = state.spark.read.parquet(
                    *(batch.path(table_name) for batch in source_batches)
                )
                compaction.write(
                    table_name,
                    cluster_by_keys(df, _LOOKUP_KEYS.get(table_name, _DAILY_KEY)),
                )


def _start_order_item_upserts(
    orders: DataFrame,
    items: DataFrame,
    update_state: Callable[[DataFrame, CommitFolder, Commit], DataFrame],
    table: KeyedTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `update_state` on each micro-batch of the unioned streams and upsert the rows it returns."""
    state = CommitFolder(table.spark, f"{checkpoint}/tables")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if any(int(commit.tag) >= batch_id for commit in state.commits()):
            return
        _compact_old_batches(state)
        # Commit the state last. A batch that fails before the commit is recomputed and yields the same rows.
        with state.commit(str(batch_id)) as commit:
            table.upsert(update_state(batch, state, commit))

    return start(
        table.spark,
        _union_orders_and_items(orders, items).writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def _union_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    return union_by_name(
        [
            orders.withColumn("is_order", lit(True)),
            items.withColumn("is_order", lit(False)),
        ]
    )


def _split_orders_and_items(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.where(col("is_order")), df.where(~col("is_order"))


def _add_to_order_kpis(
    batch: DataFrame, state: CommitFolder, commit: Commit
) -> DataFrame:
    """Incrementally add this batch's new order-item matches to the daily totals, without recomputing any day."""
    order_rows, item_rows = _split_orders_and_items(batch)
    new_rows = commit.write(
        "rows",
        _union_orders_and_items(
            order_rows.select("order_id", "user_id", *_DAILY_KEY),
            build_item_bitmaps(item_rows),
        ),
    )
    new_orders, new_items = _split_orders_and_items(new_rows)
    previous_orders, previous_items = _split_orders_and_items(
        filter_by_batch_keys(state.read("rows", new_rows.schema), new_rows, "order_id")
    )
    join_inputs = [
        (new_orders, union_by_name([previous_items, new_items])),
        (previous_orders, new_items),
    ]
    item_entries = [
        build_item_entries(orders, items.drop(*_DAILY_KEY), _DAILY_KEY)
        for orders, items in join_inputs
    ]
    new_bitmaps = commit.write(
        "words",
        merge_bitmaps(
            union_by_name([build_order_entries(new_orders, _DAILY_KEY), *item_entries]),
            _DAILY_KEY,
        ),
    )

    # An ID already counted for a day still contributes its amounts, but does not increase the distinct count.
    previous_bitmaps = filter_by_batch_keys(
        state.read("words", new_bitmaps.schema), new_bitmaps, "word", "kind"
    )
    delta_bitmaps = (
        union_by_name(
            [
                new_bitmaps,
                previous_bitmaps.select(
                    *_DAILY_KEY, "kind", "word", col("bits").alias("counted")
                ),
            ]
        )
        .groupBy(*_DAILY_KEY, "kind", "word")
        .agg(*bitmap_word_aggregates(), bit_or("counted").alias("counted"))
        .withColumn("bits", bitmap_difference(col("bits"), col("counted")))
    )
    delta_totals = aggregate_bitmap_totals(delta_bitmaps, _DAILY_KEY)
    previous_totals = state.read("totals", delta_totals.schema, state.commits()[-1:])
    totals = (
        union_by_name([previous_totals, delta_totals.withColumn("touched", lit(True))])
        .groupBy(*_DAILY_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in delta_totals.drop(*_DAILY_KEY).columns
            ),
            F.max("touched").alias("touched"),
        )
    )
    return (
        commit.write("totals", totals)
        .where("touched")
        .select(*_DAILY_KEY, *order_kpi_columns())
    )


def order_kpi_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = build_schema(
        order_date=DateType(),
        total_orders=BIGINT,
        total_revenue=DoubleType(),
        total_items_sold=BIGINT,
        return_rate=DoubleType(),
        unique_customers=BIGINT,
    )
    return KeyedTable(spark, path, schema, _DAILY_KEY)


def start_order_kpis(
    orders: DataFrame,
    items: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily order KPIs in `order_kpi_table(output)` from the order and item streams."""
    return _start_order_item_upserts(
        with_order_date(orders).select("order_id", "user_id", "order_date"),
        items.select("order_id", "id", "status", "sale_price"),
        _add_to_order_kpis,
        order_kpi_table(orders.sparkSession, output),
        checkpoint,
        interval,
    )


def _get_first_arrivals(df: DataFrame) -> DataFrame:
    """Return the earliest `landed_at` and its `num_of_item` for each order (null `id`) and each order item."""
    sort_key = struct(
        "landed_at",
        col("num_of_item").isNull(),
        bitwise_not("num_of_item"),
        "num_of_item",
    )
    return (
        df.groupBy("order_id", "id")
        .agg(F.min(sort_key).alias("first"))
        .select("order_id", "id", "first.landed_at", "first.num_of_item")
    )


def _compute_order_completion(arrivals: DataFrame) -> DataFrame:
    is_order = col("id").isNull()
    # Pre-aggregate to one row per order and arrival time, regardless of the order's size.
    arrival_counts = arrivals.groupBy("order_id", "landed_at").agg(
        count("id").alias("items"),
        bool_or(is_order).alias("has_order"),
        F.max("num_of_item").alias("declared"),
    )
    cumulative_window = Window.partitionBy("order_id").orderBy("landed_at")
    is_complete = F.sum("items").over(cumulative_window) >= F.max("declared").over(
        cumulative_window
    )
    return (
        arrival_counts.withColumn("is_complete", is_complete)
        .groupBy("order_id")
        .agg(
            F.max("declared").alias("declared_items"),
            coalesce_zero(F.sum("items")).alias("received_items"),
            F.min(when(col("is_complete"), col("landed_at"))).alias("completed_at"),
            bool_or("has_order").alias("has_order"),
        )
        .where("has_order")
    )


def _track_completion(
    batch: DataFrame, state: CommitFolder, commit: Commit
) -> DataFrame:
    new_arrivals = commit.write("arrivals", _get_first_arrivals(batch))
    previous_arrivals = filter_by_batch_keys(
        state.read("arrivals", new_arrivals.schema), new_arrivals, "order_id"
    )
    return _compute_order_completion(
        _get_first_arrivals(union_by_name([previous_arrivals, new_arrivals]))
    )


def order_completion_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = build_schema(
        order_id=BIGINT,
        declared_items=BIGINT,
        received_items=BIGINT,
        completed_at=TIMESTAMP,
    )
    return KeyedTable(spark, path, schema, ["order_id"])


def start_order_completion(
    orders: DataFrame,
    items: DataFrame,
    output: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track when each order and all its declared items have arrived, in `order_completion_table(output)`.

    The declared item count comes from the order's first arrival. `completed_at` is null while items are outstanding.
    """
    return _start_order_item_upserts(
        orders.select("order_id", "num_of_item", "landed_at").dropna(subset="order_id"),
        items.select("order_id", "id", "landed_at").dropna(subset=["order_id", "id"]),
        _track_completion,
        order_completion_table(orders.sparkSession, output),
        checkpoint,
        interval,
    )

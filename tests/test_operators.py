"""Test the generic operators and market basket reports against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import bit_or, col

from tests.support import assert_rows_approx_equal, create_df, create_items_df
from tillroll.functions.id_sets import count_bitmap_ids, with_id_bitmap
from tillroll.operators import joins
from tillroll.operators.as_of import as_of_join
from tillroll.operators.components import connected_components
from tillroll.operators.rows import get_latest_per_key
from tillroll.operators.running import with_running_total
from tillroll.reports import baskets
from tillroll.schemas import STRING, TIMESTAMP, BIGINT, build_schema


def create_integer_df(spark, columns: str, rows: list[tuple]):
    return create_df(
        spark, build_schema(**dict.fromkeys(columns.split(), BIGINT)), columns, *rows
    )


def test_bitmap_counts_distinct_ids_at_word_and_int64_boundaries(spark):
    ids = [0, 1, 63, 64, 65, -1, -64, -65, 2**32, 2**32 + 64, 2**63 - 1, -(2**63)]
    df = create_integer_df(spark, "id", [(value,) for value in (*ids, *ids, None)])
    bitmap_df = (
        with_id_bitmap(df, "id").groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    assert_rows_approx_equal(bitmap_df.agg(count_bitmap_ids("bits")), [(len(ids),)])


def test_running_totals_accumulate_across_range_partitions(spark):
    group_sizes = {1: 300, 2: 1, None: 40}
    rows = [
        (group, position, position % 7 - 2)
        for group, size in group_sizes.items()
        for position in range(size)
    ]
    expected = []
    for group in group_sizes:
        group_rows = [row for row in rows if row[0] == group]
        totals = list(accumulate(weight for _, _, weight in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    df = create_integer_df(spark, "shelf position weight", rows)
    assert_rows_approx_equal(
        with_running_total(df, "weight", ["position"], ["shelf"]), expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [*zip(chain, chain[1:]), (1, 2), (2, 1), (3, 2), (7, 7)]
    expected = [(2, 1), (3, 1), *((node, 100) for node in range(101, 164))]
    assert_rows_approx_equal(
        connected_components(create_integer_df(spark, "one other", edges)), expected
    )


def test_as_of_join_matches_version_valid_at_event_time(spark):
    rng = random.Random(2)
    timestamps = [
        datetime(1969, 12, 1) + timedelta(hours=36 * step) for step in range(50)
    ]
    versions = [
        (rng.randrange(4), rng.choice(timestamps[5:45]), rng.choice(["a", "b", None]))
        for _ in range(60)
    ]
    events = [(key, ts) for key in (*range(5), None) for ts in (*timestamps, None)]

    def get_value_as_of(key: int, ts: datetime) -> str | None:
        key_versions = [
            (valid_from, value or "")
            for version_key, valid_from, value in versions
            if version_key == key
        ]
        return (
            max(
                version
                for version in key_versions
                if version[0] <= max(ts, min(key_versions)[0])
            )[1]
            or None
        )

    joined_df = as_of_join(
        create_df(spark, build_schema(key=BIGINT, at=TIMESTAMP), "key at", *events),
        create_df(
            spark,
            build_schema(key=BIGINT, since=TIMESTAMP, value=STRING),
            "key since value",
            *versions,
        ),
        key="key",
        at="at",
        since="since",
        value="value",
    )
    assert_rows_approx_equal(
        joined_df,
        [
            (key, ts, get_value_as_of(key, ts))
            for key, ts in events
            if key in range(4) and ts
        ],
    )


def test_get_latest_per_key_keeps_latest_row_and_breaks_ties_by_greatest_values(spark):
    items = create_items_df(
        spark,
        "id status landed_at",
        (1, "shipped", "2024-01-01"),
        (1, None, "2024-01-02"),
        (2, None, "2024-01-01"),
        (2, "Zebra", "2024-01-01"),
        (2, "apple", "2024-01-01"),
        (None, "lost", "2024-01-01"),
    )
    assert_rows_approx_equal(
        get_latest_per_key(items, "id").select("id", "status"),
        [(1, None), (2, "apple")],
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_filter_by_batch_keys_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    history_df = create_integer_df(
        spark, "key", [(1,), (2,), (2,), (3,), (5,), (None,)]
    )
    batch_df = create_integer_df(spark, "key", [(2,), (2,), (5,), (None,)])
    assert_rows_approx_equal(
        joins.filter_by_batch_keys(history_df, batch_df, "key"), [(2,), (2,), (5,)]
    )
    assert_rows_approx_equal(
        joins.filter_by_batch_keys(
            history_df, create_integer_df(spark, "key", []), "key"
        ),
        [],
    )


def test_salted_join_matches_unsalted_join(spark):
    df = create_integer_df(
        spark, "key row", [(row_id % 3 or None, row_id) for row_id in range(60)]
    )
    lookup_df = create_integer_df(
        spark, "key value", [(1, 10), (1, 11), (4, 40), (None, 0)]
    )
    assert_rows_approx_equal(
        joins.salted_join(df, lookup_df, "key", col("row")), df.join(lookup_df, "key")
    )


def test_pair_and_neighbour_counts_are_exact_for_large_baskets(spark):
    rng = random.Random(3)
    basket_sizes = [150, 120, 80, 80, 33, 32, *rng.choices(range(1, 6), k=80)]
    orders = [sorted(rng.sample(range(160), size)) for size in basket_sizes]
    pair_counts = Counter(pair for basket in orders for pair in combinations(basket, 2))
    rows = [
        (order, product) for order, basket in enumerate(orders) for product in basket
    ]
    items = create_items_df(
        spark, "order_id product_id", *rows, *rows[::5], (None, 1), (1, None)
    )
    assert_rows_approx_equal(
        baskets.find_product_pairs(items).select(
            "product_a", "product_b", "pair_orders"
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 3],
    )
    assert_rows_approx_equal(
        baskets.compute_product_pagerank(items, iterations=0).select(
            "product_id", "neighbours"
        ),
        Counter(product for pair in pair_counts for product in pair).items(),
    )

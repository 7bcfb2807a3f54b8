"""Product recommendations based on cohort purchases, smoothed by global popularity.

Customers whose latest purchase was the same product form a cohort (`circle`). A product's score for a customer is its
number of buyers in that cohort plus a popularity prior. Each purchase counts towards only one cohort, so the model
is linear in the number of purchases, regardless of order size.

The result is exact without cross joining customers with the catalog: for a customer with n purchases, the top k
unpurchased products are among the first n + k of the cohort ranking and of the global ranking.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from tillroll.functions.dates import is_before_date
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name, get_top_n_per_group
from tillroll.operators.running import with_running_total
from tillroll.operators.sizing import run_with_small_tasks
from tillroll.session import get_shuffle_partitions
from tillroll.storage import materialized

# Prior weight, in average customers per cohort. Keeps one purchase in a small cohort from outweighing a best seller.
_SMOOTHING_CUSTOMERS = 10
_RANKS_PER_BLOCK = 1024


def _rank_by_score(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    ranked = with_running_total(
        scores.withColumn("one", lit(1)),
        "one",
        [desc("score"), "product_id"],
        group_cols,
    )
    return ranked.select(
        *group_cols, "product_id", "score", col("running_total").alias("rank")
    )


def _generate_candidate_ranks(customers: DataFrame, k: int) -> DataFrame:
    """Generate ranks 1 to n + `k` for each customer with n purchases, in blocks distributed across tasks."""
    max_rank = col("purchases") + k
    blocks = customers.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
    )
    ranks = explode(
        sequence("first", least(col("first") + _RANKS_PER_BLOCK - 1, max_rank))
    ).alias("rank")
    repartitioned = blocks.repartition(
        get_shuffle_partitions(customers.sparkSession), "user_id", "first"
    )
    return repartitioned.select("user_id", "circle", ranks)


def _shuffle_join(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Force a sort-merge join, since both sides grow with the input and are unsafe to broadcast.

    The broadcast threshold does not help here: Spark estimates the exploded ranks at the size of the customers file.
    """
    return skew_join(df, lookup.hint("merge"), on)


def _build_recommendations(past_items: DataFrame, k: int) -> DataFrame:
    purchases = materialized(
        past_items.groupBy("user_id", "product_id").agg(
            F.max("created_at").alias("bought_at")
        )
    )
    latest_product = F.max(struct("bought_at", "product_id"))["product_id"]
    customers = materialized(
        purchases.groupBy("user_id").agg(
            latest_product.alias("circle"), count("*").alias("purchases")
        )
    )

    expected_buyers = count("*") * _SMOOTHING_CUSTOMERS / max(customers.count(), 1)
    popularity = purchases.groupBy("product_id").agg(expected_buyers.alias("score"))
    buyer_counts = (
        _shuffle_join(purchases, customers, "user_id")
        .groupBy("circle", "product_id")
        .count()
    )
    cohort_scores = _shuffle_join(buyer_counts, popularity, "product_id").withColumn(
        "score", col("score") + col("count")
    )
    ranks = _generate_candidate_ranks(customers, k)
    candidate_sources = [
        _shuffle_join(
            ranks, _rank_by_score(cohort_scores, ["circle"]), ["circle", "rank"]
        ),
        _shuffle_join(ranks, _rank_by_score(popularity), "rank"),
        purchases.withColumn("owned", lit(True)),
    ]
    candidates = (
        union_by_name(candidate_sources)
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .where(col("owned").isNull())
    )
    top_products = get_top_n_per_group(
        candidates, ["user_id"], [desc("score"), "product_id"], k, "suggestion_rank"
    )
    return top_products.select("user_id", "suggestion_rank", "product_id", "score")


def recommend_products(items: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Return each customer's `k` highest-scoring products, excluding those they bought before `cutoff`."""
    past_items = items.where(is_before_date("created_at", cutoff)).dropna(
        subset=["user_id", "product_id"]
    )
    return run_with_small_tasks(
        lambda df: _build_recommendations(df, k), past_items, groups_per_row=k + 3
    )

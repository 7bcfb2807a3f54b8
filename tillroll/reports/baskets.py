"""Market basket analysis. An order's *basket* is the set of its distinct products.

The number of pairs is quadratic in basket size, and one order may contain a large share of all items. Pair
generation therefore skips each product's largest baskets above `SLICE_SIZE`; their contribution is looked up or
counted instead. The remaining baskets are split into slices of about `SLICE_SIZE` products to distribute the
work across tasks. Every basket is accounted for and all results are exact.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillroll.functions.measures import as_double, coalesce_zero, safe_divide
from tillroll.functions.parsing import join_distinct_names
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import union_by_name, get_top_n_per_group
from tillroll.reports.category import catalog_sales
from tillroll.session import get_shuffle_partitions
from tillroll.storage import materialized

SLICE_SIZE = 32


def _get_basket_products(items: DataFrame) -> DataFrame:
    has_keys = col("order_id").isNotNull() & col("product_id").isNotNull()
    return items.where(has_keys).select("order_id", "product_id").distinct()


def _filter_multi_product_baskets(basket_products: DataFrame) -> DataFrame:
    """Keep rows from baskets with at least two products and add `basket_size`."""
    basket_sizes = basket_products.groupBy("order_id").agg(
        count("*").alias("basket_size")
    )
    return materialized(
        skew_join(
            basket_products, basket_sizes.where(col("basket_size") > 1), "order_id"
        )
    )


def _get_top_large_baskets(
    basket_products: DataFrame, max_per_product: int
) -> DataFrame:
    large_baskets = basket_products.where(col("basket_size") > SLICE_SIZE)
    return get_top_n_per_group(
        large_baskets,
        ["product_id"],
        [desc("basket_size"), "order_id"],
        max_per_product,
        "rank",
    ).drop("rank")


def _generate_cooccurrences(
    basket_products: DataFrame, skipped: DataFrame
) -> DataFrame:
    """Return one (`product_id`, `partner_id`) row per shared basket, excluding the product's `skipped` baskets."""
    is_large = col("basket_size") > SLICE_SIZE
    included = union_by_name(
        [
            basket_products.where(~is_large),
            basket_products.where(is_large).join(
                skipped, ["order_id", "product_id"], "anti"
            ),
        ]
    )
    num_slices = ceil(col("basket_size") / SLICE_SIZE)
    replicated = included.select(
        "order_id",
        "product_id",
        explode(sequence(lit(0), num_slices - 1)).alias("slice"),
    )
    partners = basket_products.select(
        "order_id",
        pmod(xxhash64("product_id"), num_slices).alias("slice"),
        col("product_id").alias("partner_id"),
    )
    pairs = skew_join(replicated, partners, ["order_id", "slice"])
    return pairs.where(col("product_id") != col("partner_id")).select(
        "product_id", "partner_id"
    )


def _get_large_basket_partners(basket_products: DataFrame) -> DataFrame:
    return basket_products.where(col("basket_size") > SLICE_SIZE).select(
        "order_id", col("product_id").alias("partner_id")
    )


def find_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` baskets, with their lift.

    Uses prefix filtering. Products in fewer baskets cannot qualify. For the rest, pair generation skips up to
    `min_orders - 1` baskets each: a qualifying pair must still co-occur in another basket, and its count is
    then completed by a lookup in the skipped ones.
    """
    all_basket_products = materialized(_get_basket_products(items))
    basket_count = all_basket_products.select("order_id").distinct().count()
    frequent_products = (
        all_basket_products.groupBy("product_id")
        .agg(count("*").alias("orders"))
        .where(col("orders") >= min_orders)
    )
    basket_products = _filter_multi_product_baskets(
        skew_join(all_basket_products, frequent_products, "product_id", "semi")
    )
    skipped = _get_top_large_baskets(basket_products, min_orders - 1)

    candidate_pairs = (
        _generate_cooccurrences(basket_products, skipped)
        .where(col("product_id") < col("partner_id"))
        .groupBy("product_id", "partner_id")
        .agg(count("*").alias("met"))
    )
    skipped_ids = skipped.groupBy("product_id").agg(
        collect_list("order_id").alias("skipped")
    )
    lookups = (
        skew_join(candidate_pairs, skipped_ids, "product_id", "left")
        .where(col("met") + coalesce_zero(array_size("skipped")) >= min_orders)
        .withColumn("order_id", explode_outer("skipped"))
    )
    large_basket_partners = _get_large_basket_partners(basket_products).withColumn(
        "found", lit(1)
    )
    pairs = (
        skew_join(lookups, large_basket_partners, ["order_id", "partner_id"], "left")
        .groupBy(
            col("product_id").alias("product_a"), col("partner_id").alias("product_b")
        )
        .agg((F.max("met") + count("found")).alias("pair_orders"))
        .where(col("pair_orders") >= min_orders)
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent_products.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    lift = safe_divide(
        as_double("pair_orders") * basket_count, as_double("orders_a") * col("orders_b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        lift.alias("lift"),
    )


def _compute_basket_signatures(large_baskets: DataFrame) -> DataFrame:
    """Hash each product's set of large baskets into a 128-bit signature (`kind`), shared by products with equal sets."""
    hash_parts = (
        lpad(F.hex(bit_xor(xxhash64("order_id", lit(salt)))), 16, "0")
        for salt in (0, 1)
    )
    return materialized(
        large_baskets.groupBy("product_id").agg(concat(*hash_parts).alias("kind"))
    )


def _count_neighbours(basket_products: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours: those in its large baskets plus those found only in small ones.

    Large baskets are paired by signature rather than by product, so orders that share a whole catalog generate no pairs.
    A signature's count combines the size of its skipped basket with the sizes of signatures that co-occur only elsewhere.
    """
    is_large = col("basket_size") > SLICE_SIZE
    signatures = _compute_basket_signatures(basket_products.where(is_large))
    with_signatures = skew_join(
        basket_products.where(is_large), signatures, "product_id"
    ).select("order_id", "kind", "basket_size")
    basket_signatures = _filter_multi_product_baskets(
        with_signatures.distinct().toDF("order_id", "product_id", "reach")
    )
    skipped = _get_top_large_baskets(basket_signatures, 1).select(
        "product_id", "order_id", "reach"
    )

    def exclude_skipped_basket_pairs(pairs: DataFrame) -> DataFrame:
        with_skipped = skew_join(pairs, skipped.drop("reach"), "product_id", "left")
        return skew_join(
            with_skipped,
            _get_large_basket_partners(basket_signatures),
            ["order_id", "partner_id"],
            "anti",
        )

    signature_sizes = signatures.groupBy("kind").agg(count("*").alias("reach"))
    signature_pairs = materialized(
        exclude_skipped_basket_pairs(
            _generate_cooccurrences(basket_signatures, skipped).distinct()
        ).drop("order_id")
    )
    partner_sizes = skew_join(
        signature_pairs, signature_sizes.toDF("partner_id", "elsewhere"), "partner_id"
    )
    neighbours_per_signature = (
        union_by_name(
            [signature_sizes.toDF("product_id", "reach"), skipped, partner_sizes]
        )
        .groupBy(col("product_id").alias("kind"))
        .agg(
            (F.max("reach") - 1 + coalesce_zero(F.sum("elsewhere"))).alias("neighbours")
        )
    )

    # A pair from a small basket is already counted if its signatures are equal or share a large basket.
    small_basket_pairs = (
        _generate_cooccurrences(
            basket_products.where(~is_large), basket_products.limit(0)
        )
        .distinct()
        .toDF("product", "partner")
    )
    for side in ("product", "partner"):
        small_basket_pairs = skew_join(
            small_basket_pairs, signatures.toDF(side, f"{side}_id"), side, "left"
        )
    candidate_pairs = exclude_skipped_basket_pairs(
        small_basket_pairs.where(
            coalesce(col("product_id") != col("partner_id"), lit(True))
        )
    )
    uncounted_pairs = skew_join(
        candidate_pairs, signature_pairs, ["product_id", "partner_id"], "anti"
    )
    partial_counts = [
        skew_join(signatures, neighbours_per_signature, "kind"),
        uncounted_pairs.select(
            col("product").alias("product_id"), lit(1).alias("neighbours")
        ),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("product_id")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def compute_product_pagerank(
    items: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over products, where an edge's weight is the number of shared baskets.

    The product graph is never built. Each product contributes its score divided by its total weight to each of
    its baskets, then receives those baskets' totals minus its own contributions. An iteration is therefore
    linear in the number of (basket, product) rows.
    """
    basket_products = _filter_multi_product_baskets(_get_basket_products(items))
    edges = basket_products.select("order_id", "product_id")
    nodes = materialized(
        basket_products.groupBy("product_id").agg(
            count("*").alias("baskets"),
            F.sum(col("basket_size") - 1).alias("total_weight"),
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    scores = nodes.withColumn("score", lit(uniform_score))
    contribution = col("score") / col("total_weight")
    next_score = (1 - damping) * uniform_score + damping * (
        col("received") - col("baskets") * contribution
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("baskets", "total_weight", "score")
    ]
    for _ in range(iterations):
        outgoing = skew_join(
            edges,
            scores.select("product_id", contribution.alias("payment")),
            "product_id",
        )
        basket_totals = outgoing.groupBy("order_id").agg(
            F.sum("payment").alias("collected")
        )
        incoming = skew_join(edges, basket_totals, "order_id")
        product_totals = (
            union_by_name([scores, incoming])
            .groupBy("product_id")
            .agg(*passthrough_aggs, F.sum("collected").alias("received"))
        )
        scores = materialized(
            product_totals.withColumn("score", next_score).drop("received")
        )
    return scores.join(_count_neighbours(basket_products), "product_id").select(
        "product_id", "neighbours", "total_weight", "score"
    )


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_support: Fraction = Fraction("0.005"),
    min_orders: int = 5,
) -> DataFrame:
    """Find category sets that occur in at least a `min_support` fraction of orders and at least `min_orders` orders."""
    sales = catalog_sales(
        items.where(col("order_id").isNotNull()),
        products.where(col("category").isNotNull()),
        "category",
    )
    # collect_set merges partial sets, so its size is bounded by the number of categories regardless of order size.
    baskets = materialized(
        sales.groupBy("order_id")
        .agg(collect_set("category").alias("items"))
        .drop("order_id")
    )
    basket_count = baskets.count()
    min_count = max(math.ceil(min_support * basket_count), min_orders)
    # FP-growth rounds minSupport * count up; subtracting 0.5 ensures that the result is exactly min_count.
    adjusted_support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    num_partitions = get_shuffle_partitions(items.sparkSession)
    frequent_itemsets = (
        FPGrowth(minSupport=adjusted_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return frequent_itemsets.where(col("freq") >= min_count).select(
        join_distinct_names(col("items")).alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        safe_divide("freq", lit(basket_count)).alias("support"),
    )

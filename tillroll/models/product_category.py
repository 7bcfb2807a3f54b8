"""Category prediction for new and uncategorised products, whose revenue would otherwise be rejected."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    mode,
    regexp_extract_all,
    size,
    struct,
    trim,
)

from tillroll.functions.dates import is_before_date
from tillroll.operators.joins import skew_join
from tillroll.operators.rows import get_max_row_per_key
from tillroll.schemas import PRODUCTS, STRING, TIMESTAMP
from tillroll.storage import materialized

# Additive smoothing applied to every (category, term) count.
_SMOOTHING = 0.1


def _get_first_listings(products: DataFrame) -> DataFrame:
    negated_landed_at = lit("1970-01-01").cast(TIMESTAMP) - col("landed_at")
    tiebreakers = [name for name in PRODUCTS.columns if name != "id"]
    return get_max_row_per_key(
        products.withColumn("earliness", negated_landed_at),
        "id",
        ["earliness", *tiebreakers, "landed_at"],
    )


def _extract_terms() -> Column:
    """Extract name tokens, the brand, and log2 cost and price buckets. Name tokens containing digits are skipped."""
    words = regexp_extract_all(
        lower(coalesce("name", lit(""))), lit(r"(?U)\b[\p{L}\p{M}]++\b"), 0
    )
    buckets = (
        concat_ws(":", lit(name), floor(log2(name)).cast(STRING))
        for name in ("cost", "retail_price")
    )
    return concat(
        words, array(concat_ws(":", lit("brand"), lower(trim("brand"))), *buckets)
    )


def _likeliest(predict_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each product's highest-scoring category among those that share a term with it."""
    terms = explode("terms").alias("term")
    term_counts = materialized(
        train_df.select("category", terms).groupBy("category", "term").count()
    )
    vocabulary = term_counts.select("term").distinct()
    unseen_log_prob = log(
        _SMOOTHING / (F.sum(size("terms")) + _SMOOTHING * vocabulary.count())
    )
    categories = train_df.groupBy("category").agg(
        log(count("*")).alias("prior"), unseen_log_prob.alias("unseen")
    )

    matched_terms = skew_join(
        predict_df.select("product_id", terms), vocabulary, "term", "semi"
    )
    likelihood_gains = (
        skew_join(matched_terms, term_counts, "term")
        .groupBy("product_id", "category")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).alias("gain"))
        .join(
            matched_terms.groupBy("product_id").agg(count("*").alias("clues")),
            "product_id",
        )
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(col("prior") + col("clues") * col("unseen") + col("gain"), 9)
    best_category = F.max(struct(score, "category"))["category"].alias("likeliest")
    return (
        skew_join(likelihood_gains, categories, "category")
        .groupBy("product_id")
        .agg(best_category)
    )


def predict_categories(products: DataFrame, cutoff: date) -> DataFrame:
    """Train naive Bayes on the categorised products first listed before `cutoff`, and classify all others.

    The model is a table of (category, term) counts applied with a join, so rare terms do not need to be pruned.
    Products with no known terms fall back to the most common category.
    """
    listings = materialized(
        _get_first_listings(products).select(
            col("id").alias("product_id"),
            "category",
            array_distinct(_extract_terms()).alias("terms"),
            (is_before_date("landed_at", cutoff) & col("category").isNotNull()).alias(
                "trains"
            ),
        )
    )
    train_df = listings.where("trains")
    predict_df = listings.where(~col("trains"))
    (most_common,) = train_df.agg(mode("category", deterministic=True)).first()
    return predict_df.join(
        _likeliest(predict_df, train_df), "product_id", "left"
    ).select(
        "product_id",
        col("category").alias("known_category"),
        coalesce("likeliest", lit(most_common)).alias("predicted_category"),
    )

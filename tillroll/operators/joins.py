"""Joins for skewed keys and for looking up a small batch in a large history table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
)

# Five million 64-bit keys make a hash table of about 200 MB.
MAX_BROADCAST_KEYS = 5_000_000


def _forget_partitioning(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.withColumns({key: expr(f"greatest({key}, {key})") for key in keys})


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that tolerates arbitrary key skew in `rows`, including null keys.

    Spark broadcasts `lookup` if it is small enough. Otherwise, adaptive query execution (AQE) splits skewed
    partitions across tasks, but only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. Grouping `lookup` by the join key just before the join, or grouping the result by it,
    would silently disable this. Wrapping the keys in an identity expression keeps both conditions true.
    """
    join_keys = [on] if isinstance(on, str) else on
    return _forget_partitioning(
        rows.join(_forget_partitioning(lookup, join_keys), join_keys, how), join_keys
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: str, spread_by: Column, num_salts: int = 32
) -> DataFrame:
    """Perform an inner equi-join, salting each key of `rows` into `num_salts` buckets by a hash of `spread_by`.

    Intended for stateful streaming queries, which run without AQE. Replicates `lookup` `num_salts` times.
    """
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated_lookup, [on, "_salt"]).drop("_salt")


def filter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str, kind: str | None = None
) -> DataFrame:
    """Return the rows of `history` whose `key` occurs in `batch`.

    The batch's key range is pushed down to the Parquet scan, which skips older row groups when keys increase over
    time. `kind` optionally names a low-cardinality column that must also match, with a separate range per value.
    The keys are broadcast if their estimated size is small enough, to avoid shuffling `history`.
    """
    kind_cols = [kind] if kind else []
    keys = batch.select(*kind_cols, key).dropna()
    key_size_words = (
        ceil(octet_length(key) / 8) if dict(keys.dtypes)[key] == "string" else lit(1)
    )
    ranges = keys.groupBy(*kind_cols).agg(
        F.sum(key_size_words).alias("words"),
        F.min(key).alias("low"),
        F.max(key).alias("high"),
    )
    in_range, total_size = lit(False), 0
    for row in ranges.dropna().collect():
        matches_kind = col(kind) == row[kind] if kind else lit(True)
        in_range = in_range | matches_kind & col(key).between(row.low, row.high)
        total_size = total_size + row.words
    if total_size <= MAX_BROADCAST_KEYS:
        return history.where(in_range).join(broadcast(keys), keys.columns, "semi")
    return skew_join(history.where(in_range), keys.distinct(), keys.columns, "semi")

"""Row-level operators for unions, deduplication, top-N selection and clustering."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_max_row_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the maximum row for each non-null key, ordered by the `order_by` columns with nulls lowest.

    Uses an aggregate instead of a window, so duplicates of a hot key are reduced before the shuffle.
    """
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(*order_by)).alias("greatest"))
        .select(key, "greatest.*")
    )


def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row by `landed_at` per non-null key, breaking ties by the greatest values in column order."""
    tiebreakers = [name for name in df.columns if name not in (key, "landed_at")]
    return get_max_row_per_key(df, key, ["landed_at", *tiebreakers]).select(*df.columns)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each group to `n` rows per task before the shuffle, so no task sorts an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def cluster_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition and sort by `keys` to enable Parquet data skipping. Hot keys are split by a row hash."""
    return df.repartitionByRange(*keys, F.hash(*df.columns)).sortWithinPartitions(*keys)


def get_first_n_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows ordered by `keys` (nulls first), numbered from 1 in `row_no`."""
    return (
        df.orderBy(*keys)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*keys)).alias("row_no"), "*")
    )

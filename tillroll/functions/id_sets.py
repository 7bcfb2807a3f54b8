"""Bitmaps for exact distinct counts of integer IDs, using one bit per ID in 64-bit words.

A regular distinct count shuffles one row per group and ID. Order and item IDs are assigned sequentially,
so a day's IDs are clustered and up to 64 of them share a word. Grouping by word and merging with `bit_or`
is still exact, but does most of the aggregation before the shuffle. Sparse IDs each occupy their own word,
in which case the cost matches a regular distinct count.

A null ID has a null word index and sets no bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, bitwise_not, expr, shiftright

from tillroll.functions.measures import coalesce_zero


def with_id_bitmap(df: DataFrame, id_col: str) -> DataFrame:
    """Add `word`, the ID's word index, and `bits`, a mask with only that ID's bit set."""
    return df.withColumns(
        {
            "word": shiftright(id_col, 6),
            "bits": expr(f"shiftleft(1L, int({id_col} & 63))"),
        }
    )


def bitmap_word_aggregates() -> list[Column]:
    """Return the aggregates that merge one word's rows: bitwise OR of `bits`, sums of `revenue` and `returned`."""
    return [
        bit_or("bits").alias("bits"),
        F.sum("revenue").alias("revenue"),
        F.sum("returned").alias("returned"),
    ]


def bitmap_difference(bits: Column, other_bits: Column) -> Column:
    """Return the bits set in `bits` but not in `other_bits`, treating a null `other_bits` as empty."""
    return bits.bitwiseAND(bitwise_not(coalesce_zero(other_bits)))


def count_bitmap_ids(bits: Column | str) -> Column:
    """Return an aggregate that counts the IDs in a group. Each word must appear at most once per group."""
    return coalesce_zero(F.sum(bit_count(bits)))

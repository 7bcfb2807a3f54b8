"""Running totals over groups of any size, used for global ranks, cumulative shares and exact quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from tillroll.storage import materialized


def with_running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `weight_col` within each group, and `group_total`.

    `order_by` must be unique within a group. A plain window would sort each group in a single task. Instead, rows
    are range-partitioned, each range is summed independently, and only the per-range totals are combined.
    Range boundaries are sampled, so the partitioned rows are materialized to keep both reads consistent.
    """
    partitioned = materialized(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_range", struct(*group, spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*(col("_range")[name] for name in group))
    preceding_ranges = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            "_range",
            coalesce(F.sum("_weight").over(preceding_ranges), lit(0)).alias("_offset"),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_offset") + F.sum(weight_col).over(cumulative_window)
    return partitioned.join(offsets, "_range").select(
        *df.columns, running_total.alias("running_total"), "group_total"
    )

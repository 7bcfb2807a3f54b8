"""Task sizing for jobs that hold several aggregation groups in memory per input row.

Spark sizes tasks by compressed bytes: 128 MB of a file, or 64 MB of a shuffle. That can be millions of narrow rows,
and gigabytes of aggregation state in such a job. This module scales the number of tasks with the input instead of
their size. The job's query plan is unchanged, so hot keys are still partially aggregated before each shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillroll.session import settings, get_shuffle_partitions
from tillroll.storage import materialized

TASK_ROWS = 600_000
TASK_BYTES = 16 << 20


def _repartition_by_row_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return `rows` in partitions of at most about `TASK_ROWS`, and the row count. Scans cannot split a row group."""
    partition_sizes = rows.groupBy(spark_partition_id()).count()
    total_rows, max_size = (
        size or 0
        for size in partition_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    return (
        rows.repartition(math.ceil(total_rows / TASK_ROWS))
        if max_size > TASK_ROWS
        else rows
    ), total_rows


def key_groups_fit_in_task(rows: DataFrame, key: str) -> bool:
    """Return whether every value of `key`, including null, has at most `TASK_ROWS` rows."""
    return rows.groupBy(key).count().where(col("count") > TASK_ROWS).isEmpty()


def run_with_small_tasks(
    job: Callable[..., DataFrame], *tables: DataFrame, groups_per_row: int
) -> DataFrame:
    """Materialize `job(*tables)` to a scratch table, temporarily lowering the session's task size settings."""
    spark = tables[0].sparkSession
    task_size_conf = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES // 2,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": TASK_BYTES // 16,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": TASK_BYTES,
    }
    with settings(spark, task_size_conf):
        inputs, row_counts = zip(*map(_repartition_by_row_count, tables))
        num_partitions = max(
            get_shuffle_partitions(spark),
            math.ceil(sum(row_counts) * groups_per_row / TASK_ROWS),
        )
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return materialized(job(*inputs))

"""Rebuild a streaming job's tables by replaying historical data, unmodified and in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import build_time_range_filters
from tillroll.session import (
    get_default_parallelism,
    get_unset_defaults,
    settings,
    run_concurrently,
)
from tillroll.storage import create_scratch_folder
from tillroll.streaming.runner import read_parquet_stream


def replay(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery],
    stops: Sequence[date],
    time: str = "landed_at",
) -> None:
    """Replay each table as an input stream to a streaming job, restarting the job at each date in `stops`."""
    spark = tables[0].sparkSession
    tables_by_dir = {create_scratch_folder(spark): df for df in tables}
    for time_filter in build_time_range_filters(time, stops):
        write_tasks = [
            (source_dir, df.where(time_filter))
            for source_dir, df in tables_by_dir.items()
        ]
        run_concurrently(
            spark,
            lambda task: task[1].write.parquet(task[0], mode="append"),
            write_tasks,
        )
        # State partitions are never coalesced at runtime, so default to one per core unless explicitly configured.
        with settings(
            spark,
            get_unset_defaults(
                spark, {"spark.sql.shuffle.partitions": get_default_parallelism(spark)}
            ),
        ):
            query = start_job(
                *(
                    read_parquet_stream(spark, source_dir, df.schema)
                    for source_dir, df in tables_by_dir.items()
                )
            )
        query.awaitTermination()

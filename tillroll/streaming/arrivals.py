"""Watch the three CSV folders and refresh both KPI tables when new files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.loading import LoadedTables
from tillroll.plans.refresh import publish_loads
from tillroll.schemas import TABLE_SPECS
from tillroll.session import create_child_session
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.landing import LandingArea
from tillroll.sources.pieces import (
    FILE_SOURCE_OPTIONS,
    escape_glob,
    small_file_settings,
)
from tillroll.streaming.runner import UNLIMITED_FILE_AGE, start

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_refresh_on_arrival(
    area: LandingArea,
    tables: LoadedTables,
    store: KpiStore,
    checkpoint: str,
    interval: str | None = None,
    files_per_batch: int = 100_000,
) -> StreamingQuery:
    """Start a query that loads each micro-batch of new files into `tables` and recomputes the affected dates.

    The stream contains only file names, oldest first. Content is read by the batch reader, which resolves
    columns per file, and the ledger prevents a replayed batch from loading a file twice. Files must be
    written atomically and never modified; otherwise use `refresh_from_folders`.
    """
    stream_session = create_child_session(area.spark, small_file_settings(area.spark))
    folders = ",".join(spec.name for spec in TABLE_SPECS)
    new_files = (
        stream_session.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
            **FILE_SOURCE_OPTIONS,
        )
        .load(f"{escape_glob(area.base)}/{{{folders}}}")
        .select(area.key_of_path())
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        tables.load_new(area, area.look_up(batch_df).dropna())
        publish_loads(tables, store)

    return start(
        stream_session,
        new_files.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )

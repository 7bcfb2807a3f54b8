"""The landing archive: a table with the key, arrival time and full content of every landed object."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, regexp_count

from tillroll.schemas import TABLE_SPECS, TableSpec
from tillroll.session import run
from tillroll.sources import file_tasks
from tillroll.sources.landing import (
    DEFAULT_BASE,
    LandingArea,
    table_name_from_key,
    with_header,
)
from tillroll.sources.tables import read_archive
from tillroll.storage import create_folder, qualify_path, create_scratch_folder

# Matches the start of a non-blank line, ignoring a byte-order mark at the start of the file.
_NON_BLANK_LINE_PATTERN = r"(?:\A\x{FEFF}?+|\n)(?! *+\r?(?:\n|\z))"


def get_data_files(archive: DataFrame, base_name: str = DEFAULT_BASE) -> DataFrame:
    """Return the archived data files with `table_name`, `header` (null if missing) and a `records` count."""
    files = archive.withColumn("table_name", table_name_from_key(base_name)).where(
        col("table_name").isNotNull()
    )
    line_count = regexp_count("content", lit(_NON_BLANK_LINE_PATTERN)).cast("long")
    return with_header(files, "content").withColumn(
        "records", greatest(line_count - 1, lit(0))
    )


def restore_archive(archive: DataFrame, root: str | None = None) -> LandingArea:
    """Restore each archived data file byte for byte to `<root>/<object_key>` and return the landing area.

    Non-data objects go to a separate folder under the root, since their keys may collide with folders or escape
    the root. Writes run on the executors and are idempotent, so task retries are safe. `root` defaults to a
    scratch folder. All three table folders are created if missing.
    """
    spark = archive.sparkSession
    area = LandingArea(
        spark,
        qualify_path(spark, root) if root else create_scratch_folder(spark),
        others_aside=True,
    )
    objects = archive.select(area.path_of_key().alias("object_key"), "content")
    run(
        objects.mapInArrow(
            partial(file_tasks.write_files, area.root), "object_key string"
        )
    )
    for spec in TABLE_SPECS:
        create_folder(spark, area.folder(spec))
    return area


def restore_landing_area(
    spark: SparkSession, data_dir: str, spec: TableSpec | None = None
) -> LandingArea:
    """Restore the landing archive in `data_dir` to a scratch folder, optionally for a single table."""
    archive = read_archive(spark, data_dir)
    if spec is not None:
        archive = archive.where(
            col("object_key").startswith(f"{DEFAULT_BASE}/{spec.name}/")
        )
    return restore_archive(archive)

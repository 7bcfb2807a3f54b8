"""Read a table's files as bounded-size splits (indexed by `piece`), each starting with its file's header.

Most files fit in one split. Larger files are split at line boundaries and distributed across tasks according to
their size. In both cases each byte is read once, and every split can be parsed independently.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, unix_micros, xxhash64

from tillroll.schemas import TABLE_SPECS, TableSpec
from tillroll.session import (
    Result,
    get_default_parallelism,
    get_unset_defaults,
    settings,
    run_concurrently,
)
from tillroll.sources import file_tasks
from tillroll.sources.landing import LandingArea, table_name_from_key

_SPLITS_PER_TASK = 16
_FILES_PER_TASK = 1024

# Recursive lookup disables partition discovery, which an unexpected folder like `day=1` would otherwise trigger.
FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def small_file_settings(spark: SparkSession) -> dict[str, object]:
    """Return Spark settings tuned for many small files, omitting any that are already set.

    By default Spark packs at most 32 files into a task and uses a separate listing task for each file in a batch.
    """
    defaults = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_default_parallelism(
            spark
        ),
    }
    return get_unset_defaults(spark, defaults)


def for_each_table(
    spark: SparkSession, action: Callable[[TableSpec], Result]
) -> list[Result]:
    """Run a CSV-reading action for all three tables concurrently, with the small-file settings applied."""
    with settings(spark, small_file_settings(spark)):
        return run_concurrently(spark, action, TABLE_SPECS)


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _read_listed_files(area: LandingArea, files: DataFrame) -> DataFrame:
    """Read each listed file by name on the executors, including empty files."""
    split_index_expr = (
        f"explode(sequence(0, greatest(size - 1, 0) div {area.piece_bytes})) AS piece"
    )
    splits = files.selectExpr("object_key", "size", "modified_ns", split_index_expr)
    num_files, total_bytes = files.agg(count("*"), F.sum("size")).first()
    if not num_files:
        return splits.limit(0).withColumn("content", lit(b""))
    num_full_splits = total_bytes // area.piece_bytes
    num_tasks = max(
        math.ceil(num_full_splits / _SPLITS_PER_TASK + num_files / _FILES_PER_TASK),
        get_default_parallelism(area.spark),
    )
    return splits.repartition(
        min(num_tasks, num_files + num_full_splits), "object_key", "piece"
    ).mapInArrow(
        partial(file_tasks.add_piece_contents, area.root, area.piece_bytes),
        f"{splits.schema.toDDL()}, content binary",
    )


def _read_folder(area: LandingArea, spec: TableSpec) -> DataFrame:
    """Read a table's folder, using Spark's binary file source for single-split files.

    That source evaluates `_metadata` filters without opening the files.
    """
    # Hadoop's local file system cannot open file names containing a colon, which is common in timestamps.
    is_single_split = f"_metadata.file_size <= {area.piece_bytes} AND _metadata.file_path NOT RLIKE ':[^/]*$'"
    files = (
        area.spark.read.load(
            escape_glob(area.folder(spec)), "binaryFile", **FILE_SOURCE_OPTIONS
        )
        .where(f"_metadata.file_path RLIKE '/{spec.name}/[^/]+$'")
        .select(
            area.key_of_path(),
            col("length").alias("size"),
            (unix_micros("modificationTime") * 1000).alias("modified_ns"),
            lit(0).cast("long").alias("piece"),
            "content",
            expr(is_single_split).alias("is_one_piece"),
        )
        .where(table_name_from_key(area.base_name) == spec.name)
    )
    return (
        files.where("is_one_piece")
        .drop("is_one_piece")
        .union(_read_listed_files(area, files.where("NOT is_one_piece")))
    )


def read_pieces(
    area: LandingArea, spec: TableSpec, listing: DataFrame | None = None
) -> DataFrame:
    """Read the splits of all of a table's files, or only of those in `listing`. Empty files produce no splits.

    Returns `object_key`, `modified_at` in UTC, the zero-based split index `piece`, and `content`.
    Reading fails if a listed file is missing or has changed size, regardless of the number of files.
    """
    if listing is None:
        splits = _read_folder(area, spec)
    else:
        splits = _read_listed_files(
            area, listing.where(col("table_name") == spec.name)
        ).where("size > 0")
    modified_at_utc = "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * (modified_ns div 1000000)"
    return splits.selectExpr(
        "object_key",
        f"{modified_at_utc} AS modified_at",
        "piece",
        "string(content) AS content",
    )


def compute_line_offsets(splits: DataFrame) -> DataFrame:
    """Compute the offset from split-relative to file-relative line numbers for every split after the first.
    Requires the `line_endings` and `header_line_no` columns."""
    cumulative_window = Window.partitionBy("object_key").orderBy("piece")
    lines_after_header = col("line_endings") - col("header_line_no")
    next_split = (col("piece") + 1).alias("piece")
    return splits.select(
        "object_key",
        next_split,
        F.sum(lines_after_header).over(cumulative_window).alias("lines_before"),
    )


def file_digests(area: LandingArea, listing: DataFrame) -> DataFrame:
    """Return the `object_key` and a 64-bit content `digest` for each listed file."""
    digest = bit_xor(xxhash64("piece", "content")).alias("digest")
    return _read_listed_files(area, listing).groupBy("object_key").agg(digest)

"""List the data files in the landing area and read their headers.

A *data file* is `<base>/<table>/<name>.csv`, where the name does not start with `_` or `.`. These three
segments form its *object key*. A file listing is a DataFrame with `LISTING_SCHEMA`; size and
modification time identify the version of a file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    sha2,
    substr,
    when,
)

from tillroll.functions.parsing import extract_header_line, split_fields
from tillroll.schemas import TABLE_SPECS, STRING, BIGINT, TableSpec, build_schema
from tillroll.session import get_default_parallelism, run
from tillroll.sources import file_tasks
from tillroll.storage import exists, qualify_path

DEFAULT_BASE = "Data"
LISTING_SCHEMA = build_schema(
    object_key=STRING, table_name=STRING, size=BIGINT, modified_ns=BIGINT
)
SPLIT_BYTES = 8 * 2**20


def table_name_from_key(base_name: str | None = DEFAULT_BASE) -> Column:
    """Extract the table name from `object_key`; null unless it is a data file under `base_name` (any base if None)."""
    table_pattern = "|".join(spec.name for spec in TABLE_SPECS)
    pattern = rf"^{re.escape(base_name) if base_name else '[^/]+'}/({table_pattern})/[^/_.][^/]*\.csv\z"
    return nullif(regexp_extract("object_key", pattern, 1), lit(""))


def is_valid_path_key() -> Column:
    """Check that `object_key` is a safe relative path, with no NUL character and no empty, `.` or `..` segment."""
    return ~concat(lit("/"), "object_key").rlike(r"//|/\.\.?(/|\z)|\x00")


def _fallback_path() -> Column:
    """Hash `object_key` into a unique path, since keys like `a` and `a/b` collide outside an object store."""
    return concat(lit("_other_objects/"), sha2("object_key", 256))


def with_header(files: DataFrame, content_expr: str) -> DataFrame:
    """Add a `header` array with the column names parsed from `content_expr`, or null if there is no header."""
    names = when(col("header_line") != "", split_fields("header_line"))
    return (
        files.withColumn("header_line", extract_header_line(content_expr))
        .withColumn("header", names)
        .drop("header_line")
    )


@dataclass(frozen=True)
class LandingArea:
    """A base folder with one subfolder per exported table. Object keys are relative to its parent, `root`.

    Files larger than `piece_bytes` are read in parallel, in splits of that size. If `others_aside` is set,
    non-data objects are stored under a hash of their key, as in a restored archive.
    """

    spark: SparkSession
    root: str
    base_name: str = DEFAULT_BASE
    piece_bytes: int = SPLIT_BYTES
    others_aside: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, base: str, piece_bytes: int = SPLIT_BYTES
    ) -> LandingArea:
        root, base_name = qualify_path(spark, base).rsplit("/", 1)
        if not base_name:
            raise ValueError(f"{base} is the top of a file system, not a base folder")
        return cls(spark, root, base_name, piece_bytes)

    @property
    def base(self) -> str:
        return f"{self.root}/{self.base_name}"

    def folder(self, spec: TableSpec) -> str:
        return f"{self.base}/{spec.name}"

    def key_of_path(self) -> Column:
        """Derive `object_key` from the `path` column of Spark's binary file source."""
        return substr("path", lit(len(self.root) + 2)).alias("object_key")

    def path_of_key(self) -> Column:
        """Map `object_key` to a path relative to the root, or to an empty string if it has no valid path."""
        if self.others_aside:
            return when(
                is_valid_path_key() & table_name_from_key(None).isNotNull(),
                col("object_key"),
            ).otherwise(_fallback_path())
        return when(is_valid_path_key(), col("object_key")).otherwise("")

    def require_folders(self) -> None:
        missing = [
            self.folder(spec)
            for spec in TABLE_SPECS
            if not exists(self.spark, self.folder(spec))
        ]
        if missing:
            raise FileNotFoundError(f"no such folder: {', '.join(missing)}")

    def listing(self, ignored: file_tasks.ErrorTypes = ()) -> DataFrame:
        """List all data files, including empty ones. Skip folders that are missing or raise an `ignored` error.

        Executors list the folders again on every evaluation; materialize the result for a stable snapshot.
        """
        keys = lit([f"{self.base_name}/{spec.name}" for spec in TABLE_SPECS])
        folders = self.spark.range(len(TABLE_SPECS), numPartitions=len(TABLE_SPECS))
        files = folders.select(
            get(keys, col("id").cast("int")).alias("object_key")
        ).mapInArrow(
            partial(file_tasks.list_folders, self.root, ignored),
            "object_key string, size long, modified_ns long",
        )
        return (
            files.withColumn("table_name", table_name_from_key(self.base_name))
            .select(LISTING_SCHEMA.names)
            .dropna()
        )

    def look_up(self, objects: DataFrame) -> DataFrame:
        """Add `table_name` for each `object_key`, plus `size` and `modified_ns` if the object exists."""
        paths_df = objects.withColumn("path", self.path_of_key())
        metadata_df = paths_df.mapInArrow(
            partial(file_tasks.add_versions, self.root),
            f"{paths_df.schema.toDDL()}, size long, modified_ns long",
        )
        return metadata_df.drop("path").withColumn(
            "table_name", table_name_from_key(self.base_name)
        )

    def with_headers(
        self, files: DataFrame, ignored: file_tasks.ErrorTypes = ()
    ) -> DataFrame:
        """Add each file's `header`, or null if it has none or reading it raises an `ignored` error.

        Only the first block of each file is read, so the cost scales with file count rather than file size.
        """
        heads = self._spread(files).mapInArrow(
            partial(file_tasks.add_heads, self.root, ignored),
            f"{files.schema.toDDL()}, head binary",
        )
        return with_header(heads, "string(head)").drop("head")

    def copy(self, files: DataFrame, folder: str) -> None:
        """Copy each file to `<folder>/<object_key>` on the executors."""
        task = partial(
            file_tasks.copy_files, self.root, qualify_path(self.spark, folder)
        )
        manifest = files.select("object_key", col("object_key").alias("target_key"))
        run(self._spread(manifest).mapInArrow(task, "object_key string"))

    def _spread(self, files: DataFrame) -> DataFrame:
        """Repartition by key. Round-robin is unsafe because a listing recomputed after executor loss may have grown."""
        return files.repartition(get_default_parallelism(self.spark), "object_key")

"""Export stored tables as plain Parquet or CSV files, for tools that cannot read the commit log."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillroll.session import run
from tillroll.sinks.keyed_table import KeyedTable
from tillroll.sources import file_tasks
from tillroll.storage import names_in, qualify_path, short_lived_folder

# Reader and writer options per format. CSV follows RFC 4180 in UTF-8 and preserves whitespace.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _list_part_files(spark: SparkSession, directory: str) -> list[str]:
    return sorted(
        name for name in names_in(spark, directory) if not name.startswith(("_", "."))
    )


def export_table(table: KeyedTable, file_format: str, target_dir: str) -> None:
    """Export a table's current rows to `target_dir`, replacing any previous export in the same format.

    No files are deleted: part files have fixed names and are overwritten, and stale ones are left with zero rows.
    Raises `FileExistsError` if the directory holds anything else. An interrupted export must be rerun.
    """
    spark, df, options = (
        table.spark,
        table.read().hint("rebalance"),
        FORMAT_OPTIONS[file_format],
    )
    existing_files = _list_part_files(spark, target_dir)
    if not all(
        re.fullmatch(rf"part-\d{{8}}\.{file_format}", name) for name in existing_files
    ):
        raise FileExistsError(
            f"{target_dir} holds something other than a {file_format} export"
        )
    if file_format == "csv":
        df = df.select(*(col(name).try_cast("string") for name in df.columns))

    with short_lived_folder(spark) as staging_dir:

        def write_to_staging(name: str, output_df: DataFrame) -> list[str]:
            output_df.write.save(f"{staging_dir}/{name}", file_format, **options)
            return [
                f"{name}/{part}"
                for part in _list_part_files(spark, f"{staging_dir}/{name}")
            ]

        source_by_target = {
            f"part-{index:08d}.{file_format}": part
            for index, part in enumerate(write_to_staging("rows", df))
        }
        if stale_files := set(existing_files) - source_by_target.keys():
            source_by_target |= dict.fromkeys(
                stale_files, *write_to_staging("no_rows", df.limit(0))
            )
        copy_manifest = spark.createDataFrame(
            list(source_by_target.items()), "target_key string, object_key string"
        )
        run(
            copy_manifest.mapInArrow(
                partial(
                    file_tasks.copy_files, staging_dir, qualify_path(spark, target_dir)
                ),
                "object_key string",
            )
        )


def read_exported_table(
    spark: SparkSession, file_format: str, export_dir: str, schema: StructType
) -> DataFrame:
    return spark.read.load(
        export_dir, file_format, schema, **FORMAT_OPTIONS[file_format]
    )

"""File header validation. Column names must match exactly; column order and data rows are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillroll.functions.parsing import join_distinct_names
from tillroll.operators.rows import union_by_name
from tillroll.schemas import TABLE_SPECS
from tillroll.sources.landing import LISTING_SCHEMA, LandingArea

OK = "ok"
UNEXPECTED = "unexpected"
MISSING = "missing"
UNREADABLE = "unreadable"
PASSING_STATUSES = (OK, UNEXPECTED)


def _diff_headers(headers: DataFrame) -> DataFrame:
    expected = coalesce(
        *(
            when(col("table_name") == spec.name, lit(spec.columns))
            for spec in TABLE_SPECS
        )
    )
    header = coalesce("header", expected)
    return headers.select(
        *LISTING_SCHEMA.names,
        col("header").isNotNull().alias("readable"),
        array_except(expected, header).alias("missing"),
        array_except(header, expected).alias("unexpected"),
    )


def _header_status() -> Column:
    return (
        when(~col("readable"), UNREADABLE)
        .when(size("missing") > 0, MISSING)
        .when(size("unexpected") > 0, UNEXPECTED)
        .otherwise(OK)
        .alias("status")
    )


def _format_diff_columns() -> list[Column]:
    return [
        join_distinct_names(col(name)).alias(name) for name in ("missing", "unexpected")
    ]


def _read_headers_ignoring_errors(landing_area: LandingArea) -> DataFrame:
    """Read headers, ignoring I/O errors so that unreadable folders and files are reported instead of failing the job."""
    return landing_area.with_headers(
        landing_area.listing(ignored=(OSError,)), ignored=(OSError,)
    )


def validate_headers(headers: DataFrame) -> DataFrame:
    """Validate the headers in a file listing, returning each file's `status` and `missing` and `unexpected` columns."""
    return _diff_headers(headers).select(
        *LISTING_SCHEMA.names, _header_status(), *_format_diff_columns()
    )


def validate_files(landing_area: LandingArea) -> DataFrame:
    """Return one validation result per data file. A file is `unreadable` if it has no header or cannot be opened."""
    return validate_headers(_read_headers_ignoring_errors(landing_area)).drop(
        "size", "modified_ns"
    )


def validate_tables(landing_area: LandingArea) -> DataFrame:
    """Aggregate header validation results into one row per table.

    A table is `unreadable` if its folder cannot be listed or none of its files has a header; the other tables
    are still validated. `failing_files` counts the files that lack an expected column.
    """
    all_tables = landing_area.spark.range(1, numPartitions=1).select(
        explode(lit([spec.name for spec in TABLE_SPECS])).alias("table_name"),
        lit(False).alias("readable"),
    )
    # Explode to one row per file and mismatch, so that individual column names are deduplicated, not whole headers.
    header_diffs = union_by_name(
        [_diff_headers(_read_headers_ignoring_errors(landing_area)), all_tables]
    ).select(
        "object_key",
        "table_name",
        "readable",
        posexplode_outer(arrays_zip("missing", "unexpected")).alias("at", "names"),
    )
    is_first_row_per_file = col("object_key").isNotNull() & (
        coalesce("at", lit(0)) == 0
    )
    return (
        header_diffs.groupBy("table_name")
        .agg(
            bool_or("readable").alias("readable"),
            count_if(is_first_row_per_file).alias("files"),
            count_if(is_first_row_per_file & col("names.missing").isNotNull()).alias(
                "failing_files"
            ),
            collect_set("names.missing").alias("missing"),
            collect_set("names.unexpected").alias("unexpected"),
        )
        .select(
            "table_name",
            _header_status(),
            "files",
            "failing_files",
            *_format_diff_columns(),
        )
    )

"""Run the KPI job with header validation: no KPIs are stored unless every input file passes.

The audit folder holds each attempt's validation report and outcome, and copies of quarantined files.
The landing area itself is never modified.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.plans.kpi_job import run_kpi_job
from tillroll.quality.headers import (
    MISSING,
    PASSING_STATUSES,
    UNEXPECTED,
    validate_headers,
)
from tillroll.schemas import TABLE_SPECS, STRING, BIGINT, build_schema
from tillroll.sinks.commits import CommitFolder
from tillroll.sinks.kpi_store import KpiStore
from tillroll.sources.landing import LISTING_SCHEMA, LandingArea
from tillroll.storage import materialized

log = logging.getLogger(__name__)

STOPPED, SUCCEEDED = "stopped", "succeeded"
_REPORT_SCHEMA = StructType(
    [
        *LISTING_SCHEMA,
        *build_schema(status=STRING, missing=STRING, unexpected=STRING, attempt=BIGINT),
    ]
)


class ValidationError(RuntimeError):
    """Raised when files are missing expected columns or a table has no valid file. See `report` for details."""

    def __init__(
        self, report: DataFrame, failing_files: int, unreadable_tables: list[str]
    ) -> None:
        super().__init__(
            f"{failing_files} file(s) lack an expected column; "
            f"tables without a usable file: {', '.join(unreadable_tables) or 'none'}"
        )
        self.report = report
        self.failing_files = failing_files
        self.unreadable_tables = unreadable_tables


@dataclass(frozen=True)
class Workflow:
    area: LandingArea
    store: KpiStore
    audit_folder: str
    preview: int = 0

    def run(self, set_aside_failing: bool = False) -> None:
        """Validate headers, then store both KPI tables. Any `ValidationError` is raised before KPIs are written.

        Extra columns only log a warning. If `set_aside_failing` is set, files with missing columns are
        quarantined in full and the job is retried once without them.
        """
        try:
            self._attempt()
        except ValidationError as error:
            if not (set_aside_failing and error.failing_files):
                raise
            self._set_aside(error.report.where(col("status") == MISSING))
            log.warning(
                "set %d failing file(s) aside under %s",
                error.failing_files,
                self.audit_folder,
            )
            self._attempt(error.report)

    def reports(self) -> DataFrame:
        """Return the validation result for every file in every attempt."""
        return self._folder("reports").read("files", _REPORT_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return the quarantined file versions. A re-uploaded file is validated again."""
        return self._folder("quarantine").read("listing", LISTING_SCHEMA)

    def outcomes(self) -> list[str]:
        """Return each attempt's outcome, oldest first. Attempts that fail with a non-validation error record none."""
        return [commit.tag for commit in self._folder("outcomes").commits()]

    def _folder(self, name: str) -> CommitFolder:
        return CommitFolder(self.area.spark, f"{self.audit_folder}/{name}")

    def _attempt(self, previous_report: DataFrame | None = None) -> None:
        report = self._write_report(previous_report)
        self._stop_on_failures(report)
        # Files that landed after the report was written are deferred to the next run, which will validate them.
        run_kpi_job(
            self.area,
            self.store,
            report.where(col("status").isin(*PASSING_STATUSES)),
            self.preview,
        )
        self._folder("outcomes").mark(SUCCEEDED)

    def _write_report(self, previous_report: DataFrame | None) -> DataFrame:
        """Validate non-quarantined files and write the report, reusing `previous_report` results for unchanged files."""
        files_df = self.area.listing().join(
            self.quarantined(), LISTING_SCHEMA.names, "anti"
        )
        if previous_report is None:
            results_df = validate_headers(self.area.with_headers(files_df))
        else:
            joined_df = materialized(
                files_df.join(
                    previous_report.drop("attempt"), LISTING_SCHEMA.names, "left"
                )
            )
            unvalidated_df = joined_df.where(col("status").isNull()).select(
                LISTING_SCHEMA.names
            )
            results_df = joined_df.dropna(subset="status").unionByName(
                validate_headers(self.area.with_headers(unvalidated_df))
            )
        with self._folder("reports").commit("attempt") as commit:
            return commit.write(
                "files",
                results_df.withColumn("attempt", lit(commit.number).cast(BIGINT)),
            )

    def _stop_on_failures(self, report: DataFrame) -> None:
        status_counts = report.groupBy("table_name", "status").count().collect()
        file_counts = Counter(
            {(table, status): count for table, status, count in status_counts}
        )
        table_names = [spec.name for spec in TABLE_SPECS]
        failing_files = sum(file_counts[table, MISSING] for table in table_names)
        unreadable_tables = [
            table
            for table in table_names
            if not any(file_counts[table, status] for status in PASSING_STATUSES)
        ]
        if failing_files or unreadable_tables:
            self._folder("outcomes").mark(STOPPED)
            raise ValidationError(report, failing_files, unreadable_tables)
        if files_with_extra_columns := sum(
            file_counts[table, UNEXPECTED] for table in table_names
        ):
            log.warning(
                "%d file(s) have unexpected columns; see the report under %s",
                files_with_extra_columns,
                self.audit_folder,
            )

    def _set_aside(self, invalid_files_df: DataFrame) -> None:
        with self._folder("quarantine").commit("files") as commit:
            self.area.copy(invalid_files_df, commit.path("files"))
            commit.write("listing", invalid_files_df.select(LISTING_SCHEMA.names))

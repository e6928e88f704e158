"""Read and write the output folder of a mailing run.

    <out_dir>/<job>/<run id>.<attempt>/
        outcomes/       one row per facility, partitioned by status
        outbox/         messages for a mail sender to deliver
        reports/        one CSV file per facility with candidates
        manifest/       name, key, link, expiry and file location of each complete, stored report
        tracking/       the run's mailing log rows
        flags/          every facility's suppression flag, used as the next run's initial state

Dry runs are written as numbered versions under `<out_dir>/dry_runs/<job>`, which real runs never read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import files
from matchflow.layouts import DEFAULT_LAYOUT, Layout
from matchflow.options import RunOptions
from matchflow.session import run_concurrently
from matchflow.sinks.editions import VersionedFolder, get_versioned_folder
from matchflow.sinks.report_files import read_reports, report_lengths

# Schema of `outcomes`. For reminder runs, the columns from `match_count` onward are null.
OUTCOME_COLUMNS = {
    "status": "string",
    "facility_id": "string",
    "facility_name": "string",
    "contact_email": "string",
    "reason": "string",
    "action": "string",
    "failed_step": "string",
    "match_count": "bigint",
    "new_count": "bigint",
    "tracked_email": "string",
    "staff_edit": "string",
    "flag_before": "boolean",
    "flag_after": "boolean",
}


@dataclass(frozen=True)
class Run:
    """Reader for the outputs of a finished run."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the run's 'outbox', 'manifest', 'tracking' or 'flags' table."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the run wrote the named output. Dry runs and record-only runs omit some outputs."""
        return name in files.list_names(self.spark, self.folder)

    def outcomes(self) -> DataFrame:
        """Read the outcome for each facility."""
        return read_outcomes(self.spark, f"{self.folder}/outcomes")

    def reports(self, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        """Read the rows of the reports in the manifest. `layout` must match the one used to write them."""
        return read_reports(
            self.spark, f"{self.folder}/reports", layout, of=self.table("manifest")
        )

    def report_lengths(self, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
        """Return the row count of `reports` per `facility_id`, in a `report_rows` column."""
        row_counts = report_lengths(self.spark, f"{self.folder}/reports", layout)
        return row_counts.join(self.table("manifest"), "facility_id", "left_semi")


@dataclass
class RunAttempt:
    """An in-progress run, with its pending writes and the draft folder they target."""

    editions: VersionedFolder
    folder: str
    pending: dict[str, Callable[[str], None]] = field(default_factory=dict)

    def start_over(self) -> None:
        """Abandon the output written so far and continue in a new draft folder."""
        self.folder = self.editions.redraft(self.folder)

    def write(self, *names: str) -> None:
        """Write the named pending outputs concurrently. They are not visible to readers until `finish`."""
        run_concurrently(
            self.editions.spark,
            [partial(self.pending[name], f"{self.folder}/{name}") for name in names],
        )
        for name in names:
            del self.pending[name]

    def finish(self) -> Run:
        """Write all pending outputs and publish the run."""
        self.write(*self.pending)
        self.editions.publish(self.folder)
        return Run(self.editions.spark, self.folder)


def start_attempt(
    spark: SparkSession, out_dir: str, job: str, options: RunOptions
) -> RunAttempt:
    """Start a run attempt without writing anything yet."""
    versioned_folder = get_versioned_folder(
        spark, out_dir, f"dry_runs/{job}" if options.dry_run else job
    )
    return RunAttempt(
        versioned_folder,
        versioned_folder.draft(None if options.dry_run else options.run_id),
    )


def list_finished_runs(spark: SparkSession, out_dir: str, job: str) -> dict[str, Run]:
    """Return a job's finished runs keyed by run ID, oldest first, excluding dry runs."""
    return {
        run_id: Run(spark, folder)
        for run_id, folder in get_versioned_folder(spark, out_dir, job)
        .published()
        .items()
    }


def find_finished_run(
    spark: SparkSession, out_dir: str, job: str, options: RunOptions
) -> Run | None:
    """Return the finished run for `options.run_id`, if any. Dry runs are never reused, so they return None."""
    return (
        None
        if options.dry_run
        else list_finished_runs(spark, out_dir, job).get(options.run_id)
    )


def read_last_run_failures(
    spark: SparkSession, out_dir: str, job: str, options: RunOptions
) -> DataFrame:
    """Read the failed outcomes of the job's most recent run before `options.run_id`."""
    previous_runs = [
        run
        for run_id, run in list_finished_runs(spark, out_dir, job).items()
        if run_id < options.run_id
    ]
    if not previous_runs:
        raise ValueError(f"{out_dir} has no run before {options.run_id} to retry")
    return previous_runs[-1].outcomes().filter("status = 'failed'")


def write_outcomes(plan: DataFrame, folder: str) -> None:
    """Write a mailing's plan partitioned by status, filling missing outcome columns with nulls."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in OUTCOME_COLUMNS.items()
        if name not in plan.columns
    }
    plan.withColumns(missing_columns).select(*OUTCOME_COLUMNS).write.partitionBy(
        "status"
    ).parquet(folder)


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outcomes written by `write_outcomes`."""
    return spark.read.schema(", ".join(map(" ".join, OUTCOME_COLUMNS.items()))).parquet(
        folder
    )

"""Weekday mailing job that sends a candidate list to each facility with staffing needs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, time, timedelta, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.jobs import delivery, refresh, write_back
from matchflow.jobs.delivery import Services
from matchflow.jobs.runs import (
    RunAttempt,
    Run,
    find_finished_run,
    read_last_run_failures,
    list_finished_runs,
    start_attempt,
    write_outcomes,
)
from matchflow.layouts import DEFAULT_LAYOUT, Layout
from matchflow.options import LISTS_HOUR, LISTS_WEEKDAYS, RunOptions
from matchflow.plans import flags, mailing, matching, reports
from matchflow.plans.demand import facilities_in_need
from matchflow.plans.mailing import CANDIDATE_LISTS
from matchflow.plans.messages import (
    CANDIDATE_LIST_SETTINGS,
    NO_CANDIDATES_SETTINGS,
    MessageBuilder,
    build_envelopes,
)
from matchflow.plans.refresh import remap_linked_ids
from matchflow.plans.supply import OFFER_COLUMNS, candidate_supply
from matchflow.scratch import materialize, materialize_concurrently, scratch_scope
from matchflow.session import run_concurrently
from matchflow.sinks.editions import get_versioned_folder
from matchflow.sinks.report_files import write_reports
from matchflow.sources.settings import load_settings
from matchflow.sources.tables import SCHEMAS, Records, read_folders, read_records


class RunConflictError(RuntimeError):
    """Raised when a mailing is requested for a run time that was already recorded without sending messages."""


class _RunPlan(NamedTuple):
    """A run's planned action per facility in need, the candidate matches, and the initial suppression flags."""

    plan: DataFrame
    matches: DataFrame
    flags: DataFrame


@scratch_scope()
def send_candidate_lists(
    records: Records,
    app_settings: DataFrame,
    out_dir: str,
    options: RunOptions,
    services: Services = Services(),
) -> Run:
    """Match candidates, write reports, send messages and record the run, publishing all outputs atomically.

    History comes from `read_mailing_history`, and flags carry over as described in `plans.flags`. A facility
    whose report or message fails is marked as failed without blocking the others. An interrupted run can be
    restarted, and rerunning a finished run returns it unchanged. Raises `RunConflictError` if that run was
    recorded without sending messages.

    With `options.failed_only`, retry the previous run's failures. A retry is a regular run against the
    current records, so it picks up corrected addresses and generates new links.
    """
    finished_run = _find_sent_run(app_settings.sparkSession, out_dir, options)
    return (
        finished_run
        or prepare_candidate_lists(
            records, app_settings, out_dir, options, services
        ).finish()
    )


def prepare_candidate_lists(
    records: Records,
    app_settings: DataFrame,
    out_dir: str,
    options: RunOptions,
    services: Services = Services(),
    unrefreshed: DataFrame | None = None,
) -> RunAttempt:
    """Validate the settings, plan and deliver a run, and return the attempt with its table writes pending.

    `unrefreshed` is the pre-refresh facilities table, which the first run uses to detect staff edits to flags.
    """
    message_builder = MessageBuilder(
        load_settings(app_settings, CANDIDATE_LIST_SETTINGS + NO_CANDIDATES_SETTINGS),
        options,
    )
    attempt = start_attempt(
        app_settings.sparkSession, out_dir, CANDIDATE_LISTS, options
    )
    plan, matches, initial_flags = _plan_run(records, out_dir, options, unrefreshed)
    candidates = reports.prefilter_matched_candidates(matches, records.candidates)
    report_rows = mailing.filter_mailed_matches(
        plan, reports.report_rows(matches, candidates, options.layout)
    )
    recipients = plan.filter("action = 'candidate_list'")

    def write_filtered_reports(
        folder: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        return write_reports(
            filter_fn(report_rows), filter_fn(recipients), options.layout, folder
        )

    store_fn = None if options.dry_run else services.store_report
    store_results = delivery.store_reports(
        attempt,
        reports.build_manifest(plan, options),
        write_filtered_reports,
        options.layout,
        store_fn,
    )
    failures = delivery.failures(store_results, "report")
    attempt.pending["manifest"] = delivery.succeeded(store_results).write.parquet
    if not options.dry_run:
        deliverable = plan.join(failures, "facility_id", "left_anti")
        messages = message_builder.candidate_lists(deliverable).union(
            message_builder.no_candidate_notices(plan)
        )
        send_results = delivery.send_messages(
            build_envelopes(messages, options), services.send_message
        )
        failures = failures.union(delivery.failures(send_results, "message"))
        attempt.pending["outbox"] = delivery.succeeded(send_results).write.parquet
    return _stage_run_outputs(
        attempt,
        _RunPlan(mailing.mark_failures(plan, failures), matches, initial_flags),
        options,
    )


@scratch_scope()
def record_candidate_lists(records: Records, out_dir: str, options: RunOptions) -> Run:
    """Record a run in the history without reports or messages, for lists sent through another channel."""
    run_args = (records.tracking.sparkSession, out_dir, CANDIDATE_LISTS, options)
    if finished_run := find_finished_run(*run_args):
        return finished_run
    return _stage_run_outputs(
        start_attempt(*run_args), _plan_run(records, out_dir, options), options
    ).finish()


@scratch_scope()
def refresh_and_send_lists(
    stored: Records,
    pages: DataFrame,
    app_settings: DataFrame,
    out_dir: str,
    options: RunOptions,
    services: Services = Services(),
    finished_only: bool = False,
) -> Run:
    """Run the morning job: upsert the fetched pages into the stored tables, then send lists from the result."""
    spark = pages.sparkSession
    finished_run = _find_sent_run(spark, out_dir, options)
    if finished_run:
        return finished_run
    merged = read_records(
        spark,
        refresh.refresh_tables(
            stored, pages, out_dir, finished_only, dry_run=options.dry_run
        ),
    )
    return prepare_candidate_lists(
        merged, app_settings, out_dir, options, services, stored.facilities
    ).finish()


@scratch_scope()
def write_store_requests(records: Records, out_dir: str, options: RunOptions) -> str:
    """Write the flag updates and log entries for the record store, once per run, and return their folder.

    Requests are built from the finished run in `out_dir` if one exists, and otherwise from a run planned on
    `records`. Nothing is sent. Later runs expect to fetch these changes back; see `jobs.write_back`.
    """
    if options.dry_run:
        raise ValueError("a dry run changes nothing in the record store")
    spark = records.facilities.sparkSession
    versioned_folder = get_versioned_folder(spark, out_dir, write_back.REQUESTS)
    if options.run_id not in versioned_folder.published():
        if run := find_finished_run(spark, out_dir, CANDIDATE_LISTS, options):
            plan = run.outcomes()
            tracking_rows = run.table("tracking")
        else:
            plan, matches, _ = _plan_run(records, out_dir, options)
            tracking_rows = mailing.build_tracking_rows(plan, matches, options)
        with versioned_folder.writing(options.run_id) as folder:
            mailing.build_store_requests(plan, tracking_rows).withColumn(
                "run_at", F.lit(options.run_at)
            ).write.parquet(folder)
    return versioned_folder.published()[options.run_id]


@scratch_scope()
def catch_up(
    records: Records,
    app_settings: DataFrame,
    out_dir: str,
    first: date,
    last: date,
    options: RunOptions | None = None,
) -> dict[datetime, Run]:
    """Backfill the scheduled runs from `first` to `last` in order, skipping finished runs.

    Each run sees only records created before its run time. The stored log supplies history up to the first
    run, and the backfilled runs supply it after that. `options` provides everything except the run time.
    """
    if options and options.failed_only:
        raise ValueError(
            "scheduled runs handle all facilities; retry the failed ones in a run of their own"
        )
    days = [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
    run_times = [
        datetime.combine(day, time(LISTS_HOUR), timezone.utc)
        for day in days
        if day.weekday() in LISTS_WEEKDAYS
    ]
    if not run_times:
        return {}
    history = records.tracking.filter(F.col("created_at") < run_times[0])
    runs = {}
    for run_at in run_times:
        records_as_of = Records(
            *[table.filter(F.col("created_at") < run_at) for table in records]
        )._replace(tracking=history)
        run_options = replace(options, run_at=run_at) if options else RunOptions(run_at)
        runs[run_at] = send_candidate_lists(
            records_as_of, app_settings, out_dir, run_options
        )
    return runs


@scratch_scope()
def generate_candidate_sheets(
    records: Records, out_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> str:
    """Write a report for every facility with matches, regardless of contact details. Nothing is sent or recorded.

    Returns the new version's folder, which contains `reports` and the `match_counts` of all facilities in need.
    """
    spark = records.facilities.sparkSession
    with get_versioned_folder(spark, out_dir, "candidate_sheets").writing() as folder:
        demand_with_counts, matches = _build_candidate_lists(records)
        match_counts = demand_with_counts.select(
            "facility_id", "facility_name", "match_count"
        )
        candidates = reports.prefilter_matched_candidates(matches, records.candidates)
        report_rows = reports.report_rows(matches, candidates, layout)
        write_tasks = [
            partial(
                write_reports,
                report_rows,
                match_counts.filter("match_count > 0"),
                layout,
                f"{folder}/reports",
            ),
            partial(match_counts.write.parquet, f"{folder}/match_counts"),
        ]
        reports_complete, _ = run_concurrently(spark, write_tasks)
        if not reports_complete:
            raise RuntimeError(
                "some reports were written without all their rows, so none is published"
            )
    return folder


def read_recorded_mailings(
    spark: SparkSession, out_dir: str, before: str | None = None
) -> DataFrame:
    """Read the mailing log rows written by finished runs, optionally only from runs prior to run ID `before`."""
    folders = [
        f"{run.folder}/tracking"
        for run in _earlier_runs(spark, out_dir, before).values()
    ]
    return read_folders(spark, SCHEMAS["tracking"], folders)


def read_mailing_history(
    tracking: DataFrame, out_dir: str, before: str | None = None
) -> DataFrame:
    """Return the history used by a run: the union of the stored log and `read_recorded_mailings`.

    Recorded mailings that were fetched back from the record store are deduplicated by the ID on their receipt.
    In the remaining recorded mailings, IDs of sign-ups that have since been merged are remapped to survivor IDs.
    """
    spark = tracking.sparkSession
    recorded = read_recorded_mailings(spark, out_dir, before)
    if (inserted := write_back.inserted_mailings(spark, out_dir, before)) is not None:
        synced_mailings = tracking.selectExpr("id AS record_id").join(
            inserted, "record_id"
        )
        recorded = recorded.join(
            synced_mailings.selectExpr("tracking_id AS id"), "id", "left_anti"
        )
    if (
        aliases := refresh.read_state_table(spark, out_dir, refresh.ALIASES)
    ) is not None:
        recorded = remap_linked_ids(recorded, "candidates", aliases)
    return tracking.unionByName(recorded, allowMissingColumns=True)


def current_flags(
    facilities: DataFrame,
    out_dir: str,
    options: RunOptions | None = None,
    unrefreshed: DataFrame | None = None,
) -> DataFrame:
    """Return the initial suppression flags for the run given by `options`, or the latest flags if it is omitted."""
    spark = facilities.sparkSession
    before = options and options.run_id
    patches = refresh.read_published_patches(spark, out_dir)
    if options:
        patches = patches.filter(F.col("updated_at") < options.run_at)
    previous_runs = _earlier_runs(spark, out_dir, before)
    if not previous_runs:
        stored_flags = flags.as_stored(
            facilities.limit(0) if unrefreshed is None else unrefreshed
        )
        return flags.after_edits(stored_flags, facilities, patches)

    last_run_id, last_run = previous_runs.popitem()
    previous_flags = spark.read.schema(flags.FLAGS_SCHEMA).parquet(
        f"{last_run.folder}/flags"
    )
    if (written_flags := write_back.written_flags(spark, out_dir, before)) is not None:
        refresh_dir = (
            f"{out_dir}/dry_runs"
            if options and options.dry_run and unrefreshed is not None
            else out_dir
        )
        last_fetched = refresh.read_state_table(
            spark, refresh_dir, refresh.LAST_FETCHED
        )
        previous_flags = flags.after_write_backs(
            previous_flags, written_flags, last_fetched
        )
    return flags.after_edits(
        previous_flags, facilities, patches, since=datetime.fromisoformat(last_run_id)
    )


def _earlier_runs(
    spark: SparkSession, out_dir: str, before: str | None
) -> dict[str, Run]:
    runs = list_finished_runs(spark, out_dir, CANDIDATE_LISTS)
    return {
        run_id: run for run_id, run in runs.items() if before is None or run_id < before
    }


def _find_sent_run(
    spark: SparkSession, out_dir: str, options: RunOptions
) -> Run | None:
    run = find_finished_run(spark, out_dir, CANDIDATE_LISTS, options)
    if run and not run.has("outbox"):
        raise RunConflictError(
            f"run {options.run_id} was recorded without messages; give the mailing another run time"
        )
    return run


def _plan_run(
    records: Records,
    out_dir: str,
    options: RunOptions,
    unrefreshed: DataFrame | None = None,
) -> _RunPlan:
    records = refresh.apply_signup_merges(records, out_dir)
    history = read_mailing_history(records.tracking, out_dir, options.run_id)
    target_facilities = records.facilities
    plan_fn = mailing.plan_candidate_lists
    if options.failed_only:
        failed = read_last_run_failures(
            history.sparkSession, out_dir, CANDIDATE_LISTS, options
        )
        target_facilities = mailing.filter_facilities_by_outcomes(
            failed, target_facilities
        )
        plan_fn = partial(mailing.plan_retries, failed=failed)
        records = records._replace(
            needs=mailing.prefilter_needs_by_outcomes(failed, records.needs)
        )
    (demand_with_counts, matches), initial_flags = run_concurrently(
        history.sparkSession,
        [
            partial(
                _build_candidate_lists,
                records._replace(facilities=target_facilities, tracking=history),
            ),
            partial(current_flags, records.facilities, out_dir, options, unrefreshed),
        ],
    )
    flag_state = initial_flags.selectExpr(
        "facility_id", "staff_edit", "flag AS flag_before"
    )
    plan = materialize(
        plan_fn(demand_with_counts.drop("flag_before").join(flag_state, "facility_id"))
    )
    return _RunPlan(plan, matches, initial_flags)


def _stage_run_outputs(
    attempt: RunAttempt, run_plan: _RunPlan, options: RunOptions
) -> RunAttempt:
    """Stage writes for the run's outcomes and, unless it is a dry run, the state needed by the next run."""
    attempt.pending["outcomes"] = partial(write_outcomes, run_plan.plan)
    if not options.dry_run:
        attempt.pending["tracking"] = mailing.build_tracking_rows(
            run_plan.plan, run_plan.matches, options
        ).write.parquet
        attempt.pending["flags"] = flags.after_run(
            run_plan.flags, run_plan.plan
        ).write.parquet
    return attempt


def _build_candidate_lists(records: Records) -> tuple[DataFrame, DataFrame]:
    """Return the facilities in need with `match_count` and `new_count`, and their matches as labelled ID pairs."""
    # Materialize both sides: matching reads them several times and would otherwise recompute their labels.
    offers = candidate_supply(records.candidates).select("candidate_id", *OFFER_COLUMNS)
    demand, supply = materialize_concurrently(
        facilities_in_need(records.facilities, records.needs), offers
    )
    matches = matching.materialize_labelled_pairs(
        demand, supply, records.candidate_tags, records.tracking
    )
    count_increments = matches.selectExpr(
        "facility_id", "1 AS match_count", "int(previously_sent = 'No') AS new_count"
    )
    return matching.with_totals(demand, count_increments), matches

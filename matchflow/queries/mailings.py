"""Queries that run the candidate list and needs request mailings, end to end or one stage at a time."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.analytics.coverage import facilities_without_matches
from matchflow.jobs import candidate_lists, needs_requests, run_audit
from matchflow.jobs.delivery import Services
from matchflow.jobs.links import resolve_links
from matchflow.jobs.refresh import patch_facilities
from matchflow.jobs.runs import Run, read_outcomes, write_outcomes
from matchflow.layouts import DEFAULT_LAYOUT, Layout
from matchflow.options import RunOptions
from matchflow.plans import mailing, matching, messages, reports
from matchflow.plans.history import mailings
from matchflow.plans.mailing import CANDIDATE_LISTS, NEEDS_REQUESTS
from matchflow.plans.messages import MessageBuilder
from matchflow.queries.inputs import read_market_and_tags
from matchflow.scratch import materialize, scratch_folder
from matchflow.sinks import ascii_only
from matchflow.sinks.report_files import read_report_lines, read_reports
from matchflow.sources.settings import REQUIRED_KEYS, load_settings
from matchflow.sources.tables import (
    SCHEMAS,
    Records,
    read_folders,
    read_records,
    read_table,
    read_tables,
)

# Default run times for the queries in this module.
DEFAULT_RUN = RunOptions(datetime(2021, 4, 27, 3, tzinfo=timezone.utc))
DEFAULT_MORNINGS = tuple(
    RunOptions(datetime(2021, 4, day, 13, tzinfo=timezone.utc)) for day in (26, 27)
)
EDITED_MORNINGS = (
    RunOptions(datetime(2021, 4, 23, 13, tzinfo=timezone.utc)),
    *DEFAULT_MORNINGS,
)
DEFAULT_WEEK = (date(2021, 4, 19), date(2021, 4, 23))

TEST_RECIPIENT = "qa@matching.example"
BRIEF_LAYOUT = (
    ("zip_code", "Zip No."),
    ("name", "Name, in full"),
    ("previously_sent", 'Seen "before"?'),
    ("certifications", "Formación"),
    ("languages_spoken", "Languages"),
    ("hired", "Hired"),
)

_RUN_SUMMARY_COLUMNS = [
    "facility_id",
    "action",
    "match_count",
    "new_count",
    "tracked_email",
    "flag_after",
]
_ENVELOPE_COLUMNS = ["to_email", "from_email", "template_id", "group_id"]
_TEMPLATE_KEYS = {"contact_name": "name", "date_text": "date"}


def send_candidate_lists(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Run the candidate mailing and return the outcome for each facility in need."""
    run = candidate_lists.send_candidate_lists(
        *_read_inputs(spark, data_dir), scratch_folder(spark), options
    )
    return run.outcomes().select(*_RUN_SUMMARY_COLUMNS)


def refresh_and_send_lists(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Load the fetched pages into the stored tables, then run the candidate mailing on the result."""
    stored_records, settings = _read_inputs(spark, data_dir)
    pages_df = read_table(spark, data_dir, "record_pages")
    run = candidate_lists.refresh_and_send_lists(
        stored_records, pages_df, settings, scratch_folder(spark), options
    )
    return run.outcomes().select(*_RUN_SUMMARY_COLUMNS)


def send_needs_requests(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Run the needs request mailing and return each approved facility's status and message."""
    tables = read_tables(spark, data_dir, "facilities", "app_settings")
    run = needs_requests.send_needs_requests(*tables, scratch_folder(spark), options)
    template_cols = _template_data_columns(
        "contact_name",
        "facility_name",
        "date_text",
        "needs_form_url",
        "feedback_form_url",
    )
    joined_df = run.outcomes().join(run.table("outbox"), "facility_id", "left")
    return joined_df.select(
        "facility_id",
        F.col("action").alias("status"),
        *_ENVELOPE_COLUMNS,
        *template_cols,
    )


def generate_candidate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every facility's report and return the report rows, without sending or tracking anything."""
    folder = candidate_lists.generate_candidate_sheets(
        read_records(spark, data_dir), scratch_folder(spark)
    )
    return read_reports(spark, f"{folder}/reports").drop("file")


def custom_layout_reports(
    spark: SparkSession, data_dir: str, layout: Layout = BRIEF_LAYOUT
) -> DataFrame:
    """Write every facility's report in the given layout and return the report lines, including headers."""
    folder = candidate_lists.generate_candidate_sheets(
        read_records(spark, data_dir), scratch_folder(spark), layout
    )
    return read_report_lines(spark, f"{folder}/reports", layout).drop("file")


def follow_report_links(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_RUN,
    after: timedelta = timedelta(hours=11),
) -> DataFrame:
    """Run the candidate mailing, resolve each download link as of `run_at + after`, and return stats on the linked file."""
    out_dir = scratch_folder(spark)
    run = candidate_lists.send_candidate_lists(
        *_read_inputs(spark, data_dir), out_dir, options
    )
    links_df = (
        run.table("outbox")
        .filter("kind = 'candidate_list'")
        .select("facility_id", *_template_data_columns("download_url"))
    )
    rows_by_file = run.reports().groupBy(F.col("file").alias("file_location"))
    file_stats_df = rows_by_file.agg(
        F.count("*").alias("report_rows"),
        F.count_if(F.col("previously_sent") == "No").alias("new_rows"),
        F.sum(F.length(F.concat(*dict(DEFAULT_LAYOUT)))).alias("cell_characters"),
    )
    resolved_df = resolve_links(
        links_df, out_dir, options.run_at + after
    ).withColumnRenamed("location", "file_location")
    return resolved_df.join(file_stats_df, "file_location", "left").select(
        "facility_id",
        "download_url",
        "object_key",
        "file_location",
        "expires_at",
        *file_stats_df.columns[1:],
    )


def mailing_dry_run(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Dry-run both mailings and return the planned actions, report row counts and unchanged flags."""
    records, settings = _read_inputs(spark, data_dir)
    out_dir = scratch_folder(spark)
    dry_run_options = replace(options, dry_run=True)
    lists_run = candidate_lists.send_candidate_lists(
        records, settings, out_dir, dry_run_options
    )
    requests_run = needs_requests.send_needs_requests(
        records.facilities, settings, out_dir, dry_run_options
    )
    outcomes_by_job = {
        CANDIDATE_LISTS: matching.with_totals(
            lists_run.outcomes(), lists_run.report_lengths()
        ),
        NEEDS_REQUESTS: requests_run.outcomes().withColumn("report_rows", F.lit(0)),
    }
    return (
        _union_with_label("job", outcomes_by_job)
        .join(candidate_lists.current_flags(records.facilities, out_dir), "facility_id")
        .selectExpr(
            "job",
            "facility_id",
            "action AS planned",
            "report_rows",
            "flag AS flag_after",
        )
    )


def mailing_two_cycles(
    spark: SparkSession,
    data_dir: str,
    mornings: tuple[RunOptions, ...] = DEFAULT_MORNINGS,
) -> DataFrame:
    """Run the candidate mailing on consecutive mornings, carrying history and flags over between runs."""
    inputs = _read_inputs(spark, data_dir)
    out_dir = scratch_folder(spark)
    runs = [
        candidate_lists.send_candidate_lists(*inputs, out_dir, options)
        for options in mornings
    ]
    return _union_with_label(
        "run_no", dict(enumerate(map(Run.outcomes, runs), start=1))
    ).select("run_no", *_RUN_SUMMARY_COLUMNS)


def mailing_with_staff_edits(
    spark: SparkSession,
    data_dir: str,
    mornings: tuple[RunOptions, ...] = EDITED_MORNINGS,
) -> DataFrame:
    """Apply staff flag updates, refresh and run the mailing each morning, and return the updates' effect on each run."""
    stored_records, settings = _read_inputs(spark, data_dir)
    pages_df, pending_updates_df = read_tables(
        spark, data_dir, "record_pages", "flag_updates"
    )
    out_dir = scratch_folder(spark)
    outcomes_by_run = {}
    for options in mornings:
        is_before_run = F.col("updated_at") < options.run_at
        patch_facilities(
            stored_records.facilities, pending_updates_df.filter(is_before_run), out_dir
        )
        fetched_df = pages_df.filter(F.col("fetched_at") < options.run_at)
        run = candidate_lists.refresh_and_send_lists(
            stored_records, fetched_df, settings, out_dir, options
        )
        outcomes_by_run[options.run_at], pending_updates_df = (
            run.outcomes(),
            pending_updates_df.filter(~is_before_run),
        )
    columns = [
        "run_at",
        "facility_id",
        "staff_edit",
        "flag_before",
        "action",
        "match_count",
        "new_count",
        "flag_after",
    ]
    return _union_with_label("run_at", outcomes_by_run).select(*columns).fillna(False)


def mailing_restart(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Simulate an interrupted run, rerun it twice, and count the published outputs to check idempotency."""
    records, settings = _read_inputs(spark, data_dir)
    out_dir = scratch_folder(spark)
    interrupted_run = candidate_lists.prepare_candidate_lists(
        records, settings, out_dir, options
    )
    interrupted_run.write("outbox", "tracking", "flags")
    candidate_lists.send_candidate_lists(records, settings, out_dir, options)
    run = candidate_lists.send_candidate_lists(records, settings, out_dir, options)

    report_files_df = (
        run.reports()
        .groupBy("facility_id", "file")
        .agg(F.expr("count_if(previously_sent = 'No') AS new"))
    )
    count_dfs = [
        report_files_df.selectExpr(
            "facility_id", "1 AS reports", "new AS new_in_report"
        ),
        _indicator_rows(run.table("outbox"), "messages"),
        _indicator_rows(
            mailings(candidate_lists.read_recorded_mailings(spark, out_dir)),
            "tracking_rows",
        ),
    ]
    count_cols = ["reports", "messages", "tracking_rows", "new_in_report"]
    return (
        reduce(matching.with_totals, count_dfs, run.outcomes())
        .join(candidate_lists.current_flags(records.facilities, out_dir), "facility_id")
        .selectExpr("facility_id", "action", *count_cols, "flag AS flag_after")
    )


def mailing_with_failures(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Run the mailing with an ASCII-only report store and mail relay, and return each facility's outcome and failed step."""
    records, settings = _read_inputs(spark, data_dir)
    out_dir = scratch_folder(spark)
    services = Services(ascii_only.check_file_name, ascii_only.check_recipient)
    run = candidate_lists.send_candidate_lists(
        records, settings, out_dir, options, services
    )
    tracked_df = mailings(run.table("tracking"))
    outputs = {"messages": run.table("outbox"), "tracking_rows": tracked_df}
    count_dfs = [
        run.report_lengths(),
        *[_indicator_rows(df, name) for name, df in outputs.items()],
    ]
    return (
        reduce(matching.with_totals, count_dfs, run.outcomes())
        .join(candidate_lists.current_flags(records.facilities, out_dir), "facility_id")
        .selectExpr(
            "facility_id",
            "action",
            "failed_step",
            "report_rows",
            *outputs,
            "flag AS flag_after",
        )
    )


def retry_failed_facilities(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Run as `mailing_with_failures` does, then retry failures hourly: first without the store check, then with no checks."""
    inputs = _read_inputs(spark, data_dir)
    out_dir = scratch_folder(spark)
    store_check = ascii_only.check_file_name
    relay_check = ascii_only.check_recipient
    runs = []
    for hours, services in enumerate(
        [
            Services(store_check, relay_check),
            Services(send_message=relay_check),
            Services(),
        ]
    ):
        attempt_options = replace(
            options,
            run_at=options.run_at + timedelta(hours=hours),
            failed_only=hours > 0,
        )
        runs.append(
            candidate_lists.send_candidate_lists(
                *inputs, out_dir, attempt_options, services
            )
        )
    return run_audit.deliveries(runs)


def scheduled_week_catch_up(
    spark: SparkSession, data_dir: str, week: tuple[date, date] = DEFAULT_WEEK
) -> DataFrame:
    """Backfill a week of candidate mailings, using the records as of each run time."""
    runs = candidate_lists.catch_up(
        *_read_inputs(spark, data_dir), scratch_folder(spark), *week
    )
    outcomes_df = _union_with_label(
        "run_at", {run_at: run.outcomes() for run_at, run in runs.items()}
    )
    return outcomes_df.select("run_at", *_RUN_SUMMARY_COLUMNS).drop("tracked_email")


def tracking_append(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Append a run to the mailing history and return the new rows."""
    out_dir = scratch_folder(spark)
    candidate_lists.record_candidate_lists(
        read_records(spark, data_dir), out_dir, options
    )
    return mailings(candidate_lists.read_recorded_mailings(spark, out_dir)).select(
        "facility_id",
        "mailing_type",
        "email_address",
        F.array_join("candidates", ",").alias("candidate_ids"),
        "candidate_count",
        "created_at",
        "tracking_id",
    )


def store_write_back(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Write and return the flag updates and log entries that sync a run back to the record store."""
    market_tables = read_tables(
        spark, data_dir, "facilities", "needs", "candidates", "candidate_tags"
    )
    # Tracking can be empty: it is only used to label candidates, and the requests omit those labels.
    records = Records(
        *market_tables, tracking=read_folders(spark, SCHEMAS["tracking"], [])
    )
    folder = candidate_lists.write_store_requests(
        records, scratch_folder(spark), options
    )
    return spark.read.parquet(folder).drop("run_at")


def mailing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next mailing's planned action for each facility in need, without building lists or writing output."""
    return _build_plan(spark, data_dir).select(
        "facility_id", "action", "reason", "match_count", "flag_before", "flag_after"
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each mailing processes, skips or rejects each of its facilities, with the reason."""
    plans = {
        CANDIDATE_LISTS: _build_plan(spark, data_dir),
        NEEDS_REQUESTS: mailing.plan_needs_requests(
            read_table(spark, data_dir, "facilities")
        ),
    }
    folder = scratch_folder(spark)
    for job, plan_df in plans.items():
        write_outcomes(plan_df, f"{folder}/{job}")
    outcomes_df = _union_with_label(
        "job", {job: read_outcomes(spark, f"{folder}/{job}") for job in plans}
    )
    return outcomes_df.select(
        "job", "facility_id", "status", "reason", "facility_name", "contact_email"
    )


def report_manifest(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Write and return the file name, dated storage key and link expiry of each report that a run sends."""
    folder = f"{scratch_folder(spark)}/manifest"
    reports.build_manifest(_build_plan(spark, data_dir), options).write.parquet(folder)
    return spark.read.parquet(folder).drop("download_url")


def report_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required width of each column in each facility's report."""
    return reports.compute_column_widths(*read_market_and_tags(spark, data_dir))


def candidate_list_messages(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Build each facility's candidate list message, including the link to its report."""
    builder = _create_message_builder(
        spark, data_dir, messages.CANDIDATE_LIST_SETTINGS, options
    )
    template_cols = _template_data_columns(
        "contact_name",
        "facility_name",
        "date_text",
        "feedback_form_url",
        "candidate_count_string",
        "download_url",
    )
    messages_df = builder.candidate_lists(_build_plan(spark, data_dir))
    return messages_df.select("facility_id", *_ENVELOPE_COLUMNS, *template_cols)


def no_candidate_messages(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Build the one-time notice for each facility in need that has no matches."""
    builder = _create_message_builder(
        spark, data_dir, messages.NO_CANDIDATES_SETTINGS, options
    )
    unmatched_df = facilities_without_matches(
        *read_market_and_tags(spark, data_dir)
    ).withColumn("match_count", F.lit(0))
    messages_df = builder.no_candidate_notices(
        mailing.plan_candidate_lists(unmatched_df)
    )
    return messages_df.select(
        "facility_id",
        *_ENVELOPE_COLUMNS,
        *_template_data_columns("contact_name", "date_text", "feedback_form_url"),
    )


def outbox_envelopes(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_RUN
) -> DataFrame:
    """Write all three message types as mail requests, once live and once redirected to a test address."""
    builder = _create_message_builder(spark, data_dir, REQUIRED_KEYS, options)
    plan_df = materialize(_build_plan(spark, data_dir))
    messages_df = (
        builder.candidate_lists(plan_df)
        .union(builder.no_candidate_notices(plan_df))
        .union(
            builder.needs_requests(
                mailing.plan_needs_requests(read_table(spark, data_dir, "facilities"))
            )
        )
    )
    folder = scratch_folder(spark)
    redirect_by_mode = {"live": None, "redirected": TEST_RECIPIENT}
    for mode, address in redirect_by_mode.items():
        messages.build_envelopes(
            messages_df, replace(options, redirect_to=address)
        ).write.parquet(f"{folder}/{mode}")
    return _union_with_label(
        "mode",
        {mode: spark.read.parquet(f"{folder}/{mode}") for mode in redirect_by_mode},
    ).select(
        "mode",
        "kind",
        "facility_id",
        "to_email",
        "from_email",
        "reply_to",
        "template_id",
        "group_id",
        F.array_join(F.map_keys("template_data"), ",").alias("data_keys"),
        "request_body",
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Records, DataFrame]:
    return read_records(spark, data_dir), read_table(spark, data_dir, "app_settings")


def _build_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return mailing.plan_candidate_lists(
        matching.with_match_counts(*read_market_and_tags(spark, data_dir))
    )


def _create_message_builder(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...], options: RunOptions
) -> MessageBuilder:
    return MessageBuilder(
        load_settings(read_table(spark, data_dir, "app_settings"), keys), options
    )


def _template_data_columns(*columns: str) -> list[Column]:
    return [
        F.col("template_data")[_TEMPLATE_KEYS.get(name, name)].alias(name)
        for name in columns
    ]


def _indicator_rows(df: DataFrame, name: str) -> DataFrame:
    return df.select("facility_id", F.lit(1).alias(name))


def _union_with_label(label: str, dfs_by_key: dict) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.withColumn(label, F.lit(key)) for key, df in dfs_by_key.items()],
    )

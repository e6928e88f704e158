"""Reminder mailing job that asks facilities to report their staffing needs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from matchflow.jobs import delivery
from matchflow.jobs.delivery import Services
from matchflow.jobs.runs import (
    Run,
    find_finished_run,
    read_last_run_failures,
    start_attempt,
    write_outcomes,
)
from matchflow.options import RunOptions
from matchflow.plans.mailing import (
    NEEDS_REQUESTS,
    filter_facilities_by_outcomes,
    plan_needs_requests,
    mark_failures,
)
from matchflow.plans.messages import (
    NEEDS_REQUEST_SETTINGS,
    MessageBuilder,
    build_envelopes,
)
from matchflow.scratch import scratch_scope
from matchflow.sources.settings import load_settings


@scratch_scope()
def send_needs_requests(
    facilities: DataFrame,
    app_settings: DataFrame,
    out_dir: str,
    options: RunOptions,
    services: Services = Services(),
) -> Run:
    """Write one reminder per approved facility to the outbox. Rerunning a finished run is a no-op.

    A reminder rejected by `services` is excluded from the outbox, and its facility is marked as failed.
    A later run with `options.failed_only` retries only those facilities.
    """
    spark = facilities.sparkSession
    finished_run = find_finished_run(spark, out_dir, NEEDS_REQUESTS, options)
    if finished_run:
        return finished_run
    message_builder = MessageBuilder(
        load_settings(app_settings, NEEDS_REQUEST_SETTINGS), options
    )
    if options.failed_only:
        facilities = filter_facilities_by_outcomes(
            read_last_run_failures(spark, out_dir, NEEDS_REQUESTS, options), facilities
        )
    plan = plan_needs_requests(facilities)
    attempt = start_attempt(spark, out_dir, NEEDS_REQUESTS, options)
    if not options.dry_run:
        send_results = delivery.send_messages(
            build_envelopes(message_builder.needs_requests(plan), options),
            services.send_message,
        )
        plan = mark_failures(plan, delivery.failures(send_results, "message"))
        attempt.pending["outbox"] = delivery.succeeded(send_results).write.parquet
    attempt.pending["outcomes"] = partial(write_outcomes, plan)
    return attempt.finish()

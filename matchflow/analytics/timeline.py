"""Demand over time, compared with the reminder and mailing schedules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys, members
from matchflow.functions.text import is_null_or_empty
from matchflow.functions.times import at_utc_hour, seconds_between, utc_date
from matchflow.operators import running
from matchflow.operators.lookup import lookup
from matchflow.options import (
    LISTS_HOUR,
    LISTS_WEEKDAYS,
    REMINDERS_HOUR,
    REMINDERS_WEEKDAYS,
)
from matchflow.plans.demand import (
    PRACTICE_AREAS,
    REQUEST_ORDER,
    facilities_in_need,
    explode_requests,
)
from matchflow.plans.history import (
    filter_list_mailings,
    mailings,
    filter_known_facilities,
)
from matchflow.plans.mailing import plan_needs_requests
from matchflow.scratch import materialize


def unmet_need_spells(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """Group each facility's consecutive unmet requests into spells, each ending at the next met request."""
    dated_requests = (
        explode_requests(needs)
        .select("facility_id", *REQUEST_ORDER, "unmet")
        .dropna(subset=["requested_at"])
    )
    is_unmet = F.col("unmet")
    # Gaps and islands: a spell's requests and the met request that ends it share the same count of earlier met requests.
    spells = (
        running.with_running_aggregates(
            dated_requests,
            ["facility_id"],
            REQUEST_ORDER,
            met_before=running.total(~is_unmet),
        )
        .groupBy("facility_id", "met_before")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max(F.when(~is_unmet, F.col("requested_at"))).alias("ended_at"),
            F.count_if(is_unmet).alias("requests"),
        )
        .filter("requests > 0")
    )
    known_facility_spells = filter_known_facilities(spells, facilities)
    return running.with_running_aggregates(
        known_facility_spells,
        ["facility_id"],
        ["met_before"],
        earlier=running.row_count(),
    ).select(
        "facility_id",
        (F.col("earlier") + 1).alias("spell_no"),
        "started_at",
        "ended_at",
        "requests",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
    )


def active_need_at_mailing(needs: DataFrame, tracking: DataFrame) -> DataFrame:
    """As-of join each mailing to its facility's latest request at the time of the mailing."""
    request_events = explode_requests(needs).selectExpr(
        "facility_id", "requested_at AS at", "need_id AS id", "unmet"
    )
    mailing_events = (
        mailings(tracking)
        .selectExpr("facility_id", "created_at AS at", "tracking_id AS id")
        .distinct()
    )
    events = (
        request_events.dropna(subset=["at"])
        .unionByName(mailing_events, allowMissingColumns=True)
        .withColumn("is_mailing", F.isnull("unmet"))
    )
    request = F.when(~F.col("is_mailing"), F.struct("at", "id", "unmet"))
    return (
        running.with_running_aggregates(
            events,
            ["facility_id"],
            ["at", "is_mailing", "id"],
            need=running.running_max(request),
        )
        .filter("is_mailing")
        .select(
            F.col("id").alias("tracking_id"),
            "facility_id",
            F.col("need.id").alias("need_id"),
            seconds_between("need.at", "at").alias("age_seconds"),
            "need.unmet",
        )
    )


def stale_open_needs(
    facilities: DataFrame,
    needs: DataFrame,
    tracking: DataFrame,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return open requests for which candidates were still mailed more than `max_age` after the request was created.

    A request never expires, so a facility that stops reporting keeps receiving personal data.
    """
    entry_times = needs.selectExpr("id AS need_id", "created_at AS entered_at")
    open_needs = (
        facilities_in_need(facilities, needs)
        .select("facility_id", "need_id")
        .join(entry_times, "need_id")
    )
    return (
        lookup(mailings(tracking), materialize(open_needs), ["facility_id"])
        .filter(
            F.unix_micros("created_at") - F.unix_micros("entered_at")
            > max_age // timedelta(microseconds=1)
        )
        .withColumn("candidate_id", F.explode(members("candidates")))
        .groupBy("facility_id", "need_id", "entered_at")
        .agg(
            F.count_distinct("tracking_id").alias("stale_mailings"),
            F.count_distinct("candidate_id").alias("candidates_disclosed"),
            F.max("created_at").alias("last_sent_at"),
        )
    )


def daily_open_demand(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """Count the facilities with an unmet need for each practice at the end of every UTC day."""
    _, last_day = _date_bounds(needs)
    periods = _need_validity_periods(needs, utc_date("created_at"), last_day).filter(
        "unmet AND practice_area_1 IS NOT NULL"
    )
    return (
        filter_known_facilities(periods, facilities)
        .withColumn("practice_key", F.explode(match_keys(F.array(*PRACTICE_AREAS))))
        .groupBy("practice_key", "first_day", "last_day")
        .count()
        .withColumn(
            "demand_date", F.explode(_date_range(F.col("first_day"), F.col("last_day")))
        )
        .groupBy("demand_date", "practice_key")
        .agg(F.sum("count").alias("open_facilities"))
    )


def missed_mailings(
    facilities: DataFrame, needs: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Return the scheduled runs in which a facility was due a list but has no entry in the mailing log."""
    first_run, last_run = _date_bounds(tracking)
    next_run_date = F.date_add(utc_date("created_at", LISTS_HOUR), 1)
    facilities_with_email = facilities.filter(
        ~is_null_or_empty("contact_email")
    ).select(F.col("id").alias("facility_id"), next_run_date.alias("joined"))
    due_days = _date_range(
        F.greatest("first_day", "joined", first_run), F.least("last_day", last_run)
    )
    logged_runs = mailings(filter_list_mailings(tracking)).select(
        "facility_id", utc_date("created_at").alias("run_date")
    )
    return (
        _need_validity_periods(needs, next_run_date, last_run)
        .filter(F.col("unmet") & last_run.isNotNull())
        .join(facilities_with_email, "facility_id")
        .withColumn("run_date", F.explode(due_days))
        .filter(F.weekday("run_date").isin(*LISTS_WEEKDAYS))
        .join(logged_runs.distinct(), ["facility_id", "run_date"], "left_anti")
        .select("run_date", "facility_id", "need_id")
    )


def reminder_response_rates(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """For each scheduled reminder, count recipients, those that responded within 24 hours and those yet to report at all."""
    first_day, last_day = _date_bounds(needs)
    # Shift the day boundary to the reminder hour, so a request counts as a response to the same day's reminder.
    reminder_day = utc_date("created_at", REMINDERS_HOUR)
    recipients = (
        plan_needs_requests(facilities)
        .filter("action = 'sent'")
        .select(
            "facility_id",
            F.greatest(F.date_add(reminder_day, 1), first_day).alias("asked_from"),
        )
    )
    reporting_days = (
        explode_requests(needs)
        .select("facility_id", reminder_day.alias("day"))
        .distinct()
    )
    first_reports = reporting_days.groupBy("facility_id").agg(
        F.min("day").alias("reported_from")
    )
    recipient_counts = (
        recipients.join(first_reports, "facility_id", "left")
        .groupBy("asked_from", "reported_from")
        .agg(F.count("*").alias("asked"))
        .withColumn("day", F.explode(_date_range(F.col("asked_from"), last_day)))
        .selectExpr(
            "day", "asked", "if(reported_from <= day, 0, asked) AS never_reported"
        )
    )
    responses = reporting_days.join(recipients, "facility_id").filter(
        "day >= asked_from"
    )
    date_spine = needs.sparkSession.range(1).select(
        F.explode(_date_range(first_day, last_day)).alias("day")
    )
    return (
        recipient_counts.unionByName(
            responses.selectExpr("day", "1 AS responded"), allowMissingColumns=True
        )
        .unionByName(date_spine, allowMissingColumns=True)
        .filter(F.weekday("day").isin(*REMINDERS_WEEKDAYS))
        .groupBy(at_utc_hour("day", REMINDERS_HOUR).alias("reminder_at"))
        .agg(
            *[
                F.sum(F.zeroifnull(name)).alias(name)
                for name in ("asked", "responded", "never_reported")
            ]
        )
        .withColumn("response_rate", F.try_divide("responded", "asked"))
    )


def _date_bounds(df: DataFrame) -> tuple[Column, Column]:
    """Return the min and max UTC dates of `created_at` as literals, which are null for an empty table."""
    min_date, max_date = df.select(
        utc_date(F.min("created_at")), utc_date(F.max("created_at"))
    ).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")


def _date_range(start_date: Column, end_date: Column) -> Column:
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def _need_validity_periods(
    needs: DataFrame, valid_from: Column, last_day: Column
) -> DataFrame:
    """Return the date range, `first_day` to `last_day`, in which each request was its facility's latest known one.

    Requests are first reduced to one per facility and day, so the number of days bounds the window partition size.
    """
    request = F.struct(*REQUEST_ORDER, "unmet", *PRACTICE_AREAS)
    facility_window = Window.partitionBy("facility_id").orderBy("first_day")
    return (
        explode_requests(needs)
        .groupBy("facility_id", valid_from.alias("first_day"))
        .agg(F.max(request).alias("request"))
        .withColumn("request", F.max("request").over(facility_window))
        .withColumn(
            "last_day",
            F.coalesce(
                F.date_sub(F.lead("first_day").over(facility_window), 1), last_day
            ),
        )
        .select("facility_id", "first_day", "last_day", "request.*")
    )

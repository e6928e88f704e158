"""Analytics on staffing request and mailing history, and data quality audits of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.analytics import audits, clusters, mailing_log, replay, timeline
from matchflow.plans import history
from matchflow.sources.tables import read_records, read_table, read_tables


def send_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates sent to each facility, with send counts and times."""
    return history.send_history(*read_tables(spark, data_dir, "facilities", "tracking"))


def notify_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected action for each logged run: a candidate list, a no-candidates notice or no email."""
    runs = mailing_log.notify_once(
        mailing_log.distinct_list_mailings(read_table(spark, data_dir, "tracking"))
    )
    return runs.select("facility_id", "tracking_id", "run_no", "action")


def list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many candidates in each mailed list were new to the facility."""
    return mailing_log.list_turnover(read_table(spark, data_dir, "tracking"))


def mailing_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mailings, facilities served and candidates reached by region and week, with subtotals."""
    return mailing_log.volume_rollup(
        *read_tables(spark, data_dir, "facilities", "tracking")
    )


def signup_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each weekly cohort: signed up, sent to a facility, hired."""
    return mailing_log.signup_cohort_funnel(
        *read_tables(spark, data_dir, "candidates", "tracking")
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly and cumulative distinct counts of candidates sent to facilities."""
    return mailing_log.approx_weekly_reach(read_table(spark, data_dir, "tracking"))


def approx_list_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of mailed list size, to detect when lists become too long to read."""
    return mailing_log.approx_list_size_quantiles(
        read_table(spark, data_dir, "tracking")
    )


def most_circulated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates who appear in at least 0.5% of mailings."""
    return mailing_log.most_circulated_candidates(
        read_table(spark, data_dir, "tracking")
    )


def competing_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of facilities with a high overlap in the candidates they were sent."""
    return clusters.competing_facilities(
        *read_tables(spark, data_dir, "facilities", "tracking")
    )


def unmet_need_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each facility had an open need, with their durations."""
    return timeline.unmet_need_spells(
        *read_tables(spark, data_dir, "facilities", "needs")
    )


def need_in_force_at_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each past mailing to its facility's latest staffing request as of the mailing time."""
    return timeline.active_need_at_mailing(
        *read_tables(spark, data_dir, "needs", "tracking")
    )


def replay_logged_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each logged list from point-in-time records, then count and explain the differences."""
    return replay.replay_mailings(read_records(spark, data_dir))


def stale_open_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities that kept receiving candidates for a request more than a week old."""
    return timeline.stale_open_needs(
        *read_tables(spark, data_dir, "facilities", "needs", "tracking")
    )


def daily_open_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facilities with an open need for each practice at the end of each day."""
    return timeline.daily_open_demand(
        *read_tables(spark, data_dir, "facilities", "needs")
    )


def reminder_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many facilities reported their needs within a day of each scheduled reminder."""
    return timeline.reminder_response_rates(
        *read_tables(spark, data_dir, "facilities", "needs")
    )


def missed_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled runs with no tracking record for a facility that had an open need."""
    return timeline.missed_mailings(
        *read_tables(spark, data_dir, "facilities", "needs", "tracking")
    )


def candidate_disclosure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facilities, approved or not, and email addresses that received each candidate's personal data."""
    return audits.candidate_disclosure_audit(
        *read_tables(spark, data_dir, "facilities", "candidates", "tracking")
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in link arrays that reference no existing record."""
    return audits.dangling_links(read_records(spark, data_dir))


def unnest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all link arrays into one table of distinct links, for tools that cannot join on arrays."""
    return audits.distinct_links(read_records(spark, data_dir))


def contactable_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which facilities can be emailed, whether they are approved, and which share an email address."""
    return audits.contactable_facilities(read_table(spark, data_dir, "facilities"))


def tracking_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the mailing log, from which `previously_sent` is derived."""
    return audits.tracking_log_audit(
        *read_tables(spark, data_dir, "facilities", "tracking")
    )


def label_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every spelling of the region and practice labels, flagging those that can never match."""
    return audits.label_spelling_audit(
        *read_tables(spark, data_dir, "facilities", "needs", "candidates")
    )


def label_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled labels that cause missed matches."""
    return audits.label_fix_suggestions(label_spelling_audit(spark, data_dir))


def duplicate_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sign-up to a person, to identify people who submitted the form more than once."""
    return clusters.duplicate_signups(read_table(spark, data_dir, "candidates"))

"""Queries that replay the stored tables through the streaming jobs in micro-batches until all input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.plans import documents
from matchflow.scratch import scratch_folder
from matchflow.sources.tables import read_records, read_table, read_tables
from matchflow.streaming.base import replay
from matchflow.streaming.matches import LiveMatches, NewCandidateAlerts
from matchflow.streaming.needs import NeedResponses, NeedsBoard, RepeatSubmissions
from matchflow.streaming.records import Snapshot
from matchflow.streaming.tracking import DailyMailings, DrySpells, SendHistory


def refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the snapshot of current documents incrementally as pages arrive."""
    snapshot_df = Snapshot(spark, scratch_folder(spark)).catch_up(
        replay(spark, data_dir, "record_pages")
    )
    return documents.summarize(documents.from_snapshot(snapshot_df))


def live_matches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add and remove matches as changes to the five source tables arrive."""
    job = LiveMatches(spark, scratch_folder(spark), read_records(spark, data_dir))
    return job.catch_up(replay(spark, data_dir, "record_pages"))


def new_candidate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match candidates to open needs as they sign up."""
    static_tables = read_tables(spark, data_dir, "facilities", "needs", "tracking")
    return NewCandidateAlerts(spark, scratch_folder(spark), *static_tables).catch_up(
        replay(spark, data_dir, "candidates")
    )


def facilities_in_need_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each facility's latest request and whether the facility is in need."""
    job = NeedsBoard(
        spark, scratch_folder(spark), read_table(spark, data_dir, "facilities")
    )
    return job.catch_up(replay(spark, data_dir, "needs"))


def repeat_submissions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of requests from the same facility, of which only the last is used for matching."""
    return RepeatSubmissions(spark, scratch_folder(spark)).catch_up(
        replay(spark, data_dir, "needs")
    )


def need_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each unmet request received candidates within 72 hours, and the response time."""
    job = NeedResponses(spark, scratch_folder(spark))
    return job.catch_up(
        replay(spark, data_dir, "needs"), replay(spark, data_dir, "tracking")
    )


def send_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the history of candidates sent to each facility as mailings are logged."""
    job = SendHistory(
        spark, scratch_folder(spark), read_table(spark, data_dir, "facilities")
    )
    return job.catch_up(replay(spark, data_dir, "tracking"))


def daily_mailings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate mailing volume by local calendar day."""
    return DailyMailings(spark, scratch_folder(spark)).catch_up(
        replay(spark, data_dir, "tracking")
    )


def notify_once_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each facility's streaks of runs with no candidates, counting one notice per streak."""
    job = DrySpells(
        spark, scratch_folder(spark), backlog=read_table(spark, data_dir, "tracking")
    )
    return job.catch_up(replay(spark, data_dir, "tracking"))

"""Configuration for a mailing run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchflow.functions.times import local_date
from matchflow.layouts import DEFAULT_LAYOUT, Layout

DEFAULT_ZONE = "US/Central"

# Job schedule. Hours are in UTC and weekdays start at Monday = 0.
LISTS_HOUR = 13
LISTS_WEEKDAYS = (0, 1, 2, 3, 4)
REMINDERS_HOUR = 17
REMINDERS_WEEKDAYS = (0, 2, 4)


@dataclass(frozen=True)
class RunOptions:
    """Options for a single run. Runs never read the system clock, so they can be repeated or backfilled.

    Attributes:
        run_at: Timezone-aware run timestamp. Also identifies the run.
        zone: Time zone for the dates in messages and file names.
        dry_run: Write reports and outcomes, but no messages, tracking rows or flags.
        key_prefix: Prefix of each report's storage key.
        download_base: Base URL from which the storage keys are served.
        link_lifetime: How long a report's download link should stay valid.
        redirect_to: Address that receives every message instead of the facilities.
        reply_to: Reply-to address, if different from the sender's.
        layout: Column layout of the reports.
        failed_only: Process only the facilities whose report or message failed in the job's previous run.
    """

    run_at: datetime
    zone: str = DEFAULT_ZONE
    dry_run: bool = False
    key_prefix: str = "out"
    download_base: str = "/reports"
    link_lifetime: timedelta = timedelta(hours=12)
    redirect_to: str | None = None
    reply_to: str | None = None
    layout: Layout = DEFAULT_LAYOUT
    failed_only: bool = False

    def __post_init__(self) -> None:
        if self.run_at.tzinfo is None:
            raise ValueError("run_at needs a time zone")

    @property
    def run_id(self) -> str:
        """The run identifier. Identifiers sort chronologically."""
        return self.run_at.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")

    @property
    def links_expire_at(self) -> datetime:
        """The expiry time of the run's download links."""
        return self.run_at.astimezone(timezone.utc) + self.link_lifetime

    def date_text(self, pattern: str) -> Column:
        """Format the run's local date with a Spark datetime pattern."""
        return F.date_format(local_date(F.lit(self.run_at), self.zone), pattern)

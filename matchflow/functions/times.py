"""Timestamp and date functions that use epoch arithmetic to stay independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

FOLDER_DATE_FORMAT = "yyyy/MM/dd"
FILE_DATE_FORMAT = "yyyy-MM-dd"
DISPLAY_DATE_FORMAT = "MMMM d, yyyy"

_HH_MM_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?:[T ]{_HH_MM_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HH_MM_PATTERN})?)?\z"


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time and offset (default: midnight, UTC). Invalid input yields null.

    A plain cast is too lenient: it accepts '2021-4-2' and parses times without an offset in the session time zone.
    """
    has_offset = F.substring(text, -6, 1).isin("+", "-") & text.contains(":")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    offset_adjusted = (
        F.left(text, F.length(text) - 6).try_cast("timestamp_ntz") - offset
    )
    utc_ntz = F.when(has_offset, offset_adjusted).otherwise(
        F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    )
    micros = F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), utc_ntz
    )
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.timestamp_micros(micros))


def floor_div_micros(micros: Column, unit: int) -> Column:
    """Floor-divide microseconds by `unit`, using integer arithmetic to stay exact for any date."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def truncate_to_second(instant: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(instant))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div_micros(
        F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND
    )


def utc_date(instant: Column | str, day_starts_at_hour: int = 0) -> Column:
    """Return the UTC date of a timestamp, with the day boundary at `day_starts_at_hour`."""
    epoch_days = floor_div_micros(
        F.unix_micros(instant) - day_starts_at_hour * MICROS_PER_HOUR, MICROS_PER_DAY
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def local_date(instant: Column | str, time_zone: str) -> Column:
    """Return the local date of a timestamp in `time_zone`."""
    return utc_date(F.from_utc_timestamp(instant, time_zone))


def week_start(instant: Column | str) -> Column:
    """Return the Monday of the UTC week that contains the timestamp."""
    return F.next_day(F.date_sub(utc_date(instant), 7), "Monday")


def at_utc_hour(date: Column | str, hour: int) -> Column:
    """Return the timestamp for `hour` UTC on `date`."""
    return F.timestamp_micros(
        F.unix_date(date).cast("long") * MICROS_PER_DAY + hour * MICROS_PER_HOUR
    )

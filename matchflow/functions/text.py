"""Text normalization and message formatting helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace: the whitespace control characters plus the separators, including no-break spaces.
_WHITESPACE_PATTERN = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace, unlike SQL's `trim`, which removes only spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def fold(text: Column | str) -> Column:
    """Normalize an email address or settings key by lowercasing it and stripping whitespace."""
    return strip(F.lower(text))


def field_name(typed_name: Column | str) -> Column:
    """The column name for a hand-typed field name: ' Practice  Area 1' gives 'practice_area_1'."""
    collapsed = F.regexp_replace(F.lower(typed_name), f"{_WHITESPACE_PATTERN}+", " ")
    return F.replace(F.trim(collapsed), F.lit(" "), F.lit("_"))


def match_key(label: Column | str) -> Column:
    """Build the join key for a region or practice label by trimming spaces and lowercasing ASCII letters only."""
    return F.translate(F.trim(label), string.ascii_uppercase, string.ascii_lowercase)


def is_null_or_empty(text: Column | str) -> Column:
    """Return true for null or the empty string. A whitespace-only string is not considered empty."""
    return F.coalesce(text, F.lit("")) == ""


def prefilled_form_url(form_url: str, facility_id: Column | str) -> Column:
    """Build a form URL with the facility field prefilled."""
    return F.concat(F.lit(f"{form_url}?prefill_Facility="), facility_id)


def format_candidate_count(count: Column) -> Column:
    """Format a positive candidate count as the singular or plural phrase that completes 'There ...'."""
    return F.when(count > 1, F.format_string("are %d candidates", count)).otherwise(
        "is 1 candidate"
    )

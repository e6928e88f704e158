"""Load and validate the manually edited settings table."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.text import fold, strip
from matchflow.operators.latest import latest_per_key

# Settings required by the mailings.
REQUIRED_KEYS = (
    "needs_form_url",
    "feedback_form_url",
    "candidates_template_id",
    "no_candidates_template_id",
    "needs_template_id",
    "send_email_from",
    "unsubscribe_group_id",
)


class SettingsError(ValueError):
    """Raised when a setting required by a mailing is missing or invalid."""


def resolve_settings(app_settings: DataFrame) -> DataFrame:
    """Return the latest value for each key. Missing required keys are included with a null value."""
    normalized = app_settings.dropna(subset=["setting_key", "setting_value"]).select(
        "seq",
        fold("setting_key").alias("setting_key"),
        strip("setting_value").alias("setting_value"),
    )
    required_keys = app_settings.sparkSession.range(1).select(
        F.explode(F.lit(list(REQUIRED_KEYS))).alias("setting_key")
    )
    entries = normalized.unionByName(required_keys, allowMissingColumns=True)
    return latest_per_key(entries, ["setting_key"], ["seq"]).select(
        "setting_key",
        "setting_value",
        F.col("setting_key").isin(*REQUIRED_KEYS).alias("required"),
    )


def load_settings(
    app_settings: DataFrame, keys: Iterable[str] = REQUIRED_KEYS
) -> dict[str, str]:
    """Return the values of the given required keys, raising `SettingsError` if any is missing or invalid."""
    rows = (
        resolve_settings(app_settings)
        .filter(F.col("setting_key").isin(*keys))
        .collect()
    )
    settings = {row.setting_key: row.setting_value for row in rows}
    missing = sorted(key for key, value in settings.items() if value is None)
    if missing:
        raise SettingsError(f"missing settings: {', '.join(missing)}")
    group_id = settings.get("unsubscribe_group_id")
    if group_id is not None and not (
        re.fullmatch(r"[+-]?[0-9]+", group_id) and abs(int(group_id)) < 2**63
    ):
        raise SettingsError(
            f"unsubscribe_group_id must be an integer, not {group_id!r}"
        )
    return settings

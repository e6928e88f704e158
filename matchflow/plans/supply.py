"""Derive the supply side of matching: candidate availability, regions and practices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys

# Supply columns used by the matching rules.
OFFER_COLUMNS = [
    "offered_regions",
    "offered_practices",
    "nursing_home_ok",
    "available",
    "hired",
    "unavailable",
]


def is_available() -> Column:
    """Check that `hired` and `unavailable` are null. Staff fill them in, so any text counts as set, even 'false'."""
    return F.expr("hired IS NULL AND unavailable IS NULL")


def candidate_supply(candidates: DataFrame) -> DataFrame:
    """Return candidates keyed by `candidate_id`, with the derived columns used for matching."""
    return candidates.withColumnsRenamed(
        {"id": "candidate_id", "created_at": "signed_up_at"}
    ).withColumns(
        {
            "offered_regions": match_keys("regional_availability"),
            "offered_practices": match_keys("high_priority_health_care_practice"),
            "available": is_available(),
            "nursing_home_ok": F.expr("retirement_home_availability <=> 'Yes'"),
        }
    )


def offers(supply: DataFrame) -> DataFrame:
    """Explode available candidates to one row per candidate, `region_key` and `practice_key`."""
    return (
        supply.filter("available")
        .withColumn("region_key", F.explode("offered_regions"))
        .withColumn("practice_key", F.explode("offered_practices"))
    )

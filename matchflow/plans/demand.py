"""Facility demand: staffing requests, the latest request per facility, and facilities with unmet needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys, members
from matchflow.functions.text import match_key
from matchflow.functions.times import parse_instant, truncate_to_second
from matchflow.operators.latest import latest_per_key
from matchflow.scratch import materialize

PRACTICE_AREAS = ["practice_area_1", "practice_area_2", "practice_area_3"]
REQUEST_ORDER = ["requested_at", "need_id"]


def is_unmet() -> Column:
    """Return whether a need is unmet, meaning `needs_met` is null or exactly 'No'."""
    return F.expr("coalesce(needs_met, 'No') = 'No'")


def explode_requests(needs: DataFrame) -> DataFrame:
    """Return one row per need and linked facility id. `requested_at` is null if the timestamp cannot be parsed."""
    return needs.select(
        F.explode(members("facility")).alias("facility_id"),
        F.col("id").alias("need_id"),
        truncate_to_second(parse_instant(F.col("time_requested"))).alias(
            "requested_at"
        ),
        "needs_met",
        *PRACTICE_AREAS,
        is_unmet().alias("unmet"),
        "created_at",
    )


def get_latest_requests(needs: DataFrame) -> DataFrame:
    """Return each facility's latest request. Unparseable timestamps rank last and the highest id breaks ties."""
    return latest_per_key(
        explode_requests(needs).drop("created_at"), ["facility_id"], REQUEST_ORDER
    )


def facility_demand(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """Return one row per facility that has made a request, with the criteria of its latest request."""
    return build_demand_from_requests(facilities, get_latest_requests(needs))


def build_demand_from_requests(
    facilities: DataFrame, active_requests: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the criteria of each `explode_requests` row whose facility exists, followed by the `keep` columns.

    `regions` and `practices` hold match keys. `slots` holds the three practice keys in their original positions.
    If the first practice area is null, the request is treated as having no practice areas.
    """
    slots = F.when(
        F.isnotnull(PRACTICE_AREAS[0]), F.array(*map(match_key, PRACTICE_AREAS))
    )
    return (
        facilities.withColumnRenamed("id", "facility_id")
        .join(active_requests, "facility_id")
        .select(
            "facility_id",
            "facility_name",
            "contact_name",
            "contact_email",
            F.col("suppress_no_candidates_email").alias("flag_before"),
            "need_id",
            "requested_at",
            "unmet",
            match_keys("region").alias("regions"),
            members(slots).alias("practices"),
            slots.alias("slots"),
            F.expr("facility_type <=> array('Nursing Home')").alias(
                "nursing_home_only"
            ),
            *keep,
        )
    )


def facilities_in_need(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """Return the `facility_demand` rows whose latest request is unmet. There is no fallback to older requests."""
    return facility_demand(facilities, needs).filter("unmet")


def materialize_open_demand(facilities: DataFrame, needs: DataFrame) -> DataFrame:
    """Materialise `facilities_in_need` for plans that read it more than once."""
    return materialize(facilities_in_need(facilities, needs))


def explode_criteria(demand: DataFrame) -> DataFrame:
    """Return one row per facility and requested combination of `region_key` and `practice_key`."""
    return demand.withColumn("region_key", F.explode("regions")).withColumn(
        "practice_key", F.explode("practices")
    )

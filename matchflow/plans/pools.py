"""Represent matches as pool memberships instead of facility-candidate pairs.

A pool is a set of facilities and a set of candidates that all match one another. There is one pool
per region, practice and nursing-home flag, and one per tag. A facility matches a candidate if and
only if they share a pool. Memberships grow linearly with table size while pairs can grow
quadratically, so plans that do not need to enumerate the pairs use pools.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.plans.demand import explode_criteria
from matchflow.plans.supply import offers
from matchflow.scratch import materialize, materialize_concurrently


class Pools(NamedTuple):
    """Pool memberships: `asks` is `(pool, facility_id)` and `offers` is `(pool, candidate_id)`."""

    asks: DataFrame
    offers: DataFrame


def _rule_pool_key(nursing_home_col: str) -> Column:
    # Length-prefix the region so the key stays unambiguous when labels contain the delimiter.
    return F.concat_ws(
        ":",
        F.col(nursing_home_col),
        F.length("region_key"),
        "region_key",
        "practice_key",
    )


def rule_pools(demand: DataFrame, supply: DataFrame) -> Pools:
    """Return pool memberships for rule-based matches."""
    nursing_home_flags = F.expr("if(nursing_home_ok, array(false, true), array(false))")
    candidate_offers = offers(supply).withColumn(
        "in_nursing_home", F.explode(nursing_home_flags)
    )
    return Pools(
        explode_criteria(demand).select(
            _rule_pool_key("nursing_home_only").alias("pool"), "facility_id"
        ),
        candidate_offers.select(
            _rule_pool_key("in_nursing_home").alias("pool"), "candidate_id"
        ),
    )


def tag_pools(demand: DataFrame, supply: DataFrame, tags: DataFrame) -> Pools:
    """Return pool memberships for tag-based matches."""

    def memberships(link_col: str, entities: DataFrame, key: str) -> DataFrame:
        exploded = tags.select(
            F.concat(F.lit("tag:"), "id").alias("pool"),
            F.explode(members(link_col)).alias(key),
        )
        return exploded.join(entities, key, "left_semi").select("pool", key)

    return Pools(
        memberships("authorized_facilities", demand, "facility_id"),
        memberships("candidates", supply, "candidate_id"),
    )


def match_pools(demand: DataFrame, supply: DataFrame, tags: DataFrame) -> Pools:
    """Return the union of rule-based and tag-based pool memberships."""
    return Pools(
        *map(
            DataFrame.union, rule_pools(demand, supply), tag_pools(demand, supply, tags)
        )
    )


def materialize_two_sided_pools(pools: Pools) -> Pools:
    """Materialize the pools with at least one facility and one candidate; other pools produce no matches.

    Adds a `scarcity` column to `offers`: the pool's ratio of facilities to candidates.
    """
    facility_counts = pools.asks.groupBy("pool").agg(F.count("*").alias("askers"))
    candidate_counts = pools.offers.groupBy("pool").agg(F.count("*").alias("offerers"))
    two_sided = materialize(
        facility_counts.join(candidate_counts, "pool").selectExpr(
            "pool", "askers / offerers AS scarcity"
        )
    )
    memberships = [
        pools.asks.join(two_sided, "pool", "left_semi"),
        pools.offers.join(two_sided, "pool"),
    ]
    return Pools(*materialize_concurrently(*memberships))

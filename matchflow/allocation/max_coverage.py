"""Maximum bipartite matching: assign one candidate each to as many facilities as possible.

Each block first computes a local maximum matching on a subset of the candidates. A distributed search
then finds augmenting paths, in which an unmatched facility takes a candidate whose current facility
can switch to another. When no augmenting path remains, the matching is maximum (Berge's theorem).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.allocation.blocks import (
    BlockLimits,
    primary_region,
    in_blocks,
    replicate_offers_to_blocks,
    consolidate_oversized_facility_pools,
)
from matchflow.allocation.within_block import maximum_matching
from matchflow.operators.latest import latest_per_key, upsert
from matchflow.operators.lookup import lookup
from matchflow.plans.pools import Pools, materialize_two_sided_pools
from matchflow.scratch import union_materialized, materialize, release


def maximum_assignment(
    pools: Pools, demand: DataFrame, limits: BlockLimits = BlockLimits()
) -> DataFrame:
    """Return a maximum set of `(facility_id, candidate_id)` matches with no facility or candidate repeated."""
    pools = materialize_two_sided_pools(
        consolidate_oversized_facility_pools(pools, limits)
    )
    assignments = _assign_within_blocks(pools, demand, limits)
    while (path_edges := _find_augmenting_paths(pools, assignments)) is not None:
        updates = union_materialized(path_edges).select(*assignments.columns)
        previous_assignments = assignments
        assignments = materialize(upsert(assignments, updates, "facility_id"))
        release(previous_assignments, *path_edges)
    return assignments


def _assign_within_blocks(
    pools: Pools, demand: DataFrame, limits: BlockLimits
) -> DataFrame:
    """Build an initial matching, routing each candidate to the one block where their `scarcity` is highest.

    Blocks over `max_offers` are downsampled. Candidates left out stay unassigned until the augmenting path search.
    """
    asks_with_region = pools.asks.join(
        demand.select("facility_id", primary_region()), "facility_id"
    )
    asks = in_blocks(
        asks_with_region, ["area", "facility_id"], limits.blocks(pools.asks)
    )
    block_offers = materialize(replicate_offers_to_blocks(asks, pools.offers))
    overload_factors = materialize(
        block_offers.groupBy("block").agg(
            F.ceil(F.count("*") / limits.max_offers).alias("overload")
        )
    )
    sample_hash = F.xxhash64("candidate_id", "block")
    candidate_blocks = (
        block_offers.join(overload_factors, "block")
        .where(F.pmod(sample_hash, F.col("overload")) == 0)
        .groupBy("candidate_id")
        .agg(F.max_by("block", F.struct("scarcity", sample_hash)).alias("block"))
    )
    routed_offers = block_offers.join(
        candidate_blocks, ["candidate_id", "block"], "left_semi"
    )
    cogrouped = asks.groupBy("block").cogroup(routed_offers.groupBy("block"))
    assignments = materialize(
        cogrouped.applyInPandas(
            maximum_matching, "facility_id string, candidate_id string"
        )
    )
    release(asks, block_offers, overload_factors)
    return assignments


def _find_augmenting_paths(
    pools: Pools, assignments: DataFrame
) -> list[DataFrame] | None:
    """Run a multi-source BFS from all unmatched facilities; return the augmenting paths' new edges, or None.

    Each candidate joins only one search tree, so the paths are vertex-disjoint. Each level's rows
    point to their parents: the `facility_id` that reaches a candidate is a `holder` in the previous level.
    """
    holders = assignments.selectExpr("candidate_id", "facility_id AS holder")
    unmatched_facilities = (
        pools.asks.select("facility_id")
        .distinct()
        .join(assignments, "facility_id", "left_anti")
    )
    frontier = unmatched_facilities.selectExpr("facility_id", "facility_id AS root")
    levels = []
    while not frontier.isEmpty():
        levels.append(_expand_frontier(frontier, pools, holders, levels))
        frontier = _displaced_holders(levels[-1])

    path_edges: list[DataFrame] = []
    for level in reversed(levels):
        # A search tree ends at the first level where it reaches an unassigned candidate.
        edges = latest_per_key(
            level.where("holder IS NULL"), ["root"], ["candidate_id"]
        )
        if path_edges:
            edges = edges.unionByName(
                level.join(
                    path_edges[-1].selectExpr("facility_id AS holder"),
                    "holder",
                    "left_semi",
                )
            )
        if path_edges or not edges.isEmpty():
            path_edges.append(materialize(edges))
        release(level)
    return path_edges or None


def _displaced_holders(level: DataFrame) -> DataFrame:
    """Return the next frontier: this level's holders in trees that have not reached an unassigned candidate."""
    tree_counts = level.groupBy("root").agg(
        F.count("*").alias("size"), F.count("holder").alias("held")
    )
    return (
        lookup(level, tree_counts, ["root"], load="size")
        .where("held = size")
        .selectExpr("holder AS facility_id", "root")
    )


def _expand_frontier(
    frontier: DataFrame, pools: Pools, holders: DataFrame, levels: list[DataFrame]
) -> DataFrame:
    """Return one row per unvisited candidate in the frontier's pools, with a parent facility, `root` and `holder`.

    A pool's candidates are hash-bucketed among its frontier facilities to avoid a per-pool cross join.
    """
    frontier_asks = frontier.join(pools.asks, "facility_id").select(
        "pool", F.struct(*frontier.columns).alias("asker")
    )
    frontier_asks = materialize(frontier_asks)
    pool_stats = frontier_asks.groupBy("pool").agg(
        F.count("*").alias("hands"), F.min("asker").alias("first_asker")
    )
    buckets = (
        lookup(frontier_asks, pool_stats, ["pool"], load="hands")
        .groupBy(
            "pool",
            F.pmod(F.xxhash64("asker.facility_id"), F.col("hands")).alias("hand"),
        )
        .agg(F.min("asker").alias("asker"))
    )
    reached = (
        lookup(pools.offers, pool_stats, ["pool"])
        .where("hands IS NOT NULL")
        .withColumn("hand", F.pmod(F.xxhash64("candidate_id"), F.col("hands")))
        .join(buckets, ["pool", "hand"], "left")
        .groupBy("candidate_id")
        .agg(
            F.min_by(
                F.coalesce("asker", "first_asker"), F.xxhash64("pool", "candidate_id")
            ).alias("asker")
        )
    )
    # Use sort-merge joins: broadcasting would collect the earlier levels and all assignments on the driver each level.
    if levels:
        reached = reached.join(
            union_materialized(levels).hint("merge"), "candidate_id", "left_anti"
        )
    level = materialize(
        reached.select("candidate_id", "asker.*").join(
            holders.hint("merge"), "candidate_id", "left"
        )
    )
    release(frontier_asks)
    return level

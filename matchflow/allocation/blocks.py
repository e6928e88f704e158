"""Partition facilities into blocks that a single task can process in memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.operators.pairs import tiled_join
from matchflow.plans.pools import Pools
from matchflow.scratch import materialize
from matchflow.session import shuffle_partitions


@dataclass(frozen=True)
class BlockLimits:
    """Limits on the pool memberships per task. These affect speed and memory, never correctness.

    Attributes:
        max_asks: Approximate maximum number of facility memberships per block.
        max_offers: Maximum number of candidate memberships that a block processes at a time.
    """

    max_asks: int = 200_000
    max_offers: int = 1_000_000

    def blocks(self, asks: DataFrame) -> int:
        """Return the block count: one per shuffle partition (at least two), or more if `max_asks` requires it."""
        return max(2, shuffle_partitions(asks.sparkSession), self.fewest_blocks(asks))

    def fewest_blocks(self, asks: DataFrame) -> int:
        """Return the minimum number of blocks needed to hold `asks` at `max_asks` rows per block."""
        return max(1, math.ceil(asks.count() / self.max_asks))


def consolidate_oversized_facility_pools(pools: Pools, limits: BlockLimits) -> Pools:
    """Give each facility with more than `max_asks` memberships one private pool instead, preserving its matches."""
    asks = materialize(pools.asks)
    oversized = (
        asks.groupBy("facility_id")
        .count()
        .filter(F.col("count") > limits.max_asks)
        .select("facility_id")
    )
    if oversized.isEmpty():
        return Pools(asks, pools.offers)
    oversized = materialize(oversized)
    private_pool = F.concat(F.lit("own:"), "facility_id").alias("pool")
    private_offers = (
        asks.join(oversized, "facility_id")
        .join(pools.offers, "pool")
        .select(private_pool, "candidate_id")
    )
    asks = oversized.select(private_pool, "facility_id").unionByName(
        asks.join(oversized, "facility_id", "left_anti")
    )
    return Pools(asks, pools.offers.union(private_offers.distinct()))


def in_blocks(
    asks: DataFrame, range_columns: Sequence[str], num_blocks: int
) -> DataFrame:
    """Range-partition by `range_columns`, which must be facility-level, and add the partition id as `block`."""
    return materialize(
        asks.repartitionByRange(num_blocks, *range_columns).withColumn(
            "block", F.spark_partition_id()
        )
    )


def primary_region() -> Column:
    """Return a facility's minimum region. Range-partitioning on it tends to co-locate competing facilities."""
    return F.array_min("regions").alias("area")


def replicate_offers_to_blocks(asks: DataFrame, offers: DataFrame) -> DataFrame:
    """Replicate each offer once to every block that has a facility in the offer's pool."""
    return tiled_join(
        offers,
        asks.select("pool", "block").distinct(),
        ["pool"],
        offers.columns,
        ["block"],
    )

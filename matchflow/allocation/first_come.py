"""First-come, first-served allocation: each facility in turn takes its most senior unassigned matches.

The definition is sequential, but each side shares a single ranking of the other, so it is equivalent to
deferred acceptance, where picks are provisional and can be made in parallel. Each block allocates to
its own facilities; a candidate picked in several blocks goes to the earliest facility, and the blocks
that lost the conflict are recomputed. The iteration count is the length of the longest chain of such
cross-block conflicts. To keep chains short, an area is split only if it exceeds the block size, and each
block skips the candidates in a shared pool that earlier blocks are guaranteed to take.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.allocation.blocks import (
    BlockLimits,
    primary_region,
    in_blocks,
    replicate_offers_to_blocks,
    consolidate_oversized_facility_pools,
)
from matchflow.allocation.within_block import take_turns
from matchflow.operators import running
from matchflow.plans.pools import match_pools
from matchflow.scratch import materialize, release, scratch_folder, scratch_scope
from matchflow.sources.tables import read_folders

_TIME_DIGITS = 19
_PICK_SCHEMA = "block int, turn string, seniority string"


def first_come_allocation(
    demand: DataFrame,
    supply: DataFrame,
    tags: DataFrame,
    picks: int = 3,
    limits: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Allocate up to `picks` candidates per facility, prioritizing the oldest requests and earliest sign-ups."""
    pools = consolidate_oversized_facility_pools(
        match_pools(demand, supply, tags), limits
    )
    turns = demand.select(
        "facility_id",
        primary_region(),
        _priority_key("requested_at", "facility_id").alias("turn"),
    )
    asks = pools.asks.join(turns, "facility_id").select(
        "pool", "area", "turn", F.lit(picks).alias("room")
    )
    seniority = supply.select(
        "candidate_id", _priority_key("signed_up_at", "candidate_id").alias("seniority")
    )
    offers = pools.offers.join(seniority, "candidate_id").select("pool", "seniority")

    output_dir = scratch_folder(demand.sparkSession)
    with scratch_scope():
        partitioned = asks.repartitionByRange(
            limits.fewest_blocks(pools.asks), "area", "turn"
        )
        sliced = materialize(partitioned.withColumn("slice", F.spark_partition_id()))
        allocated = _allocate_in_batches(
            in_blocks(sliced, ["area", "slice"], limits.blocks(pools.asks)),
            offers,
            limits,
        )
        allocated.write.mode("append").parquet(output_dir)
    return read_folders(demand.sparkSession, allocated.schema, [output_dir]).select(
        _id_from_priority_key("seniority").alias("candidate_id"),
        _id_from_priority_key("turn").alias("facility_id"),
        F.row_number()
        .over(Window.partitionBy("turn").orderBy("seniority"))
        .alias("pick_no"),
    )


def _priority_key(timestamp_column: str, id_column: str) -> Column:
    """Build a string key that sorts by timestamp (nulls last), then by id, identically in Spark and Python."""
    micros = F.lpad(
        (F.unix_micros(timestamp_column) + 2**62).cast("string"), _TIME_DIGITS, "0"
    )
    return F.concat(F.coalesce(micros, F.lit("9" * _TIME_DIGITS)), id_column)


def _id_from_priority_key(key_column: str) -> Column:
    return F.substr(key_column, F.lit(_TIME_DIGITS + 1))


def _allocate_in_batches(
    asks: DataFrame, offers: DataFrame, limits: BlockLimits
) -> DataFrame:
    """Allocate in block-sized batches by seniority, since a junior candidate never affects a senior one."""
    batches = []
    while True:
        block_offers = materialize(replicate_offers_to_blocks(asks, offers))
        cutoff = _seniority_cutoff(block_offers, limits.max_offers)
        batches.append(
            _allocate_until_converged(
                asks,
                (
                    block_offers.where(F.col("seniority") <= cutoff)
                    if cutoff
                    else block_offers
                ),
            )
        )
        if cutoff is None:
            release(asks, block_offers)
            return reduce(DataFrame.union, batches)
        previous_asks = asks
        asks = materialize(_with_remaining_capacity(asks, batches[-1]))
        release(previous_asks, block_offers)
        offers = offers.where(F.col("seniority") > cutoff)


def _seniority_cutoff(block_offers: DataFrame, max_offers: int) -> str | None:
    """Return the seniority key at which the first block reaches `max_offers` offers, or None if all offers fit."""
    if (
        block_offers.groupBy("block")
        .count()
        .where(F.col("count") > max_offers)
        .isEmpty()
    ):
        return None
    ranked = running.with_running_aggregates(
        block_offers, ["block"], ["seniority", "pool"], place=running.row_count()
    )
    return (
        ranked.where(F.col("place") == max_offers - 1)
        .agg(F.min("seniority"))
        .first()[0]
    )


def _allocate_until_converged(asks: DataFrame, block_offers: DataFrame) -> DataFrame:
    """Rerun conflicting blocks until no candidate is picked twice. Claims only ever move to earlier turns."""
    guaranteed = _guaranteed_claims(asks, block_offers)
    active_asks = asks
    active_offers = block_offers
    claims = _earliest_claims(guaranteed)
    retained_picks = guaranteed.limit(0)
    superseded = []
    while True:
        cogrouped = active_asks.groupBy("block").cogroup(
            active_offers.join(claims, "seniority", "left").groupBy("block")
        )
        picks = materialize(
            cogrouped.applyInPandas(take_turns, _PICK_SCHEMA).union(retained_picks)
        )
        release(*superseded)
        claims = _earliest_claims(picks.union(guaranteed))
        retry_blocks = materialize(
            picks.join(claims, "seniority")
            .where("claim < turn")
            .select("block")
            .distinct()
        )
        if retry_blocks.isEmpty():
            return picks
        active_asks, active_offers = (
            df.join(retry_blocks, "block", "left_semi") for df in (asks, block_offers)
        )
        retained_picks = picks.join(retry_blocks, "block", "left_anti")
        superseded = [picks, retry_blocks]


def _earliest_claims(picks: DataFrame) -> DataFrame:
    return picks.groupBy("seniority").agg(F.min("turn").alias("claim"))


def _guaranteed_claims(asks: DataFrame, block_offers: DataFrame) -> DataFrame:
    """Return the turn by which each candidate is guaranteed to be assigned, for pools shared across blocks.

    A single-pool facility takes that pool's most senior unassigned candidates. So after its turn, at
    least the N most senior are assigned, where N is the cumulative capacity of such facilities so far.
    """
    single_pool_asks = asks.join(
        asks.groupBy("turn").count().where("count = 1"), "turn", "left_semi"
    )
    shared_pools = materialize(
        single_pool_asks.groupBy("pool")
        .agg(F.expr("min(block) < max(block) AS is_shared"))
        .where("is_shared")
    )
    if shared_pools.isEmpty():
        return read_folders(asks.sparkSession, StructType.fromDDL(_PICK_SCHEMA), [])
    shared_asks, shared_offers = (
        df.join(shared_pools, "pool", "left_semi")
        for df in (single_pool_asks, block_offers.select("pool", "seniority"))
    )
    ask_offsets = running.with_running_aggregates(
        shared_asks, ["pool"], ["turn"], offset=running.total(F.col("room"))
    )
    ranked_offers = running.with_running_aggregates(
        shared_offers.distinct(), ["pool"], ["seniority"], place=running.row_count()
    )
    slots = ask_offsets.withColumn(
        "place", F.expr("explode(sequence(offset, offset + room - 1))")
    )
    return materialize(
        slots.join(ranked_offers, ["pool", "place"]).select(
            "block", "turn", "seniority"
        )
    )


def _with_remaining_capacity(asks: DataFrame, picks: DataFrame) -> DataFrame:
    with_pick_counts = asks.join(picks.groupBy("turn").count(), "turn", "left")
    return (
        with_pick_counts.withColumn("room", F.col("room") - F.zeroifnull("count"))
        .where("room > 0")
        .drop("count")
    )

"""Top-k matches per facility, computed without enumerating all matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.operators import running
from matchflow.operators.leaders import join_top_k
from matchflow.plans import matching
from matchflow.plans.matching import PAIR_KEY
from matchflow.plans.pools import match_pools
from matchflow.scratch import materialize, materialize_concurrently


def build_shortlists(
    demand: DataFrame,
    supply: DataFrame,
    tags: DataFrame,
    sent_pairs: DataFrame,
    length: int = 10,
) -> DataFrame:
    """Return each facility's top matches, ranking unsent candidates first, then by fewest competing facilities.

    Apart from which candidates were already sent, all facilities rank a pool identically. So only the top
    `length` + n rows of each of a facility's pools are read, where n is the number of candidates it has been sent.
    """
    pools = match_pools(demand, supply, tags)
    sent_pairs, facility_counts = materialize_concurrently(
        sent_pairs, matching.count_facilities_per_candidate(demand, supply, tags)
    )
    offers_with_counts = pools.offers.join(facility_counts, "candidate_id")
    ranked_offers = running.with_running_aggregates(
        offers_with_counts,
        ["pool"],
        ["offered_to", "candidate_id"],
        rank=running.row_count(),
    )
    facility_pools = pools.asks.join(
        materialize(sent_pairs.groupBy("facility_id").count()), "facility_id", "left"
    )
    top_offers = join_top_k(
        facility_pools.withColumn("depth", F.zeroifnull("count") + length),
        ranked_offers,
        "pool",
    )

    # Spark applies the row_number limit in each task before the shuffle, so a hot facility does not cause skew.
    rank_window = Window.partitionBy("facility_id").orderBy(
        "previously_sent", "offered_to", "candidate_id"
    )
    return (
        matching.mark_previously_sent(
            top_offers.select(*PAIR_KEY, "offered_to").distinct(), sent_pairs
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= length)
        .select("facility_id", "place", "candidate_id", "previously_sent", "offered_to")
    )

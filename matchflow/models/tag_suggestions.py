"""Recommend candidates that the matching rules miss, based on past manual picks by staff.

A manual pick is a pair that is granted by a tag, or that was mailed despite sharing no region. A pick
is modeled in two steps: a transition from the facility's region to a source region of candidates,
then a choice within that region, weighted by how often each candidate was picked before.
Staff occasionally search all candidates instead, a fallback route that needs no region on either side.
A candidate's score for a facility is the probability of the most likely route, boosted if they offer a
practice that the facility requested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys
from matchflow.operators import running
from matchflow.operators.latest import latest_per_key
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.leaders import join_top_k
from matchflow.operators.lookup import lookup
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.plans.demand import facilities_in_need
from matchflow.plans.history import get_sent_pairs
from matchflow.plans.matching import PAIR_KEY, is_rule_match, tag_grants
from matchflow.plans.supply import OFFER_COLUMNS, candidate_supply
from matchflow.scratch import materialize, materialize_concurrently, release
from matchflow.session import run_concurrently
from matchflow.sources.tables import Records

FIRST_DEPTH = 40
DEPTH_GROWTH_FACTOR = 8
ANY_REGION_PROBABILITY = 0.1
PRACTICE_WEIGHT = 2.0

# Up to this depth, Spark applies a window's top-k limit in each task before the shuffle, which avoids skew.
_MAX_PARTIAL_TOP_K = 1000


def suggest_candidate_tags(records: Records, per_facility: int = 5) -> DataFrame:
    """Return the top available candidates for each facility in need, excluding matched and already sent pairs.

    To avoid scoring every pair, facilities with the same region and practice (a `home` group) share one
    ranking. Each facility scans its rankings, deeper on every pass, until it has enough new candidates
    or the scores fall below its `floor`, the lowest score in its current top k once that is full. A shallow
    first pass over every ranking initializes this threshold. The result is the exact top k.
    `source_region` is null for the any-region fallback route.
    """
    supply = candidate_supply(records.candidates)
    demand, known_pairs = materialize_concurrently(
        facilities_in_need(records.facilities, records.needs), _get_known_pairs(records)
    )
    picks = materialize(_get_manual_picks(known_pairs, records.facilities, supply))
    readers = _explode_groups(demand, "regions", "practices", "home").select(
        "facility_id", "home"
    )
    routes, standings = run_concurrently(
        demand.sparkSession,
        [
            lambda: materialize(_compute_transition_probabilities(readers, picks)),
            lambda: _rank_candidates_by_source(supply, picks),
        ],
    )

    offers = materialize(
        supply.filter("available").select("candidate_id", *OFFER_COLUMNS)
    )
    top_k, depth, readers = (
        None,
        min(max(per_facility, 1), FIRST_DEPTH),
        readers.withColumn("floor", F.lit(0.0)),
    )
    while top_k is None or not readers.isEmpty():
        scored_pairs = materialize(
            _leading_candidates(readers, depth, routes, standings)
        )
        flagged_pairs = materialize(
            _flag_new_pairs(scored_pairs, demand, offers, known_pairs)
        )
        new_pairs = flagged_pairs.filter("is_new").select(
            *PAIR_KEY, "source_region", "score"
        )
        top_k = materialize(_merge_top_k(new_pairs, top_k, per_facility))
        readers = materialize(
            _filter_active_readers(flagged_pairs, top_k, depth, per_facility)
        )
        release(scored_pairs, flagged_pairs)
        depth = FIRST_DEPTH if depth < FIRST_DEPTH else depth * DEPTH_GROWTH_FACTOR
    return top_k


def _flag_new_pairs(
    scored_pairs: DataFrame,
    demand: DataFrame,
    offers: DataFrame,
    known_pairs: DataFrame,
) -> DataFrame:
    """Add `is_new`, which is true if the pair is neither in `known_pairs` nor a rule match."""
    (known_pairs, _), (offers, _), hot_keys = run_concurrently(
        scored_pairs.sparkSession,
        [
            lambda: split_by_key_bitmap(known_pairs, scored_pairs, "facility_id"),
            lambda: split_by_key_bitmap(offers, scored_pairs, "candidate_id"),
            lambda: find_hot_keys(sketch_keys(scored_pairs, ["candidate_id"])),
        ],
    )
    return (
        lookup(
            scored_pairs.join(known_pairs, PAIR_KEY, "left"),
            offers,
            ["candidate_id"],
            busy=hot_keys,
        )
        .join(demand, "facility_id")
        .select(
            *scored_pairs.columns,
            (F.isnull("tagged") & ~is_rule_match()).alias("is_new"),
        )
    )


def _merge_top_k(
    new_pairs: DataFrame, top_k: DataFrame | None, per_facility: int
) -> DataFrame:
    """Merge `new_pairs` into the current `top_k`, keeping each facility's highest-scoring distinct pairs."""
    pairs = new_pairs if top_k is None else new_pairs.unionByName(top_k.drop("place"))
    score_window = Window.partitionBy("facility_id").orderBy(
        F.desc("score"), "candidate_id"
    )
    return (
        latest_per_key(pairs, PAIR_KEY, ["score", "source_region"])
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= per_facility)
        .select("facility_id", "place", "candidate_id", "source_region", "score")
    )


def _filter_active_readers(
    flagged_pairs: DataFrame, top_k: DataFrame, depth: int, per_facility: int
) -> DataFrame:
    """Return the `(facility_id, home)` rows whose ranking could still improve the top k, with the updated `floor`."""
    needs_deeper_scan = (F.count("*") == depth) & (F.count_if("is_new") < per_facility)
    progress = flagged_pairs.groupBy("facility_id", "home").agg(
        needs_deeper_scan.alias("more"), F.min("score").alias("last")
    )
    thresholds = top_k.filter(F.col("place") == per_facility).selectExpr(
        "facility_id", "score AS floor"
    )
    pending = (
        progress.filter("more")
        .join(thresholds, "facility_id", "left")
        .fillna(0.0, ["floor"])
    )
    return pending.filter(F.col("last") >= F.col("floor")).select(
        "facility_id", "home", "floor"
    )


def _get_known_pairs(records: Records) -> DataFrame:
    """Return the distinct pairs that were mailed or granted by a tag, with a `tagged` flag."""
    tagged = tag_grants(records.candidate_tags).select(
        *PAIR_KEY, F.lit(True).alias("tagged")
    )
    sent = get_sent_pairs(records.tracking).withColumn("tagged", F.lit(False))
    return tagged.union(sent).groupBy(*PAIR_KEY).agg(F.max("tagged").alias("tagged"))


def _get_manual_picks(
    known_pairs: DataFrame, facilities: DataFrame, supply: DataFrame
) -> DataFrame:
    facility_regions = facilities.select(
        F.col("id").alias("facility_id"), match_keys("region").alias("regions")
    )
    hot_keys = find_hot_keys(
        sketch_keys(known_pairs, ["facility_id"], ["candidate_id"])
    )
    with_regions = lookup(known_pairs, facility_regions, ["facility_id"], busy=hot_keys)
    return (
        lookup(
            with_regions,
            supply.select("candidate_id", "offered_regions"),
            ["candidate_id"],
            busy=hot_keys,
        )
        .dropna(subset=["regions", "offered_regions"])
        .filter("tagged OR NOT arrays_overlap(regions, offered_regions)")
        .select("candidate_id", "regions", "offered_regions")
    )


def _explode_groups(
    df: DataFrame, regions: str, practices: str, name: str
) -> DataFrame:
    """Explode each row into one row per `(region, practice)` group, including null wildcards for both."""
    return (
        df.withColumn("region", F.explode(F.array_append(regions, None)))
        .withColumn("practice", F.explode(F.array_append(practices, None)))
        .withColumn(name, F.struct("region", "practice"))
    )


def _compute_transition_probabilities(
    readers: DataFrame, picks: DataFrame
) -> DataFrame:
    """Compute the transition probability (`chance`) from each `home` group to `source` groups with the same practice.

    Groups with a specific practice are boosted by `PRACTICE_WEIGHT`.
    """
    observed = (
        picks.withColumn("region", F.explode("regions"))
        .withColumn("source_region", F.explode("offered_regions"))
        .selectExpr(
            "region",
            "source_region",
            "1 / size(regions) / size(offered_regions) AS weight",
        )
    )
    home_groups = readers.select("home", "home.*").distinct()
    # Add a pseudocount of one self-transition so that a region with no history still has a source region.
    smoothed = observed.union(
        home_groups.selectExpr(
            "region", "region AS source_region", "1D AS weight"
        ).distinct()
    )
    transitions = materialize(
        smoothed.groupBy("region", "source_region").agg(F.sum("weight").alias("weight"))
    )
    totals = transitions.groupBy("region").agg(F.sum("weight").alias("total"))
    # Cast to float to remove summation-order noise, so that ties break deterministically.
    probability = F.coalesce(
        F.expr("float(weight / total)"), F.lit(ANY_REGION_PROBABILITY)
    )
    return home_groups.join(
        transitions.join(totals, "region"), "region", "left"
    ).select(
        "home",
        F.struct(F.col("source_region").alias("region"), "practice").alias("source"),
        (
            probability * F.when(F.isnull("practice"), 1).otherwise(PRACTICE_WEIGHT)
        ).alias("chance"),
    )


def _rank_candidates_by_source(supply: DataFrame, picks: DataFrame) -> DataFrame:
    """Return each available candidate's zero-based `rank` per `source` group and smoothed `share` of regional picks."""
    pick_counts = supply.filter("available").join(
        picks.groupBy("candidate_id").count(), "candidate_id", "left"
    )
    exploded = _explode_groups(
        pick_counts, "offered_regions", "offered_practices", "source"
    )
    weighted = materialize(
        exploded.selectExpr(
            "source",
            "array(region) AS area",
            "candidate_id",
            "zeroifnull(count) + 1 AS appeal",
        )
    )
    totals = (
        weighted.filter("source.practice IS NULL")
        .groupBy("area")
        .agg(F.sum("appeal").alias("total"))
    )
    ranked = lookup(
        _rank_within_group(weighted, "source", "appeal"), totals, ["area"], load="total"
    )
    return materialize(
        ranked.selectExpr("source", "candidate_id", "rank", "appeal / total AS share")
    )


def _leading_candidates(
    readers: DataFrame, depth: int, routes: DataFrame, standings: DataFrame
) -> DataFrame:
    """Join each `(facility_id, home)` row to the group's top `depth` candidates that score at least its `floor`.

    Any such candidate is also in the top `depth` of its source group, so lower ranks are pruned first.
    """
    is_within_depth = F.col("rank") < depth
    meets_threshold = F.col("score") >= F.col("floor")
    home_groups = readers.groupBy("home").agg(
        F.min("floor").alias("floor"), F.lit(depth).alias("depth")
    )
    active_routes = materialize(
        split_by_key_bitmap(routes, readers, "home").suspects.join(home_groups, "home")
    )
    top_by_source = split_by_key_bitmap(
        standings.filter(is_within_depth), active_routes, "source"
    ).suspects
    scored = join_top_k(active_routes, top_by_source, "source").selectExpr(
        "home",
        "candidate_id",
        "source.region AS source_region",
        "chance * share AS score",
        "floor",
    )
    eligible = scored.filter(meets_threshold).drop("floor")
    best_routes = latest_per_key(
        eligible, ["home", "candidate_id"], ["score", "source_region"]
    )
    if depth <= _MAX_PARTIAL_TOP_K:
        row_number = F.row_number().over(
            Window.partitionBy("home").orderBy(F.desc("score"), "candidate_id")
        )
        best_routes = (
            best_routes.withColumn("place", row_number)
            .filter(F.col("place") <= depth)
            .drop("place")
        )
    ranked = materialize(
        _rank_within_group(best_routes, "home", "score").filter(is_within_depth)
    )
    scored_pairs = join_top_k(readers.withColumn("depth", F.lit(depth)), ranked, "home")
    return scored_pairs.filter(meets_threshold).select(
        *PAIR_KEY, "home", "source_region", "score"
    )


def _rank_within_group(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    with_sort_key = df.withColumn("best_first", -F.col(score_col))
    return running.with_running_aggregates(
        with_sort_key,
        [group_col],
        ["best_first", "candidate_id"],
        rank=running.row_count(),
    )

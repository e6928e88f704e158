"""Match candidates to facilities.

A candidate matches by rule if they are available, share a region and a practice with the facility,
and, for nursing-home-only facilities, have agreed to nursing-home work. A manual tag grants a
candidate to a facility regardless of the rules.

`demand` refers to rows from `plans.demand.facility_demand` and `supply` to rows from
`plans.supply.candidate_supply`. Filter either one to match a subset of facilities or candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import members
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.lookup import salted_join
from matchflow.operators.overlap import Overlap, OverlapJoin
from matchflow.operators.pairs import explode_cross_product
from matchflow.operators.sieve import split_by_key_bitmap
from matchflow.plans import history
from matchflow.scratch import materialize
from matchflow.session import run_concurrently

PAIR_KEY = ["facility_id", "candidate_id"]

REGION_JOIN = OverlapJoin(
    [Overlap("region_key", "regions", "offered_regions")], *PAIR_KEY
)
REGION_AND_PRACTICE_JOIN = OverlapJoin(
    [*REGION_JOIN.on, Overlap("practice_key", "practices", "offered_practices")],
    *PAIR_KEY,
)

# All possible rule violations, as SQL predicates over a pair's demand and supply columns.
RULE_VIOLATIONS = {
    "is_hired": "hired IS NOT NULL",
    "is_unavailable": "unavailable IS NOT NULL",
    "wrong_region": "NOT arrays_overlap(regions, offered_regions)",
    "wrong_practice": "NOT arrays_overlap(practices, offered_practices)",
    "nursing_home_conflict": "nursing_home_only AND NOT nursing_home_ok",
}


def is_rule_match() -> Column:
    """Return whether a pair matches by rule. Requires the pair's demand and supply columns."""
    return F.expr(
        " AND ".join(f"NOT ({condition})" for condition in RULE_VIOLATIONS.values())
    )


def _exclude_nursing_home_conflicts(pairs: DataFrame) -> DataFrame:
    return pairs.filter(f"NOT ({RULE_VIOLATIONS['nursing_home_conflict']})")


def rule_matches(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Return one row per pair that matches by rule, with the columns of both sides and `first_slot`."""
    pairs = REGION_AND_PRACTICE_JOIN.pairs(demand, supply.filter("available"))
    return (
        _exclude_nursing_home_conflicts(pairs)
        .withColumn(
            "first_slot", F.array_position("slots", F.col("practice_key")).cast("int")
        )
        .drop("region_key", "practice_key")
    )


def summarize_rule_matches(
    demand: DataFrame, supply: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Join each `demand` row to partial aggregates (`agg_exprs`) over disjoint groups covering its rule matches."""
    summaries = REGION_AND_PRACTICE_JOIN.summaries(
        demand, supply.filter("available"), agg_exprs, by=["nursing_home_ok"]
    )
    return _exclude_nursing_home_conflicts(summaries)


def _explode_tags(tags: DataFrame) -> DataFrame:
    id_arrays = {
        "facility_id": members("authorized_facilities"),
        "candidate_id": members("candidates"),
    }
    return explode_cross_product(tags.withColumns(id_arrays), *PAIR_KEY)


def tag_grants(tags: DataFrame) -> DataFrame:
    """Return the id pairs granted by tags, with `tag_count` and `first_tag_id`. Ids may reference missing records."""
    return (
        _explode_tags(tags)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("tag_count"), F.min("id").alias("first_tag_id"))
    )


def tag_grants_with_timestamp(tags: DataFrame) -> DataFrame:
    """Return the `tag_grants` pairs with `tagged_at`, the creation time of each pair's earliest tag."""
    return (
        _explode_tags(tags)
        .groupBy(*PAIR_KEY)
        .agg(F.min("created_at").alias("tagged_at"))
    )


def materialize_tag_pairs(tags: DataFrame) -> DataFrame:
    """Materialise the `tag_grants` pairs for use in joins.

    Otherwise the planner would estimate their size from the unexploded tags, and might
    broadcast the millions of pairs that a single large tag can produce.
    """
    return materialize(_explode_tags(tags).select(*PAIR_KEY).distinct())


def tag_matches(demand: DataFrame, supply: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the tag grants between the given facilities and candidates, with the columns of both sides."""
    pairs = materialize_tag_pairs(tags)
    hot_keys = find_hot_keys(sketch_keys(pairs, ["facility_id"], ["candidate_id"]))
    pairs_with_demand = salted_join(
        pairs, demand, "facility_id", spread_by="candidate_id", busy=hot_keys
    )
    return salted_join(
        pairs_with_demand,
        supply,
        "candidate_id",
        spread_by="facility_id",
        busy=hot_keys,
    )


def tag_only_matches(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the tag matches that do not also match by rule."""
    return tag_matches(demand, supply, tags).filter(~is_rule_match())


def matches(demand: DataFrame, supply: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per pair that matches by rule or by tag, with the columns of both sides.

    Rule and tag-only matches are disjoint, so the pairs, by far the largest dataset here, need no shuffle to deduplicate.
    """
    by_rule, by_tag = run_concurrently(
        demand.sparkSession,
        [
            lambda: rule_matches(demand, supply),
            lambda: tag_only_matches(demand, supply, tags),
        ],
    )
    return by_rule.drop("first_slot").unionByName(by_tag)


def mark_previously_sent(pairs: DataFrame, sent_pairs: DataFrame) -> DataFrame:
    """Add `previously_sent` ('Yes' or 'No') without filtering out any pairs.

    The merge hint prevents a broadcast: the planner underestimates `sent_pairs` from the unexploded tracking rows.
    """
    sent_labels = sent_pairs.select(*PAIR_KEY, F.lit("Yes").alias("previously_sent"))
    return pairs.join(sent_labels.hint("merge"), PAIR_KEY, "left").fillna(
        "No", ["previously_sent"]
    )


def labelled_matches(
    demand: DataFrame, supply: DataFrame, tags: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Return `matches` with `previously_sent`, using only the history of the facilities in `demand`."""
    tasks = [
        lambda: matches(demand, supply, tags),
        lambda: history.get_sent_pairs(tracking, of=demand),
    ]
    return mark_previously_sent(*run_concurrently(demand.sparkSession, tasks))


def materialize_labelled_pairs(
    demand: DataFrame, supply: DataFrame, tags: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Materialise the ids and `previously_sent` of `labelled_matches` for plans that read them more than once.

    Candidates are re-sent in each daily mailing, so recent mailings resolve most pairs. The older part of the
    log is scanned in full, but only sends that may match an unresolved pair are shuffled.
    """
    tasks = [
        lambda: matches(demand, supply, tags),
        lambda: history.split_sends_by_age(tracking, of=demand),
    ]
    pairs, (recent_sends, older_sends) = run_concurrently(demand.sparkSession, tasks)
    labelled = materialize(
        mark_previously_sent(
            pairs.select(*PAIR_KEY), recent_sends.select(*PAIR_KEY).distinct()
        )
    )
    if older_sends is None:
        return labelled
    unresolved = labelled.filter("previously_sent = 'No'").select(*PAIR_KEY)
    prefiltered_sends = split_by_key_bitmap(
        older_sends.select(*PAIR_KEY), unresolved, *PAIR_KEY
    ).suspects.distinct()
    return labelled.filter("previously_sent = 'Yes'").union(
        materialize(mark_previously_sent(unresolved, prefiltered_sends))
    )


def with_match_counts(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Add exact `by_rule`, `by_tag`, `by_both` and `match_count` to `demand` without enumerating rule matches."""
    agg_exprs = [F.count("*").alias("by_rule")]
    summaries, tagged = run_concurrently(
        demand.sparkSession,
        [
            lambda: summarize_rule_matches(demand, supply, agg_exprs),
            lambda: tag_matches(demand, supply, tags),
        ],
    )
    by_rule = summaries.select("facility_id", "by_rule")
    by_tag = tagged.select(
        "facility_id",
        F.lit(1).alias("by_tag"),
        is_rule_match().cast("int").alias("by_both"),
    )
    demand_with_counts = with_totals(
        demand, by_rule.unionByName(by_tag, allowMissingColumns=True)
    )
    return demand_with_counts.withColumn(
        "match_count", F.expr("by_rule + by_tag - by_both")
    )


def count_facilities_per_candidate(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return each matched candidate's exact facility count as `offered_to`, without enumerating rule matches."""
    available = supply.filter("available")
    agg_exprs = [F.count("*").alias("offered_to")]
    by_rule = REGION_AND_PRACTICE_JOIN.swapped().summaries(
        available, demand, agg_exprs, by=["nursing_home_only"]
    )
    return (
        _exclude_nursing_home_conflicts(by_rule)
        .select("candidate_id", "offered_to")
        .union(tag_only_matches(demand, supply, tags).select("candidate_id", F.lit(1)))
        .groupBy("candidate_id")
        .agg(F.sum("offered_to").alias("offered_to"))
    )


def collect_match_lists(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the counts from `with_match_counts` together with each facility's sorted `candidate_ids`.

    Each array must fit in a single row. Use `with_match_counts` when the ids are not needed.
    """
    by_rule = rule_matches(demand, supply).select(
        *PAIR_KEY, F.lit(False).alias("tagged"), F.lit(True).alias("fits")
    )
    by_tag = tag_matches(demand, supply, tags).select(
        *PAIR_KEY, F.lit(True), is_rule_match()
    )
    return (
        by_rule.union(by_tag)
        .unionByName(demand.select("facility_id"), allowMissingColumns=True)
        .groupBy("facility_id")
        .agg(
            F.expr("count_if(NOT tagged) AS by_rule"),
            F.expr("count_if(tagged) AS by_tag"),
            F.expr("count_if(tagged AND fits) AS by_both"),
            F.expr("count_if(NOT (tagged AND fits)) AS match_count"),
            F.expr(
                "sort_array(collect_list(candidate_id) FILTER (WHERE NOT (tagged AND fits))) AS candidate_ids"
            ),
        )
    )


def with_totals(demand: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add the per-facility sum of each non-key column of `amounts` to `demand`, defaulting to 0."""
    value_cols = [name for name in amounts.columns if name != "facility_id"]
    totals = amounts.groupBy("facility_id").agg(
        *[F.sum(name).alias(name) for name in value_cols]
    )
    return demand.join(totals, "facility_id", "left").fillna(0, value_cols)

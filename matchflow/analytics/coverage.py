"""Reports on supply and demand coverage and the causes of gaps. `demand` holds the facilities in need."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import match_keys
from matchflow.operators.lookup import lookup
from matchflow.plans import matching
from matchflow.plans.demand import explode_criteria
from matchflow.plans.matching import REGION_JOIN, REGION_AND_PRACTICE_JOIN, PAIR_KEY
from matchflow.plans.pools import match_pools, rule_pools, tag_pools
from matchflow.plans.supply import offers
from matchflow.scratch import materialize

CRITERION_COLUMNS = ["region_key", "practice_key"]


def supply_demand_gap(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Count facilities and candidates for every region and practice that appears in demand or supply."""
    asks = explode_criteria(demand).select(
        *CRITERION_COLUMNS,
        F.lit(True).alias("asks"),
        F.lit(False).alias("nursing_home_ok"),
    )
    return (
        asks.union(
            offers(supply).select(*CRITERION_COLUMNS, F.lit(False), "nursing_home_ok")
        )
        .groupBy(*CRITERION_COLUMNS)
        .agg(
            F.count_if("asks").alias("facilities_asking"),
            F.count_if(~F.col("asks")).alias("candidates_offering"),
            F.count_if("nursing_home_ok").alias("nursing_home_candidates"),
        )
        .withColumn(
            "candidates_per_facility",
            F.try_divide("candidates_offering", "facilities_asking"),
        )
    )


def nursing_home_exclusions(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Count each nursing home's otherwise eligible candidates by their answer on nursing-home work."""
    answer = F.col("retirement_home_availability")
    conditions = {
        "fitting": F.lit(True),
        "willing": answer == "Yes",
        "declined": answer == "No",
        "unanswered": answer.isNull(),
        "unclear": ~answer.isin("Yes", "No"),
    }
    nursing_homes = demand.filter("nursing_home_only")
    measures = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    answer_counts = REGION_AND_PRACTICE_JOIN.summaries(
        nursing_homes, supply.filter("available"), measures
    )
    return matching.with_totals(
        nursing_homes.select("facility_id"),
        answer_counts.select("facility_id", *conditions),
    )


def facilities_without_matches(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the rows of `demand` that match no candidate by rule or by tag."""
    pools = match_pools(demand, supply, tags)
    return demand.join(
        _keys_with_shared_pool(pools.asks, pools.offers, "facility_id"),
        "facility_id",
        "left_anti",
    )


def _keys_with_shared_pool(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return (
        left.join(materialize(right.select("pool").distinct()), "pool", "left_semi")
        .select(key)
        .distinct()
    )


def no_match_reasons(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """For each unmatched facility, count the candidates passing each rule and report the rule that leaves none."""
    unmatched_facilities = materialize(facilities_without_matches(demand, supply, tags))
    region_measures = [F.count("*").alias("in_region")]
    practice_measures = [
        F.count("*").alias("in_practice"),
        F.count_if("available").alias("still_available"),
    ]
    funnel = REGION_JOIN.summaries(
        unmatched_facilities, supply, region_measures
    ).unionByName(
        REGION_AND_PRACTICE_JOIN.summaries(
            unmatched_facilities, supply, practice_measures
        ),
        allowMissingColumns=True,
    )
    stage_columns = ["in_region", "in_practice", "still_available"]
    reason = (
        F.when(F.size("practices") == 0, "no_practice")
        .when(F.size("regions") == 0, "no_region")
        .when(F.col("in_region") == 0, "nobody_in_region")
        .when(F.col("in_practice") == 0, "nobody_in_practice")
        .when(F.col("still_available") == 0, "all_taken")
        .otherwise("nursing_home_rule")
    )
    stage_counts = matching.with_totals(
        unmatched_facilities, funnel.select("facility_id", *stage_columns)
    )
    return stage_counts.select("facility_id", reason.alias("reason"), *stage_columns)


def unmatched_candidates(
    demand: DataFrame, supply: DataFrame, tags: DataFrame, tracking: DataFrame
) -> DataFrame:
    """Return the available candidates who match no facility, with the reason."""
    demand_criteria = (
        explode_criteria(demand)
        .groupBy(*CRITERION_COLUMNS)
        .agg(F.bool_and("nursing_home_only").alias("by_homes_only"))
    )
    candidates_in_demand = (
        lookup(offers(supply), materialize(demand_criteria), CRITERION_COLUMNS)
        .dropna(subset=["by_homes_only"])
        .groupBy("candidate_id")
        .agg(F.bool_and("by_homes_only").alias("by_homes_only"))
    )
    tagged_pools = tag_pools(demand, supply, tags)
    mailed_candidates = tracking.select(
        F.explode("candidates").alias("candidate_id"), F.lit(True).alias("ever_sent")
    ).distinct()
    reason = (
        F.when(F.size("offered_regions") == 0, "no_region")
        .when(F.size("offered_practices") == 0, "no_practice")
        .when(F.isnull("by_homes_only"), "no_demand")
        .otherwise("nursing_homes_only")
    )
    return (
        supply.filter("available")
        .join(candidates_in_demand, "candidate_id", "left")
        .filter("by_homes_only IS NULL OR (by_homes_only AND NOT nursing_home_ok)")
        .join(
            _keys_with_shared_pool(
                tagged_pools.offers, tagged_pools.asks, "candidate_id"
            ),
            "candidate_id",
            "left_anti",
        )
        .join(mailed_candidates, "candidate_id", "left")
        .select(
            "candidate_id",
            reason.alias("reason"),
            F.isnotnull("ever_sent").alias("ever_sent"),
            "signed_up_at",
        )
    )


def additional_practice_matches(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the extra pairs that would match if candidates' additional practice areas were included."""
    additional_supply = supply.withColumns(
        {
            "main_practices": F.col("offered_practices"),
            "offered_practices": match_keys("additional_practice_areas"),
        }
    )
    unmatched_facilities = facilities_without_matches(demand, supply, tags).select(
        "facility_id", F.lit(True).alias("had_none")
    )
    return (
        matching.rule_matches(demand, additional_supply)
        .filter("NOT arrays_overlap(practices, main_practices)")
        .join(matching.materialize_tag_pairs(tags), PAIR_KEY, "left_anti")
        .join(materialize(unmatched_facilities), "facility_id", "left")
        .select(
            *PAIR_KEY, "first_slot", F.isnotnull("had_none").alias("facility_had_none")
        )
    )


def tag_bypass_audit(
    demand: DataFrame, supply: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return the pairs that match only by tag, with a flag for each rule that the tag overrides."""
    violation_flags = [
        F.expr(condition).alias(rule)
        for rule, condition in matching.RULE_VIOLATIONS.items()
    ]
    return matching.tag_only_matches(demand, supply, tags).select(
        *PAIR_KEY, *violation_flags
    )


def approx_match_volume(
    demand: DataFrame, supply: DataFrame, precision: int = 12
) -> DataFrame:
    """Estimate each facility's rule match count by merging the HyperLogLog sketches of its pools.

    The default precision gives a standard error of 1.6%, and small counts are nearly exact.
    """
    pools = rule_pools(demand, supply)
    sketches = pools.offers.groupBy("pool").agg(
        F.hll_sketch_agg(F.xxhash64("candidate_id"), precision).alias("sketch")
    )
    estimates = (
        lookup(pools.asks, materialize(sketches), ["pool"])
        .dropna()
        .groupBy("facility_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_matches")
        )
    )
    criteria_counts = demand.selectExpr(
        "facility_id", "bigint(size(regions)) * size(practices) AS criteria"
    )
    return matching.with_totals(criteria_counts, estimates)

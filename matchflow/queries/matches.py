"""Queries for facility demand, candidate supply and the matches between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.allocation import first_come, max_coverage
from matchflow.analytics import clusters, coverage
from matchflow.analytics.match_changes import match_changes
from matchflow.analytics.shortlists import build_shortlists
from matchflow.plans import history, matching
from matchflow.plans.demand import (
    explode_criteria,
    facilities_in_need,
    facility_demand,
    get_latest_requests,
)
from matchflow.plans.documents import get_latest_documents
from matchflow.plans.matching import PAIR_KEY
from matchflow.plans.pools import match_pools
from matchflow.plans.supply import offers
from matchflow.queries.inputs import read_market, read_market_and_tags, read_supply
from matchflow.scratch import materialize
from matchflow.sources.pages import parse_pages
from matchflow.sources.tables import read_table, read_tables


def latest_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staffing request for each facility ID referenced by a request."""
    return get_latest_requests(read_table(spark, data_dir, "needs")).drop("unmet")


def list_facilities_in_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities whose latest request is still unmet."""
    in_need_df = facilities_in_need(
        *read_tables(spark, data_dir, "facilities", "needs")
    )
    return in_need_df.select("facility_id", "facility_name", "need_id")


def demand_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every region and practice in each facility's latest request, whether or not it is met."""
    criteria_df = explode_criteria(
        facility_demand(*read_tables(spark, data_dir, "facilities", "needs"))
    )
    return criteria_df.select("facility_id", "region_key", "practice_key", "need_id")


def available_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every region and high-priority practice that each available candidate offers."""
    return offers(read_supply(spark, data_dir)).select(
        "candidate_id", "region_key", "practice_key", "nursing_home_ok"
    )


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule-based matches for all facilities, in need or not, with the first matching practice area."""
    demand_df = materialize(
        facility_demand(*read_tables(spark, data_dir, "facilities", "needs"))
    )
    return matching.rule_matches(demand_df, read_supply(spark, data_dir)).select(
        *PAIR_KEY, "first_slot"
    )


def tagged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually tagged facility-candidate pairs for which both records exist."""
    facilities_df, tags_df = read_tables(
        spark, data_dir, "facilities", "candidate_tags"
    )
    tagged_pairs_df = history.filter_known_facilities(
        matching.tag_grants(tags_df), facilities_df
    )
    return tagged_pairs_df.join(
        read_supply(spark, data_dir), "candidate_id", "left_semi"
    ).select(*tagged_pairs_df.columns)


def candidate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching candidates for each facility in need, labelled by whether they were previously sent."""
    pairs_df = matching.labelled_matches(
        *read_market_and_tags(spark, data_dir), read_table(spark, data_dir, "tracking")
    )
    return pairs_df.select(*PAIR_KEY, "facility_name", "name", "previously_sent")


def previously_sent_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `candidate_matches` with every row marked as previously sent, for lists that don't flag new candidates."""
    pairs_df = matching.matches(*read_market_and_tags(spark, data_dir)).select(
        *PAIR_KEY, "facility_name", "name"
    )
    return pairs_df.withColumn("previously_sent", F.lit("Yes"))


def match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and tag match counts and the matched candidate IDs for each facility in need."""
    match_lists_df = matching.collect_match_lists(
        *read_market_and_tags(spark, data_dir)
    )
    return match_lists_df.withColumn(
        "candidate_ids", F.array_join("candidate_ids", ",")
    )


def candidate_shortlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's top ten candidates, ranking new ones first and then by fewest competing facilities."""
    demand_df, supply_df, tags_df = read_market_and_tags(spark, data_dir)
    return build_shortlists(
        demand_df,
        supply_df,
        tags_df,
        history.get_sent_pairs(read_table(spark, data_dir, "tracking"), of=demand_df),
    )


def match_changes_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that loading the fetched pages would add or remove."""
    *stored_tables, pages_df = read_tables(
        spark,
        data_dir,
        "facilities",
        "needs",
        "candidates",
        "candidate_tags",
        "record_pages",
    )
    return match_changes(
        *stored_tables,
        get_latest_documents(
            parse_pages(pages_df.filter("source_table <> 'tracking'"))
        ),
    )


def supply_demand_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare open demand with available supply by region and practice, to show where to recruit."""
    demand_df = facilities_in_need(*read_tables(spark, data_dir, "facilities", "needs"))
    return coverage.supply_demand_gap(demand_df, read_supply(spark, data_dir))


def nursing_home_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per nursing home in need, the otherwise matching candidates excluded for not opting in with 'Yes'."""
    return coverage.nursing_home_exclusions(*read_market(spark, data_dir))


def no_match_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each facility in need with no matches, the rule that filters out its last candidates."""
    return coverage.no_match_reasons(*read_market_and_tags(spark, data_dir))


def unmatched_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available candidates who match no facility in need, with the reason."""
    tracking_df = read_table(spark, data_dir, "tracking")
    return coverage.unmatched_candidates(
        *read_market_and_tags(spark, data_dir), tracking_df
    )


def additional_practice_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra matches that including candidates' additional practice areas would produce."""
    return coverage.additional_practice_matches(*read_market_and_tags(spark, data_dir))


def tag_bypass_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates who match a facility only through a tag, with the rules that the tag overrides."""
    return coverage.tag_bypass_audit(*read_market_and_tags(spark, data_dir))


def approx_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each facility's match count, to size a mailing before it runs."""
    return coverage.approx_match_volume(*read_market(spark, data_dir))


def staffing_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster facilities in need into separate labour markets based on shared candidates."""
    return clusters.staffing_markets(*read_market(spark, data_dir))


def first_come_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each candidate to at most one facility, oldest request first and up to three per facility."""
    return first_come.first_come_allocation(*read_market_and_tags(spark, data_dir))


def max_coverage_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a distinct candidate to as many facilities in need as possible; the rest get a null `candidate_id`."""
    demand_df, supply_df, tags_df = read_market_and_tags(spark, data_dir)
    assignments_df = max_coverage.maximum_assignment(
        match_pools(demand_df, supply_df, tags_df), demand_df
    )
    match_counts_df = matching.with_match_counts(demand_df, supply_df, tags_df)
    return match_counts_df.join(assignments_df, "facility_id", "left").select(
        *PAIR_KEY, "match_count"
    )

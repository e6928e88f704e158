"""Incremental matching.

A match depends only on the rows of its facility and its candidate, so after an update only the
pairs involving an affected facility or candidate need to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.plans.matching import PAIR_KEY, matches
from matchflow.plans.supply import OFFER_COLUMNS
from matchflow.scratch import materialize_concurrently
from matchflow.session import run_concurrently


def filter_by_linked_ids(
    df: DataFrame, link_col: str, ids: DataFrame, per_link: bool = False
) -> DataFrame:
    """Return rows with a non-null id whose `link_col` array contains a value from the single-column `ids`.

    With `per_link`, emit one row per matching link, with only that link in the array. This scans `df` once instead
    of twice but duplicates the other columns, so it is intended for rows without a second array column.
    """
    if per_link:
        (join_key,) = ids.columns
        exploded = (
            df.filter("id IS NOT NULL")
            .withColumn(join_key, F.explode(F.array_distinct(link_col)))
            .drop(link_col)
        )
        return (
            exploded.join(ids, join_key, "left_semi")
            .withColumn(link_col, F.array(join_key))
            .select(*df.columns)
        )
    matched_links = df.select("id", F.explode(link_col).alias(*ids.columns)).join(
        ids, ids.columns, "left_semi"
    )
    return df.join(matched_links.select("id").distinct(), "id", "left_semi")


def find_affected_matches(
    demand: DataFrame,
    supply: DataFrame,
    tags: DataFrame,
    facility_ids: DataFrame,
    candidate_ids: DataFrame,
) -> DataFrame:
    """Return the matches whose `facility_id` is in `facility_ids` or whose `candidate_id` is in `candidate_ids`."""
    # Matching reads each side four times, so materialise both to avoid filtering the full tables on every read.
    flagged_demand, affected_supply = materialize_concurrently(
        demand.join(
            facility_ids.distinct().withColumn("_chosen", F.lit(True)),
            "facility_id",
            "left",
        ),
        supply.join(candidate_ids, "candidate_id", "left_semi").select(
            "candidate_id", *OFFER_COLUMNS
        ),
    )

    def match_affected_facilities() -> DataFrame:
        affected_demand = flagged_demand.filter("_chosen")
        return matches(
            affected_demand,
            supply,
            filter_by_linked_ids(tags, "authorized_facilities", facility_ids),
        ).select(*PAIR_KEY)

    def match_affected_candidates() -> DataFrame:
        unaffected_demand = flagged_demand.filter("_chosen IS NULL")
        return matches(
            unaffected_demand,
            affected_supply,
            filter_by_linked_ids(tags, "candidates", candidate_ids),
        ).select(*PAIR_KEY)

    return DataFrame.union(
        *run_concurrently(
            demand.sparkSession, [match_affected_facilities, match_affected_candidates]
        )
    )

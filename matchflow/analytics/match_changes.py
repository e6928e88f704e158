"""Report the matches that a data refresh adds or removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.operators.latest import upsert
from matchflow.plans.demand import facilities_in_need
from matchflow.plans.documents import to_typed_table
from matchflow.plans.incremental import find_affected_matches
from matchflow.plans.matching import PAIR_KEY
from matchflow.plans.refresh import merge_table
from matchflow.plans.supply import candidate_supply
from matchflow.scratch import materialize, materialize_concurrently


def match_changes(
    facilities: DataFrame,
    needs: DataFrame,
    candidates: DataFrame,
    tags: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Return the pairs added or removed by merging the fetched `documents` into the tables, with the likely cause."""
    documents = materialize(documents)
    old_demand, new_demand, fetched_candidates, fetched_tags = materialize_concurrently(
        facilities_in_need(facilities, needs),
        facilities_in_need(
            merge_table(facilities, documents, "facilities"),
            merge_table(needs, documents, "needs"),
        ),
        to_typed_table(documents, "candidates"),
        to_typed_table(documents, "candidate_tags"),
    )
    criteria_diff = _diff_keys(
        old_demand,
        new_demand,
        ["facility_id", "regions", "practices", "nursing_home_only"],
    )
    retagged_facilities = (
        tags.join(fetched_tags, "id", "left_semi")
        .union(fetched_tags)
        .select(F.explode("authorized_facilities"))
    )
    needs_diff = _diff_keys(old_demand, new_demand, ["facility_id", "need_id"])
    new_candidates = fetched_candidates.join(candidates, "id", "left_anti")
    affected_facilities, need_changed_flags, new_candidate_flags = (
        materialize_concurrently(
            criteria_diff.select("facility_id").union(retagged_facilities).distinct(),
            needs_diff.selectExpr("facility_id", "true AS need_changed").distinct(),
            new_candidates.selectExpr("id AS candidate_id", "true AS candidate_is_new"),
        )
    )

    affected_candidates = fetched_candidates.selectExpr("id AS candidate_id")
    new_supply = candidate_supply(upsert(candidates, fetched_candidates, "id"))
    old_matches = find_affected_matches(
        old_demand,
        candidate_supply(candidates),
        tags,
        affected_facilities,
        affected_candidates,
    )
    new_matches = find_affected_matches(
        new_demand,
        new_supply,
        upsert(tags, fetched_tags, "id"),
        affected_facilities,
        affected_candidates,
    )
    return (
        _diff_keys(old_matches, new_matches, PAIR_KEY)
        .join(need_changed_flags, "facility_id", "left")
        .join(new_candidate_flags, "candidate_id", "left")
        .fillna(False)
        .select(*PAIR_KEY, "change_kind", "need_changed", "candidate_is_new")
    )


def _diff_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys present on only one side, labeled 'added' or 'removed'. Keys must be unique on each side."""
    signed_keys = before.select(*keys, F.lit(-1).alias("sign")).union(
        after.select(*keys, F.lit(1))
    )
    return (
        signed_keys.groupBy(*keys)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
        .selectExpr(*keys, "if(sign > 0, 'added', 'removed') AS change_kind")
    )

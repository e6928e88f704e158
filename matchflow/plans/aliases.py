"""Aliases map each `candidate_id` removed by merging duplicate sign-ups to its `survivor_id`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchflow.operators.lookup import lookup
from matchflow.plans.refresh import remap_linked_ids


def extend_aliases(aliases: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """Add the aliases from a later merge. Ids whose survivor was itself merged are remapped to the new survivor."""
    chained = lookup(
        aliases, new_aliases.toDF("survivor_id", "next_id"), ["survivor_id"]
    )
    return chained.selectExpr(
        "candidate_id", "coalesce(next_id, survivor_id) AS survivor_id"
    ).union(new_aliases)


def drop_merged_candidates(candidates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Drop candidates that were merged into another record."""
    return candidates.join(aliases.selectExpr("candidate_id AS id"), "id", "left_anti")


def apply_aliases(
    tables: Mapping[str, DataFrame], aliases: DataFrame
) -> dict[str, DataFrame]:
    """Drop merged records from 'candidates' and remap their ids in 'candidate_tags' and 'tracking' to the survivors."""
    return {
        **tables,
        "candidates": drop_merged_candidates(tables["candidates"], aliases),
        **{
            name: remap_linked_ids(tables[name], "candidates", aliases)
            for name in ("candidate_tags", "tracking")
        },
    }


def are_aliases_applied(candidates: DataFrame, aliases: DataFrame) -> bool:
    """Return whether `candidates` contains no aliased ids, which holds for every version written since the merge."""
    return candidates.join(
        aliases.selectExpr("candidate_id AS id"), "id", "left_semi"
    ).isEmpty()

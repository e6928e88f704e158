"""Test that the augmenting path search does not broadcast the assignment, which would collect it on the driver."""

import re

from matchflow.allocation import max_coverage
from matchflow.plans.pools import Pools
from matchflow.scratch import union_materialized, materialize
from tests.support import collect_by_key, create_df


def test_does_not_broadcast_assignments_or_previous_levels(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(max_coverage, "materialize", explain_and_materialize)
    requests_df = create_df(
        spark, "pool string, facility_id string", [("a", "f1"), ("b", "f2")]
    )
    offers_df = create_df(
        spark,
        "pool string, candidate_id string",
        [("a", "c1"), ("a", "c2"), ("b", "c1")],
    )
    assigned_df = create_df(
        spark, "facility_id string, candidate_id string", [("f1", "c1")]
    )
    reassignments = max_coverage._find_augmenting_paths(
        Pools(requests_df, offers_df), assigned_df
    )
    assert collect_by_key(
        union_materialized(reassignments), "facility_id", "candidate_id"
    ) == {"f1": "c2", "f2": "c1"}
    assert set(re.findall(r"(\w+Join) \[candidate_id#", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }

"""Tests for the matching rules on a small dataset with hand-computed expected results."""

from matchflow.plans import matching
from matchflow.queries import matches
from matchflow.queries.inputs import read_market_and_tags
from tests.support import assert_same_rows, collect_by_key, run_sql_definition


def test_latest_need_ranks_by_timestamp_then_id_with_unparseable_timestamps_last(
    spark, small_dir
):
    assert collect_by_key(
        matches.latest_need(spark, small_dir), "facility_id", "need_id"
    ) == {
        **dict.fromkeys(["f2", "f3", "f6", "f7"], "n4"),
        **{"f1": "n2", "f4": "n5", "f5": "n6", "f8": "n9", "fa": "n8", "gone": "n8"},
    }


def test_facilities_in_need_excludes_met_needs_and_ignores_approval(spark, small_dir):
    facilities_in_need = collect_by_key(
        matches.list_facilities_in_need(spark, small_dir), "facility_id"
    )
    assert sorted(facilities_in_need) == [
        "f1",
        "f2",
        "f3",
        "f5",
        "f6",
        "f7",
        "f8",
        "fa",
    ]


def test_matches_combine_rules_tags_and_send_history(spark, small_dir):
    actual = {}
    for row in matches.candidate_matches(spark, small_dir).collect():
        actual.setdefault(row.facility_id, {})[row.candidate_id] = row.previously_sent
    assert actual == {
        "f1": {"c1": "Yes", "c2": "No", "c3": "No", "c7": "Yes"},
        "f2": {"c1": "No", "c4": "No"},
        "f3": {"c1": "No", "c2": "No", "c3": "No"},
        "f5": {"c4": "Yes"},
        "f8": {"c7": "No"},
        "fa": {"c1": "No"},
    }


def test_matches_single_facility(spark, small_dir):
    demand_df, supply_df, tags_df = read_market_and_tags(spark, small_dir)
    matches_df = matching.matches(
        demand_df.filter("facility_id = 'f2'"), supply_df, tags_df
    )
    assert sorted(row.candidate_id for row in matches_df.collect()) == ["c1", "c4"]


def test_match_counts_equal_counts_of_materialized_pairs(spark, odd_dir):
    columns = ["facility_id", "by_rule", "by_tag", "by_both", "match_count"]
    counts_df = matching.with_match_counts(*read_market_and_tags(spark, odd_dir))
    expected = [
        {name: row[name] for name in columns}
        for row in run_sql_definition("match_counts", odd_dir)
    ]
    assert_same_rows(counts_df.select(*columns), expected)

"""Test that approximate queries stay within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from matchflow.queries import insights, matches
from tests.support import collect_by_key, run_sql_definition, read_tables

pytestmark = pytest.mark.parametrize("tables", ["odd_dir", "large_sample_dir"])


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


def group_lists_by_week(mailings):
    lists_by_week = defaultdict(list)
    for row in collect_by_key(mailings, "id").values():
        day = row["created_at"].date()
        lists_by_week[day - timedelta(days=day.weekday())].append(
            set(row["candidates"] or []) - {None}
        )
    return dict(sorted(lists_by_week.items()))


def test_weekly_reach_is_within_five_percent(spark, folder):
    result = collect_by_key(insights.approx_weekly_reach(spark, folder), "week_start")
    cumulative_ids = set()
    for week, lists in group_lists_by_week(read_tables(folder)["tracking"]).items():
        weekly_ids = set().union(*lists)
        cumulative_ids |= weekly_ids
        row = result.pop(week)
        assert row["mailings"] == len(lists)
        assert row["weekly_candidates"] == pytest.approx(
            len(weekly_ids), rel=0.05, abs=2
        )
        assert row["cumulative_candidates"] == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )
    assert not result


def test_list_size_quantiles_are_within_one_percent_rank_error(spark, folder):
    result = collect_by_key(
        insights.approx_list_size_quantiles(spark, folder), "week_start"
    )
    list_mailings = [
        row
        for row in read_tables(folder)["tracking"]
        if row["mailing_type"] == "Candidate List"
    ]
    for week, lists in group_lists_by_week(list_mailings).items():
        sizes, row = list(map(len, lists)), result.pop(week)
        assert (row["mailings"], row["max_size"]) == (len(sizes), max(sizes))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[name] in sizes
            assert (
                sum(size < row[name] for size in sizes)
                <= (quantile + 0.01) * len(sizes) + 1
            )
            assert (
                sum(size <= row[name] for size in sizes)
                >= (quantile - 0.01) * len(sizes) - 1
            )
    assert not result


def test_match_volume_is_within_ten_percent_and_exact_at_zero(spark, folder):
    result = collect_by_key(matches.approx_match_volume(spark, folder), "facility_id")
    criteria_counts = Counter(
        row["facility_id"] for row in run_sql_definition("demand_criteria", folder)
    )
    for facility_id, exact_count in collect_by_key(
        run_sql_definition("match_counts", folder), "facility_id", "by_rule"
    ).items():
        row = result.pop(facility_id)
        assert row["criteria"] == criteria_counts[facility_id]
        assert row["estimated_matches"] == pytest.approx(exact_count, rel=0.1, abs=2)
        assert (row["estimated_matches"] == 0) == (exact_count == 0)
    assert not result

"""Test empty input for queries that compute input statistics, iterate or read back files."""

import pytest

from matchflow.queries import named_queries
from tests.odd_tables import make_settings_rows
from tests.support import write_tables


@pytest.mark.parametrize(
    "name",
    [
        "update_sheets",
        "mailing_dry_run",
        "mailing_with_failures",
        "load_finished_fetches",
        "query_snapshot_by_sql",
        "notify_once_stream",
        "candidate_shortlists",
        "first_come_allocation",
        "max_coverage_assignment",
        "duplicate_signups",
        "reminder_response_rates",
        "missed_mailings",
        "replay_logged_mailings",
        "approx_weekly_reach",
        "most_circulated_candidates",
        "daily_mailings_stream",
        "unmet_need_risk",
        "practice_demand_forecast",
    ],
)
def test_empty_tables_return_empty_result(spark, tmp_path, name):
    assert (
        named_queries()[name](
            spark, write_tables(tmp_path, app_settings=make_settings_rows())
        ).collect()
        == []
    )

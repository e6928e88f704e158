"""Check that replay looks up each candidate once per facility, regardless of how many mailings list them."""

import pytest

from matchflow.queries.insights import replay_logged_mailings
from tests.long_log import LIST_LENGTH, N_MAILINGS, write_long_log
from tests.small_market import TABLES, make_mailing
from tests.support import assert_same_rows, run_sql_definition, utc, write_tables
from tests.workload import workload


@pytest.mark.usefixtures("spread_out")
def test_replay_does_not_shuffle_one_row_per_logged_id(spark, tmp_path):
    folder = write_long_log(tmp_path)
    with workload(spark) as metrics:
        rows = replay_logged_mailings(spark, folder).collect()
    assert [row.unknown_ids for row in rows] == [LIST_LENGTH] * N_MAILINGS
    assert metrics.shuffled_rows < N_MAILINGS * LIST_LENGTH / 5


def test_splitting_hot_facilities_preserves_counts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("matchflow.analytics.replay.MAILINGS_PER_PIECE", 2)
    monkeypatch.setattr("matchflow.operators.heavy_hitters.LEAST_BUSY_ROWS", 2)
    assert_same_rows(
        replay_logged_mailings(spark, odd_dir),
        run_sql_definition("replay_logged_mailings", odd_dir),
    )


def test_logged_pairs_are_not_rescanned_for_counting(spark, tmp_path):
    # Use a synthetic list large enough to dominate the row count of the small test dataset.
    unknown_ids = [f"x{i}" for i in range(20_000)]
    folder = write_tables(
        tmp_path, **TABLES | {"tracking": [make_mailing("k1", "f1", unknown_ids)]}
    )
    with workload(spark) as metrics:
        (row,) = replay_logged_mailings(spark, folder).collect()
    assert row.unknown_ids == len(unknown_ids)
    assert metrics.rows_read < 2.5 * len(unknown_ids)


def test_replay_matches_sql_for_unknown_or_no_need_hot_facilities_and_edge_case_lists(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchflow.analytics.replay.MAILINGS_PER_PIECE", 20)
    candidate_lists = [["c1", None, "c1", "c4", "nobody"], [], None]
    log = [
        make_mailing(
            f"{facility_id} {i}", facility_id, [], created_at=utc(2020, 2 + i % 2, 2)
        )
        | {"candidates": candidate_lists[i % 3]}
        for facility_id in ("f1", "f4", "f9", "gone", None)
        for i in range(60)
    ]
    folder = write_tables(tmp_path, **TABLES | {"tracking": log * 2})
    assert_same_rows(
        replay_logged_mailings(spark, folder),
        run_sql_definition("replay_logged_mailings", folder),
    )

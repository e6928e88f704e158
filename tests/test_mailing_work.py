"""Tests that mailings shuffle only the data their candidate lists need, not entire source tables."""

import random

import pytest

from matchflow.queries import mailings
from matchflow.session import using_settings
from tests.small_market import TABLES, make_candidate, make_mailing, make_need
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    utc,
    write_tables,
)
from tests.workload import workload

pytestmark = pytest.mark.usefixtures("spread_out")

# Synthetic IDs that match no listed candidate. They are random so that they do not compress.
UNKNOWN_CANDIDATE_IDS = [
    random.Random(seed).randbytes(32).hex() for seed in range(10_000)
]
MAX_BYTES = len("".join(UNKNOWN_CANDIDATE_IDS)) / 3
LONG_LOG = [
    make_mailing("k1", "f1", [*UNKNOWN_CANDIDATE_IDS, "c2"]),
    make_mailing("k2", "f1", ["c1", "c7"], created_at=utc(2020, 4, 1)),
]


@pytest.fixture(autouse=True)
def every_log_is_long(monkeypatch):
    monkeypatch.setattr("matchflow.plans.history.LONG_LOG_ROWS", 1, raising=False)


def run_query(spark, query, data_dir, *query_args, **table_overrides):
    write_tables(data_dir, **TABLES | table_overrides)
    with workload(spark) as metrics:
        rows = collect_rows(query(spark, str(data_dir), *query_args))
    return collect_by_key(rows, "facility_id"), metrics


def test_run_with_staff_edits_shuffles_only_history_of_matched_candidates(
    spark, tmp_path
):
    single_run = mailings.EDITED_MORNINGS[:1]
    rows, metrics = run_query(
        spark,
        mailings.mailing_with_staff_edits,
        tmp_path,
        single_run,
        tracking=LONG_LOG,
    )
    assert (rows["f1"]["match_count"], rows["f1"]["new_count"]) == (4, 1)
    assert metrics.shuffled_bytes < MAX_BYTES


def test_catch_up_does_not_shuffle_full_send_history(spark, tmp_path):
    single_day_range = (mailings.DEFAULT_WEEK[0],) * 2
    future_mailing = make_mailing(
        "k6", "f1", ["c3"], created_at=mailings.DEFAULT_RUN.run_at
    )
    rows, metrics = run_query(
        spark,
        mailings.scheduled_week_catch_up,
        tmp_path,
        single_day_range,
        tracking=[*LONG_LOG, future_mailing],
    )
    assert (rows["f1"]["match_count"], rows["f1"]["new_count"]) == (4, 1)
    assert metrics.shuffled_bytes < MAX_BYTES


def test_consecutive_runs_do_not_shuffle_unmatched_candidate_fields(spark, tmp_path):
    unmatched_candidate = make_candidate(
        "c9", ["ICU"], ["Nowhere"], name=" ".join(UNKNOWN_CANDIDATE_IDS)
    )
    rows, metrics = run_query(
        spark,
        mailings.mailing_two_cycles,
        tmp_path,
        candidates=[*TABLES["candidates"], unmatched_candidate],
    )
    assert rows["f1"]["match_count"] == 4
    assert metrics.shuffled_bytes < MAX_BYTES


def test_custom_layout_reports_are_complete_across_arrow_batches_without_shuffling_history(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, **TABLES | {"tracking": LONG_LOG})
    with using_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 40}
    ), workload(spark) as metrics:
        lines_df = mailings.custom_layout_reports(spark, data_dir, [("name", "Name")])
    expected = [
        {"row_no": row_no, "cell_1": name}
        for row_no, name in enumerate(["Name", "C3", "C1", "C2", "C7"])
    ]
    assert_same_rows(
        lines_df.filter("facility_id = 'f1'").drop("facility_id"), expected
    )
    assert metrics.shuffled_bytes < MAX_BYTES


def test_links_resolve_to_complete_reports_without_shuffling_history_or_unmatched_candidates(
    spark, tmp_path
):
    candidates = [
        *TABLES["candidates"],
        make_candidate(
            "c9", ["ICU"], ["Nowhere"], name=" ".join(UNKNOWN_CANDIDATE_IDS)
        ),
    ]
    rows, metrics = run_query(
        spark,
        mailings.follow_report_links,
        tmp_path,
        tracking=LONG_LOG,
        candidates=candidates,
    )
    assert (rows["f1"]["report_rows"], rows["f1"]["new_rows"]) == (4, 1)
    assert metrics.shuffled_bytes < MAX_BYTES


def test_resolving_links_does_not_shuffle_report_contents(spark, tmp_path):
    long_name = " ".join(UNKNOWN_CANDIDATE_IDS)
    data_dir = write_tables(
        tmp_path,
        **TABLES
        | {"candidates": [make_candidate("c9", ["ICU"], ["North"], name=long_name)]},
    )
    resolved_df = mailings.follow_report_links(spark, data_dir)
    with workload(spark) as metrics:
        char_counts = collect_by_key(resolved_df, "facility_id", "cell_characters")
    assert char_counts == dict.fromkeys(["f1", "f3"], len(f"{long_name}NoICUNorth"))
    assert metrics.shuffled_bytes < MAX_BYTES


def test_retries_shuffle_only_needs_of_failed_facilities(spark, tmp_path):
    facilities = [
        row | {"facility_name": "Général"} if row["id"] == "f1" else row
        for row in TABLES["facilities"]
    ]
    needs = [
        *TABLES["needs"],
        make_need("na", UNKNOWN_CANDIDATE_IDS, "2020-04-03", "ICU"),
    ]
    rows, metrics = run_query(
        spark,
        mailings.retry_failed_facilities,
        tmp_path,
        facilities=facilities,
        needs=needs,
    )
    assert [
        rows["f1"][name] for name in ("attempts", "status", "match_count", "messages")
    ] == [2, "handled", 4, 1]
    assert metrics.shuffled_rows < 1.5 * len(UNKNOWN_CANDIDATE_IDS)

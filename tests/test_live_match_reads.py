"""Test that a live-match micro-batch does not rescan large tables for rows it has already selected."""

import json

import pytest

from matchflow.plans.incremental import filter_by_linked_ids
from matchflow.sources.tables import read_records, read_table
from matchflow.streaming.matches import LiveMatches
from tests.small_market import TABLES, make_candidate, make_mailing, make_need
from tests.support import create_df, utc, write_tables
from tests.workload import workload

BULK_SIZE = 20_000
# Synthetic filler data that is much larger than the small_market dataset but does not affect its matches.
BULK_TABLES = {
    "tracking": [make_mailing("long", "f1", [f"x{i}" for i in range(BULK_SIZE)])],
    "needs": [
        make_need(f"x{i}", ["gone"], "2020-01-01", "ICU") for i in range(BULK_SIZE)
    ],
    "candidates": [
        make_candidate(f"x{i}", ["ICU"], ["Nowhere"]) for i in range(BULK_SIZE)
    ],
}


def make_page(page_no, table, record_id, fields):
    body = json.dumps({"records": [{"id": record_id, "fields": fields}]})
    return {
        "page_no": page_no,
        "source_table": table,
        "fetched_at": utc(2020, 4, 7),
        "body": body,
    }


@pytest.mark.parametrize(
    ("table", "passes"), [("tracking", 1), ("needs", 1), ("candidates", 6)]
)
def test_batch_limits_scans_of_counts_needs_and_candidates(
    spark, tmp_path, table, passes
):
    pages = [
        make_page(
            1,
            "tracking",
            "k1",
            {"Facility": ["f1", None, "f1"], "Candidates": ["c2", None, "c2"]},
        ),
        make_page(2, "candidates", "c3", {"Hired": "true"}),
    ]
    base_tables = TABLES | {
        "tracking": TABLES["tracking"] * 2,
        "record_pages": pages * 2,
    }
    folder = write_tables(
        tmp_path / "in",
        **base_tables | {table: base_tables[table] + BULK_TABLES[table]},
    )
    job = LiveMatches(spark, str(tmp_path / "out"), read_records(spark, folder))
    batch = job.prepare(read_table(spark, folder, "record_pages"))
    with workload(spark) as metrics:
        job.apply(batch, 0)
    labels = {
        row.candidate_id: row.previously_sent
        for row in job.read().filter("facility_id = 'f1'").collect()
    }
    assert labels == {"c1": "Yes", "c2": "Yes", "c7": "No"}
    assert metrics.rows_read < (passes + 0.5) * BULK_SIZE


def test_per_link_filter_skips_nulls_and_duplicate_links_but_keeps_duplicate_ids(spark):
    rows = [
        ("a", ["f1", None, "f1", "f2", "f3"]),
        ("a", ["f2"]),
        ("b", []),
        ("c", None),
        ("d", ["f3"]),
        (None, ["f1"]),
    ]
    df = create_df(spark, "id string, facility array<string>", rows)
    facility_ids_df = create_df(
        spark, "facility_id string", [("f1",), ("f2",), ("f2",), (None,)]
    )
    result = filter_by_linked_ids(
        df, "facility", facility_ids_df, per_link=True
    ).collect()
    assert sorted(map(tuple, result)) == [("a", ["f1"]), ("a", ["f2"]), ("a", ["f2"])]

"""Test that merged sign-ups stay merged and keep their history across later merges, refreshes and mailings."""

import json

import pytest

from matchflow.jobs import candidate_lists, refresh
from matchflow.options import RunOptions
from matchflow.sources.tables import SCHEMAS, read_records, read_table
from tests.odd_tables import make_settings_rows
from tests.small_market import (
    make_candidate,
    facility,
    make_mailing,
    make_need,
    make_tag,
)
from tests.support import collect_by_key, create_df, utc, write_tables

MONDAY, TUESDAY = (RunOptions(utc(2021, 4, day, 13)) for day in (19, 20))
SAME_PERSON_FIELDS = dict(
    email_address="pat@x.example",
    high_priority_health_care_practice="ICU",
    regional_availability="N",
)


def pages(spark, **fields_by_table):
    def make_body(records):
        api_records = [
            dict(id=key, fields=fields, createdTime="2021-03-01T00:00:00Z")
            for key, fields in records.items()
        ]
        return json.dumps({"records": api_records})

    rows = [
        (1, table, utc(2021, 4, 20), make_body(records))
        for table, records in fields_by_table.items()
    ]
    return create_df(spark, SCHEMAS["record_pages"].toDDL(), rows)


@pytest.fixture
def merged_once(spark, tmp_path):
    """Set up a candidate who is mailed as 'first', signs up again as 'second', and is then merged."""
    signups = [
        make_candidate(
            candidate_id,
            ["ICU"],
            ["N"],
            email_address="pat@x.example",
            created_at=utc(2021, month, 1),
        )
        for month, candidate_id in enumerate(["first", "second"], start=1)
    ]
    folder = write_tables(
        tmp_path,
        facilities=[
            facility("near", "Near", ["N"]),
            facility("far", "Far", None),
            facility("new", "New", None),
        ],
        needs=[make_need("n1", ["near", "far", "new"], None, "ICU")],
        candidates=signups,
        candidate_tags=[make_tag("t1", ["far"], ["first"])],
        tracking=[make_mailing("k1", "far", ["first", "second"])],
        app_settings=make_settings_rows(),
    )
    stored_records = read_records(spark, folder)
    out_dir = f"{folder}/out"
    initial_records = stored_records._replace(
        candidates=stored_records.candidates.filter("id = 'first'")
    )
    candidate_lists.record_candidate_lists(initial_records, out_dir, MONDAY)
    refresh.merge_duplicate_signups(stored_records._asdict(), out_dir)
    return stored_records, read_table(spark, folder, "app_settings"), out_dir


def test_stale_input_tables_do_not_revert_merge(spark, merged_once):
    stored_records, _, out_dir = merged_once
    refreshed = read_records(
        spark, refresh.refresh_tables(stored_records, pages(spark), out_dir)
    )
    assert list(collect_by_key(refreshed.candidates, "id")) == ["second"]
    assert refreshed.candidate_tags.first().candidates == ["second"]

    run = candidate_lists.record_candidate_lists(stored_records, out_dir, TUESDAY)
    counts = {
        row.facility_id: (row.match_count, row.new_count)
        for row in run.outcomes().collect()
    }
    assert counts == {"near": (1, 0), "far": (1, 0), "new": (0, 0)}

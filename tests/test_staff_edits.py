"""Check that suppression flags persist across runs until staff edit them."""

import json

from matchflow.jobs import candidate_lists
from matchflow.options import RunOptions
from matchflow.queries import mailings
from matchflow.sources.tables import read_records, read_tables
from tests.odd_tables import make_settings_rows
from tests.small_market import facility, make_need
from tests.support import collect_rows, utc, write_tables


def fetched(day, **flags_by_id):
    fields = {"Facility Name": "F", "Contact Name": "C", "Contact Email": "f@x.example"}
    records = [
        {"id": key, "fields": fields | {"Suppress No Candidates Email": flag}}
        for key, flag in flags_by_id.items()
    ]
    body = json.dumps({"records": records})
    return {
        "page_no": day,
        "source_table": "facilities",
        "fetched_at": utc(2021, 4, day),
        "body": body,
    }


def make_patch(seq, facility_id, suppress, *time_parts):
    return {
        "seq": seq,
        "facility_id": facility_id,
        "suppress": suppress,
        "updated_at": utc(2021, 4, *time_parts),
    }


def test_fetched_and_patched_flags_apply_across_three_runs(
    spark, tmp_path, monkeypatch
):
    notified = "no_candidates"
    suppressed = "suppressed"
    expected = {
        "refetched": [(None, notified), (None, suppressed), (None, suppressed)],
        "reset": [(None, notified), ("fetch", suppressed), ("fetch", notified)],
        "muted": [("fetch", suppressed), (None, suppressed), (None, suppressed)],
        "patched": [(None, notified), ("patch", notified), (None, suppressed)],
        "both": [("patch", suppressed), ("patch", notified), (None, suppressed)],
    }
    folder = write_tables(
        tmp_path,
        facilities=[facility(key, key, None) for key in expected],
        needs=[make_need("n1", list(expected), None, "ICU")],
        app_settings=make_settings_rows(),
        record_pages=[
            fetched(23, muted=True),
            fetched(26, refetched=False, reset=True, both=True),
            fetched(27, refetched=None, reset=False, both=True),
        ],
        flag_updates=[
            *[
                make_patch(2, "patched", False, 23, 13),
                make_patch(1, "patched", True, 25),
                make_patch(3, "muted", False, 27, 13),
            ],
            *[make_patch(9, "both", True, 1), make_patch(8, "both", False, 24)],
        ],
    )
    out_dir = tmp_path / "out"
    monkeypatch.setattr(mailings, "scratch_folder", lambda _: str(out_dir))
    rows = collect_rows(
        mailings.mailing_with_staff_edits(spark, folder).orderBy("run_at")
    )
    for key, expected_runs in expected.items():
        assert [
            (row["staff_edit"], row["action"])
            for row in rows
            if row["facility_id"] == key
        ] == expected_runs, key
    assert all(
        row["flag_before"] is (row["action"] == suppressed) and row["flag_after"]
        for row in rows
    )

    paths_before_rerun = set(out_dir.rglob("*"))
    inputs = read_records(spark, folder), *read_tables(
        spark, folder, "record_pages", "app_settings"
    )
    candidate_lists.refresh_and_send_lists(
        *inputs, str(out_dir), RunOptions(utc(2021, 4, 26, 13))
    )
    assert set(out_dir.rglob("*")) == paths_before_rerun

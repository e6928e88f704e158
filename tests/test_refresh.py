"""Tests for ingesting fetched pages. The malformed pages are synthetic test data."""

import csv
import json
from pathlib import Path

import pytest

from matchflow.jobs import refresh, sheets
from matchflow.queries import ingest, mailings, matches
from matchflow.sources.tables import RECORD_TABLES, SCHEMAS, read_records, read_table
from tests import plain
from tests.small_market import make_candidate, make_mailing, make_tag
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    create_df,
    pairs_in,
    collect_rows,
    utc,
    write_tables,
)


def create_pages_df(spark, *bodies, table="needs"):
    rows = [
        (page_no, table, utc(2021, 4, 26), body) for page_no, body in enumerate(bodies)
    ]
    return create_df(spark, SCHEMAS["record_pages"].toDDL(), rows)


def body(**fields_by_id):
    return json.dumps(
        {
            "records": [
                {"id": record_id, "fields": fields}
                for record_id, fields in fields_by_id.items()
            ]
        }
    )


def test_refresh_writes_merged_tables_and_is_idempotent(
    spark, odd_rows, odd_dir, tmp_path
):
    expected = plain.merge_fetched_records(odd_rows)
    pages_df = read_table(spark, odd_dir, "record_pages")
    first_version = refresh.refresh_tables(
        read_records(spark, odd_dir), pages_df, str(tmp_path)
    )
    second_version = refresh.refresh_tables(
        read_records(spark, first_version), pages_df, str(tmp_path)
    )
    for folder in (first_version, second_version):
        for name in RECORD_TABLES:
            output_df = refresh.read_output(spark, folder, name)
            assert output_df.schema == SCHEMAS[name]
            assert_same_rows(
                output_df,
                [
                    {column: row[column] for column in output_df.columns}
                    for row in expected[name]
                ],
            )


def test_refresh_reports_upsert_outcome_per_row(spark, odd_rows, tmp_path):
    fetched = plain.parse_latest_records(odd_rows["record_pages"])
    tables = odd_rows | {
        "candidate_tags": plain.merge_fetched_records(odd_rows)["candidate_tags"]
    }
    expected = []
    for name in RECORD_TABLES:
        stored = {row["id"]: row for row in tables[name]}
        for record_id in stored | fetched[name]:
            old, new = stored.get(record_id), fetched[name].get(record_id)
            changed_columns = (
                sorted(c for c in old if c != "created_at" and old[c] != new[c])
                if old and new
                else []
            )
            outcome = (
                "kept"
                if not new
                else (
                    "inserted"
                    if not old
                    else "updated" if changed_columns else "unchanged"
                )
            )
            expected.append(
                {
                    "source_table": name,
                    "id": record_id,
                    "outcome": outcome,
                    "changed_columns": ",".join(changed_columns) or None,
                }
            )
    assert len({row["outcome"] for row in expected}) == 4
    assert_same_rows(
        ingest.refresh_tables(spark, write_tables(tmp_path, **tables)), expected
    )


def test_refresh_and_send_lists_uses_merged_tables(spark, odd_dir, odd_merged_dir):
    expected = run_sql_definition("send_candidate_lists", odd_merged_dir)
    assert_same_rows(mailings.refresh_and_send_lists(spark, odd_dir), expected)


def test_match_changes_are_the_symmetric_difference_of_pairs(
    spark, odd_rows, odd_dir, odd_merged_dir
):
    folders = (odd_dir, odd_merged_dir)
    old_pairs, new_pairs = map(pairs_in, folders)
    old_needs, new_needs = (
        collect_by_key(
            run_sql_definition("list_facilities_in_need", f), "facility_id", "need_id"
        )
        for f in folders
    )
    expected = [
        {
            "facility_id": facility_id,
            "candidate_id": candidate_id,
            "change_kind": (
                "added" if (facility_id, candidate_id) in new_pairs else "removed"
            ),
            "need_changed": old_needs.get(facility_id) != new_needs.get(facility_id),
            "candidate_is_new": candidate_id
            not in collect_by_key(odd_rows["candidates"], "id"),
        }
        for facility_id, candidate_id in old_pairs ^ new_pairs
    ]
    assert {row["change_kind"] for row in expected} == {"added", "removed"}
    assert_same_rows(matches.match_changes_after_refresh(spark, odd_dir), expected)


def test_snapshot_preserves_json_types_and_keeps_last_value_on_name_collision(
    spark, tmp_path
):
    fields = (
        '{"A b":1,"n":1.50,"s":"1.50","a  B":2,"A b":null,"l":[true,"x\\"",{"k":1e3}]}'
    )
    pages_df = create_pages_df(
        spark, body(r1={"gone": 1}), '{"records":[{"id":"r1","fields":%s}]}' % fields
    )
    folder = refresh.generate_database(pages_df, str(tmp_path))
    assert collect_by_key(
        refresh.read_database(spark, folder, "needs"), "id", "fields"
    ) == {"r1": '{"n":1.50,"s":"1.50","a_b":null,"l":[true,"x\\"",{"k":1e3}]}'}
    assert refresh.read_database(spark, folder, "tracking").isEmpty()


def test_snapshot_requires_output_folder(spark):
    with pytest.raises(ValueError, match="output folder"):
        refresh.generate_database(create_pages_df(spark), "")


def test_quarantine_preserves_offending_text(spark, tmp_path):
    malformed_bodies = [
        '{"records":[NaN]}',
        '{"records":[],}',
        '{"records":[],"x":"\\1}',
        '{"records":[]}]',
        '{"records":[]},1',
    ]
    pages_df = create_pages_df(
        spark, *malformed_bodies, '{"records":[{"id":7,"fields":{"a":"b"}}]}'
    )
    quarantine_df = refresh.read_output(
        spark, refresh.quarantine_pages(pages_df, str(tmp_path)), refresh.QUARANTINE
    )
    assert collect_by_key(quarantine_df, "offending_text", "reason") == {
        **dict.fromkeys(malformed_bodies, "bad_json"),
        '{"id":7,"fields":{"a":"b"}}': "no_id",
    }


def test_long_text_is_loaded_without_truncation(spark, tmp_path):
    long_text = 'line "one" \\ 12, [x]\r\n😀 ' * 40_000
    pages_df = create_pages_df(spark, body(c1={"Name": long_text}), table="candidates")
    folder = refresh.load_table(pages_df, "candidates", str(tmp_path))
    assert read_table(spark, folder, "candidates").first().name == long_text


def test_new_export_replaces_previous_export_and_preserves_empty_lines(spark, tmp_path):
    sheets.update_sheets(create_pages_df(spark, body(r1={"Old": "x"})), str(tmp_path))
    sheets.update_sheets(
        create_pages_df(spark, body(r1={" ": None}, r2={}, r3={"": ' a,"b"\\\r\n'})),
        str(tmp_path),
    )
    folder = sheets.current_export_path(spark, str(tmp_path))

    lines = [
        (row["is_header"], row["cells"])
        for row in collect_rows(sheets.read_lines(spark, folder))
    ]
    assert sorted(lines) == [
        (False, [""]),
        (False, [""]),
        (False, [' a,"b"\\\r\n']),
        (True, [""]),
    ]
    csv_rows = []
    for path in Path(folder, "needs").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += list(csv.reader(csv_file))[1:]
    assert sorted(csv_rows) == [[""], [""], [' a,"b"\\\r\n']]


def test_signup_deduplication_keeps_latest_remaps_ids_in_place_and_is_idempotent(
    spark, tmp_path
):
    def make_referencing_tables(old_id, mid_id):
        mailing = make_mailing("k1", "f", [old_id, None, "gone", "new", mid_id, old_id])
        return {
            "candidate_tags": [
                make_tag("t1", ["old"], ["other", mid_id]),
                make_tag("t2", None, None),
            ],
            "tracking": [mailing] * 2,
        }

    signups = [
        make_candidate("old", ["ICU"], None, email_address="A@x.example"),
        make_candidate(
            "mid", None, None, email_address=" a@x.example", phone_number="555-010-0001"
        ),
        make_candidate(
            "new",
            None,
            None,
            phone_number="1 (555) 010 0001",
            created_at=utc(2021, 1, 1),
        ),
        make_candidate("other", None, None, email_address="n/a"),
    ]
    folder = write_tables(
        tmp_path / "stored", candidates=signups, **make_referencing_tables("old", "mid")
    )
    expected_dir = write_tables(
        tmp_path / "expected",
        candidates=signups[2:],
        **make_referencing_tables("new", "new"),
    )
    table_names = ["candidates", "candidate_tags", "tracking"]
    for _ in range(2):
        tables = {name: read_table(spark, folder, name) for name in table_names}
        folder = refresh.merge_duplicate_signups(tables, str(tmp_path))
        for name in table_names:
            assert_same_rows(
                refresh.read_output(spark, folder, name),
                read_table(spark, expected_dir, name),
            )

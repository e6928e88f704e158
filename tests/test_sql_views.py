"""Tests for querying snapshots through SQL views."""

import re
from pathlib import Path

from matchflow.jobs import refresh
from matchflow.queries import ingest
from matchflow.sources.tables import RECORD_TABLES, SCHEMAS, read_table
from matchflow.sql_views import register_snapshot_views
from tests import plain
from tests.small_market import TABLES, facility, make_tag
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    pairs_in,
    read_tables,
    write_tables,
)


def query_facility_candidates(spark, facility_id):
    return spark.sql("SELECT * FROM facility_candidates(:id)", {"id": facility_id})


def test_overview_of_refreshed_tables_matches_sql_definition(
    spark, odd_dir, odd_merged_dir
):
    assert_same_rows(
        ingest.query_snapshot_by_sql(spark, odd_dir),
        run_sql_definition("facility_overview", odd_merged_dir),
    )
    matches = run_sql_definition("candidate_matches", odd_merged_dir)
    for facility_id in sorted(collect_by_key(matches, "facility_id"))[:3]:
        actual_df = query_facility_candidates(spark, facility_id).selectExpr(
            "id AS candidate_id", "name", "previously_sent"
        )
        expected_rows = [row for row in matches if row["facility_id"] == facility_id]
        assert_same_rows(
            actual_df,
            [{name: row[name] for name in actual_df.columns} for row in expected_rows],
        )


def test_lookup_accepts_any_facility_id_and_is_read_only(spark, tmp_path):
    special_chars_id = 'o\'brien "x" \\ ${y}'
    extra_rows = {
        "facilities": [facility(special_chars_id, "Q", None)],
        "candidate_tags": [make_tag("t3", [special_chars_id, "gone"], ["c4", "c4"])],
    }
    folder = write_tables(
        tmp_path,
        **TABLES | {name: TABLES[name] + rows for name, rows in extra_rows.items()},
    )
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}
    register_snapshot_views(spark, folder)

    assert query_facility_candidates(spark, "f1").columns == [
        *SCHEMAS["candidates"].names,
        "previously_sent",
    ]
    expected = {
        "f1": dict(c1="Yes", c2="No", c3="No", c7="Yes"),
        "f4": dict(c1="No", c2="No", c3="No"),
        special_chars_id: dict(c4="No"),
        **dict.fromkeys([None, "gone", "F1"], {}),
    }
    assert {
        key: collect_by_key(
            query_facility_candidates(spark, key), "id", "previously_sent"
        )
        for key in expected
    } == expected
    assert {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")
    } == mtimes_before


def test_lookup_id_filter_is_pushed_down_to_every_facilities_scan(
    spark, small_dir, capsys
):
    register_snapshot_views(spark, small_dir)
    query_facility_candidates(spark, "f1").select("name").explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.findall(r"facilities\.parquet\]\nPushedFilters: (.*)", plan)
    assert len(pushed_filters) == plan.count("facilities.parquet") > 0
    assert all("EqualTo(id,f1)" in scan_filters for scan_filters in pushed_filters)
    assert not re.search("Cartesian|NestedLoop|notes_about_availability", plan)


def test_json_snapshot_exposes_fields_and_facility_matches_view(
    spark, sample_dir, tmp_path
):
    register_snapshot_views(
        spark,
        refresh.generate_database(
            read_table(spark, sample_dir, "record_pages"), str(tmp_path)
        ),
    )
    fetched = plain.parse_latest_records(read_tables(sample_dir)["record_pages"])
    for name in RECORD_TABLES:
        assert sorted(
            collect_by_key(spark.sql(f"SELECT id, fields FROM {name}"), "id")
        ) == sorted(fetched[name])
    folder = write_tables(
        tmp_path / "typed",
        **{name: list(rows.values()) for name, rows in fetched.items()},
    )
    expected = pairs_in(folder, "rule_matches") | pairs_in(folder, "tagged_matches")
    assert (
        expected
        and set(
            map(
                tuple,
                spark.sql("SELECT facility_id, id FROM facility_matches").collect(),
            )
        )
        == expected
    )

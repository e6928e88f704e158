"""Tests for the mailing jobs: their outputs and their behavior on dry runs, reruns and failures."""

import csv
import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from matchflow.jobs import candidate_lists
from matchflow.jobs.links import resolve_links
from matchflow.jobs.needs_requests import send_needs_requests
from matchflow.jobs.runs import list_finished_runs
from matchflow.layouts import DEFAULT_LAYOUT
from matchflow.options import RunOptions
from matchflow.queries import mailings
from matchflow.session import using_settings
from matchflow.sinks.report_files import write_reports
from matchflow.sources.settings import SettingsError
from matchflow.sources.tables import RECORD_TABLES, read_records, read_table
from tests.odd_tables import make_settings_rows
from tests.small_market import TABLES, make_candidate, facility, make_mailing, make_need
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    create_df,
    collect_rows,
    utc,
    write_tables,
)

RUN_OPTIONS = RunOptions(utc(2020, 4, 7, 3))


def inputs(spark, data_dir):
    return read_records(spark, data_dir), read_table(spark, data_dir, "app_settings")


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_report_rows(location):
    with Path(location.removeprefix("file:")).open(
        newline="", encoding="utf-8"
    ) as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture(scope="module")
def run(spark, small_dir, tmp_path_factory):
    return candidate_lists.send_candidate_lists(
        *inputs(spark, small_dir), str(tmp_path_factory.mktemp("out")), RUN_OPTIONS
    )


def test_assigns_action_per_facility_and_partitions_rejected_facilities(run):
    assert collect_by_key(run.outcomes(), "facility_id", "action") == {
        **dict.fromkeys(["f1", "f2", "f3", "f5"], "candidate_list"),
        **{
            "f6": "no_candidates",
            "f7": "suppressed",
            "f8": "skipped",
            "fa": "rejected",
        },
    }
    rejected_df = run.spark.read.parquet(f"{run.folder}/outcomes/status=rejected")
    assert collect_by_key(rejected_df, "facility_id", "reason") == {
        "fa": "no_contact_name"
    }


def test_message_links_to_sorted_report(run):
    message = collect_by_key(run.table("outbox"), "facility_id")["f1"]
    content = dict(message["template_data"])
    assert (message["to_email"], content["date"]) == (
        "ops@general.example",
        "April 6, 2020",
    )
    assert content["candidate_count_string"] == "are 4 candidates"
    header, *lines = read_report_rows(
        collect_by_key(run.table("manifest"), "download_url", "location")[
            content["download_url"]
        ]
    )
    assert header == [label for _, label in DEFAULT_LAYOUT]
    assert [line[:2] for line in lines] == [
        ["C2", "No"],
        ["C3", "No"],
        ["C1", "Yes"],
        ["C7", "Yes"],
    ]


def test_manifest_lists_object_key_file_name_and_expiry_per_report(run):
    manifest = collect_by_key(run.table("manifest"), "facility_id")
    assert (
        sorted(manifest)
        == sorted(collect_by_key(run.reports(), "facility_id"))
        == ["f1", "f2", "f3", "f5"]
    )
    assert (
        manifest["f1"]["object_key"]
        == "out/candidates/2020/04/06/f1/General - 2020-04-06.csv"
    )
    assert manifest["f5"]["file_name"] == "Gap_East - 2020-04-06.csv"
    assert manifest["f1"]["expires_at"] == utc(2020, 4, 7, 15)


def test_download_url_uses_encoded_object_key_when_download_base_is_set(
    spark, small_dir
):
    messages_df = mailings.candidate_list_messages(
        spark, small_dir, replace(RUN_OPTIONS, download_base="https://files.example/")
    )
    assert collect_by_key(messages_df, "facility_id", "download_url")["f1"] == (
        "https://files.example/out/candidates/2020/04/06/f1/General%20-%202020-04-06.csv?run=20200407T030000Z"
    )


def test_run_writes_tracking_rows_and_flags_for_handled_facilities(run):
    candidate_counts = {
        row["facility"][0]: row["candidate_count"]
        for row in collect_rows(run.table("tracking"))
    }
    assert candidate_counts == {"f1": 4, "f2": 2, "f3": 3, "f5": 1, "f6": 0, "f7": 0}
    flags = collect_by_key(
        run.table("flags").dropna(subset=["flag"]), "facility_id", "flag"
    )
    assert flags == {
        "f1": False,
        "f2": False,
        "f3": False,
        "f5": False,
        "f6": True,
        "f7": True,
    }


def test_rejects_unknown_or_expired_links(spark, run):
    link = collect_by_key(run.table("manifest"), "facility_id", "download_url")["f1"]
    links_df = create_df(
        spark, "download_url string", [(link,), (link.replace("f1", "f2"),), (None,)]
    )

    def resolve_at(timestamp):
        resolved_df = resolve_links(
            links_df, str(Path(run.folder).parents[1]), timestamp
        )
        return sorted(
            (row.refusal or "", row.location is not None)
            for row in resolved_df.collect()
        )

    assert resolve_at(RUN_OPTIONS.links_expire_at - timedelta(seconds=1)) == [
        ("", True),
        ("unknown", False),
        ("unknown", False),
    ]
    assert resolve_at(RUN_OPTIONS.links_expire_at)[0] == ("expired", False)


def test_each_link_resolves_to_single_complete_report_file(spark, odd_dir):
    resolved_links = collect_by_key(
        mailings.follow_report_links(spark, odd_dir), "facility_id"
    )
    expected_urls = collect_by_key(
        run_sql_definition("candidate_list_messages", odd_dir),
        "facility_id",
        "download_url",
    )
    assert {
        facility_id: row["download_url"] for facility_id, row in resolved_links.items()
    } == expected_urls
    rows = sorted(
        run_sql_definition("generate_candidate_sheets", odd_dir),
        key=lambda row: row["row_no"],
    )
    for facility_id, link in resolved_links.items():
        lines = [
            [row[field] for field, _ in DEFAULT_LAYOUT]
            for row in rows
            if row["facility_id"] == facility_id
        ]
        assert link["object_key"] in unquote(link["download_url"])
        assert read_report_rows(link["file_location"])[1:] == lines
        assert (link["report_rows"], link["new_rows"]) == (
            len(lines),
            sum(line[1] == "No" for line in lines),
        )
        assert link["cell_characters"] == sum(
            len(cell) for line in lines for cell in line
        )


def test_supports_custom_layout_and_counts_facilities_without_matches(
    spark, small_dir, tmp_path
):
    layout = [
        ("id", "facility"),
        ("created_at", "a.b"),
        ("id", "a.b"),
        ("unheard of", ""),
        ("previously_sent", '"?\n'),
    ]
    output_dir = candidate_lists.generate_candidate_sheets(
        read_records(spark, small_dir), str(tmp_path), layout
    )
    (report_path,) = Path(output_dir).glob("reports/facility=f5/*")
    assert read_report_rows(str(report_path)) == [
        [label for _, label in layout],
        ["c4", "2020-03-01 00:00:00", "c4", "", "Yes"],
    ]
    counts = collect_by_key(
        spark.read.parquet(f"{output_dir}/match_counts"), "facility_id", "match_count"
    )
    assert counts == {
        "f1": 4,
        "f2": 2,
        "f3": 3,
        "f5": 1,
        "f6": 0,
        "f7": 0,
        "f8": 1,
        "fa": 1,
    }
    assert len(list(Path(output_dir).glob("reports/*/*"))) == 6


def test_retry_after_partial_report_write_produces_complete_output(
    spark, small_dir, run, tmp_path, monkeypatch
):
    def write_partial_then_fail(df, *write_args):
        write_reports(df.filter(F.col("candidate_id") == "c1"), *write_args)
        raise OSError("made-up crash")

    job_args = (*inputs(spark, small_dir), str(tmp_path), RUN_OPTIONS)
    with monkeypatch.context() as patcher, pytest.raises(
        OSError, match="made-up crash"
    ):
        patcher.setattr(candidate_lists, "write_reports", write_partial_then_fail)
        candidate_lists.send_candidate_lists(*job_args)
    assert not list_finished_runs(spark, str(tmp_path), "candidate_lists")
    retried_run = candidate_lists.send_candidate_lists(*job_args)
    assert_same_rows(retried_run.reports().drop("file"), run.reports().drop("file"))
    assert_same_rows(
        candidate_lists.read_recorded_mailings(spark, str(tmp_path)),
        run.table("tracking"),
    )


def test_record_only_run_conflicts_with_send_and_writes_back_idempotently(
    spark, small_dir, tmp_path
):
    records, settings = inputs(spark, small_dir)
    candidate_lists.record_candidate_lists(records, str(tmp_path), RUN_OPTIONS)
    with pytest.raises(
        candidate_lists.RunConflictError, match="recorded without messages"
    ):
        candidate_lists.send_candidate_lists(
            records, settings, str(tmp_path), RUN_OPTIONS
        )
    (requests_dir,) = {
        candidate_lists.write_store_requests(records, str(tmp_path), RUN_OPTIONS)
        for _ in range(2)
    }
    assert spark.read.parquet(requests_dir).count() == 11


def test_store_requests_are_ordered_and_include_tracking_entries(spark, odd_dir):
    actions = collect_by_key(
        run_sql_definition("mailing_plan", odd_dir), "facility_id", "action"
    )
    expected = {}
    for facility_id, row in collect_by_key(
        run_sql_definition("tracking_append", odd_dir), "facility_id"
    ).items():
        count = row["candidate_count"]
        flag = not row["candidate_count"]
        entry = {
            "Facility": [facility_id],
            "Mailing Type": "Candidate List",
            "Email Address": row["email_address"],
        }
        entry |= {
            "Candidates": row["candidate_ids"].split(",") if count else [],
            "Count": count,
        }
        insert = ("insert", "tracking", None, None, count, entry)
        update = (
            "update",
            "facilities",
            facility_id,
            flag,
            None,
            {"Suppress No Candidates Email": flag},
        )
        steps = {
            "candidate_list": [update, insert],
            "no_candidates": [insert, update],
            "suppressed": [insert],
        }
        expected |= {
            (facility_id, step_no): step
            for step_no, step in enumerate(steps[actions[facility_id]], start=1)
        }
    requests = mailings.store_write_back(spark, odd_dir).collect()
    assert len(requests) == len(expected)
    assert {
        row[:2]: (*row[2:-1], json.loads(row.fields_json)) for row in requests
    } == expected


def test_uncommitted_attempts_and_dry_runs_do_not_affect_live_run(
    spark, small_dir, run, tmp_path
):
    job_args = (*inputs(spark, small_dir), str(tmp_path))
    dry_run = candidate_lists.send_candidate_lists(
        *job_args, replace(RUN_OPTIONS, dry_run=True)
    )
    assert {path.name for path in Path(dry_run.folder).iterdir()} == {
        "reports",
        "manifest",
        "outcomes",
    }
    uncommitted_run = candidate_lists.prepare_candidate_lists(
        *job_args, replace(RUN_OPTIONS, run_at=utc(2020, 4, 6))
    )
    uncommitted_run.write(*uncommitted_run.pending)
    assert not list_finished_runs(spark, str(tmp_path), "candidate_lists")

    live_run = candidate_lists.send_candidate_lists(*job_args, RUN_OPTIONS)
    assert_same_rows(live_run.outcomes(), run.outcomes())
    mtimes_before = get_file_mtimes(tmp_path)
    assert candidate_lists.send_candidate_lists(*job_args, RUN_OPTIONS) == live_run
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_needs_requests_are_idempotent_and_can_be_redirected(
    spark, small_dir, tmp_path
):
    records, settings = inputs(spark, small_dir)
    options = replace(
        RUN_OPTIONS, redirect_to="qa@x.example", reply_to="help@x.example"
    )
    runs = [
        send_needs_requests(records.facilities, settings, str(tmp_path), options)
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    outbox = collect_rows(runs[0].table("outbox"))
    assert sorted(row["facility_id"] for row in outbox) == [
        "f1",
        "f2",
        "f4",
        "f5",
        "f6",
        "f7",
    ]
    assert {(row["to_email"], row["reply_to"]) for row in outbox} == {
        ("qa@x.example", "help@x.example")
    }


@pytest.mark.parametrize(
    "fault", [{"send_email_from": None}, {"unsubscribe_group_id": "4.2"}]
)
def test_invalid_settings_fail_both_jobs_before_any_write(spark, tmp_path, fault):
    records, settings = inputs(
        spark,
        write_tables(
            tmp_path, **TABLES | {"app_settings": make_settings_rows(**fault)}
        ),
    )
    with pytest.raises(SettingsError, match=next(iter(fault))):
        candidate_lists.send_candidate_lists(
            records, settings, str(tmp_path / "out"), RUN_OPTIONS
        )
    with pytest.raises(SettingsError, match=next(iter(fault))):
        send_needs_requests(
            records.facilities, settings, str(tmp_path / "out"), RUN_OPTIONS
        )
    assert not (tmp_path / "out").exists()


def test_edge_case_facility_ids_get_distinct_report_partitions(spark, tmp_path):
    facility_ids = ["007", "7", "a/../b", "a b", "a+b", "é*%=", "A", "a", "", "null"]
    data_dir = write_tables(
        tmp_path,
        facilities=[
            facility(facility_id, "Same name", ["North"])
            for facility_id in facility_ids
        ],
        needs=[make_need("n1", facility_ids, None, "ICU")],
        candidates=[make_candidate("c1", ["ICU"], ["North"])],
        app_settings=make_settings_rows(),
    )
    run = candidate_lists.send_candidate_lists(
        *inputs(spark, data_dir), str(tmp_path / "out"), RUN_OPTIONS
    )
    assert sorted(row.facility_id for row in run.reports().collect()) == sorted(
        facility_ids
    )
    assert [
        len(read_report_rows(row.location)) for row in run.table("manifest").collect()
    ] == [2] * len(facility_ids)


@pytest.mark.usefixtures("spread_out")
def test_matches_across_partitions_produce_one_sorted_file_and_one_tracking_row(
    spark, tmp_path
):
    candidate_ids = [f"c{i:03d}" for i in range(300)]
    data_dir = write_tables(
        tmp_path,
        facilities=[
            facility("big", "Big", ["North"]),
            facility("small", "Small", ["South"]),
        ],
        needs=[make_need("n1", ["big", "small"], None, "ICU")],
        candidates=[
            make_candidate(key, ["ICU"], ["North"] + ["South"] * (key < "c040"))
            for key in candidate_ids
        ],
        tracking=[make_mailing("k1", "big", candidate_ids[::2])],
        app_settings=make_settings_rows(),
    )
    with using_settings(spark, {"spark.sql.files.maxRecordsPerFile": 50}):
        run = candidate_lists.send_candidate_lists(
            *inputs(spark, data_dir), str(tmp_path / "out"), RUN_OPTIONS
        )

    assert len(list(Path(run.folder).glob("reports/*/*"))) == 2
    _, *lines = read_report_rows(
        collect_by_key(run.table("manifest"), "facility_id", "location")["big"]
    )
    assert [line[0] for line in lines] == list(
        map(str.upper, candidate_ids[1::2] + candidate_ids[::2])
    )
    tracking_rows = sorted(
        (row.facility, row.candidates, row.candidate_count)
        for row in run.table("tracking").collect()
    )
    assert tracking_rows == [
        (["big"], candidate_ids, 300),
        (["small"], candidate_ids[:40], 40),
    ]


def test_catch_up_matches_sequential_daily_runs(spark, odd_rows, odd_dir, tmp_path):
    run_times = [utc(2021, 4, day, 13) for day in (16, 19, 20)]
    tracking_rows = [
        row for row in odd_rows["tracking"] if row["created_at"] < run_times[0]
    ]
    flags = collect_by_key(odd_rows["facilities"], "id", "suppress_no_candidates_email")
    job_args = (*inputs(spark, odd_dir), str(tmp_path / "out"), date(2021, 4, 16))
    initial_runs = candidate_lists.catch_up(*job_args, date(2021, 4, 18))
    runs = candidate_lists.catch_up(*job_args, date(2021, 4, 20))
    assert list(runs) == run_times
    assert initial_runs == {run_times[0]: runs[run_times[0]]}

    for run_at in run_times:
        snapshot = {
            name: [row for row in odd_rows[name] if row["created_at"] < run_at]
            for name in RECORD_TABLES
        }
        snapshot["facilities"] = [
            row | {"suppress_no_candidates_email": flags[row["id"]]}
            for row in snapshot["facilities"]
        ]
        snapshot_dir = write_tables(
            tmp_path / str(run_at.day), **snapshot | {"tracking": tracking_rows}
        )
        expected = run_sql_definition("send_candidate_lists", snapshot_dir)
        assert_same_rows(runs[run_at].outcomes().select(*expected[0]), expected)
        flags |= collect_by_key(expected, "facility_id", "flag_after")
        for row in run_sql_definition("tracking_append", snapshot_dir):
            tracking_rows.append(
                make_mailing(
                    f"{run_at}{row['facility_id']}",
                    row["facility_id"],
                    row["candidate_ids"].split(","),
                )
            )


def test_request_bodies_match_messages_in_live_and_redirected_modes(spark, odd_dir):
    content_keys = [
        "facility_name",
        "feedback_form_url",
        "needs_form_url",
        "download_url",
        "candidate_count_string",
    ]
    query_by_kind = {
        "candidate_list": "candidate_list_messages",
        "no_candidates": "no_candidate_messages",
        "needs_request": "send_needs_requests",
    }
    expected = {
        (mode, kind, row["facility_id"]): row
        for kind, query_name in query_by_kind.items()
        for row in run_sql_definition(query_name, odd_dir)
        for mode in ("live", "redirected")
        if row["template_id"]
    }
    for envelope in collect_rows(mailings.outbox_envelopes(spark, odd_dir)):
        message = expected.pop(
            (envelope["mode"], envelope["kind"], envelope["facility_id"])
        )
        content = {key: message[key] for key in content_keys if key in message}
        content |= {"name": message["contact_name"], "date": message["date_text"]}
        recipient = (
            message["to_email"] if envelope["mode"] == "live" else "qa@matching.example"
        )
        assert (envelope["to_email"], envelope["data_keys"]) == (
            recipient,
            ",".join(sorted(content)),
        )
        assert json.loads(envelope["request_body"]) == {
            "template_id": message["template_id"],
            "asm": {"group_id": 42},
            "from": {"email": message["from_email"]},
            "reply_to": {"email": message["from_email"]},
            "personalizations": [
                {"to": [{"email": recipient}], "dynamic_template_data": content}
            ],
        }
    assert not expected

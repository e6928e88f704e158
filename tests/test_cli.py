"""End-to-end tests for the command-line interface."""

import json
import re

import pytest

from matchflow.cli import main
from matchflow.jobs.refresh import read_database, read_output
from matchflow.jobs.runs import Run
from matchflow.sources.tables import RECORD_TABLES
from tests.small_market import TABLES
from tests.support import collect_by_key, run_sql_definition, utc, write_tables


def test_mailing_applies_cli_options(spark, small_dir, tmp_path, capsys):
    options = [
        "--run-at",
        "2020-04-07T03:00Z",
        "--zone",
        "UTC",
        "--redirect-to",
        "qa@x.example",
    ]
    main(["send-needs-requests", "--data", small_dir, "--out", str(tmp_path), *options])
    message = collect_by_key(
        Run(spark, capsys.readouterr().out.strip()).table("outbox"), "facility_id"
    )["f1"]
    assert (message["to_email"], dict(message["template_data"])["date"]) == (
        "qa@x.example",
        "April 7, 2020",
    )


def test_query_prints_preview_or_writes_parquet(spark, small_dir, tmp_path, capsys):
    main(["list-facilities-in-need", "--data", small_dir])
    assert "Oaks" in capsys.readouterr().out
    main(
        ["query", "latest_need", "--data", small_dir, "--out", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_mailing_reads_latest_refreshed_tables(
    spark, odd_dir, odd_merged_dir, tmp_path, capsys
):
    path_args = ["--data", odd_dir, "--out", str(tmp_path)]
    main(["refresh-tables", *path_args])
    main(["send-needs-requests", *path_args, "--refreshed"])
    outcomes = Run(spark, capsys.readouterr().out.split()[-1]).outcomes()
    expected = run_sql_definition("send_needs_requests", odd_merged_dir)
    assert collect_by_key(outcomes, "facility_id", "action") == collect_by_key(
        expected, "facility_id", "status"
    )


def test_loads_json_page_files_numbered_per_table(spark, tmp_path, capsys):
    for table in RECORD_TABLES:
        (folder := tmp_path / "pages" / table).mkdir(parents=True)
        (folder / "2.json").write_text("made up to be unreadable")
        for page_no, record_id in {1: "r1", 9: "r2", 10: "r2"}.items():
            page = {"records": [{"id": record_id, "fields": {"Seen On": page_no}}]}
            (folder / f"{page_no}.json").write_text(json.dumps(page, indent=2))
    main(
        [
            "generate-database",
            "--data",
            str(tmp_path),
            "--out",
            str(tmp_path),
            "--page-files",
            f"{tmp_path}/pages",
        ]
    )
    version = capsys.readouterr().out.strip()
    for table in RECORD_TABLES:
        documents = collect_by_key(read_database(spark, version, table), "id", "fields")
        assert documents == {"r1": '{"seen_on":1}', "r2": '{"seen_on":10}'}
    quarantine = read_output(spark, version, "quarantine").collect()
    assert sorted(row.source_table for row in quarantine) == sorted(RECORD_TABLES)


def test_mailing_uses_patched_flags_and_custom_report_columns(spark, tmp_path, capsys):
    flag_update = {
        "seq": 1,
        "facility_id": "f7",
        "suppress": False,
        "updated_at": utc(2020, 4, 1),
    }
    path_args = [
        "--data",
        write_tables(tmp_path, **TABLES, flag_updates=[flag_update]),
        "--out",
        str(tmp_path / "out"),
    ]
    main(["patch-flags", *path_args])
    main(
        [
            "send-candidate-lists",
            *path_args,
            "--column",
            "name",
            "Who",
            "--column",
            "hired",
            "Hired?",
        ]
    )
    run = Run(spark, capsys.readouterr().out.split()[-1])
    assert (
        collect_by_key(run.outcomes(), "facility_id", "action")["f7"] == "no_candidates"
    )
    (report,) = tmp_path.glob("out/candidate_lists/*/reports/facility=f5/*")
    assert report.read_text() == '"Who","Hired?"\n"C4","true"\n'


def test_job_requires_output_folder(small_dir):
    with pytest.raises(SystemExit):
        main(["generate-database", "--data", small_dir])

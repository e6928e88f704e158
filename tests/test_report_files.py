"""Check that reports on a mounted filesystem match Spark's CSV output. IDs and cells are synthetic edge cases."""

from pathlib import Path

import pytest

from matchflow.sinks import report_files
from tests.support import assert_same_rows, collect_by_key, create_df

LAYOUT = [("name", 'The "name"'), ("city", "")]
IDS = ["", "a b", "a+b", "é*%=/", "病院" * 50]
CELLS = [
    "",
    " padded ",
    'say "hi", twice',
    "a\nb\r\nc\r",
    "\\",
    "\0",
    "\ufeff#😀",
    "long " * 40_000,
]


def write(spark, folder):
    schema = "facility_id string, candidate_id string, previously_sent string, cell_1 string, cell_2 string"
    report_df = create_df(
        spark,
        schema,
        [
            (key, f"c{i}", "No", cell, cell)
            for key in IDS
            for i, cell in enumerate(CELLS)
        ],
    )
    recipients_df = create_df(
        spark,
        "facility_id string, match_count long",
        [(key, len(CELLS)) for key in IDS],
    )
    assert report_files.write_reports(report_df, recipients_df, LAYOUT, str(folder))
    return str(folder)


def read_report_files(spark, folder):
    locations = collect_by_key(
        report_files.list_report_locations(spark, folder), "facility_id", "location"
    )
    paths = {
        key: Path(location.removeprefix("file:")) for key, location in locations.items()
    }
    return {key: (path.parent.name, path.read_bytes()) for key, path in paths.items()}


def test_direct_writes_match_hadoop_output_and_never_overwrite(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(report_files, "csv_writer", None)
        direct_files = read_report_files(
            spark, write(spark, tmp_path / "by tasks 100%")
        )
        with pytest.raises(FileExistsError):
            write(spark, tmp_path / "by tasks 100%")
    monkeypatch.setattr(report_files, "mounted_path", lambda *_: None)
    assert sorted(direct_files) == sorted(IDS)
    assert direct_files == read_report_files(
        spark, write(spark, tmp_path / "by_hadoop")
    )


def test_reading_reports_avoids_driver_file_listing_and_sorting(
    spark, tmp_path, monkeypatch, capsys
):
    folder = write(spark, tmp_path / "reports")
    lines_df = report_files.read_report_lines(spark, folder, LAYOUT)
    lines_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert not [file for file in lines_df.inputFiles() if file.endswith(".csv")]
    cells = {(row.facility_id, row.row_no): row.cell_2 for row in lines_df.collect()}
    assert cells == {
        (key, row_no): cell for key in IDS for row_no, cell in enumerate(["", *CELLS])
    }
    monkeypatch.setattr(report_files, "mounted_path", lambda *_: None)
    assert_same_rows(lines_df, report_files.read_report_lines(spark, folder, LAYOUT))


@pytest.mark.parametrize("is_mounted", [True, False])
def test_reads_only_requested_reports_without_duplicates(
    spark, tmp_path, monkeypatch, is_mounted
):
    folder = write(spark, tmp_path / "reports")
    requested_ids = IDS[::2]
    if not is_mounted:
        monkeypatch.setattr(report_files, "mounted_path", lambda *_: None)
    requested_df = create_df(
        spark,
        "facility_id string",
        zip([*requested_ids, *requested_ids, None, "unknown"]),
    )
    report_df = report_files.read_reports(
        spark, folder, LAYOUT, of=requested_df
    ).select("facility_id", "row_no", "city")
    expected = [
        (key, row_no, cell)
        for key in requested_ids
        for row_no, cell in enumerate(CELLS, start=1)
    ]
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)

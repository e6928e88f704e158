"""Tests that small CSV files are parsed in batches and malformed ones individually. The malformed inputs are synthetic."""

import pytest

from matchflow.sinks.csv_files import read_mounted_csv
from tests.support import create_df

WELL_FORMED_CASE = (
    '"a","b"\n"say ""hi""\r\n","\0"\n"","NULL"\n',
    [("a", "b"), ('say "hi"\r\n', "\0"), ("", "NULL")],
)
MALFORMED_CASES = [
    ("", []),
    ('"short"\n', [("short", "")]),
    ('"cut","of', [("cut", "of")]),
    ("\n", [("", "")]),
]


@pytest.mark.parametrize("middle", [WELL_FORMED_CASE, *MALFORMED_CASES])
def test_rows_retain_source_file_columns_and_row_numbers(spark, tmp_path, middle):
    files = [WELL_FORMED_CASE, middle, WELL_FORMED_CASE]
    for file_no, (text, _) in enumerate(files):
        (tmp_path / str(file_no)).write_bytes(text.encode())
    paths_df = create_df(
        spark,
        "number int, path string",
        [(file_no, f"{tmp_path}/{file_no}") for file_no in range(3)],
    )
    lines_df = read_mounted_csv(paths_df.coalesce(1), ["x", "y"]).select(
        "number", "row_no", "x", "y"
    )
    expected = [
        (file_no, row_no, *cells)
        for file_no, (_, rows) in enumerate(files)
        for row_no, cells in enumerate(rows)
    ]
    assert sorted(map(tuple, lines_df.collect())) == expected

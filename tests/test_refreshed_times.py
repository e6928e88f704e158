"""Check that a refreshed log has Parquet footer statistics that let readers skip files by timestamp."""

from pathlib import Path

import pyarrow.parquet as pq

from matchflow.jobs.refresh import refresh_tables
from matchflow.sources.tables import read_records, read_table, table_path
from tests.support import assert_same_rows, utc


def test_refreshed_log_files_have_min_max_timestamp_statistics(
    spark, small_dir, tmp_path
):
    stored = read_records(spark, small_dir)
    version = refresh_tables(
        stored, read_table(spark, small_dir, "record_pages"), str(tmp_path)
    )
    footers = [
        pq.read_metadata(file).to_dict()
        for file in Path(table_path(version, "tracking")).glob("*.parquet")
    ]
    columns = [
        column
        for footer in footers
        for row_group in footer["row_groups"]
        for column in row_group["columns"]
    ]
    created_at_stats = [
        column["statistics"] or {}
        for column in columns
        if column["path_in_schema"] == "created_at"
    ]
    assert {(stats.get("min"), stats.get("max")) for stats in created_at_stats} == {
        (utc(2020, 3, 1), utc(2020, 3, 1))
    }
    assert_same_rows(read_records(spark, version).tracking, stored.tracking)

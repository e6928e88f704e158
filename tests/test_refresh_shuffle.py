"""Check that a refresh avoids shuffling unchanged rows."""

import pytest

from matchflow.jobs.refresh import refresh_tables
from matchflow.sources.tables import read_records, read_table
from tests.long_log import LOG_BYTES, N_MAILINGS, write_long_log
from tests.support import assert_same_rows
from tests.workload import workload


@pytest.mark.usefixtures("spread_out")
def test_first_refresh_does_not_shuffle_stored_arrays(spark, tmp_path):
    folder = write_long_log(tmp_path / "in")
    with workload(spark) as metrics:
        version = refresh_tables(
            read_records(spark, folder),
            read_table(spark, folder, "record_pages"),
            str(tmp_path),
        )
    tracking_df = read_records(spark, version).tracking
    assert tracking_df.count() == N_MAILINGS
    assert tracking_df.filter("id = 'k0'").first().candidates == ["c2"]
    assert metrics.shuffled_bytes < LOG_BYTES / 10


def test_merge_with_hash_collisions_matches_bucketed_merge(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("matchflow.operators.sieve.SLOTS", 128)
    inputs = read_records(spark, odd_dir), read_table(spark, odd_dir, "record_pages")
    versions = [
        refresh_tables(*inputs, f"{tmp_path}/{buckets}", buckets=buckets)
        for buckets in (None, 2)
    ]
    for unbucketed_df, bucketed_df in zip(
        *[read_records(spark, version) for version in versions]
    ):
        assert_same_rows(unbucketed_df, bucketed_df)

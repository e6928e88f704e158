"""Test that live matching does not shuffle the candidate arrays in the stored mailing log."""

import pytest

from matchflow.sources.tables import read_records, read_table
from matchflow.streaming.matches import LiveMatches
from tests.long_log import LOG_BYTES, write_long_log
from tests.workload import workload


@pytest.mark.usefixtures("spread_out")
def test_initial_load_and_mailing_update_shuffle_fraction_of_log(spark, tmp_path):
    folder = write_long_log(tmp_path / "in")
    job = LiveMatches(spark, str(tmp_path / "out"), read_records(spark, folder))
    with workload(spark) as metrics:
        job.apply(job.prepare(read_table(spark, folder, "record_pages")), 0)
    assert list(map(tuple, job.read().filter("previously_sent = 'Yes'").collect())) == [
        ("f1", "c2", "Yes")
    ]
    assert metrics.shuffled_bytes < LOG_BYTES / 3

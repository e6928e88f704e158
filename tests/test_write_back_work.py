"""Test that a small incremental refresh and its audit avoid processing unaffected records."""

from pyspark.sql import functions as F

from matchflow.jobs.candidate_lists import record_candidate_lists
from matchflow.plans.refresh import merge_in_passing
from matchflow.sources.tables import read_table
from tests.small_market import TABLES
from tests.support import assert_same_rows, utc


def test_merge_skips_join_and_preserves_table_when_no_records_are_fetched(
    spark, small_dir, capsys
):
    stored_df = read_table(spark, small_dir, "candidates")
    merged_df = merge_in_passing(
        stored_df, stored_df.filter(F.col("id") == "nobody"), "candidates"
    )
    merged_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert_same_rows(merged_df, stored_df)

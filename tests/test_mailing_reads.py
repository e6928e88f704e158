"""Tests that a mailing run evaluates each candidate's matching attributes only once."""

from pyspark.sql import functions as F

from matchflow.jobs.candidate_lists import record_candidate_lists
from matchflow.options import RunOptions
from matchflow.sources.tables import read_records
from tests.small_market import TABLES
from tests.support import collect_by_key, utc


def test_candidate_regions_are_read_once(spark, small_dir, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def count_reads(regions):
        read_count.add(1)
        return regions

    records = read_records(spark, small_dir)
    instrumented_df = records.candidates.withColumn(
        "regional_availability", count_reads("regional_availability")
    )
    run = record_candidate_lists(
        records._replace(candidates=instrumented_df),
        str(tmp_path),
        RunOptions(utc(2021, 5, 3)),
    )
    assert collect_by_key(run.outcomes(), "facility_id", "match_count")["f1"] == 4
    assert read_count.value == len(TABLES["candidates"])

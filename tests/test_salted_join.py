"""Check that salting spreads a hot key (a third of all rows) across join partitions, even with AQE disabled."""

import pytest
from pyspark.sql import functions as F

from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.lookup import salted_join
from matchflow.plans.matching import tag_matches
from matchflow.plans.reports import report_rows
from matchflow.session import using_settings
from tests.support import assert_same_rows, create_df

NUM_PARTITIONS = 16


@pytest.fixture(autouse=True)
def fixed_plan(spark, monkeypatch):
    monkeypatch.setattr(
        "matchflow.operators.lookup.shuffle_partitions", lambda session: NUM_PARTITIONS
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
    }
    with using_settings(spark, settings):
        yield


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_matches_inner_join_regardless_of_hot_keys(spark):
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 500 END AS key", "id"
    )
    lookup_df = create_df(
        spark,
        "key long, entry string",
        [(key, f"entry {key}") for key in [*range(400), 7, None]],
    )
    unrelated_hot_keys = find_hot_keys(
        sketch_keys(spark.range(3000).selectExpr("id % 3 AS key"), ["key"])
    )
    for hot_keys in (None, unrelated_hot_keys):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, "key", "id", hot_keys),
            skewed_df.join(lookup_df, "key"),
        )
    assert salted_join(skewed_df.limit(0), lookup_df, "key", "id").isEmpty()
    with pytest.raises(TypeError, match="one type"):
        salted_join(
            skewed_df,
            lookup_df.withColumn("key", F.col("key").cast("int")),
            "key",
            "id",
        )


def test_report_join_salts_hot_candidate_without_broadcast(spark, capsys):
    matches_df = spark.range(9000).selectExpr(
        "'f' || (id div 3) AS facility_id",
        "'c' || if(id % 3 = 0, 0, id) AS candidate_id",
        "'No' AS previously_sent",
    )
    candidates_df = spark.range(9000).selectExpr(
        "'c' || id AS id", "'name ' || id AS name"
    )
    report_df = report_rows(matches_df, candidates_df, [("name", "Name")])
    assert report_df.filter("cell_1 = 'name 0'").count() == 3000
    assert (
        max_partition_share(report_df)
        < 1 / 6
        < max_partition_share(
            matches_df.join(candidates_df, F.col("candidate_id") == F.col("id"))
        )
    )
    report_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_tag_matches_handles_skew_on_both_facility_and_candidate(spark):
    facilities, candidates = ([f"{prefix}{i}" for i in range(3000)] for prefix in "fc")
    tag_rows = [("t1", facilities, ["c0"]), ("t2", ["f0"], candidates)]
    tags_df = create_df(
        spark,
        "id string, authorized_facilities array<string>, candidates array<string>",
        tag_rows,
    )
    demand_df = create_df(spark, "facility_id string", zip(facilities))
    supply_df = create_df(spark, "candidate_id string", zip(candidates))
    matches_df = tag_matches(demand_df, supply_df, tags_df)
    assert matches_df.distinct().count() == matches_df.count() == 5999
    assert max_partition_share(matches_df) < 1 / 5

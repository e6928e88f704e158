"""Check that physical query plans scale to large inputs."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchflow.buckets import write_bucketed
from matchflow.jobs import refresh
from matchflow.plans.history import explode_sends
from matchflow.queries import ingest, matches, named_queries
from matchflow.session import shuffle_partitions
from matchflow.sources.tables import read_records, read_table
from tests.small_market import TABLES, make_mailing
from tests.support import create_df, write_tables


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_logical_plan(df, capsys, stage="Optimized"):
    df.explain(extended=True)
    return (
        capsys.readouterr()
        .out.split(f"== {stage} Logical Plan ==")[1]
        .split("\n== ")[0]
    )


@pytest.mark.parametrize(
    "name",
    ["candidate_matches", "mailing_plan", "notify_once", "normalize_field_names"],
)
def test_core_plans_avoid_cross_joins_unbounded_broadcasts_single_partitions_and_udfs(
    spark, small_dir, capsys, name
):
    result_df = named_queries()[name](spark, small_dir)
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Python|Pandas",
        get_plan(result_df, capsys),
    )
    # Every broadcast hint applies to a DataFrame filtered by the hot key list, which is empty here.
    analyzed_plan = get_logical_plan(result_df, capsys, "Analyzed")
    filtered_broadcasts = re.findall(
        r"strategy=broadcast.*\n.*\n.*Filter false", analyzed_plan
    )
    assert analyzed_plan.count("strategy=broadcast") == len(filtered_broadcasts)


@pytest.mark.parametrize("name", ["candidate_matches", "replay_logged_mailings"])
def test_log_is_scanned_once_and_only_hot_keys_are_broadcast(
    spark, tmp_path, capsys, name
):
    log = [make_mailing(f"k{i}", "f1", ["c1"]) for i in range(300)] + [
        make_mailing("other", "f2", ["c2"])
    ]
    plan = get_logical_plan(
        named_queries()[name](
            spark, write_tables(tmp_path, **TABLES | {"tracking": log})
        ),
        capsys,
    )
    assert len(re.findall("Relation .*mailing_type", plan)) == 1
    assert "strategy=broadcast" in plan
    assert 1 <= len(set(re.findall(r"\d{15,}", plan))) <= 2


@pytest.mark.usefixtures("spread_out")
def test_second_refresh_shuffles_only_fetched_records(
    spark, odd_dir, tmp_path, capsys, monkeypatch
):
    pages_df = read_table(spark, odd_dir, "record_pages")
    dfs_by_path = {}
    first_version = refresh.refresh_tables(
        read_records(spark, odd_dir), pages_df, str(tmp_path), buckets=3
    )

    def spy_write_bucketed(df, path, buckets):
        dfs_by_path[path] = df
        write_bucketed(df, path, buckets)

    monkeypatch.setattr(refresh, "write_bucketed", spy_write_bucketed)
    refresh.refresh_tables(read_records(spark, first_version), pages_df, str(tmp_path))
    assert len(dfs_by_path) == 5 and not [
        table for table in spark.catalog.listTables() if not table.isTemporary
    ]
    for path, df in dfs_by_path.items():
        plan = get_plan(df, capsys)
        stored_side = re.findall(r"^ *:.*", plan, re.MULTILINE)
        assert "Scan parquet" in stored_side[-1] and "Exchange" not in "".join(
            stored_side
        )
        assert (
            "SelectedBucketsCount: 3 out of 3" in plan
            and plan.count("hashpartitioning") == 1
        )
        assert len(list(Path(path).glob("*.parquet"))) == 3


def test_log_row_with_two_large_arrays_is_repartitioned_and_never_broadcast(
    spark, tmp_path, capsys
):
    facilities, candidates = ([f"{prefix}{i}" for i in range(3000)] for prefix in "fc")
    log = [make_mailing("k1", None, candidates) | {"facility": facilities}]
    folder = write_tables(tmp_path, **TABLES | {"tracking": log})
    tracking_df = read_table(spark, folder, "tracking")
    partition_sizes = [
        row["count"]
        for row in explode_sends(tracking_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 9_000_000
    assert max(partition_sizes) <= 2 * 9_000_000 / shuffle_partitions(spark)
    assert (
        explode_sends(
            tracking_df, of=create_df(spark, "facility_id string", [("f1",)])
        ).count()
        == 3000
    )

    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    labelled_df = matches.candidate_matches(spark, folder)
    assert {
        row.previously_sent
        for row in labelled_df.collect()
        if row.facility_id in facilities
    } == {"Yes"}
    labelled_df.explain()
    pair_joins = re.findall(
        r"(\w+Join) \[facility_id#\d+, candidate_id#\d+\]", capsys.readouterr().out
    )
    assert set(pair_joins) == {"SortMergeJoin"}


def test_rule_matches_pushes_down_filters_prunes_columns_and_avoids_aggregation(
    spark, small_dir, capsys
):
    plan = get_plan(matches.rule_matches(spark, small_dir), capsys)
    assert re.search(r"PushedFilters: \[IsNull\(hired\), IsNull\(unavailable\)", plan)
    assert "notes_about_availability" not in plan
    assert "Aggregate" not in plan


def test_latest_need_uses_partial_aggregation_and_a_single_shuffle(
    spark, small_dir, capsys
):
    plan = get_plan(matches.latest_need(spark, small_dir), capsys)
    assert "partial_max_by" in plan
    assert plan.count("hashpartitioning") == 1


def test_filters_do_not_duplicate_json_parsing(spark, small_dir, capsys):
    assert (
        get_plan(ingest.scan_record_pages(spark, small_dir), capsys).count("from_json")
        == 3
    )

"""Tests for the generic operators on skewed inputs, checked against brute-force results."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from matchflow.operators import running
from matchflow.operators.components import connected_components
from matchflow.operators.heavy_hitters import find_hot_keys, sketch_keys
from matchflow.operators.latest import latest_per_key, patch, upsert
from matchflow.operators.leaders import join_top_k
from matchflow.operators.lookup import lookup
from matchflow.operators.median import exact_median
from matchflow.operators.overlap import Overlap, OverlapJoin
from matchflow.operators.pairs import tiled_join, explode_cross_product
from matchflow.operators.similar_sets import find_candidate_pairs, similar_sets
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("spread_out")

OVERLAP_JOIN = OverlapJoin(
    [
        Overlap("place", "places", "other_places"),
        Overlap("skill", "skills", "other_skills"),
    ],
    "a",
    "b",
)


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()))


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def generate_skewed_rows(seed, num_rows):
    """Return one row with thousands of labels, then rows with a few labels each, a third of which share a hot label."""
    rng = random.Random(seed)
    return [(-1, [f"p{place}" for place in range(5000)], ["b", "a"])] + [
        (
            row_id,
            rng.sample([f"p{place}" for place in range(90)], rng.randrange(3))
            + ["hot"] * (row_id % 3 == 0),
            rng.sample("abc", rng.randrange(4)),
        )
        for row_id in range(num_rows)
    ]


def brute_force_overlap_join(left_rows, right_rows):
    return [
        (a[0], b[0])
        for a in left_rows
        for b in right_rows
        if set(a[1]) & set(b[1]) and set(a[2]) & set(b[2])
    ]


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    versions = [("a", 1, "x"), ("a", 2, None), ("a", None, "y"), ("b", None, "z")]
    df = create_df(spark, "key string, seq int, value string", versions)
    assert collect_sorted_tuples(latest_per_key(df, ["key"], ["seq"])) == [
        ("a", 2, None),
        ("b", None, "z"),
    ]


def test_upsert_replaces_rows_and_patch_updates_only_given_columns(spark):
    target_df = create_df(
        spark, "id int, a string, b string", [(1, "a1", "b1"), (2, "a2", "b2")]
    )
    updates_df = create_df(
        spark, "id int, a string, b string", [(2, None, "new"), (3, "a3", None)]
    )
    assert collect_sorted_tuples(upsert(target_df, updates_df, "id")) == [
        (1, "a1", "b1"),
        (2, None, "new"),
        (3, "a3", None),
    ]
    assert collect_sorted_tuples(patch(target_df, updates_df.drop("b"), "id")) == [
        (1, "a1", "b1"),
        (2, None, "b2"),
    ]


def test_running_aggregates_carry_across_partitions_of_hot_key(spark):
    rng = random.Random(1)
    values = [None] * 200 + [-5, 3, 9]
    rows = [
        ("hot" if position % 4 else f"k{position % 28}", position, rng.choice(values))
        for position in range(2000)
    ]
    value_col = F.col("value")
    result_df = running.with_running_aggregates(
        create_df(spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
        count=running.row_count(),
        total=running.total(value_col),
        high=running.running_max(value_col),
        low=running.running_min(value_col),
    )
    expected = []
    for key, position, current_value in rows:
        preceding = [row[2] for row in rows[:position] if row[0] == key]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                key,
                position,
                current_value,
                len(preceding),
                sum(non_null),
                max(non_null, default=None),
                min(non_null, default=None),
            )
        )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_median_is_exact_for_odd_even_and_tied_groups(spark):
    groups = {"odd": [5, 1, 9], "even": [1, 2, 10, 20], "tied": [4, 4, 4, 9]}
    groups["hot"] = [i * i % 1009 for i in range(3000)]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    medians_df = exact_median(
        create_df(spark, "key string, value int", rows), ["key"], "value"
    )
    assert collect_by_key(medians_df, "key", "median") == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_join_top_k_limits_matches_to_each_rows_depth(spark):
    requests_df = spark.range(40).selectExpr("'hot' AS group", "id AS depth")
    ranked_df = spark.range(30).selectExpr("'hot' AS group", "id AS rank")
    expected = [
        ("hot", depth, rank) for depth in range(40) for rank in range(min(depth, 30))
    ]
    assert (
        collect_sorted_tuples(join_top_k(requests_df, ranked_df, "group")) == expected
    )


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(300).selectExpr("if(id < 100, 0, id) AS key", "id AS a")
    right_df = spark.range(450).selectExpr("if(id < 150, 0, id) AS key", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["key"], ["a"], ["b"], tile_side=10)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        max_partition_share(joined_df)
        < 0.3
        < 0.9
        < max_partition_share(left_df.join(right_df, "key"))
    )


def test_explode_cross_product_distributes_large_row_across_partitions(spark):
    df = create_df(
        spark,
        "a array<int>, b array<int>",
        [(list(range(95)), list(range(70))), ([], [1]), ([1], [])],
    )
    pairs_df = explode_cross_product(df, "a", "b", tile_side=10)
    assert collect_sorted_tuples(pairs_df) == [
        (a, b) for a in range(95) for b in range(70)
    ]
    assert max_partition_share(pairs_df) < 0.3


def test_overlap_join_returns_each_pair_once(spark):
    left_rows = generate_skewed_rows(1, 90)
    right_rows = generate_skewed_rows(2, 200)
    left_df = create_df(
        spark, "a int, places array<string>, skills array<string>", left_rows
    )
    right_df = create_df(
        spark,
        "b int, other_places array<string>, other_skills array<string>",
        right_rows,
    )
    assert collect_sorted_tuples(
        OVERLAP_JOIN.pairs(left_df, right_df).select("a", "b")
    ) == brute_force_overlap_join(left_rows, right_rows)


def test_overlap_summaries_count_exactly_without_materializing_pairs(spark):
    left_rows = generate_skewed_rows(3, 150)
    right_rows = generate_skewed_rows(4, 1500)
    left_df = create_df(
        spark, "a int, places array<string>, skills array<string>", left_rows
    )
    right_df = create_df(
        spark,
        "b int, other_places array<string>, other_skills array<string>",
        right_rows,
    )
    summaries = OVERLAP_JOIN.summaries(
        left_df, right_df, [F.count("*").alias("partners")]
    ).collect()
    match_counts = Counter()
    for row in summaries:
        match_counts[row.a] += row.partners
    assert match_counts == Counter(
        a for a, _ in brute_force_overlap_join(left_rows, right_rows)
    )
    assert len(summaries) < match_counts.total() / 5


def test_connected_components_handles_long_chain_and_large_star(spark):
    nodes = random.Random(5).sample(range(10_000), 1500)
    chain = nodes[:1000]
    star = nodes[1000:1498]
    pair = nodes[1498:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        tuple(pair),
        tuple(reversed(pair)),
        (-1, -1),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    }
    assert (
        collect_by_key(
            connected_components(create_df(spark, "a int, b int", edges)),
            "node",
            "component",
        )
        == expected
    )


def test_similar_sets_finds_all_pairs_at_or_above_thresholds(spark, monkeypatch):
    monkeypatch.setattr("matchflow.operators.similar_sets.SLICE_MEMBERS", 16)
    rng = random.Random(6)
    sets = {
        set_id: {
            -1,
            -2,
            *rng.sample(
                range(set_id // 10 * 15, set_id // 10 * 15 + 30), rng.randrange(1, 25)
            ),
        }
        for set_id in range(80)
    }
    sets |= {
        100: set(range(1000, 1012)),
        101: set(range(1000, 1040)),
        102: set(range(1000, 1041)),
    }
    df = create_df(
        spark,
        "owner int, item int",
        [(set_id, item) for set_id, items in sets.items() for item in items],
    )
    intersection_sizes = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sets, 2)
    }
    scored_pairs = [
        (a, b, count, count / len(sets[a] | sets[b]))
        for (a, b), count in intersection_sizes.items()
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 10 and pair[3] >= 0.3]
    assert (100, 101, 12, 0.3) in expected
    assert collect_sorted_tuples(similar_sets(df, "owner", "item", 0.3, 10)) == expected


def test_find_candidate_pairs_prunes_most_pairs_with_shared_vocabulary(spark):
    rng = random.Random(6)
    sets = [rng.sample(range(600), 40) for _ in range(300)]
    sets += [items[:25] + list(range(600, 615)) for items in sets[:5]]
    df = create_df(
        spark,
        "owner int, member int",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    candidate_pairs = {
        (row.a, row.b) for row in find_candidate_pairs(df, 0.3, 10).collect()
    }
    assert {(set_id, 300 + set_id) for set_id in range(5)} <= candidate_pairs
    assert len(candidate_pairs) < 0.05 * 305 * 304 / 2


def test_find_candidate_pairs_keeps_under_10_percent_of_pairs_with_small_vocabulary(
    spark,
):
    rng = random.Random(7)
    sets = [set(rng.sample(range(150), 40)) for _ in range(200)]
    df = create_df(
        spark,
        "owner int, member int",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )
    candidate_pairs = {
        (row.a, row.b) for row in find_candidate_pairs(df, 0.3, 10).collect()
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(200), 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.3
    }
    assert similar_pairs and similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 0.1 * 200 * 199 / 2


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("load", [None, "uses"])
def test_lookup_matches_left_join_and_distributes_hot_key(spark, monkeypatch, load):
    monkeypatch.setattr("matchflow.operators.lookup.BUSIEST_KEYS", 3)
    monkeypatch.setattr("matchflow.operators.heavy_hitters.BUSIEST_KEYS", 3)
    df = spark.range(0, 6000, numPartitions=40).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 500, 1)) AS key"
    )
    lookup_df = df.groupBy("key").agg(F.count("*").alias("uses")).filter("key < 400")
    actual = collect_rows(
        lookup(df, lookup_df, ["key"], load).withColumn("task", F.spark_partition_id())
    )
    assert max(Counter(row.pop("task") for row in actual).values()) < 2000
    assert_same_rows(
        actual, df.join(lookup_df, "key", "left").select("id", "key", "uses")
    )


@pytest.mark.parametrize("hot", ["999", "NULL"])
def test_lookup_distributes_hot_key_missing_from_lookup_table(spark, monkeypatch, hot):
    monkeypatch.setattr("matchflow.operators.lookup.BUSIEST_KEYS", 3)
    monkeypatch.setattr("matchflow.operators.heavy_hitters.BUSIEST_KEYS", 3)
    df = spark.range(0, 6000, numPartitions=40).selectExpr(
        "id", f"if(id % 2 = 0, {hot}, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 10 AS value")
    actual = collect_rows(
        lookup(df, lookup_df, ["key"]).withColumn("task", F.spark_partition_id())
    )
    assert max(Counter(row.pop("task") for row in actual).values()) < 2000
    assert_same_rows(
        actual, df.join(lookup_df, "key", "left").select("id", "key", "value")
    )


def test_lookup_matches_hot_key_when_join_key_types_differ(spark):
    df = spark.range(500).selectExpr("7 AS key")
    lookup_df = spark.range(9).selectExpr("id AS key", "id AS value")
    assert set(lookup(df, lookup_df, ["key"]).collect()) == {(7, 7)}


def test_persisted_sketches_merge_and_detect_all_hot_keys_among_rare_keys(
    spark, tmp_path
):
    def create_daily_df(day):
        key_expr = f"CASE WHEN id % 3 = 0 THEN -{day} WHEN id % 1000 = 1 THEN -3 ELSE id + {day} * 1000000 END AS key"
        return spark.range(0, 300_000, numPartitions=70).selectExpr(key_expr, "id")

    sketch_keys(create_daily_df(1), ["key"], last=F.col("id")).write.parquet(
        str(tmp_path / "sketch")
    )
    hot_keys = find_hot_keys(
        spark.read.parquet(str(tmp_path / "sketch")).union(
            sketch_keys(create_daily_df(2), ["key"], last=F.col("id"))
        )
    )
    assert collect_sorted_tuples(
        create_daily_df(1)
        .union(create_daily_df(2))
        .filter(hot_keys.include(["key"]))
        .select("key")
        .distinct()
    ) == [(-3,), (-2,), (-1,)]
    assert hot_keys.peaks == {"last": 299_999}
    assert find_hot_keys(sketch_keys(create_daily_df(1).filter("id < 0"), ["key"])) == (
        {},
        {},
    )

"""Test both allocators against sequential brute force, using tiny blocks to split up competing facilities."""

from pathlib import Path

from matchflow.allocation.blocks import BlockLimits, in_blocks
from matchflow.allocation.first_come import first_come_allocation
from matchflow.allocation.max_coverage import maximum_assignment
from matchflow.allocation.within_block import take_turns
from matchflow.plans.pools import match_pools
from matchflow.queries import matches
from matchflow.queries.inputs import read_market_and_tags
from matchflow.scratch import get_shared_folder
from tests import plain
from tests.small_market import make_candidate, facility, make_need, make_tag
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    pairs_in,
    collect_rows,
    read_tables,
    write_tables,
)

TINY_BLOCK_LIMITS = BlockLimits(max_asks=30, max_offers=60)


def compute_expected_allocation(folder, picks=3):
    requested_at = collect_by_key(
        run_sql_definition("latest_need", folder), "facility_id", "requested_at"
    )
    facility_order = sorted(
        requested_at,
        key=lambda key: (requested_at[key] is None, requested_at[key], key),
    )
    candidate_sort_keys = {
        row["id"]: (row["created_at"], row["id"])
        for row in read_tables(folder)["candidates"]
    }
    return plain.first_come(
        facility_order, candidate_sort_keys, pairs_in(folder), picks
    )


def assert_maximum_matching(result, folder):
    assignments = [
        (row["facility_id"], row["candidate_id"])
        for row in collect_rows(result)
        if row["candidate_id"]
    ]
    eligible_pairs = pairs_in(folder)
    assert set(assignments) <= eligible_pairs
    assert (
        len({fac_id for fac_id, _ in assignments})
        == len({cand_id for _, cand_id in assignments})
        == len(assignments)
    )
    assert len(assignments) == plain.max_matching_size(eligible_pairs)


def test_first_come_matches_sequential_reference(spark, sample_dir):
    assert_same_rows(
        matches.first_come_allocation(spark, sample_dir),
        compute_expected_allocation(sample_dir),
    )


def test_first_come_splits_small_input_into_blocks_and_limits_scratch_files(
    spark, odd_dir, monkeypatch
):
    def in_blocks_spy(*args):
        requests_df = in_blocks(*args)
        assert requests_df.select("block").distinct().count() > 1
        return requests_df

    monkeypatch.setattr("matchflow.allocation.first_come.in_blocks", in_blocks_spy)
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    assert_same_rows(
        matches.first_come_allocation(spark, odd_dir),
        compute_expected_allocation(odd_dir),
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) <= 3


def test_first_come_matches_reference_with_tiny_blocks(spark, odd_dir):
    result = first_come_allocation(
        *read_market_and_tags(spark, odd_dir), picks=2, limits=TINY_BLOCK_LIMITS
    )
    assert_same_rows(result, compute_expected_allocation(odd_dir, picks=2))


def test_first_come_handles_facilities_in_alternating_regions(spark, tmp_path):
    keys = [f"k{i:02d}" for i in range(40)]
    folder = write_tables(
        tmp_path,
        facilities=[
            facility(key, key, [f"area {i % 2}"]) for i, key in enumerate(keys)
        ],
        needs=[make_need("n1", keys, None)],
        candidates=[make_candidate(key, None, None) for key in keys],
        candidate_tags=[
            make_tag(key, keys[i : i + 2], [key]) for i, key in enumerate(keys)
        ],
    )
    limits = BlockLimits(max_asks=40)
    result = first_come_allocation(
        *read_market_and_tags(spark, folder), picks=1, limits=limits
    )
    assert collect_by_key(result, "facility_id", "candidate_id") == dict(
        zip(keys, keys)
    )


def test_first_come_allocates_pool_shared_by_many_blocks_in_one_pass(
    spark, tmp_path, monkeypatch
):
    def take_turns_spy(block_key, asks, offers):
        (tmp_path / f"block {block_key[0]}").touch(exist_ok=False)
        return take_turns(block_key, asks, offers)

    keys = [f"k{i:03d}" for i in range(200)]
    folder = write_tables(
        tmp_path,
        facilities=[facility(key, key, ["Hot"]) for key in keys[:60]],
        needs=[make_need("n1", keys, None, "ICU")],
        candidates=[make_candidate(key, ["ICU"], ["Hot"]) for key in keys],
    )
    monkeypatch.setattr("matchflow.allocation.first_come.take_turns", take_turns_spy)
    result = first_come_allocation(
        *read_market_and_tags(spark, folder), limits=BlockLimits(max_asks=5)
    )
    assert_same_rows(result, compute_expected_allocation(folder))
    assert len(list(tmp_path.glob("block *"))) == 12


def test_max_coverage_finds_maximum_matching(spark, sample_dir):
    result = collect_rows(matches.max_coverage_assignment(spark, sample_dir))
    assert_maximum_matching(result, sample_dir)
    counts = run_sql_definition("match_counts", sample_dir)
    assert collect_by_key(result, "facility_id", "match_count") == collect_by_key(
        counts, "facility_id", "match_count"
    )


def test_max_coverage_finds_maximum_matching_with_tiny_blocks(spark, odd_dir):
    demand, supply, tags = read_market_and_tags(spark, odd_dir)
    assert_maximum_matching(
        maximum_assignment(
            match_pools(demand, supply, tags), demand, TINY_BLOCK_LIMITS
        ),
        odd_dir,
    )


def test_max_coverage_handles_long_augmenting_path_and_oversubscribed_pool(
    spark, tmp_path
):
    chain_ids = [f"chain{i}" for i in range(7)]
    pool_ids = [f"crowd{i}" for i in range(60)]
    folder = write_tables(
        tmp_path,
        facilities=[
            facility(key, key, ["Hot" if key in pool_ids else key])
            for key in chain_ids + pool_ids
        ],
        needs=[make_need("n1", chain_ids + pool_ids, None, "ICU")],
        candidates=[
            make_candidate(key, ["ICU"], ["Hot"] if key in pool_ids else None)
            for key in chain_ids + pool_ids[:50]
        ],
        candidate_tags=[
            make_tag(key, [key], chain_ids[i : i + 2])
            for i, key in enumerate(chain_ids)
        ],
    )
    demand, supply, tags = read_market_and_tags(spark, folder)
    limits = BlockLimits(max_asks=4, max_offers=20)
    assert_maximum_matching(
        maximum_assignment(match_pools(demand, supply, tags), demand, limits), folder
    )


def test_first_come_handles_facility_with_more_tags_than_block_limit(spark, tmp_path):
    keys = [f"c{i:02d}" for i in range(40)]
    folder = write_tables(
        tmp_path,
        facilities=[facility(key, key, None) for key in ("early", "hub", "late")],
        needs=[make_need("n1", ["early", "hub", "late"], None)],
        candidates=[make_candidate(key, None, None) for key in keys],
        candidate_tags=[
            *[make_tag(key, ["hub"], [key]) for key in keys],
            make_tag("rivals", ["early", "late"], keys[1:8]),
        ],
    )
    result = first_come_allocation(
        *read_market_and_tags(spark, folder), limits=TINY_BLOCK_LIMITS
    )
    assert_same_rows(result, compute_expected_allocation(folder))
